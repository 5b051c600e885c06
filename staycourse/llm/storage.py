"""Files that tasks write and read themselves, on a shared mount or any store that PyArrow knows."""

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs

MAGIC = b"SCARRAY1"
ALIGNMENT = 8


def is_local_path(path: str) -> bool:
    return urlparse(path).scheme in ("", "file")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if is_local_path(path):
        return fs.LocalFileSystem(), path.removeprefix("file://").removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that gets its name only when it is whole, so that a lost task leaves no half of one."""
    store, target = _resolve_filesystem(path)
    folder = target.rpartition("/")[0]
    store.create_dir(folder)
    draft = f"{folder}/.draft-{uuid.uuid4().hex}"
    with store.open_output_stream(draft, compression=None, buffer_size=2**20) as output:
        yield output
    store.move(draft, target)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access. On a mounted file system it is memory-mapped, and reads copy nothing."""
    store, target = _resolve_filesystem(path)
    return (
        pa.memory_map(target) if is_local_path(path) else store.open_input_file(target)
    )


def write_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> int:
    """Store named arrays and return the file's size.

    The layout is `MAGIC`, the length of the header as 8 little-endian bytes, a JSON header that lists
    each array's name, NumPy type and shape, and then the arrays. Each part starts at a multiple of 8.
    """
    header = json.dumps(
        [(name, array.dtype.str, array.shape) for name, array in arrays.items()]
    ).encode()
    with new_file(path) as output:
        for part in (
            MAGIC,
            len(header).to_bytes(8, "little"),
            header,
            *(array.tobytes() for array in arrays.values()),
        ):
            output.write(part)
            output.write(bytes(-len(part) % ALIGNMENT))
        return output.tell()


def write_arrays_exclusive(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """`write_arrays` for a path that the user chose, where an existing file must not be replaced."""
    store, target = _resolve_filesystem(path)
    if store.get_file_info(target).type != fs.FileType.NotFound:
        raise FileExistsError(f"{path} already exists")
    write_arrays(path, arrays)


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file as read-only views of its memory map. A file in an object store is fetched whole."""
    with open_file(path) as file:
        content = file.read_buffer()
    if content[:8].to_pybytes() != MAGIC:
        raise ValueError(f"{path} is not an array file")
    position = 16 + int.from_bytes(content[8:16].to_pybytes(), "little")
    arrays = {}
    for name, dtype, shape in json.loads(content[16:position].to_pybytes()):
        position += -position % ALIGNMENT
        arrays[name] = np.frombuffer(
            content, dtype, int(np.prod(shape)), position
        ).reshape(shape)
        position += arrays[name].nbytes
    return arrays
