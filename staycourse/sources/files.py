"""File system helpers for markers, manifests and listings, using the session's Hadoop configuration."""

from pyspark.sql import SparkSession


def _resolve_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move_folder_contents(spark: SparkSession, folder: str, destination: str) -> None:
    """Move a folder's files into another folder on the same file system."""
    fs, source_path = _resolve_fs_and_path(spark, folder)
    for status in fs.listStatus(source_path):
        _, target_path = _resolve_fs_and_path(
            spark, f"{destination}/{status.getPath().getName()}"
        )
        if not fs.rename(status.getPath(), target_path):
            raise OSError(f"Could not move {status.getPath()} to {destination}")


def remove_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Only pass uniquely named paths created by this run."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def reserve_output_path(spark: SparkSession, path: str) -> str:
    """Mark an output path as owned by this library and return it.

    Later runs may overwrite a reserved path. An existing path with no ownership marker is left
    untouched and raises `FileExistsError`.
    """
    folder, _, name = path.rpartition("/")
    marker_path = f"{folder}/_outputs/{name}"
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by staycourse. Choose another output folder."
            )
        write_text(spark, marker_path)
    return path


def require_distinct_folders(
    spark: SparkSession, input_folder: str, output_folder: str
) -> None:
    """Raise `ValueError` if both folders resolve to the same path, to avoid overwriting input tables."""
    resolved = [
        _resolve_fs_and_path(spark, folder) for folder in (input_folder, output_folder)
    ]
    source, destination = (
        fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved
    )
    if source == destination:
        raise ValueError(
            f"The output folder must differ from the input folder {source}"
        )
