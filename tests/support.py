"""Helpers for building small input datasets and comparing results. All test records are synthetic."""

import io
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from statistics import fmean

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from staycourse.catalog import load_reference_sql
from staycourse.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(6,2)": pa.decimal128(6, 2),
    "decimal(6,4)": pa.decimal128(6, 4),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
}

# Both implementations approximate p-values; all other columns must match within rounding error.
ABSOLUTE_TOLERANCES = {"p_value": 1e-6}

# Disable auto-broadcast joins and partition coalescing so small tables get the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


def _coerce_value(value: object, data_type: str) -> object:
    if value is not None and data_type.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and data_type in ("date", "timestamp_ntz"):
        return (date if data_type == "date" else datetime).fromisoformat(value)
    return value


def arrow_table(table_name: str, rows: Sequence[Mapping[str, object]]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing columns with null."""
    columns = SCHEMAS[table_name].items()
    return pa.table(
        {
            c: pa.array(
                [_coerce_value(row.get(c), dtype) for row in rows], ARROW_TYPES[dtype]
            )
            for c, dtype in columns
        }
    )


def append_input_file(folder: Path | str, table_name: str, table: pa.Table) -> Path:
    """Atomically add a Parquet file to an input table so a running stream never reads a partial file."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / "_incoming")
    return (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_input_tables(
    folder: Path, **rows_by_table: Sequence[Mapping[str, object]]
) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    for table_name in SCHEMAS:
        append_input_file(
            folder,
            table_name,
            arrow_table(table_name, rows_by_table.get(table_name, [])),
        )
    return str(folder)


def read_stored_rows(folder: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def make_records(header: str, *rows: Sequence[object]) -> list[dict]:
    return [dict(zip(header.split(), row, strict=True)) for row in rows]


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to a tuple of column values, or a scalar for a single column. Keys must be unique."""
    records = collect_records(df)
    assert len({row[key] for row in records}) == len(records)
    return {
        row[key]: (
            tuple(row[name] for name in columns)
            if len(columns) > 1
            else row[columns[0]]
        )
        for row in records
    }


def expected_table(query_name: str, folder: Path | str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the folder's tables."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in SCHEMAS:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(connection.sql(load_reference_sql(query_name)))


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding error."""

    def sort_key(row: dict) -> str:
        return repr(
            [
                value
                for _, value in sorted(row.items())
                if not isinstance(value, float | list)
            ]
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(
                actual_row[name],
                expected_row[name],
                ABSOLUTE_TOLERANCES.get(name, 1e-9),
            )
        }
        assert not mismatches, actual_row


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, folder: Path | str
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = expected_table(query_name, folder)
    assert {f.name: f.type.id for f in actual.schema} == {
        f.name: f.type.id for f in expected.schema
    }
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def reference_roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    positives = [score for label, score in zip(labels, scores) if label]
    negatives = [score for label, score in zip(labels, scores) if not label]
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )


def reference_average_precision(
    labels: Sequence[int], scores: Sequence[float]
) -> float:
    """Compute average precision as the mean precision using each positive sample's score as the threshold."""
    samples = list(zip(labels, scores))
    return fmean(
        fmean(
            other_label for other_label, other_score in samples if other_score >= score
        )
        for label, score in samples
        if label
    )


def alert_cost(scores_pdf: pd.DataFrame, threshold: float) -> int:
    flagged = scores_pdf.risk_score >= threshold
    dropout = scores_pdf.dropout_label == 1
    return (
        5000 * (dropout & ~flagged).sum()
        + 50 * (~dropout & flagged).sum()
        - 200 * (dropout & flagged).sum()
    )


def evaluate_condition(condition: str, features: Mapping[str, float]) -> bool:
    """Return whether a treatment's features satisfy an explanation condition."""
    lower_bound, name, operator, bound = re.fullmatch(
        r"(?:(\S+) < )?(\w+) ?(<=|>|=) ?(\S+)", condition
    ).groups()
    value, bound = features[name], float(bound)
    comparisons = {"<=": value <= bound, ">": value > bound, "=": value == bound}
    return comparisons[operator] and (lower_bound is None or float(lower_bound) < value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
