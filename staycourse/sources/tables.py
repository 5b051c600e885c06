"""Read and write named tables in a folder."""

import uuid
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staycourse.concurrency import map_concurrently
from staycourse.functions.sql import aliased_columns, select_list
from staycourse.sources import files
from staycourse.sources.csv_files import read_csv
from staycourse.sources.schemas import SCHEMAS, to_ddl, default_value

# Analyses accept any mapping from table name to DataFrame, such as a dict of catalog tables.
Tables = Mapping[str, DataFrame]


class TableFolder(Mapping[str, DataFrame]):
    """Input tables stored as `<name>.parquet` or `<name>.csv`, conformed to their declared schemas.

    In both formats, missing columns are filled with their default values.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = with_defaults(self.as_stored(name), name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        stored_names = {
            name.partition(".")[0]
            for name in files.list_folder(self.spark, self.folder)
        }
        return (name for name in SCHEMAS if name in stored_names)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def as_stored(self, name: str) -> DataFrame:
        """Read the table with only the columns present in its files."""
        if self._is_csv(name):
            return read_csv(self.spark, f"{self.folder}/{name}.csv", SCHEMAS[name])
        return read_table(self.spark, self.folder, name)

    def relation(self, name: str) -> str:
        """Return a SQL relation for the table that refreshes its Parquet file listing on every query.

        SQL can't specify CSV options inline, so a CSV table becomes a temporary view of its current files.
        """
        if self._is_csv(name):
            view_name = f"{name}_{uuid.uuid4().hex}"
            self[name].createTempView(view_name)
            return view_name
        columns = select_list(**_declared_columns(self.as_stored(name), name))
        return f"(SELECT {columns} FROM parquet.`{table_path(self.folder, name).replace('`', '``')}`)"

    def _is_csv(self, name: str) -> bool:
        has_csv = files.exists(self.spark, f"{self.folder}/{name}.csv")
        return has_csv and not files.exists(self.spark, table_path(self.folder, name))


def with_defaults(rows: DataFrame, table: str) -> DataFrame:
    """Conform `rows` to the table's column order and types, filling missing columns with defaults."""
    column_exprs = _declared_columns(rows, table)
    return (
        rows
        if rows.dtypes == list(SCHEMAS[table].items())
        else rows.select(*aliased_columns(**column_exprs))
    )


def _declared_columns(rows: DataFrame, table: str) -> dict[str, str]:
    existing_columns = set(rows.columns)
    return {
        name: (
            f"CAST({name} AS {data_type})"
            if name in existing_columns
            else default_value(name, data_type)
        )
        for name, data_type in SCHEMAS[table].items()
    }


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write the rows to `<name>.parquet`, overwriting any previous output, and read them back."""
    path = files.reserve_output_path(rows.sparkSession, table_path(folder, name))
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Tables, folder: str) -> dict[str, DataFrame]:
    """Write several tables concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            map_concurrently(
                spark, lambda name: write_table(tables[name], folder, name), tables
            ),
        )
    )


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few rows, such as fitted state, using Arrow to avoid starting Python workers."""
    arrow_table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(columns)}
    )
    return spark.createDataFrame(arrow_table, to_ddl(columns))
