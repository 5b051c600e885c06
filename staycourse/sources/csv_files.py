"""Lossless CSV reading and writing: RFC 4180 quoting, UTF-8, and no whitespace trimming."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.functions import text
from staycourse.functions.sql import array, case_when, aliased_columns
from staycourse.sources import files

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A multiline CSV file isn't splittable and is read by a single task, so cap the rows per file.
ROWS_PER_FILE = 1_000_000

# Maps inferred column types to Spark SQL types. All other columns are read as strings.
INFERRED_TO_SPARK_TYPE = {
    "boolean": "boolean",
    "integer": "bigint",
    "number": "double",
    "date": "date",
}


def write_csv(rows: DataFrame, folder: str, name: str) -> str:
    """Write the rows to `<name>.csv`, a directory of part files, overwriting any existing output."""
    path = files.reserve_output_path(rows.sparkSession, f"{folder}/{name}.csv")
    writer = rows.write.options(
        **CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path, mode="overwrite")
    return path


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings and empty fields as null. Mismatched part file headers raise an error."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True, enforceSchema=False).csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: Mapping[str, str]) -> DataFrame:
    """Read the `schema` columns present in the header, cast to their declared types.

    An invalid value fails the job, whereas Spark's reader would silently return null.
    """

    def build_cast_expr(name: str) -> str:
        if schema[name] == "string":
            return name
        error_expr = (
            f"raise_error(concat('{name} is not a valid {schema[name]}: ', {name}))"
        )
        return f"IF({name} <> 'NaN', coalesce({text.strict_cast(name, schema[name])}, {error_expr}), NULL)"

    raw_df = read_csv_text(spark, path)
    return raw_df.select(
        *aliased_columns(
            **{name: build_cast_expr(name) for name in schema if name in raw_df.columns}
        )
    )


def _infer_value_type(value: str) -> str:
    """Build SQL that infers a value's narrowest type. Strings that sort after the digits skip the regex checks."""
    is_integer = (
        text.regex_fullmatch(value, r"[-+]?\d+")
        + f" AND try_cast({value} AS bigint) IS NOT NULL"
    )
    cases = {
        f"{value} IS NULL OR {value} = ''": None,
        f"octet_length({value}) <= 5 AND lower({value}) IN ('true', 'false')": "boolean",
        f"{value} >= ':'": "text",
        is_integer: "integer",
        text.regex_fullmatch(
            value, r"[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?"
        ): "number",
        text.strict_cast(value, "date") + " IS NOT NULL": "date",
    }
    return case_when(cases, "text")


def infer_column_types(raw_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each string column, and count its non-empty values."""
    unpivoted_df = raw_df.selectExpr(
        f"posexplode({array(f'`{name}`' for name in raw_df.columns)}) AS (position, value)"
    )
    type_counts_df = unpivoted_df.groupBy(
        "position", *aliased_columns(seen=_infer_value_type("value"))
    ).agg(*aliased_columns(n="count(*)"))
    column_names_df = raw_df.sparkSession.range(1).select(
        F.posexplode(F.lit(raw_df.columns)).alias("position", "column_name")
    )
    type_expr = """CASE
        WHEN count(seen) = 0 THEN 'empty'
        WHEN count(seen) = 1 THEN max(seen)
        WHEN every(seen IN ('integer', 'number')) THEN 'number'
        ELSE 'text'
    END"""
    by_column = column_names_df.join(type_counts_df, "position", "left").groupBy(
        "column_name"
    )
    return by_column.agg(
        *aliased_columns(
            kind=type_expr,
            n_rows="coalesce(sum(n), 0)",
            n_filled="sum(IF(seen IS NULL, 0, n))",
        )
    )


def describe_csv(spark: SparkSession, path: str) -> DataFrame:
    """Return the inferred column types of a CSV file, or an empty result if the path doesn't exist."""
    if not files.exists(spark, path):
        return spark.createDataFrame(
            [], "column_name string, kind string, n_rows bigint, n_filled bigint"
        )
    return infer_column_types(read_csv_text(spark, path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with an inferred schema. Return an empty DataFrame if the path doesn't exist."""
    schema = {
        row.column_name: INFERRED_TO_SPARK_TYPE.get(row.kind, "string")
        for row in describe_csv(spark, path).collect()
    }
    if not schema:
        return spark.range(0).drop("id")
    raw_df = read_csv_text(spark, path)
    return raw_df.select(
        *aliased_columns(
            **{name: f"CAST(`{name}` AS {schema[name]})" for name in raw_df.columns}
        )
    )
