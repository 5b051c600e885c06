"""Equi-joins that handle key skew in either the input or the output.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, and only
based on input size. This module covers the cases it misses: joins to aggregates, chained joins on the same
key and fan-out joins.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it reaches both this row count and this fraction of the table, so at most 10,000 keys can be hot.
HOT_KEY_ROWS = 100_000
HOT_KEY_SHARE = 1e-4
HOT_KEY_SAMPLE_HITS = 100
PROBE_FROM_BYTES = 8 * 2**20

# A key whose join output would exceed this row count is salted into buckets of about this size.
ROWS_PER_LANE = 20_000


@dataclass(frozen=True)
class DimensionTable:
    """A table with at most one row per join key, to be joined to a fact table."""

    rows: DataFrame
    how: str = "left"


@dataclass(frozen=True)
class JoinOperand:
    """A SQL query used as a join input. It must be unique on the join key or have a non-null `row_id`."""

    query: str
    how: str = "LEFT"
    row_id: str | None = None


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return all hot keys, including null, in descending order of estimated frequency.

    Only the key column is sampled. The estimate determines the join strategy and never affects the join result.
    """
    if _estimated_bytes(rows) < PROBE_FROM_BYTES:
        return []
    fraction = min(1.0, HOT_KEY_SAMPLE_HITS / HOT_KEY_ROWS)
    sample_counts_df = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    min_count = F.greatest(
        F.lit(HOT_KEY_ROWS * fraction),
        HOT_KEY_SHARE * sample_counts_df.agg(F.sum("count")).scalar(),
    )
    hot_key_counts = sample_counts_df.filter(F.col("count") >= min_count).collect()
    return [row[key] for row in sorted(hot_key_counts, key=lambda row: -row["count"])]


def join_by_key(fact_df: DataFrame, key: str, *dimensions: DimensionTable) -> DataFrame:
    """Join each dimension table to `fact_df` on `key`, in order.

    If there are hot keys, fact rows with a hot or null key avoid the shuffle: they are broadcast-joined to the matching
    rows only, at most `1 / HOT_KEY_SHARE` per dimension. All other fact rows use regular joins that share one shuffle.
    """

    def join_dimensions(
        rows: DataFrame, broadcast_keys: Sequence | None = None
    ) -> DataFrame:
        for dimension in dimensions:
            dim_df = (
                dimension.rows
                if broadcast_keys is None
                else F.broadcast(dimension.rows.filter(F.col(key).isin(broadcast_keys)))
            )
            rows = rows.join(dim_df, key, dimension.how)
        return rows

    hot_keys = find_hot_keys(fact_df, key)
    if not hot_keys:
        return join_dimensions(fact_df)
    non_null_hot_keys = [k for k in hot_keys if k is not None]
    is_hot = F.col(key).isNull() | F.col(key).isin(non_null_hot_keys)
    return join_dimensions(fact_df.filter(~is_hot)).unionByName(
        join_dimensions(fact_df.filter(is_hot), non_null_hot_keys)
    )


def many_to_many_join_sql(
    key: str, operands: Sequence[JoinOperand], n_partitions: int
) -> str:
    """Build the SQL for a salted many-to-many join of the operands on `key`, in order.

    The query first computes each key's output size. A key's row combinations form a grid with one axis per
    operand that has a `row_id`. Large grids are split along all axes into salt buckets (`_lane`) of about
    `ROWS_PER_LANE` rows, and each input row is replicated to the buckets its ID hashes to. All joins then share
    one shuffle on key and salt. The partition count is fixed because AQE would coalesce partitions with small inputs.

    Only keys exceeding `HOT_KEY_SHARE` of the total output are salted, which bounds the broadcast of split counts.
    All of this is computed at query time, so the statement can define a view.
    """
    axes = [operand for operand in operands if operand.row_id]
    tagged_keys_sql = " UNION ALL ".join(
        f"SELECT {key}, {i} AS axis FROM ({operand.query})"
        for i, operand in enumerate(axes)
    )
    axis_lengths = [
        f"double(greatest(count_if(axis = {i}), {int(axis.how == 'LEFT')}))"
        for i, axis in enumerate(axes)
    ]
    # Axes shorter than the bucket width are not split, which allows wider buckets along the other axes.
    bucket_width = f"""array_max(transform(lengths, (length, n_whole) -> pow(
        {ROWS_PER_LANE} / aggregate(slice(array_sort(lengths), 1, n_whole), 1D, (a, b) -> a * b),
        1 / ({len(axes)} - n_whole))))"""

    def bucket_count_expr(axis_indices: range) -> str:
        return (
            f"coalesce({' * '.join(['1L', *(f'_cuts[{i}]' for i in axis_indices)])}, 1)"
        )

    def build_salted_query(operand: JoinOperand, *extra_cols: str) -> str:
        operand_axes = (
            range(i := axes.index(operand), i + 1) if operand.row_id else range(0)
        )
        n_splits = bucket_count_expr(operand_axes)
        stride = bucket_count_expr(range(operand_axes.stop, len(axes)))
        split_index = f"pmod(xxhash64({operand.row_id or 0}), {n_splits})"
        salt = f"((_n DIV {stride}) * {n_splits} + {split_index}) * {stride} + _n % {stride}"
        return f"""(
            SELECT /*+ BROADCAST(cuts) */ {", ".join(["own.*", *extra_cols])}, {salt} AS _lane
            FROM ({operand.query}) own LEFT JOIN cuts ON own.{key} = cuts.{key}
            LATERAL VIEW explode(sequence(0, {bucket_count_expr(range(len(axes)))} DIV {n_splits} - 1)) AS _n
        )"""

    # A split axis always has rows for the key, so drop the spurious unmatched rows produced by its empty buckets.
    valid_row_filters = (
        f"({axis.row_id} IS NOT NULL OR {bucket_count_expr(range(i, i + 1))} = 1)"
        for i, axis in enumerate(axes)
    )
    return f"""
        WITH grids AS (
            SELECT {key}, array({", ".join(axis_lengths)}) AS lengths, {" * ".join(axis_lengths)} AS size
            FROM ({tagged_keys_sql}) WHERE {key} IS NOT NULL GROUP BY {key}
        ), cuts AS (
            SELECT {key}, transform(lengths, length -> ceil(length / {bucket_width})) AS _cuts
            FROM grids WHERE size > greatest({ROWS_PER_LANE}, {HOT_KEY_SHARE} * (SELECT sum(size) FROM grids))
        )
        SELECT * EXCEPT (_lane, _cuts)
        FROM (SELECT /*+ REPARTITION({n_partitions}, {key}, _lane) */ * FROM {build_salted_query(operands[0], "_cuts")})
        {" ".join(f"{operand.how} JOIN {build_salted_query(operand)} USING ({key}, _lane)" for operand in operands[1:])}
        WHERE {" AND ".join(valid_row_filters)}
    """


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate shown by `explain("cost")`. For a plain scan it comes from the file listing."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
