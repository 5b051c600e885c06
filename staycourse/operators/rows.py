"""Skew-resistant operators for selecting, ranking, unioning and replicating rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycourse.functions.sql import assign, aliased_columns, over

COPIES_PER_CHUNK = 100_000
MAX_ID_RANGES = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire latest row according to `order_by`.

    Unlike a window, this uses partial aggregation, so a hot key shuffles only one row per task.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_by)]
    latest_df = df.groupBy(*key_cols).agg(
        *aliased_columns(_last=f"max(struct({', '.join([*order_by, *other_cols])}))")
    )
    return latest_df.selectExpr(
        *(name if name in key_cols else f"_last.{name}" for name in df.columns)
    )


def top_rows(
    df: DataFrame, k: int, rank_by: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the `k` rows with the highest `rank_by`, with `rank` first. Each task emits only its local top `k`."""
    top_df = df.orderBy(F.expr(rank_by).desc(), *tie_breakers).limit(k)
    return top_df.select(
        *aliased_columns(
            rank=f"row_number() {over(order=[f'{rank_by} DESC', *tie_breakers])}"
        ),
        "*",
    )


def top_rows_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    k: int,
    rank_by: str,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Return each group's top `k` rows with their `rank`. For k <= 1000, Spark applies the limit before the shuffle."""
    return assign(
        df, rank=f"row_number() {over(group_cols, [f'{rank_by} DESC', *tie_breakers])}"
    ).filter(f"rank <= {k}")


def build_id_range_filter(df: DataFrame, key_col: str) -> Column:
    """Build a predicate covering every value of the integer `key_col` with at most about `MAX_ID_RANGES` ranges.

    The predicate is pushed down to Parquet scans, which enables data skipping on tables sorted by ID.
    """
    buckets_by_shift = {
        shift: F.shiftright(key_col, shift) for shift in range(0, 64, 3)
    }
    bucket_counts = df.agg(
        *map(F.approx_count_distinct, buckets_by_shift.values())
    ).first()
    finest_bucket = next(
        bucket
        for bucket, n in zip(buckets_by_shift.values(), bucket_counts)
        if n <= MAX_ID_RANGES
    )
    ranges = (
        df.filter(f"{key_col} IS NOT NULL")
        .groupBy(finest_bucket)
        .agg(F.min(key_col), F.max(key_col))
        .collect()
    )
    return F.expr(
        " OR ".join(
            f"({key_col} >= {low}L AND {key_col} <= {high}L)" for _, low, high in ranges
        )
        or "false"
    )


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate each row `count_col` times. Large counts are split into chunks and distributed across tasks."""
    chunk_offsets = f"explode(sequence(0L, greatest({count_col} - 1, 0), {chunk}L))"
    chunks_df = assign(df.filter(f"{count_col} > {chunk}"), _done=chunk_offsets)
    repartitioned_df = chunks_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *chunks_df.columns
    )
    large_counts_df = assign(
        repartitioned_df, **{count_col: f"least({chunk}, {count_col} - _done)"}
    ).drop("_done")
    small_counts_df = df.filter(f"{count_col} BETWEEN 1 AND {chunk}")
    return assign(
        small_counts_df.unionByName(large_counts_df),
        _copy=f"explode(sequence(1L, {count_col}))",
    ).drop("_copy", count_col)
