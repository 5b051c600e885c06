import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from staycourse.operators import joins, metrics
from staycourse.operators.association import pairwise_correlations, rank_sum_test
from staycourse.operators.joins import (
    JoinOperand,
    DimensionTable,
    many_to_many_join_sql,
    find_hot_keys,
    join_by_key,
)
from staycourse.operators.quantiles import box_summary, exact_quantiles, value_counts
from staycourse.operators.rows import build_id_range_filter, repeat_rows
from staycourse.operators.running import running_totals
from staycourse.operators.splits import split_by_class
from staycourse.operators.survival import kaplan_meier
from staycourse.sources.tables import create_small_table
from tests.support import (
    LARGE_DATA_CONF,
    collect_by_key,
    reference_roc_auc,
    collect_records,
    session_settings,
    reference_average_precision,
)


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(
    params=[{}, LARGE_DATA_CONF], ids=["one partition", "several partitions"]
)
def either_route(spark, request):
    with session_settings(spark, request.param):
        yield


def max_partition_size(df):
    return max(
        Counter(df.selectExpr("spark_partition_id()").toArrow()[0].to_pylist()).values()
    )


def as_multiset(df):
    return Counter(map(tuple, df.select(sorted(df.columns)).collect()))


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a skewed DataFrame where a third of the keys are 7, a sixth are null, and the rest are unique."""
    monkeypatch.setattr(joins, "PROBE_FROM_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 200)
    return spark.range(6000, numPartitions=6).selectExpr(
        "id", "IF(id % 3 = 0, 7, IF(id % 6 = 1, NULL, id)) AS key"
    )


def test_hot_keys_include_null(skewed):
    assert find_hot_keys(skewed, "key") == [7, None]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_by_key_matches_plain_join_without_partition_skew(
    spark, as_if_large, skewed, how
):
    dimension_df = spark.range(3000).selectExpr("id AS key", "string(id) AS name")
    joined_df = join_by_key(skewed, "key", DimensionTable(dimension_df, how))
    assert as_multiset(joined_df) == as_multiset(skewed.join(dimension_df, "key", how))
    assert max_partition_size(joined_df) < 1000


def test_find_hot_keys_handles_thousands_of_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "PROBE_FROM_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    assert sorted(
        find_hot_keys(spark.range(150_000).selectExpr("id % 3000 AS key"), "key")
    ) == list(range(3000))


def test_many_to_many_join_matches_plain_join_without_partition_skew(
    spark, as_if_large, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 50)
    parent_df = spark.range(10).selectExpr("id AS key")
    operands = [
        JoinOperand("SELECT * FROM {owners}", "INNER"),
        JoinOperand("SELECT * FROM {details}", row_id="id"),
    ]
    joined_df = spark.sql(
        many_to_many_join_sql("key", operands, 5), owners=parent_df, details=skewed
    )
    assert as_multiset(joined_df) == as_multiset(parent_df.join(skewed, "key", "left"))
    assert max_partition_size(joined_df) < 1000


def test_id_range_filter_covers_all_ids_and_excludes_large_gaps(spark):
    ids_df = spark.range(3000).selectExpr(
        "IF(id < 3, id * 40000 - 7, 50000 + id) AS id"
    )
    filtered_df = spark.range(-100, 100_000).where(build_id_range_filter(ids_df, "id"))
    assert ids_df.subtract(filtered_df).isEmpty() and filtered_df.count() == 3000


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    df = create_small_table(
        spark,
        [("none", 0), ("few", 10), ("many", 5005)],
        {"name": "string", "times": "bigint"},
    )
    repeated_df = repeat_rows(df, "times", chunk=10)
    assert as_multiset(repeated_df) == {("few",): 10, ("many",): 5005}
    assert max_partition_size(repeated_df) < 5005


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_window_function(spark, either_route, descending):
    columns = ("IF(id % 5 = 0, NULL, id % 2) AS g", "hash(id) AS place", "id % 7 AS n")
    df = spark.range(900).selectExpr(*columns).distinct()
    expected_df = df.selectExpr(
        "*",
        f"sum(n) OVER (PARTITION BY g ORDER BY place {'DESC' if descending else ''}) AS n_through",
        "sum(n) OVER (PARTITION BY g) AS n_total",
    )
    assert as_multiset(
        running_totals(df, ["g"], ["place"], ["n"], descending)
    ) == as_multiset(expected_df)


def test_quantile_interpolation_matches_numpy(spark, either_route):
    rng = random.Random(1)
    groups = {
        size: [rng.choice([0.5, rng.gauss(0, 9)]) for _ in range(size)]
        for size in (1, 2, 3, 4, 21, 400)
    }
    rows = [(size, x) for size, values in groups.items() for x in [*values, None]]
    df = create_small_table(spark, rows, {"g": "int", "x": "double"})
    counts_df = value_counts(df, ["x"], ["g"])
    quantiles_df = exact_quantiles(
        counts_df, ["g"], a=Decimal("0.25"), b=Decimal("0.5"), c=Decimal("0.95")
    )
    for size, quantiles in collect_by_key(quantiles_df, "g", "a", "b", "c").items():
        assert quantiles == pytest.approx(
            np.quantile(groups[size], [0.25, 0.5, 0.95]), abs=1e-12
        )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    # The quartiles are 0.1 and 0.7. In double precision, 0.7 + 1.5 * (0.7 - 0.1) is slightly less than 1.6.
    df = create_small_table(
        spark, [(x,) for x in (-0.81, 0.1, 0.3, 0.7, 1.6)], {"x": "double"}
    )
    (summary,) = collect_records(box_summary(value_counts(df, ["x"]), ["variable"]))
    assert (summary["whisker_low"], summary["whisker_high"], summary["n_outliers"]) == (
        0.1,
        1.6,
        1,
    )


def test_rank_sum_test_matches_hand_calculated_values(spark):
    rows = [(0, 1), (0, 2), (0, 2), (0, 4), (1, 2), (1, 5), (1, 6), (1, None)]
    df = create_small_table(spark, rows, {"label": "int", "x": "int"}).selectExpr(
        "*", "3 AS flat"
    )
    counts_df = value_counts(df, ["x", "flat"], ["label"])
    results = collect_by_key(
        rank_sum_test(counts_df, ["variable"], "label"), "variable", "u", "z", "p_value"
    )
    assert results["x"] == pytest.approx((2, 1.284149, 0.199090), abs=1e-6)
    assert results["flat"] == (8, None, None)


def test_correlations_match_pandas(spark):
    noise = np.random.default_rng(2).normal(size=(60, 3))
    pdf = pd.DataFrame(
        {
            "far": 1e9 + noise[:, 0],
            "gappy": noise[:, :2].sum(axis=1),
            "flat": 0.1,
            "step": 0.0,
        }
    )
    pdf.loc[:19, ["gappy", "step"]] = [np.nan, 1.0]
    df = spark.createDataFrame(pdf).replace(np.nan, None)
    correlations = pairwise_correlations(df, list(pdf), {"far": 1e9}).toPandas()
    matrix = correlations.pivot(
        index="variable_a", columns="variable_b", values="r"
    ).loc[list(pdf), list(pdf)]
    np.testing.assert_allclose(matrix, pdf.assign(far=pdf.far - 1e9).corr(), atol=1e-12)


def test_kaplan_meier_matches_hand_calculated_values(spark):
    observations = [(1, 1), (2, 1), (2, 0), (3, 0), (4, 1), (6, 0), (7, 1)]
    df = create_small_table(spark, observations, {"month": "int", "n_events": "bigint"})
    df = df.selectExpr("*", "1L AS n_rows", "'a' AS stratum")
    curve = kaplan_meier(df, ["stratum"]).orderBy("step").toPandas()
    assert list(curve.month) == [0, 1, 2, 4, 7]
    assert list(curve.survival) == pytest.approx([1, 6 / 7, 5 / 7, 10 / 21, 0])


def test_ranking_metrics_match_reference_implementations(spark, either_route):
    rng = random.Random(3)
    scores = [rng.choice([0.5, round(rng.random(), 2)]) for _ in range(300)]
    labels = [int(rng.random() < score) for score in scores]
    df = create_small_table(
        spark, list(zip(labels, scores)), {"label": "int", "p": "double"}
    )
    (actual,) = collect_records(
        metrics.ranking_metrics(metrics.score_counts(df, "label", "p"))
    )
    assert actual["roc_auc"] == pytest.approx(reference_roc_auc(labels, scores))
    assert actual["average_precision"] == pytest.approx(
        reference_average_precision(labels, scores)
    )


def test_stratified_split_has_exact_sizes_and_is_independent_of_partitioning(spark):
    df = spark.range(4001).selectExpr("id", "int(id < 613) AS label")
    split_pdf = (
        split_by_class(df, "id", "label", seed=42)
        .toPandas()
        .sort_values("id", ignore_index=True)
    )
    test_pdf = split_pdf[split_pdf.split == "test"]
    assert test_pdf.label.value_counts().to_dict() == {0: 678, 1: 123}
    assert test_pdf.fold.isna().all()
    assert 0.4 < (test_pdf.id < 2000).mean() < 0.6
    for _, class_pdf in split_pdf[split_pdf.split == "train"].groupby("label"):
        fold_sizes = class_pdf.fold.value_counts(dropna=False)
        assert (
            sorted(fold_sizes.index) == [0, 1, 2, 3, 4]
            and fold_sizes.max() - fold_sizes.min() <= 1
        )

    def collect_split(source_df, seed):
        return (
            split_by_class(source_df, "id", "label", seed)
            .toPandas()
            .sort_values("id", ignore_index=True)
        )

    assert collect_split(df.repartition(3), 42).equals(split_pdf)
    assert not collect_split(df, 43).equals(split_pdf)
