import csv
import io
import math
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycourse.functions import text
from staycourse.functions.arithmetic import rounded_ratio
from staycourse.functions.risk import risk_tier
from staycourse.functions.sql import typed_literal, literal
from staycourse.sources.tables import create_small_table


def evaluate(spark, expression, values, data_type):
    df = create_small_table(spark, [(value,) for value in values], {"x": data_type})
    return [row[0] for row in df.selectExpr(expression).collect()]


@pytest.mark.parametrize("half_even", [False, True])
def test_rounded_ratio_matches_decimal_rounding(spark, half_even):
    pairs = [(a, b) for a in range(-210, 211) for b in (1, 3, 8, 40, 200)]
    df = create_small_table(spark, pairs, {"a": "bigint", "b": "bigint"})
    rounding_mode = ROUND_HALF_EVEN if half_even else ROUND_HALF_UP
    expected = [
        float((Decimal(a) / b).quantize(Decimal("0.01"), rounding_mode))
        for a, b in pairs
    ]
    assert [
        row[0] for row in df.selectExpr(rounded_ratio("a", "b", 2, half_even)).collect()
    ] == expected


def test_rounded_ratio_is_null_for_zero_or_null_denominator(spark):
    assert evaluate(spark, rounded_ratio("1", "x", 1), [0, None], "int") == [None, None]


def test_score_at_threshold_gets_higher_risk_tier(spark):
    tiers = evaluate(spark, risk_tier("x"), [0.7, 0.6999, 0.5, 0.4999, None], "double")
    assert tiers == ["HIGH", "MEDIUM", "MEDIUM", "LOW", None]


def test_literals_preserve_special_characters(spark):
    special_text = 'it\'s \\ a "test" 😀'
    row = (
        spark.range(1)
        .selectExpr(literal(special_text))
        .withColumn("b", typed_literal({special_text: 1}, "map<string,int>"))
        .first()
    )
    assert tuple(row) == (special_text, {special_text: 1})


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            "int",
            {"3": 3, "-3.0": -3, "007": 7},
            ["3.5", "3.", " 3", "3\n", "1e2", "2147483648", "٣"],
        ),
        ("bigint", {"9007199254740993.0": 9007199254740993}, ["9223372036854775808"]),
        ("boolean", {"TRUE": True, "False": False}, ["y", "1", "true "]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024-02-29 10:00", "29/02/2024"],
        ),
        (
            "decimal(6,2)",
            {"-9999.99": Decimal("-9999.99"), "5": Decimal(5)},
            ["10000", "1.234", "5 km"],
        ),
    ],
)
def test_strict_cast_accepts_only_valid_values(spark, data_type, accepted, refused):
    actual = evaluate(
        spark, text.strict_cast("x", data_type), [*accepted, *refused], "string"
    )
    assert actual == [*accepted.values(), *[None] * len(refused)]


@settings(max_examples=8, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text(alphabet='a ,"\\é', max_size=5), min_size=2, max_size=5),
        min_size=20,
    )
)
def test_split_csv_line_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(
            spark, text.split_csv_line("x"), buffer.getvalue().splitlines(), "string"
        )
        == records
    )


def test_split_csv_line_rejects_malformed_quotes_and_handles_long_lines(spark):
    lines = ['a,"b', 'a,"b"c', 'a,b"c', 'a,"' + 'x""' * 100_000 + '"' + ",y" * 50_000]
    assert evaluate(
        spark, f"array_size({text.split_csv_line('x')})", lines, "string"
    ) == [None, None, None, 50_002]


def test_patient_id_formatting_and_text_truncation(spark):
    assert evaluate(spark, text.format_patient_id("x"), [7, 5000000001], "bigint") == [
        "PAT_0007",
        "PAT_5000000001",
    ]
    assert evaluate(spark, text.truncate_text("x", 3), ["abc", "abcd"], "string") == [
        "abc",
        "abc...",
    ]
