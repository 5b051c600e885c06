"""Deterministic, stratified train/test splits and cross-validation folds."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame

from staycourse.functions.sql import assign, aliased_columns
from staycourse.operators.running import running_totals_by_slice

TEST_FRACTION = Fraction(1, 5)
N_FOLDS = 5

# The leading bits of the hash partition each of the two classes into 2**SLICE_BITS slices of equal expected size.
SLICE_BITS = 12


def split_by_class(
    df: DataFrame,
    key_col: str,
    label_col: str,
    seed: int,
    test_fraction: Fraction = TEST_FRACTION,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Add a stratified `split` column ('test' or 'train') and, for training rows, a `fold` index.

    Each class is ordered by a seeded hash of the unique `key_col`. The first `test_fraction`, rounded
    to the nearest row, is held out and the rest are assigned to folds round-robin. Split sizes are
    exact, and assignments are independent of file layout and task retries.
    """
    hashed_df = assign(df, _one="1L", _draw=f"xxhash64({seed}, {key_col})")
    sliced_df = assign(hashed_df, _slice=f"shiftright(_draw, {64 - SLICE_BITS})")
    ranked_df = running_totals_by_slice(
        sliced_df, [label_col], "_slice", ["_draw", key_col], ["_one"], few_slices=True
    )
    n_test = f"({2 * test_fraction.numerator} * _one_total + {test_fraction.denominator}) DIV {2 * test_fraction.denominator}"
    return ranked_df.select(
        *df.columns,
        *aliased_columns(
            split=f"IF(_one_through <= {n_test}, 'test', 'train')",
            fold=f"IF(_one_through <= {n_test}, NULL, int((_one_through - {n_test} - 1) % {n_folds}))",
        ),
    )


def balanced_weights(class_sizes: Mapping[int, int]) -> dict[int, float]:
    """Return per-class row weights that give both classes the same total weight."""
    return {
        label: sum(class_sizes.values()) / (2 * size)
        for label, size in class_sizes.items()
    }
