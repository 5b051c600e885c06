"""Imputation and ordinal encoding of enrollment features."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.domain import (
    BINARY_FEATURES,
    CATEGORICAL_FEATURES,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
)
from staycourse.functions.clinical import coalesce_unknown
from staycourse.functions.sql import (
    array,
    explode_structs,
    assign,
    typed_literal,
    literal,
    aliased_columns,
    named_struct,
)
from staycourse.operators.quantiles import QUARTILES, fill_with_medians, quantile
from staycourse.operators.rows import top_rows_per_group
from staycourse.operators.running import running_totals

RAW_FEATURES = NUMERIC_FEATURES + BINARY_FEATURES + CATEGORICAL_FEATURES

# Number of a feature's most frequent levels to inline in the query plan. The rest are looked up with a join.
MAX_INLINE_CATEGORIES = 256


@dataclass(frozen=True)
class FeatureEncoder:
    """Imputes and encodes features using fitted medians and category codes.

    `code_book` has one row per `feature` and `level`, with its `code` and `n_rows`. It is kept as a DataFrame
    because free-text categories have unbounded cardinality.
    """

    medians: dict[str, float]
    code_book: DataFrame

    @classmethod
    def fit(cls, features_df: DataFrame) -> "FeatureEncoder":
        """Compute exact medians and zero-based category codes (in code-point order) in one pass over the data."""
        numeric_structs = (
            named_struct(
                feature=literal(name), value=f"double({name})", level="string(NULL)"
            )
            for name in NUMERIC_FEATURES
        )
        category_structs = (
            named_struct(
                feature=literal(name),
                value="double(NULL)",
                level=coalesce_unknown(name),
            )
            for name in CATEGORICAL_FEATURES
        )
        unpivoted_df = features_df.select(
            explode_structs([*numeric_structs, *category_structs])
        ).filter("value IS NOT NULL OR level IS NOT NULL")
        counts_df = unpivoted_df.groupBy("feature", "value", "level").agg(
            *aliased_columns(n_rows="count(*)", place="1L")
        )
        cumulative_df = running_totals(
            counts_df, ["feature"], ["value", "level"], ["n_rows", "place"]
        )
        medians_df = (
            cumulative_df.filter("level IS NULL")
            .groupBy("feature")
            .agg(F.expr(quantile(QUARTILES["median"])))
        )
        codes_df = cumulative_df.filter("level IS NOT NULL").select(
            "feature",
            "level",
            *aliased_columns(code="int(place_through - 1)"),
            "n_rows",
        )
        return cls(
            dict.fromkeys(NUMERIC_FEATURES, 0.0) | dict(medians_df.collect()), codes_df
        )

    def impute(self, features_df: DataFrame) -> DataFrame:
        """Fill missing numeric features with medians, binary features with 0 and categories with 'Unknown'."""
        return assign(
            fill_with_medians(features_df, self.medians, NUMERIC_FEATURES),
            **{name: f"coalesce(int({name}), 0)" for name in BINARY_FEATURES},
            **{name: coalesce_unknown(name) for name in CATEGORICAL_FEATURES},
        )

    def encode(self, features_df: DataFrame) -> DataFrame:
        """Impute, then add an `_enc` column for each categorical feature. Supports streaming DataFrames.

        A level missing from the code book is encoded as 0, and its column name is added to the `unseen` array.
        """
        lookups = {
            f"{name}_enc": F.try_element_at(
                typed_literal(codes, "map<string,int>"), F.expr(name)
            )
            for name, codes in self._frequent_codes.items()
        }
        encoded_df = self.impute(features_df).withColumns(lookups)
        for name, codes in self._frequent_codes.items():
            if len(codes) == MAX_INLINE_CATEGORIES:
                encoded_df = self._with_rare_codes(encoded_df, name)
        unseen = array(
            f"IF({name}_enc IS NULL, {literal(name)}, NULL)"
            for name in CATEGORICAL_FEATURES
        )
        return assign(
            encoded_df,
            unseen=f"array_compact({unseen})",
            **{column: f"coalesce({column}, 0)" for column in lookups},
        )

    @cached_property
    def _frequent_codes(self) -> dict[str, dict[str, int]]:
        frequent_df = top_rows_per_group(
            self.code_book, ["feature"], MAX_INLINE_CATEGORIES, "n_rows", ["code"]
        )
        codes = {name: {} for name in CATEGORICAL_FEATURES}
        for row in sorted(frequent_df.collect(), key=lambda row: row.rank):
            codes[row.feature][row.level] = row.code
        return codes

    def _with_rare_codes(self, df: DataFrame, name: str) -> DataFrame:
        """Join the codes that weren't inlined. Already encoded rows get hashed, non-matching keys to avoid skew."""
        lookup_df = self.code_book.filter(F.col("feature") == name).select(
            *aliased_columns(_key="concat('=', level)", _code="code")
        )
        keyed_df = assign(
            df, _key=f"IF({name}_enc IS NULL, concat('=', {name}), string(xxhash64(*)))"
        )
        joined_df = assign(
            keyed_df.join(lookup_df, "_key", "left"),
            **{f"{name}_enc": f"coalesce({name}_enc, _code)"},
        )
        return joined_df.drop("_key", "_code")


def with_feature_array(
    encoded_df: DataFrame, feature_order: tuple[str, ...] = MODEL_FEATURES
) -> DataFrame:
    """Assemble the encoded columns into a `features` array of doubles."""
    return assign(
        encoded_df, features=array(f"double({name})" for name in feature_order)
    )
