"""Dataset preparation for modeling the cohort: features, label, train/test split and folds."""

from pyspark.sql import DataFrame, SparkSession

from staycourse.domain import ENCODED_FEATURES, LABEL, SEED
from staycourse.functions.clinical import ENROLLMENT_FEATURES
from staycourse.functions.sql import assign, lookup
from staycourse.modeling.encoder import RAW_FEATURES, FeatureEncoder, with_feature_array
from staycourse.operators.splits import balanced_weights, split_by_class
from staycourse.plans.cohort import cohort, deduplicate_new_forms
from staycourse.sources.tables import TableFolder, write_table
from staycourse.sources.workspace import new_work_folder, staged


def select_enrollment_features(treatments_df: DataFrame) -> DataFrame:
    """Select only ids, the label and enrollment features, to prevent leakage of post-enrollment data."""
    return treatments_df.selectExpr("treatment_id", "patient_id", LABEL, *RAW_FEATURES)


def derive_form_features(forms_df: DataFrame) -> DataFrame:
    """Add derived features to enrollment forms, using the same definitions as for treatments."""
    return assign(forms_df, **ENROLLMENT_FEATURES)


def with_split(treatments_df: DataFrame) -> DataFrame:
    """Add `split` and `fold`. They depend only on ids and labels, so all jobs hold out the same rows."""
    return split_by_class(treatments_df, "treatment_id", LABEL, SEED)


def with_class_weights(split_df: DataFrame) -> DataFrame:
    """Add a `class_weight` column that balances the classes in the training split."""
    class_counts = dict(
        split_df.filter("split = 'train'").groupBy(LABEL).count().collect()
    )
    return assign(
        split_df,
        class_weight=f"double({lookup(LABEL, balanced_weights(class_counts))})",
    )


def fit_category_encoder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the code book used to ordinal-encode the 13 categorical features."""
    encoder = FeatureEncoder.fit(cohort(TableFolder(spark, data_dir)))
    return write_table(
        encoder.code_book, out_dir or new_work_folder(spark, "codes"), "code_book"
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the ordered vector of 29 enrollment features and the label of every closed treatment."""
    features_df = select_enrollment_features(cohort(TableFolder(spark, data_dir)))
    encoded_df = FeatureEncoder.fit(features_df).encode(features_df)
    return with_feature_array(encoded_df).select(
        "treatment_id", "patient_id", "features", LABEL
    )


def encode_new_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode enrollment forms with the cohort's code book, and report the features with unseen categories."""
    tables = TableFolder(spark, data_dir)
    encoded_df = FeatureEncoder.fit(cohort(tables)).encode(
        derive_form_features(deduplicate_new_forms(tables))
    )
    return encoded_df.select("form_id", *ENCODED_FEATURES, "unseen")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic, stratified 80/20 split, five training folds and balanced class weights."""
    labels_df = cohort(TableFolder(spark, data_dir)).select("treatment_id", LABEL)
    return with_class_weights(staged(with_split(labels_df)))
