"""Reporting views for SQL users. The views are not materialized, so queries always see current data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from staycourse.domain import LABEL
from staycourse.functions.clinical import (
    COURSE_FEATURES,
    ENROLLMENT_FEATURES,
    IS_CLOSED,
)
from staycourse.functions.risk import risk_tier
from staycourse.functions.sql import select_list
from staycourse.operators.rows import union_all
from staycourse.plans.cohort import analytics_sql
from staycourse.plans.programme import PROGRAMME_KPIS, REGIONAL_KPIS
from staycourse.plans.worklists import (
    IS_HIGH_RISK,
    WORKLIST_LIMIT,
    WORKLIST_TIEBREAKERS,
)
from staycourse.sources.schemas import REGISTRY_TABLES
from staycourse.sources.tables import TableFolder

SOURCE_TABLES = (*REGISTRY_TABLES, "ml_predictions")


def build_view_statements(
    spark: SparkSession, relations: Mapping[str, str]
) -> dict[str, str]:
    """Build the SQL for the four views, reusing the expressions from the queries of the same names."""
    patient_join = f"JOIN {relations['patients']} USING (patient_id)"
    flags = select_list(
        **{LABEL: COURSE_FEATURES[LABEL]},
        hiv_positive=ENROLLMENT_FEATURES["hiv_positive"],
    )
    treatments = f"(SELECT *, {flags} FROM {relations['treatments']} {patient_join} WHERE {IS_CLOSED})"
    risk_order = ", ".join(["dropout_probability DESC", *WORKLIST_TIEBREAKERS])
    return {
        "patient_analytics": analytics_sql(spark, relations),
        "dashboard_kpis": f"SELECT {select_list(**PROGRAMME_KPIS)} FROM {treatments}",
        "dropout_by_region": f"""
            SELECT region, {select_list(**REGIONAL_KPIS)} FROM {treatments}
            GROUP BY region ORDER BY dropout_rate_pct DESC, region""",
        "high_risk_patients": f"""
            SELECT row_number() OVER (ORDER BY {risk_order}) AS rank,
                patient_id, age, sex, region, hiv_status, distance_km,
                dropout_probability, {risk_tier("dropout_probability")} AS risk_tier, top_risk_factor, prediction_date
            FROM (
                SELECT * FROM {relations["ml_predictions"]} {patient_join}
                WHERE {IS_HIGH_RISK}
                    AND prediction_date = (SELECT max(prediction_date) FROM {relations["ml_predictions"]})
                ORDER BY {risk_order} LIMIT {WORKLIST_LIMIT}
            )""",
    }


def publish_views(
    spark: SparkSession, relations: Mapping[str, str], database: str | None = None
) -> dict[str, str]:
    """Create or replace the reporting views, and return the SQL identifier of each.

    `relations` maps each of `SOURCE_TABLES` to a catalog table or a subquery. With a `database`, the views
    are persisted in the catalog and visible to other sessions. Otherwise they are session-scoped temporary views.
    """
    published = {}
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, statement in build_view_statements(spark, relations).items():
        published[name] = f"{database}.{name}" if database else name
        spark.sql(
            f"CREATE OR REPLACE {'' if database else 'TEMPORARY'} VIEW {published[name]} AS {statement}"
        )
    return published


def reporting_views_publish(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the four reporting views, and query each for its row and column counts."""
    relations = {
        name: TableFolder(spark, data_dir).relation(name) for name in SOURCE_TABLES
    }
    return union_all(
        spark.sql(
            "SELECT :name AS view_name, count(*) AS n_rows, :width AS n_columns FROM IDENTIFIER(:view)",
            args={"name": name, "view": view, "width": len(spark.table(view).columns)},
        )
        for name, view in publish_views(spark, relations, database).items()
    )
