"""Validate a published plan and build the dashboard tables from it."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.concurrency import run_concurrently
from rationcast.operators import quality, reports
from rationcast.plans.layout import Layout
from rationcast.settings import RISK_LEVELS
from rationcast.sources import inputs, outputs, schemas


def validate(
    records: DataFrame,
    layout: Layout,
    minimum_rows: int = quality.MINIMUM_TRAINING_ROWS,
) -> DataFrame:
    """Validate the stored training table, plan and source records; publish and return the report.

    Failed checks are recorded as report rows. Only a missing output raises an error.
    """
    spark = records.sparkSession
    training = inputs.read_stage_table(
        spark, layout.training_table, schemas.TRAINING_TABLE
    )
    # Take the columns from the CSV header, because one of the checks validates the plan's columns.
    plan = inputs.read_headered_csv(
        spark, outputs.resolve_version(spark, layout.district_plan).path
    )
    report = quality.check_outputs(training, plan, records, minimum_rows)
    return outputs.publish_json(report, layout.check_report)


def refresh_dashboard(spark: SparkSession, layout: Layout) -> DataFrame:
    """Publish the dashboard tables from the stored outputs; return the monthly headline metrics.

    Only the plan is required. If the training table, metrics or feature importances are missing,
    the corresponding parts of the dashboard are empty.
    """
    plan = outputs.read_csv(spark, layout.district_plan, schemas.DISTRICT_PLAN)
    training = inputs.read_stage_table(
        spark, layout.training_table, schemas.TRAINING_TABLE, optional=True
    )
    metrics = outputs.read_json(
        spark, layout.metrics, schemas.ACCURACY_RECORD, optional=True
    )
    importance = outputs.read_csv(
        spark, layout.feature_importance, schemas.FEATURE_IMPORTANCE, optional=True
    )

    def publish_report(name: str, build_report, source: DataFrame) -> DataFrame:
        return outputs.publish_parquet(
            build_report(source), f"{layout.dashboard}/{name}"
        )

    history, *_ = run_concurrently(
        spark,
        partial(publish_report, "district_history", reports.district_history, training),
        partial(publish_report, "forecast_table", reports.forecast_table, plan),
        partial(publish_report, "filter_choices", reports.filter_choices, plan),
        partial(publish_report, "scenario_labels", reports.scenario_labels, plan),
        partial(publish_report, "map_points", reports.map_points, plan),
        partial(publish_report, "top_districts", reports.top_need, plan),
        partial(publish_report, "top_inputs", reports.top_inputs, importance),
    )
    headlines = reports.monthly_headlines(plan).withColumns(
        {
            "holdout_mae": metrics.select("mae_kits").scalar(),
            "holdout_mape": metrics.select("mape_positive_months_percent").scalar(),
            "history_rows": history.select(F.count("*")).scalar(),
            "driver_rows": importance.select(F.count("*")).scalar(),
        }
    )
    return outputs.publish_parquet(headlines, f"{layout.dashboard}/headlines")


def build_dashboard_view(
    spark: SparkSession,
    layout: Layout,
    districts: DataFrame | Collection[str] | None = None,
    risk_levels: Collection[str] = RISK_LEVELS,
    month: date | None = None,
    history_district: str | None = None,
) -> DataFrame:
    """Apply the user's filters to the stored plan and return a ``reports.selection_view``.

    Defaults to all districts in the plan's latest month and the history of the alphabetically first
    district. An empty selection gives zero totals; a missing training table gives no history.
    """
    plan = outputs.read_csv(spark, layout.district_plan, schemas.DISTRICT_PLAN)
    training = inputs.read_stage_table(
        spark, layout.training_table, schemas.TRAINING_TABLE, optional=True
    )
    latest_month, first_district = plan.agg(F.max("date"), F.min("district")).first()
    view_month = F.lit(month or latest_month).cast("date")
    view_districts = plan.select("district") if districts is None else districts
    history = training.filter(F.col("district") == (history_district or first_district))
    filtered_plan = reports.select_plan(plan, view_districts, risk_levels, view_month)
    return reports.selection_view(
        plan, filtered_plan, view_month, reports.district_history(history)
    )
