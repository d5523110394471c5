"""Queries that show individual pipeline steps with their inputs, for debugging unexpected values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.columns import (
    CALENDAR_FEATURES,
    CIRCLE_MONTH,
    DISTRICT_MONTH,
    HISTORY_FEATURES,
    HISTORY_SERIES,
    MEASURES,
    SCENARIO_MEASURES,
    TARGET,
)
from rationcast.functions.months import format_period, period_start
from rationcast.model import encoding
from rationcast.operators import (
    allocation,
    estimates,
    evaluation,
    panel,
    scenario,
    splits,
)
from rationcast.queries import starting_points as start


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid records by raw and normalized district name."""
    raw_df = start.records(spark, data_dir).withColumn("as_typed", F.col("district"))
    grouped = panel.get_valid_rows(raw_df).groupBy("as_typed", "district")
    return grouped.agg(F.count("*").alias("records"))


def parse_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct period with its parsed date (null if malformed) and record count."""
    grouped = start.records(spark, data_dir).groupBy("timeperiod")
    return grouped.agg(
        period_start("timeperiod").alias("date"), F.count("*").alias("records")
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce measures to numbers for all raw rows, including superseded and rejected rows."""
    return panel.coerce_measures(start.records(spark, data_dir)).select(
        "record_id", *MEASURES
    )


def population_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population, area and population density for each panel row."""
    output_cols = ["sum_population", "rc_area", "population_density"]
    return start.load_panel(spark, data_dir).select(*CIRCLE_MONTH, *output_cols)


def demand_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the affected population and the kit demand derived from it for each panel row."""
    output_cols = ["population_affected_total", "affected_population", TARGET]
    return start.load_panel(spark, data_dir).select(*CIRCLE_MONTH, *output_cols)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month, time index and monsoon flag for each panel row."""
    return start.load_features(spark, data_dir).select(
        *CIRCLE_MONTH, *CALENDAR_FEATURES
    )


def _select_history_features(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    output_cols = [
        *HISTORY_SERIES.values(),
        *(name for name in HISTORY_FEATURES if kind in name),
    ]
    return start.load_features(spark, data_dir).select(*CIRCLE_MONTH, *output_cols)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rainfall, affected population and kits with their lags of one to three rows."""
    return _select_history_features(spark, data_dir, "_lag_")


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rainfall, affected population and kits with rolling means (current row included)."""
    return _select_history_features(spark, data_dir, "_rolling_")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the columns used to train the model, before encoding."""
    return encoding.select_model_columns(start.load_features(spark, data_dir))


def split_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each panel row to the train or test split based on the holdout date."""
    return splits.with_side_by_date(
        start.load_panel(spark, data_dir).select(*CIRCLE_MONTH, TARGET)
    )


def next_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next forecast month with its period code and scenario label."""
    valid_df = panel.get_valid_rows(start.records(spark, data_dir))
    next_month_df = valid_df.select(
        F.add_months(F.max("date"), 1).alias("date")
    ).dropna()
    return next_month_df.withColumns(
        {
            "timeperiod": format_period("date"),
            "forecast_scenario": scenario.scenario_label("date"),
        }
    )


def filter_same_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input rows for next month's scenario: the same calendar month in prior years."""
    same_month_df = panel.clean_panel(
        scenario.filter_next_calendar_month(start.records(spark, data_dir))
    )
    return same_month_df.select(*CIRCLE_MONTH, "district", *SCENARIO_MEASURES)


def p90_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next month's P90 stress values for circles with history for that calendar month."""
    return scenario.build_circle_stress_calendar(filter_same_month(spark, data_dir))


def group_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the final estimates by month and district, before applying planning rules."""
    return allocation.aggregate_by_district(
        estimates.get_final_estimates(start.load_raw_estimates(spark, data_dir))
    )


def error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add error bands to district totals, using the estimates' MAE instead of the default."""
    metrics = evaluation.compute_accuracy_metrics(
        start.load_scored_estimates(spark, data_dir)
    )
    totals = group_forecast(spark, data_dir).select(*DISTRICT_MONTH, "predicted_kits")
    return allocation.with_error_band(totals, metrics.first().mae_kits)


def shortage_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the policy's assumed stock, shortage and recommended action to district totals."""
    totals = group_forecast(spark, data_dir).select(*DISTRICT_MONTH, "predicted_kits")
    return allocation.with_assumed_stock(totals)
