"""Queries for stress scenarios, their percentiles and live weather forecast overrides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.columns import BULLETIN_MEASURES, SCENARIO_MEASURES, history_features
from rationcast.operators import bulletins, evaluation, profiling, scenario
from rationcast.operators.panel import collect_months
from rationcast.plans.backfill import backfill_scenarios
from rationcast.plans.prepare import prepare_forecast, prepare_training
from rationcast.queries import starting_points as start
from rationcast.settings import HOLDOUT_START, SEASON_LENGTH
from rationcast.sources.inputs import read_table
from rationcast.sources.outputs import publish_parquet
from rationcast.sources.workspace import scratch_path


def _stage_weather_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return start.stage_panel(spark, data_dir, *SCENARIO_MEASURES)


def prepare_forecast_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next month's model input for each circle, with P90 weather and zeroed outcomes."""
    sources = start.records(spark, data_dir), start.load_centroids(spark, data_dir)
    layout = start.create_scratch_layout(spark)
    return prepare_forecast(prepare_training(*sources, layout), layout)


def seasonal_p90_by_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute P90 stress values by circle and calendar month."""
    return scenario.build_circle_stress_calendar(start.load_panel(spark, data_dir))


def same_month_p90_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's P90 stress values for the next calendar month."""
    return scenario.compute_district_stress(start.records(spark, data_dir))


def global_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact P90 of each scenario measure over the whole panel."""
    return scenario.compute_overall_stress(_stage_weather_panel(spark, data_dir))


def approx_seasonal_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate district and global P90 values in a single pass using quantile sketches."""
    return profiling.sketch_stress_calendar(start.load_panel(spark, data_dir))


def scenario_fallback_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback level (circle, district or global) of each circle's next scenario."""
    measure_cols = ("mean_rain", "inundation_pct", "riverlevel_max")
    panel = start.stage_panel(spark, data_dir, *measure_cols)
    return scenario.build_future_rows(
        panel, scenario.get_forecast_months(panel)
    ).select(
        "object_id",
        "district",
        F.col("date").alias("forecast_date"),
        "fallback_level",
        "basis_rows",
        *measure_cols,
    )


def override_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override each circle's stress values for next month with the latest weather bulletins."""
    bulletins_df = read_table(spark, data_dir, "weather_bulletins")
    overridden_df = bulletins.with_live_weather(
        prepare_forecast_input(spark, data_dir), bulletins_df
    )
    return publish_parquet(
        overridden_df, scratch_path(spark, "live_forecast_input")
    ).select(
        "object_id",
        "district",
        "date",
        *BULLETIN_MEASURES,
        "rain_lag_1",
        "rain_rolling_3",
        "rain_rolling_6",
        "overridden_measures",
    )


def season_stress_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monsoon-length stress scenario, carrying rainfall history forward each month."""
    return scenario.build_stress_scenario(
        _stage_weather_panel(spark, data_dir), SEASON_LENGTH
    ).select(
        "object_id",
        "step",
        "date",
        "district",
        "fallback_level",
        "time_index",
        "is_monsoon",
        *SCENARIO_MEASURES,
        *history_features("rain"),
    )


def backfill_stress_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the archived scenario for each holdout month, using only prior months."""
    return backfill_scenarios(
        _stage_weather_panel(spark, data_dir), scratch_path(spark, "scenarios")
    )


def scenario_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often observations in the holdout months exceeded their stress scenario."""
    panel = _stage_weather_panel(spark, data_dir)
    holdout_months = [
        month for month in collect_months(panel) if month >= HOLDOUT_START
    ]
    return evaluation.compute_scenario_exceedance(
        scenario.past_scenarios(panel, holdout_months), panel
    )


def bulletin_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bulletin forecast error against observations, by lead time in weeks."""
    bulletins_df = read_table(spark, data_dir, "weather_bulletins")
    return evaluation.compute_bulletin_skill(
        bulletins_df, start.records(spark, data_dir)
    )
