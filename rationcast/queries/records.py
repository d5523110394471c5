"""Queries that clean and audit the monthly records and profile the resulting panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.columns import ATTRIBUTES, CIRCLE_MONTH, HISTORY_FEATURES, TARGET
from rationcast.operators import panel, profiling, quality, reports
from rationcast.plans import prepare, refresh
from rationcast.queries import starting_points as start
from rationcast.settings import HistoryMode
from rationcast.sources import schemas
from rationcast.sources.outputs import publish_csv
from rationcast.sources.workspace import scratch_path


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record per circle-month, with numeric measures and kit demand."""
    return start.load_panel(spark, data_dir).drop("received_at")


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the panel with calendar features, history features and coordinates."""
    source_dfs = start.records(spark, data_dir), start.load_centroids(spark, data_dir)
    return prepare.prepare_training(*source_dfs, start.create_scratch_layout(spark))


def history_features_past_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history features that exclude same-month outcomes to avoid target leakage."""
    features_df = start.load_features(spark, data_dir, HistoryMode.PAST_ONLY)
    return features_df.select(*CIRCLE_MONTH, "district", TARGET, *HISTORY_FEATURES)


def refresh_training_table(
    spark: SparkSession, data_dir: str, last_built_at: str = "2026-01-01"
) -> DataFrame:
    """Build the training table as of ``last_built_at``, then apply newer records incrementally."""
    records_df = start.records(spark, data_dir)
    centroids_df = start.load_centroids(spark, data_dir)
    in_initial_load = F.col("received_at") < F.lit(last_built_at).cast(
        schemas.TIMESTAMP
    )
    path = scratch_path(spark, "training_table")
    refresh.refresh_training_table(
        records_df.filter(in_initial_load), centroids_df, path
    )
    return refresh.refresh_training_table(
        records_df.filter(~in_initial_load), centroids_df, path
    ).select(
        *CIRCLE_MONTH,
        "district",
        "time_index",
        TARGET,
        *HISTORY_FEATURES,
        "latitude",
        "longitude",
        "status",
        "previous_kits",
    )


def stage_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel to CSV and read it back with its schema. The round trip must be lossless."""
    return publish_csv(
        clean_panel(spark, data_dir), scratch_path(spark, "panel")
    ).select(
        "record_id",
        *CIRCLE_MONTH,
        "district",
        "timeperiod",
        "dtname",
        "mean_rain",
        "inundation_pct",
        "population_density",
        "population_affected_total",
        TARGET,
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records and report rejection reasons so senders can correct them."""
    quarantine_dir = scratch_path(spark, "quarantine")
    quarantined_df = prepare.quarantine_records(
        start.records(spark, data_dir), quarantine_dir
    )
    return quality.summarize_rejections(quarantined_df)


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values coerced to zero during cleaning for each measure."""
    return quality.audit_coercions(start.records(spark, data_dir))


def repeated_circle_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate circle-months and report whether their records conflict."""
    return quality.find_duplicate_circle_months(start.records(spark, data_dir))


def panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing months per circle, including circles that have stopped reporting."""
    return quality.find_panel_gaps(start.records(spark, data_dir))


def late_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly demand attributable to late-arriving or revised records."""
    return quality.compute_late_revision_impact(start.records(spark, data_dir))


def district_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's coordinates and the demand mapped to the default location."""
    return quality.compute_centroid_coverage(
        start.load_panel(spark, data_dir), start.load_centroids(spark, data_dir)
    )


def latest_circle_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each circle's latest record, which its forecast is based on, and its staleness."""
    records_df = start.records(spark, data_dir)
    latest_df = panel.get_latest_records(records_df).select(
        "object_id",
        "record_id",
        "date",
        "district",
        *ATTRIBUTES,
        "population_density",
        TARGET,
    )
    return panel.with_staleness(
        latest_df, panel.last_month(panel.get_valid_rows(records_df))
    )


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the panel's size, coverage and date range."""
    return profiling.profile_panel(
        start.load_panel(spark, data_dir), len(schemas.TRAINING_TABLE)
    )


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for rainfall, inundation, affected population and kits."""
    return profiling.describe(
        start.stage_panel(spark, data_dir, *profiling.HEADLINE_MEASURES)
    )


def district_history(
    spark: SparkSession, data_dir: str, district: str | None = None
) -> DataFrame:
    """Return monthly rainfall, inundation and demand per district, optionally filtered to one."""
    history_df = reports.district_history(start.load_panel(spark, data_dir))
    return (
        history_df
        if district is None
        else history_df.filter(F.col("district") == district)
    )


def top_historical_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 districts by historical kit demand."""
    return reports.top_historical_demand(start.load_panel(spark, data_dir))


def approx_affected_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of circles with kit demand, by district and year."""
    return profiling.sketch_affected_circles(start.load_panel(spark, data_dir))
