"""Inputs and intermediate results shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from rationcast.concurrency import run_concurrently
from rationcast.operators import (
    allocation,
    estimates,
    evaluation,
    features,
    panel,
    stock,
)
from rationcast.plans.layout import Layout
from rationcast.plans.prepare import prepare_forecast, prepare_training
from rationcast.plans.train import train
from rationcast.settings import HistoryMode
from rationcast.sources.inputs import read_table
from rationcast.sources.workspace import scratch_path, stage


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw monthly flood records."""
    return read_table(spark, data_dir, "flood_records")


def load_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the district centroid coordinates."""
    return read_table(spark, data_dir, "district_centroids")


def load_raw_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw partner estimates."""
    return read_table(spark, data_dir, "partner_estimates")


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned panel without staging it, for queries that read it once."""
    return panel.clean_panel(records(spark, data_dir))


def stage_panel(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Stage the cleaned panel's keys and given measures, for queries that read them repeatedly."""
    return stage(
        load_panel(spark, data_dir).select("object_id", "district", "date", *measures)
    )


def load_features(
    spark: SparkSession, data_dir: str, mode: HistoryMode = HistoryMode.CURRENT_ROW
) -> DataFrame:
    """Load the panel with all model features."""
    return features.build_feature_table(records(spark, data_dir), mode)


def create_scratch_layout(spark: SparkSession) -> Layout:
    """Create the layout for an empty scratch project directory."""
    return Layout.under(scratch_path(spark, "project"))


def create_trained_project(spark: SparkSession, data_dir: str) -> Layout:
    """Create a project directory with a training table, a saved model and its reports."""
    layout = create_scratch_layout(spark)
    prepare_training(records(spark, data_dir), load_centroids(spark, data_dir), layout)
    train(spark, layout)
    return layout


def create_scoring_project(
    spark: SparkSession, data_dir: str, mode: HistoryMode = HistoryMode.CURRENT_ROW
) -> Layout:
    """Create a project directory with a trained model and next month's forecast input."""
    layout = create_scratch_layout(spark)
    training_df = prepare_training(
        records(spark, data_dir), load_centroids(spark, data_dir), layout, mode
    )
    run_concurrently(
        spark,
        lambda: train(spark, layout),
        lambda: prepare_forecast(training_df, layout, mode),
    )
    return layout


def build_estimate_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the district plan, without coordinates, for every month that has estimates."""
    return allocation.district_plan(
        estimates.get_final_estimates(load_raw_estimates(spark, data_dir))
    )


def build_latest_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the district plan for the latest month that has estimates."""
    latest_month_df = estimates.filter_latest_month(load_raw_estimates(spark, data_dir))
    return allocation.district_plan(estimates.get_final_estimates(latest_month_df))


def warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid stock count for each warehouse."""
    return stock.warehouse_stock(read_table(spark, data_dir, "stock_counts"))


def build_stocked_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest month's plan with counted stock, shortages and surpluses."""
    plan = stock.with_counted_stock(
        build_latest_plan(spark, data_dir), warehouses(spark, data_dir)
    )
    return plan.select(
        "district",
        "date",
        "predicted_kits",
        "risk_level",
        "warehouses",
        "current_stock_kits",
        "shortage_kits",
        "surplus_kits",
    )


def load_scored_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the final estimates joined to their recorded outcomes."""
    final_estimates = estimates.get_final_estimates(load_raw_estimates(spark, data_dir))
    return evaluation.join_outcomes(final_estimates, load_panel(spark, data_dir))
