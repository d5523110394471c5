"""Queries for warehouse stock levels, shortages and transfers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.operators import (
    allocation,
    estimates,
    logistics,
    playbook,
    readiness,
    stock,
    stock_history,
)
from rationcast.queries import starting_points as start
from rationcast.sources.inputs import read_table
from rationcast.sources.workspace import stage


def _read_open_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistics.get_open_roads(read_table(spark, data_dir, "transport_links"))


def plan_with_counted_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest month's shortages and surpluses from the latest warehouse counts."""
    return start.build_stocked_plan(spark, data_dir)


def opening_stock_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each planned month's demand with the stock counted before the month began."""
    totals = allocation.aggregate_by_district(
        estimates.get_final_estimates(start.load_raw_estimates(spark, data_dir))
    )
    demand = stage(totals.select("date", "district", "predicted_kits"))
    return stock.with_opening_stock(
        demand, read_table(spark, data_dir, "stock_counts")
    ).select(
        *demand.columns,
        "warehouses",
        F.col("current_stock_kits").alias("opening_stock_kits"),
        "shortage_kits",
        "oldest_count_date",
    )


def share_surplus_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate pooled surplus to districts with shortages and report the kits left to procure."""
    return playbook.allocate_surplus(stage(start.build_stocked_plan(spark, data_dir)))


def nearest_surplus_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest surplus stock reachable by open roads for each district with a shortage."""
    plan = stage(start.build_stocked_plan(spark, data_dir))
    return logistics.find_nearest_sources(plan, _read_open_roads(spark, data_dir))


def reachable_supply_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the open road network and flag those needing external supply."""
    plan = stage(start.build_stocked_plan(spark, data_dir))
    return logistics.supply_groups(plan, _read_open_roads(spark, data_dir))


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers from warehouses with surplus kits to High-risk districts with shortages."""
    warehouses = stage(start.warehouses(spark, data_dir))
    plan = stage(
        stock.with_counted_stock(start.build_latest_plan(spark, data_dir), warehouses)
    )
    return logistics.build_transfer_plan(
        plan, warehouses, _read_open_roads(spark, data_dir)
    )


def cycle_input_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag districts missing rainfall, inundation, river, stock or road data for the next cycle."""
    return readiness.assess_input_readiness(
        start.records(spark, data_dir),
        read_table(spark, data_dir, "weather_bulletins"),
        start.warehouses(spark, data_dir),
        _read_open_roads(spark, data_dir),
    )


def replay_prepositioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest stocking to the prediction or either bound, reporting demand met and unused kits."""
    totals = allocation.aggregate_by_district(
        estimates.get_final_estimates(start.load_raw_estimates(spark, data_dir))
    )
    plan = allocation.with_error_band(
        totals.select("date", "district", "predicted_kits"), None
    )
    return stock_history.replay_plans(stage(plan), start.load_panel(spark, data_dir))


def stock_drawdown_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare warehouse stock drawdown with recorded demand by district and month."""
    stock_counts = read_table(spark, data_dir, "stock_counts")
    return stock_history.compare_drawdown_to_demand(
        stock_counts, start.load_panel(spark, data_dir)
    )
