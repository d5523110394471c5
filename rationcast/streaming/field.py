"""Streaming jobs for warehouse stock counts and field reports."""

from pyspark.sql import DataFrame

from rationcast.operators import field_reports, stock
from rationcast.operators.latest import aggregate_latest_values
from rationcast.sources.keyed_table import KeyedTable
from rationcast.sources.outputs import empty_table
from rationcast.sources.workspace import stage
from rationcast.streaming.runner import StreamJob, each_once


def build_stock_alerts_job(
    counts_df: DataFrame, monthly_plan_df: DataFrame, root: str
) -> StreamJob:
    """Build a job that updates open shortage alerts for a monthly plan as stock counts arrive.

    The alerts table is overwritten at startup, since the plan may have changed, and after every
    micro-batch. This clears resolved alerts and moves a relocated warehouse's stock to its new
    district.
    """
    spark = counts_df.sparkSession
    warehouses_table = KeyedTable(spark, f"{root}/warehouses", ("warehouse_id",))
    alerts_table = KeyedTable(spark, f"{root}/alerts", ("district",))
    plan_df = stage(monthly_plan_df.select("district", "risk_level", "predicted_kits"))
    latest_df = aggregate_latest_values(
        stock.usable_counts(counts_df),
        warehouses_table.key,
        stock.COUNT_VERSION,
        ["district", "current_stock_kits"],
    )
    existing_df = (
        warehouses_table.read()
        if warehouses_table.exists()
        else empty_table(spark, latest_df.schema)
    )
    alerts_table.replace(stock.shortage_alerts(plan_df, existing_df))

    def process_batch(updates_df: DataFrame) -> None:
        warehouses_table.upsert(updates_df)
        alerts_table.replace(stock.shortage_alerts(plan_df, warehouses_table.read()))

    return StreamJob(latest_df, process_batch, root, alerts_table, [warehouses_table])


def build_daily_reports_job(reports_df: DataFrame, root: str) -> StreamJob:
    """Build a job that deduplicates field reports and aggregates daily metrics per district."""
    table = KeyedTable(
        reports_df.sparkSession, f"{root}/days", ("district", "report_day")
    )
    facts_df = each_once(field_reports.extract_report_facts(reports_df), "report_id")
    return StreamJob(
        field_reports.aggregate_daily_metrics(facts_df), table.upsert, root, table
    )
