"""Derive kit transfers and procurement needs from a stored plan."""

from pyspark.sql import DataFrame

from rationcast.concurrency import run_concurrently
from rationcast.operators import logistics, stock
from rationcast.operators.panel import last_month
from rationcast.plans.layout import Layout
from rationcast.sources import schemas
from rationcast.sources.outputs import publish_csv, read_csv
from rationcast.sources.workspace import stage


def plan_shipments(counts: DataFrame, links: DataFrame, layout: Layout) -> DataFrame:
    """Publish transfers and supply groups for the stored plan's latest month; return the transfers.

    The latest stock counts override the stock levels the plan was built with.
    """
    spark = counts.sparkSession
    stored_plan = read_csv(spark, layout.district_plan, schemas.DISTRICT_PLAN)
    latest_plan = stored_plan.filter(stored_plan["date"] == last_month(stored_plan))
    warehouses = stage(stock.warehouse_stock(counts))
    roads = stage(logistics.get_open_roads(links))
    plan = stage(stock.with_counted_stock(latest_plan, warehouses))
    transfers, _ = run_concurrently(
        spark,
        lambda: publish_csv(
            logistics.build_transfer_plan(plan, warehouses, roads), layout.transfers
        ),
        lambda: publish_csv(logistics.supply_groups(plan, roads), layout.supply_groups),
    )
    return transfers
