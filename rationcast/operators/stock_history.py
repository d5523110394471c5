"""Stock history: actual warehouse drawdown and simulated stock levels under past plans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rationcast.columns import DISTRICT_MONTH, TARGET
from rationcast.functions.months import month_start
from rationcast.functions.numbers import clip_at_zero
from rationcast.operators.latest import keep_latest
from rationcast.operators.panel import last_month
from rationcast.operators.stock import usable_counts
from rationcast.settings import DEFAULT_POLICY, AllocationPolicy
from rationcast.sources.workspace import stage

# Maps each stocking policy to the plan column used as its target stock level.
STOCKING_TARGETS = {
    "lower": "lower_bound_kits",
    "predicted": "predicted_kits",
    "upper": "upper_bound_kits",
}


def _aggregate_district_demand(panel: DataFrame) -> DataFrame:
    return panel.groupBy("district", "date").agg(F.sum(TARGET).alias("demand_kits"))


def replay_plans(
    plan: DataFrame, panel: DataFrame, policy: AllocationPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Backtest each stocking policy against recorded demand, from the first plan to the last record.

    Each district starts with the default stock. Every month it is replenished to the target, then
    serves as much demand as it can. Stock carries over, even across missing months; unmet demand
    does not.

    Window functions avoid a loop: a district's cumulative supply plus unmet demand at month end is
    the running maximum of prior cumulative demand plus the greater of the month's target and demand.
    """
    district_demand = stage(_aggregate_district_demand(panel))
    first_month = plan.select(F.min("date")).scalar()
    joined = plan.join(district_demand, list(DISTRICT_MONTH), "full").fillna(0)
    target_cols = [
        F.col(column).alias(name) for name, column in STOCKING_TARGETS.items()
    ]
    by_policy = joined.filter(
        F.col("date").between(first_month, last_month(district_demand))
    ).unpivot(["district", "date", "demand_kits"], target_cols, "policy", "target_kits")

    target, demand, opening = map(F.col, ("target_kits", "demand_kits", "opening_kits"))
    window = Window.partitionBy("policy", "district").orderBy("date")
    required_supply = F.max(
        F.col("_wanted_so_far") + clip_at_zero(target - demand)
    ).over(window)
    closing = F.greatest(required_supply, F.lit(policy.default_stock_kits)) - F.col(
        "_wanted_so_far"
    )
    previous_closing = F.lag("closing_kits", default=policy.default_stock_kits).over(
        window
    )
    served = F.least(demand, F.greatest(opening, target))
    return (
        by_policy.withColumn("_wanted_so_far", F.sum(demand).over(window))
        .withColumn("closing_kits", closing)
        .withColumn("opening_kits", previous_closing)
        .select(
            *("policy", "district", "date", target, demand, opening),
            clip_at_zero(target - opening).alias("delivered_kits"),
            served.alias("served_kits"),
            (demand - served).alias("unmet_kits"),
            "closing_kits",
        )
    )


def compute_stock_changes(counts: DataFrame) -> DataFrame:
    """Compute the ``change`` between consecutive usable counts, omitting each warehouse's first.

    Counts with the same timestamp are deduplicated, keeping the highest ID. Changes are computed
    within each day and then across days, so no single task has to process the full history of a
    frequently counted warehouse.
    """
    deduplicated = keep_latest(
        usable_counts(counts), ["warehouse_id", "counted_at"], ["count_id"]
    )
    df = deduplicated.withColumn("day", F.col("counted_at").cast("date"))
    kits = F.col("current_stock_kits")
    day_window = Window.partitionBy("warehouse_id", "day")
    intraday = df.withColumn(
        "change", kits - F.lag(kits).over(day_window.orderBy("counted_at"))
    )

    daily = df.groupBy("warehouse_id", "day").agg(
        F.min_by("district", "counted_at").alias("district"),
        F.min_by(kits, "counted_at").alias("first"),
        F.max_by(kits, "counted_at").alias("last"),
    )
    warehouse_window = Window.partitionBy("warehouse_id").orderBy("day")
    overnight_change = F.col("first") - F.lag("last").over(warehouse_window)
    id_cols = ["warehouse_id", "district", "day"]
    changes = intraday.select(*id_cols, "change").union(
        daily.select(*id_cols, overnight_change)
    )
    return changes.filter(F.isnotnull("change"))


def compare_drawdown_to_demand(counts: DataFrame, panel: DataFrame) -> DataFrame:
    """Return stock drawdown, restocking and recorded demand per district and month.

    Demand is only derived from the affected population. ``gap_kits`` is demand minus observed
    drawdown, or null if either is unknown.
    """
    change = F.col("change")
    grouped = compute_stock_changes(counts).groupBy(
        "district", month_start("day").alias("date")
    )
    movements = grouped.agg(
        F.count_distinct("warehouse_id").alias("warehouses"),
        F.sum(clip_at_zero(-change)).alias("drawn_kits"),
        F.sum(clip_at_zero(change)).alias("restocked_kits"),
    )
    joined = movements.join(
        _aggregate_district_demand(panel), ["district", "date"], "full"
    )
    gap = F.col("demand_kits") - F.col("drawn_kits")
    return joined.fillna(0, "warehouses").withColumn("gap_kits", gap)
