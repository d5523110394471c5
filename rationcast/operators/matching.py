"""FIFO allocation using running totals instead of row-by-row iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rationcast.functions.numbers import clip_at_zero
from rationcast.operators.ordering import Order, with_running_totals
from rationcast.sources.workspace import stage


def allocate_up_to_limit(
    df: DataFrame, *, group: str, order: Order, amount: str, limit: str
) -> DataFrame:
    """Add ``taken``, the amount allocated to each row in order until its group's limit is hit."""
    cumulative_df = with_running_totals(
        df, order, {"_so_far": F.col(amount)}, within=[group]
    )
    remaining_capacity = clip_at_zero(F.col(limit) - (F.col("_so_far") - F.col(amount)))
    return cumulative_df.withColumn("taken", F.least(amount, remaining_capacity)).drop(
        "_so_far"
    )


def match_in_order(
    supply: DataFrame,
    supply_order: Order,
    demand: DataFrame,
    demand_order: Order,
    *,
    group: str,
    amount: str,
) -> DataFrame:
    """Match supply rows to demand rows in FIFO order within each group.

    Running totals map each row to an interval whose length is its amount. A supply row matches a
    demand row where their intervals overlap. Every overlap ends where one of the two intervals
    does, so there are fewer matches than input rows. A match has the allocated amount and the
    columns of both rows. The inputs may share only the ``group`` and ``amount`` columns.
    """

    def build_intervals(df: DataFrame, order: Order, side: str) -> DataFrame:
        totals = {f"_{side}_turn": F.lit(1), f"_{side}_end": F.col(amount)}
        cumulative_df = with_running_totals(
            df.filter(F.col(amount) > 0), order, totals, within=[group]
        )
        start = F.col(f"_{side}_end") - F.col(amount)
        return stage(cumulative_df.withColumn(f"_{side}_start", start).drop(amount))

    def get_interval_ends(intervals: DataFrame, side: str) -> DataFrame:
        return intervals.select(
            group, F.col(f"_{side}_end").alias("_end"), F.lit(side).alias("_side")
        )

    sides = ("supply", "demand")
    supply_intervals = build_intervals(supply, supply_order, "supply")
    demand_intervals = build_intervals(demand, demand_order, "demand")
    boundaries = (
        get_interval_ends(supply_intervals, "supply")
        .union(get_interval_ends(demand_intervals, "demand"))
        .groupBy(group, "_end")
        .agg(*(F.count_if(F.col("_side") == side).alias(side) for side in sides))
    )
    # The active row number at a boundary is the count of intervals that ended before it, plus one.
    end_counts = {f"{side}_ended": F.col(side) for side in sides}
    active_rows = with_running_totals(
        boundaries, ["_end"], end_counts, within=[group]
    ).select(
        group,
        "_end",
        *(
            (F.col(f"{side}_ended") - F.col(side) + 1).alias(f"_{side}_turn")
            for side in sides
        ),
    )
    matches = active_rows.join(supply_intervals, [group, "_supply_turn"]).join(
        demand_intervals, [group, "_demand_turn"]
    )
    overlap = F.col("_end") - F.greatest("_supply_start", "_demand_start")
    temp_cols = [
        f"_{side}_{suffix}" for side in sides for suffix in ("turn", "start", "end")
    ]
    return matches.withColumn(amount, overlap).drop("_end", *temp_cols)
