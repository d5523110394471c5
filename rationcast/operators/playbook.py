"""Prioritize districts, allocate surplus stock and check the plan against field reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rationcast.columns import DISTRICT_MONTH
from rationcast.functions import rules
from rationcast.functions.numbers import clip_at_zero, total
from rationcast.operators.joins import skew_join
from rationcast.operators.ordering import (
    with_chain_start,
    with_row_number,
    with_running_totals,
)
from rationcast.settings import AT_RISK_LEVELS, LOW, SIGNAL_TOLERANCE
from rationcast.sources.workspace import stage


def filter_at_risk(plan: DataFrame) -> DataFrame:
    """Return the rows at High or Medium risk."""
    return plan.filter(F.col("risk_level").isin(*AT_RISK_LEVELS))


def priority_order() -> list[Column]:
    """Return the sort order: largest shortage, then largest demand, then district name."""
    return [F.desc("shortage_kits"), F.desc("predicted_kits"), F.asc("district")]


def build_priority_list(plan: DataFrame) -> DataFrame:
    """Rank each month's at-risk districts in priority order."""
    return with_row_number(filter_at_risk(plan), priority_order(), within=["date"])


def road_density(circles: DataFrame) -> DataFrame:
    """Compute each district's road length per unit area, using circles where both are positive."""
    valid_circles = circles.filter((F.col("road_length") > 0) & (F.col("rc_area") > 0))
    density = F.sum("road_length") / F.sum("rc_area")
    return valid_circles.groupBy("district").agg(density.alias("road_density"))


def rank_by_signals(month_plan: DataFrame, circles: DataFrame) -> DataFrame:
    """Rank a month's at-risk districts by demand, shortage, inundation, rainfall and road access.

    Continuous values that differ only by floating-point noise are snapped to one value first, so a
    district that is strictly worse off on one signal, and no better off on any, always ranks higher.
    """
    count_signals = ["predicted_kits", "shortage_kits"]
    continuous_signals = ["inundation_pct", "mean_rain", "road_density"]
    with_access = filter_at_risk(month_plan).join(
        road_density(circles), "district", "left"
    )
    districts = stage(
        with_access.select("district", *count_signals, *continuous_signals)
    )

    values = districts.unpivot("district", continuous_signals, "signal", "value")
    chain_starts = with_chain_start(values, "signal", "value", SIGNAL_TOLERANCE)
    by_district = skew_join(values, chain_starts, ["signal", "value"]).groupBy(
        "district"
    )
    levels = F.map_from_entries(
        F.collect_list(F.struct("signal", "chain_start"))
    ).alias("levels")
    inundation, rain, road_access = (
        F.col("levels")[name] for name in continuous_signals
    )
    demand, shortage = map(F.col, count_signals)
    # The individual signals break ties when a difference is too small to change the score.
    order = [
        column.desc()
        for column in (
            rules.urgency_score(demand, shortage, inundation, rain, road_access),
            demand,
        )
    ]
    order += [
        shortage.desc(),
        inundation.desc(),
        rain.desc(),
        road_access.asc_nulls_last(),
        "district",
    ]
    with_levels = districts.join(by_district.agg(levels), "district", "left")
    return with_row_number(with_levels, order).drop("levels")


def allocate_surplus(stocked_plan: DataFrame) -> DataFrame:
    """Allocate pooled surplus to at-risk districts' shortages by priority, ignoring transport."""
    total_surplus = stocked_plan.select(total("surplus_kits")).scalar()
    shortage = F.col("shortage_kits")
    recipients = with_running_totals(
        filter_at_risk(stocked_plan).filter(shortage > 0),
        priority_order(),
        {"place": F.lit(1), "asked_so_far": shortage},
    ).withColumn("balance", total_surplus - F.col("asked_so_far"))
    unmet = F.least(shortage, clip_at_zero(-F.col("balance")))
    return recipients.select(
        "district",
        "place",
        "risk_level",
        "shortage_kits",
        (shortage - unmet).alias("granted_kits"),
        unmet.alias("unmet_kits"),
        clip_at_zero(F.col("balance")).alias("pool_left_kits"),
    )


def find_contradicted_districts(plan: DataFrame, field_reports: DataFrame) -> DataFrame:
    """Find low-risk plan rows whose field-reported demand exceeds the forecast's upper bound."""
    low_risk = plan.filter(F.col("risk_level") == LOW)
    bounds = low_risk.select(*DISTRICT_MONTH, "predicted_kits", "upper_bound_kits")
    joined = bounds.join(field_reports, list(DISTRICT_MONTH))
    return joined.filter(F.col("reported_kits") > F.col("upper_bound_kits"))
