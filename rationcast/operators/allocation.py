"""Build the monthly district allocation plan from circle-level predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rationcast.columns import DISTRICT_MONTH
from rationcast.functions import rules
from rationcast.functions.months import format_period
from rationcast.functions.numbers import round_to_kits
from rationcast.settings import DEFAULT_POLICY, HIGH, LOW, MEDIUM, AllocationPolicy
from rationcast.sources.schemas import DISTRICT_PLAN
from rationcast.sources.workspace import stage

ESTIMATE_NOTE = (
    "Demand comes from partners' estimates; confirm it locally before moving kits."
)
SCENARIO_NOTE = (
    "The input is a P90 stress scenario built from past years, not a live forecast."
)
LIVE_NOTE = "The input is live weather where bulletins exist, and a P90 stress scenario elsewhere."

# Maps each district context column to its aggregate and circle-level source. Means are unweighted.
_DISTRICT_CONTEXT = {
    "forecast_scenario": (F.min, "forecast_scenario"),
    "latitude": (F.min, "latitude"),
    "longitude": (F.min, "longitude"),
    "mean_rain": (F.avg, "mean_rain"),
    "sum_rain": (F.sum, "sum_rain"),
    "inundation_pct": (F.avg, "inundation_pct"),
    "population": (F.sum, "sum_population"),
}


def aggregate_by_district(predictions: DataFrame) -> DataFrame:
    """Aggregate circle-month predictions and any available context columns by district-month."""
    context_aggs = (
        agg_func(source_col).alias(name)
        for name, (agg_func, source_col) in _DISTRICT_CONTEXT.items()
        if source_col in predictions.columns
    )
    totals = predictions.groupBy(*DISTRICT_MONTH).agg(
        F.count("*").alias("revenue_circles"),
        F.sum("predicted_kits").alias("predicted_kits"),
        *context_aggs,
    )
    return totals.withColumn("timeperiod", format_period("date"))


def compute_risk_cutoffs(
    totals: DataFrame,
    kits_col: str = "predicted_kits",
    policy: AllocationPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the monthly kit cutoffs for Medium (``q40``) and High (``q75``) risk.

    Cutoffs are percentiles of the month's positive totals, or 1 if there are none. Totals are
    pre-aggregated into frequencies, so a task sees only distinct values. These are integers, so a
    month with S kits overall has at most sqrt(2 S) of them.
    """
    counts = totals.groupBy("date", kits_col).count()
    quantiles = F.lit([policy.medium_share, policy.high_share])
    cutoffs = F.percentile(
        F.when(F.col(kits_col) > 0, F.col(kits_col)), quantiles, F.col("count")
    )
    return counts.groupBy("date").agg(
        F.coalesce(cutoffs[0], F.lit(1.0)).alias("q40"),
        F.coalesce(cutoffs[1], F.lit(1.0)).alias("q75"),
    )


def _assign_risk_level(
    totals: DataFrame, kits_col: str, output_col: str, policy: AllocationPolicy
) -> DataFrame:
    level = rules.risk_level(F.col(kits_col), F.col("q40"), F.col("q75"))
    # Broadcast the cutoffs, which have only one row per month.
    cutoffs = F.broadcast(compute_risk_cutoffs(totals, kits_col, policy))
    return totals.join(cutoffs, "date").withColumn(output_col, level)


def with_risk_level(
    totals: DataFrame,
    kits_col: str = "predicted_kits",
    output_col: str = "risk_level",
    policy: AllocationPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Add each district's risk level relative to others that month. Scans ``totals`` twice."""
    return _assign_risk_level(totals, kits_col, output_col, policy).drop("q40", "q75")


def summarize_risk(
    totals: DataFrame, policy: AllocationPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each month's cutoffs and the number of districts at each risk level."""
    risk_df = _assign_risk_level(totals, "predicted_kits", "level", policy)
    return risk_df.groupBy("date", "q40", "q75").agg(
        F.count_if(F.col("predicted_kits") > 0).alias("positive_districts"),
        *(
            F.count_if(F.col("level") == level).alias(f"{level.lower()}_districts")
            for level in (HIGH, MEDIUM, LOW)
        ),
    )


def with_error_band(
    totals: DataFrame,
    error_kits: float | None,
    policy: AllocationPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Add bounds one typical error above and below the prediction. They imply no confidence level.

    Falls back to the policy's default error when ``error_kits`` is None.
    """
    kits = F.col("predicted_kits")
    error = F.coalesce(F.lit(error_kits), F.lit(policy.default_error_kits))
    return totals.withColumns(
        {
            "lower_bound_kits": round_to_kits(kits - error),
            "upper_bound_kits": round_to_kits(kits + error),
        }
    )


def with_assumed_stock(
    totals: DataFrame, policy: AllocationPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add the policy's assumed stock, the resulting shortage and the recommended action."""
    kits = F.col("predicted_kits")
    stock = rules.assumed_stock(kits, policy)
    shortage = rules.shortage(kits, stock)
    return totals.withColumns(
        {
            "current_stock_kits": stock,
            "shortage_kits": shortage,
            "recommended_action": rules.recommended_action(shortage, policy),
        }
    )


def with_decision(plan: DataFrame) -> DataFrame:
    """Add the operational decision based on risk level and shortage."""
    return plan.withColumn(
        "decision", rules.decision(F.col("risk_level"), F.col("shortage_kits"))
    )


def district_plan(
    predictions: DataFrame,
    note: str = ESTIMATE_NOTE,
    error_kits: float | None = None,
    policy: AllocationPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build a plan from circle predictions: totals, error band, risk, stock, shortage, action."""
    totals = stage(aggregate_by_district(predictions))
    plan = (
        with_risk_level(totals, policy=policy)
        .transform(with_error_band, error_kits, policy)
        .transform(with_assumed_stock, policy)
        .withColumn("forecast_note", F.lit(note))
    )
    return plan.select(*(name for name in DISTRICT_PLAN.names if name in plan.columns))


def sort_by_need(plan: DataFrame) -> DataFrame:
    """Sort the plan for display by month, descending predicted demand and district."""
    return plan.orderBy("date", F.desc("predicted_kits"), "district")


def plan_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return district-months that were added, removed, or changed in demand or risk level."""
    metrics = ("predicted_kits", "risk_level", "shortage_kits")
    joined_df = old_df.select(*DISTRICT_MONTH, F.struct(*metrics).alias("old")).join(
        new_df.select(*DISTRICT_MONTH, F.struct(*metrics).alias("new")),
        list(DISTRICT_MONTH),
        "full",
    )
    before, after = F.col("old"), F.col("new")
    is_changed = (before.predicted_kits != after.predicted_kits) | (
        before.risk_level != after.risk_level
    )
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(is_changed, "changed")
    )
    return joined_df.filter(change_type.isNotNull()).select(
        *DISTRICT_MONTH,
        change_type.alias("change_type"),
        *(
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in metrics
            for side in ("old", "new")
        ),
    )
