"""Validate and deduplicate demand estimates submitted by planning partners."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rationcast.columns import CIRCLE_MONTH
from rationcast.functions.months import format_period, period_start
from rationcast.functions.numbers import clip_at_zero, finite_number, round_to_kits
from rationcast.operators.latest import keep_earliest, keep_latest
from rationcast.operators.panel import last_month, rejection_reason, get_valid_rows

ESTIMATE_VERSION = ("issued_at", "estimate_id")

_ASSUMPTIONS = ("mean_rain", "sum_rain", "inundation_pct", "sum_population")


def _has_finite_estimate() -> Column:
    return finite_number("estimated_kits").isNotNull()


def get_valid_estimates(estimates: DataFrame) -> DataFrame:
    """Return estimates with valid keys and a finite value, cleaned and rounded to whole kits."""
    kits = F.col("estimated_kits")
    return get_valid_rows(estimates.filter(_has_finite_estimate())).select(
        *ESTIMATE_VERSION,
        "date",
        "district",
        "object_id",
        *(finite_number(name, default=0.0).alias(name) for name in _ASSUMPTIONS),
        "forecast_scenario",
        clip_at_zero(kits).alias("clamped_kits"),
        round_to_kits(kits).alias("predicted_kits"),
    )


def get_rejected_estimates(estimates: DataFrame) -> DataFrame:
    """Return the raw estimates that fail validation, with their rejection ``reason``."""
    reason = F.coalesce(
        rejection_reason(), F.when(~_has_finite_estimate(), "bad_estimated_kits")
    )
    return estimates.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def filter_latest_month(estimates: DataFrame) -> DataFrame:
    """Filter the raw estimates to the latest month that has a valid estimate.

    Months are planned independently, so this avoids shuffling data for the other months.
    """
    return estimates.filter(
        period_start("timeperiod") == last_month(get_valid_estimates(estimates))
    )


def _as_predictions(estimates: DataFrame) -> DataFrame:
    return estimates.drop(*ESTIMATE_VERSION).withColumn(
        "timeperiod", format_period("date")
    )


def get_final_estimates(estimates: DataFrame) -> DataFrame:
    """Return the latest valid estimate per circle and month."""
    return _as_predictions(
        keep_latest(get_valid_estimates(estimates), CIRCLE_MONTH, ESTIMATE_VERSION)
    )


def get_first_estimates(estimates: DataFrame) -> DataFrame:
    """Return the earliest valid estimate per circle and month, ignoring later revisions."""
    valid_df = get_valid_estimates(estimates)
    return _as_predictions(keep_earliest(valid_df, CIRCLE_MONTH, ESTIMATE_VERSION))
