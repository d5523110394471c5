"""Planning rules as column expressions, evaluated per district row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rationcast.functions.numbers import clip_at_zero, round_to_kits
from rationcast.settings import DEFAULT_POLICY, HIGH, LOW, MEDIUM, AllocationPolicy


def risk_level(kits: Column, medium_cutoff: Column, high_cutoff: Column) -> Column:
    """Classify demand into a risk level. Both cutoffs are positive, inclusive lower bounds."""
    return (
        F.when(kits >= high_cutoff, HIGH)
        .when(kits >= medium_cutoff, MEDIUM)
        .otherwise(LOW)
    )


def assumed_stock(kits: Column, policy: AllocationPolicy = DEFAULT_POLICY) -> Column:
    """Return the fallback for a missing stock count: a share of demand, subject to a minimum."""
    return F.greatest(
        round_to_kits(kits * policy.stock_share), F.lit(policy.default_stock_kits)
    )


def shortage(kits: Column, stock: Column) -> Column:
    """Return demand minus stock, clipped at 0."""
    return clip_at_zero(kits - stock)


def recommended_action(
    shortage_kits: Column, policy: AllocationPolicy = DEFAULT_POLICY
) -> Column:
    """Return the recommendation text shown for a district in the plan."""
    return F.when(shortage_kits > 0, policy.shortage_action).otherwise(
        policy.covered_action
    )


def decision(level: Column, shortage_kits: Column) -> Column:
    """Return the operational decision. A shortage triggers a kit transfer only at High risk."""
    return (
        F.when((level == HIGH) & (shortage_kits > 0), "move_kits")
        .when(level == HIGH, "confirm_stock")
        .when(level == MEDIUM, "prepare_suppliers")
        .otherwise("no_action")
    )


def urgency_score(
    kits: Column,
    shortage_kits: Column,
    inundation: Column,
    rain: Column,
    road_density: Column,
) -> Column:
    """Combine five signals into a score that strictly increases as any of them worsens.

    Amounts are log-scaled so that large values don't dominate the other signals: full inundation,
    or having no roads, raises a district's score about as much as tripling its demand and
    shortage. The scales are fixed, which keeps months comparable. A null road density
    contributes 0.
    """
    access_penalty = F.coalesce(1 / (1 + road_density), F.lit(0.0))
    return (
        F.log1p(kits)
        + F.log1p(shortage_kits)
        + F.asinh(rain)
        + 2 * (inundation + access_penalty)
    )
