"""Exact and approximate summary statistics for the panel and the model's inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rationcast.columns import NUMERIC_INPUTS, SCENARIO_MEASURES, TARGET
from rationcast.functions.numbers import total
from rationcast.operators.features import OUTCOME_MEANS, with_history_features
from rationcast.operators.percentiles import exact_percentiles
from rationcast.operators.shapes import (
    unpivot_by_position,
    replace_positions_with_names,
    name_at_position,
)
from rationcast.settings import STRESS_QUANTILE, TOLERANCE, HistoryMode

HEADLINE_MEASURES = ("mean_rain", "inundation_pct", "population_affected_total", TARGET)

# Sentinel keys for rollup rows across districts, months or years. Real district names are upper case.
ALL_DISTRICTS = "all"
ALL_PERIODS = 0

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Quantile sketches have a relative rank error of at most 1/1000. HyperLogLog distinct counts with
# 2^14 registers have a standard error of 0.8 percent.
_SKETCH_ACCURACY = 1000
_SKETCH_REGISTER_BITS = 14


def profile_panel(panel: DataFrame, column_count: int) -> DataFrame:
    """Summarize the panel's size, coverage and date range in one row."""
    row_count = F.count("*")
    circle_count = F.count_distinct("object_id")
    month_count = F.count_distinct("date")
    return panel.agg(
        row_count.alias("row_count"),
        F.lit(column_count).alias("column_count"),
        circle_count.alias("circles"),
        F.count_distinct("district").alias("districts"),
        month_count.alias("months"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col(TARGET) > 0).alias("positive_rows"),
        F.try_divide(row_count, circle_count * month_count).alias("fill_rate"),
    )


def _quartile_columns() -> list[Column]:
    return [F.col("quartiles")[i].alias(name) for i, name in enumerate(_QUARTILES)]


def describe(
    panel: DataFrame, measures: Sequence[str] = HEADLINE_MEASURES
) -> DataFrame:
    """Compute each measure's count, mean, sample standard deviation, min, max and exact quartiles."""
    stats = (
        unpivot_by_position(panel, [], measures)
        .groupBy("position")
        .agg(
            F.count("value").alias("value_count"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    quartiles = exact_percentiles(panel, [], measures, list(_QUARTILES.values()))
    per_measure = quartiles.select(
        F.posexplode(F.array(*measures)).alias("position", "quartiles")
    )
    return per_measure.join(stats, "position", "left").select(
        name_at_position(measures).alias("measure"),
        F.coalesce("value_count", F.lit(0)).alias("value_count"),
        "mean_value",
        "std_value",
        "min_value",
        *_quartile_columns(),
        "max_value",
    )


def compute_target_correlations(train: DataFrame) -> DataFrame:
    """Correlate each numeric input with demand, both as is and with past-only history.

    A large drop between the two indicates target leakage. ``train`` must hold each circle's series
    from its start, with current-row features.
    """
    original_columns = {f"{name}_as_is": F.col(name) for name in OUTCOME_MEANS}
    features = with_history_features(
        train.withColumns(original_columns), HistoryMode.PAST_ONLY
    )
    values = unpivot_by_position(
        features, [TARGET], [*NUMERIC_INPUTS, *original_columns]
    )
    has_variance = (F.min("value") < F.max("value")) & (F.min(TARGET) < F.max(TARGET))
    stddev_product = F.stddev_pop("value") * F.stddev_pop(TARGET)
    pearson = F.when(
        has_variance, F.try_divide(F.covar_pop("value", TARGET), stddev_product)
    )
    by_position = values.groupBy("position").agg(
        pearson.alias("r"), (F.col("position") >= len(NUMERIC_INPUTS)).alias("is_as_is")
    )
    correlations = replace_positions_with_names(
        by_position, [*NUMERIC_INPUTS, *OUTCOME_MEANS], "feature"
    )
    return correlations.groupBy("feature").agg(
        F.max_by("r", "is_as_is").alias("correlation"),
        F.min_by("r", "is_as_is").alias("past_only_correlation"),
    )


def compute_input_drift(train: DataFrame, forecast: DataFrame) -> DataFrame:
    """Count, per numeric input, the forecast rows outside the range seen in training."""
    value = F.col("value")
    train_stats = (
        unpivot_by_position(train, [], NUMERIC_INPUTS)
        .groupBy("position")
        .agg(
            F.min(value).alias("train_min"),
            F.max(value).alias("train_max"),
            F.avg(value).alias("train_mean"),
        )
    )
    # The training statistics have one row per input, so they are safe to broadcast.
    joined = unpivot_by_position(forecast, [], NUMERIC_INPUTS).join(
        F.broadcast(train_stats), "position", "left"
    )
    drift = joined.groupBy(*train_stats.columns).agg(
        F.avg(value).alias("forecast_mean"),
        F.count_if(F.col("train_min") - value > TOLERANCE).alias("circles_below"),
        F.count_if(value - F.col("train_max") > TOLERANCE).alias("circles_above"),
    )
    feature_drift = replace_positions_with_names(drift, NUMERIC_INPUTS, "feature")
    return feature_drift.fillna(0, ["circles_below", "circles_above"])


def sketch_stress_calendar(panel: DataFrame) -> DataFrame:
    """Estimate the stress quantiles per district and calendar month, and over the whole panel."""
    with_month = panel.withColumn("month", F.month("date"))
    quantiles = with_month.groupingSets(
        [["district", "month"], []], "district", "month"
    ).agg(
        F.count("*").alias("basis_rows"),
        *(
            F.percentile_approx(name, STRESS_QUANTILE, _SKETCH_ACCURACY).alias(name)
            for name in SCENARIO_MEASURES
        ),
    )
    return quantiles.fillna({"district": ALL_DISTRICTS, "month": ALL_PERIODS})


def sketch_input_quartiles(split_rows: DataFrame) -> DataFrame:
    """Compute each numeric input's approximate quartiles and exact min and max, per split ``side``."""
    quartiles = F.percentile_approx(
        "value", list(_QUARTILES.values()), _SKETCH_ACCURACY
    )
    return (
        unpivot_by_position(split_rows, ["side"], NUMERIC_INPUTS)
        .groupBy("side", "position")
        .agg(
            name_at_position(NUMERIC_INPUTS).alias("feature"),
            F.count("value").alias("value_count"),
            F.min("value").alias("min_value"),
            quartiles.alias("quartiles"),
            F.max("value").alias("max_value"),
        )
        .select(
            "side",
            "feature",
            "value_count",
            "min_value",
            *_quartile_columns(),
            "max_value",
        )
    )


def sketch_affected_circles(panel: DataFrame) -> DataFrame:
    """Estimate the number of distinct circles that needed kits, per district and year and in total.

    The totals merge the district-year HyperLogLog sketches, so the panel is aggregated only once.
    """
    per_district_year = (
        panel.filter(F.col(TARGET) > 0)
        .groupBy("district", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("rows"),
            F.sum(TARGET).alias("kits"),
            F.hll_sketch_agg("object_id", _SKETCH_REGISTER_BITS).alias("circles"),
        )
    )
    totals = per_district_year.cube("district", "year").agg(
        total("rows").alias("circle_months"),
        total("kits").alias(TARGET),
        F.hll_sketch_estimate(F.hll_union_agg("circles")).alias("affected_circles"),
    )
    return totals.fillna({"district": ALL_DISTRICTS, "year": ALL_PERIODS})
