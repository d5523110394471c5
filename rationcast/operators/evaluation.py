"""Evaluate predictions, error bands, risk levels, scenarios and bulletins against actuals."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rationcast.columns import (
    BULLETIN_MEASURES,
    CIRCLE_MONTH,
    DISTRICT_MONTH,
    OUTCOME_CONTEXT,
    SCENARIO_MEASURES,
    TARGET,
)
from rationcast.functions.metrics import accuracy_metrics
from rationcast.functions.months import in_monsoon, format_period
from rationcast.functions.numbers import clip_at_zero, total
from rationcast.operators.allocation import with_error_band, with_risk_level
from rationcast.operators.bulletins import usable_bulletins
from rationcast.operators.latest import top_n_per_key
from rationcast.operators.panel import coerce_measures, deduplicate_records
from rationcast.operators.shapes import (
    unpivot_by_position,
    replace_positions_with_names,
)
from rationcast.settings import HOLDOUT_START, RISK_LEVELS, TOLERANCE


def join_outcomes(predictions: DataFrame, panel: DataFrame) -> DataFrame:
    """Inner join panel rows to their predictions, dropping unmatched circle-months."""
    predicted_values = predictions.select(
        *CIRCLE_MONTH, "clamped_kits", "predicted_kits"
    )
    return panel.select(*OUTCOME_CONTEXT).join(predicted_values, list(CIRCLE_MONTH))


def compute_prediction_errors(scored_df: DataFrame) -> DataFrame:
    """Return each rounded prediction with its absolute error, outcome and weather columns."""
    error = F.abs(F.col(TARGET) - F.col("predicted_kits"))
    return scored_df.select(
        *OUTCOME_CONTEXT, "predicted_kits", error.alias("absolute_error")
    )


def compute_accuracy_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute the published metrics as a single row, using unrounded predictions."""
    return scored_df.agg(
        *accuracy_metrics(F.col(TARGET), F.col("clamped_kits"), rounded=True),
        F.count_if(F.col(TARGET) > 0).alias("positive_target_rows_in_test"),
        F.count("*").alias("test_rows"),
        F.min("date").alias("test_start_date"),
        F.max("date").alias("test_end_date"),
    )


def compute_accuracy_by_segment(scored_df: DataFrame) -> DataFrame:
    """Compute metrics by month, district and season, so the many zeros don't mask errors."""
    segments = {
        "month": format_period("date"),
        "district": F.col("district"),
        "season": F.when(in_monsoon("date"), "monsoon").otherwise("dry"),
    }
    return (
        scored_df.withColumns(segments)
        .unpivot([TARGET, "clamped_kits"], list(segments), "segment_kind", "segment")
        .groupBy("segment_kind", "segment")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(TARGET) > 0).alias("positive_rows"),
            F.sum(TARGET).alias("actual_kits"),
            *accuracy_metrics(F.col(TARGET), F.col("clamped_kits")),
        )
    )


def compute_baseline_accuracy(
    panel: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Compute holdout metrics for four naive baselines that any model has to beat."""
    circle_window = Window.partitionBy("object_id").orderBy("month_number")
    baselines = {
        "zero": F.lit(0),
        "previous_row": F.lag(TARGET).over(circle_window),
        "mean_of_3": F.avg(TARGET).over(circle_window.rowsBetween(-3, -1)),
        "same_month_last_year": F.max(TARGET).over(
            circle_window.rangeBetween(-12, -12)
        ),
    }
    indexed_df = panel.withColumn("month_number", F.year("date") * 12 + F.month("date"))
    test_df = indexed_df.withColumns(baselines).filter(F.col("date") >= holdout_start)
    scores = (
        unpivot_by_position(test_df, [TARGET], list(baselines))
        .groupBy("position")
        .agg(
            F.count("*").alias("test_rows"),
            *accuracy_metrics(F.col(TARGET), F.coalesce("value", F.lit(0.0))),
        )
    )
    return replace_positions_with_names(scores, list(baselines), "baseline").fillna(
        0, "test_rows"
    )


def aggregate_district_outcomes(scored_df: DataFrame) -> DataFrame:
    """Sum predicted and actual kits per month and district, both over the same circles."""
    return scored_df.groupBy(*DISTRICT_MONTH).agg(
        F.sum("predicted_kits").alias("predicted_kits"),
        F.sum(TARGET).alias("actual_kits"),
    )


def compute_band_coverage(outcomes: DataFrame, error_kits: float | None) -> DataFrame:
    """Count districts per month with actual demand below, inside or above the plan's error band."""
    actual, lower, upper = map(
        F.col, ["actual_kits", "lower_bound_kits", "upper_bound_kits"]
    )
    is_in_band = actual.between(lower, upper)
    return (
        with_error_band(outcomes, error_kits)
        .groupBy("date")
        .agg(
            F.count("*").alias("districts"),
            F.count_if(actual < lower).alias("below"),
            F.count_if(is_in_band).alias("inside"),
            F.count_if(actual > upper).alias("above"),
            F.count_if(actual > 0).alias("positive_districts"),
            F.count_if(is_in_band & (actual > 0)).alias("positive_inside"),
            total(clip_at_zero(actual - upper)).alias("uncovered_kits"),
        )
    )


def build_risk_confusion_matrix(outcomes: DataFrame) -> DataFrame:
    """Build the 3x3 confusion matrix. Predicted and actual risk each use their own thresholds."""
    classified_df = with_risk_level(outcomes, "predicted_kits", "predicted_level")
    classified_df = with_risk_level(classified_df, "actual_kits", "actual_level")
    levels = F.lit(list(RISK_LEVELS))
    level_pairs = outcomes.sparkSession.tvf.explode(levels).toDF("predicted_level")
    level_pairs = level_pairs.withColumn("actual_level", F.explode(levels))
    return (
        classified_df.unionByName(level_pairs, allowMissingColumns=True)
        .groupBy("predicted_level", "actual_level")
        .agg(
            F.count("actual_kits").alias("district_months"),
            total("predicted_kits").alias("predicted_kits"),
            total("actual_kits").alias("actual_kits"),
        )
    )


def compute_top_need_hit_rate(outcomes: DataFrame, n: int = 10) -> DataFrame:
    """Compute monthly hits and actual demand captured by the top ``n`` predicted districts."""

    def get_top_districts(kits_col: str, rank_col: str) -> DataFrame:
        positive_df = outcomes.filter(F.col(kits_col) > 0)
        return top_n_per_key(
            positive_df, ["date"], [F.desc(kits_col), "district"], n, rank_col
        )

    in_predicted_top = F.col("flagged").isNotNull()
    in_actual_top = F.col("neediest").isNotNull()
    top_districts = get_top_districts("predicted_kits", "flagged").join(
        get_top_districts("actual_kits", "neediest"), outcomes.columns, "full"
    )
    hits = top_districts.groupBy("date").agg(
        F.count_if(in_predicted_top).alias("flagged"),
        F.count_if(in_actual_top).alias("neediest"),
        F.count_if(in_predicted_top & in_actual_top).alias("hits"),
        F.sum(F.when(in_predicted_top, F.col("actual_kits"))).alias("captured_kits"),
        F.sum(F.when(in_actual_top, F.col("actual_kits"))).alias("best_possible_kits"),
    )
    monthly_totals = outcomes.groupBy("date").agg(
        F.sum("actual_kits").alias("actual_kits")
    )
    return hits.join(monthly_totals, "date", "right").fillna(0)


def _join_forecast_and_observed(
    forecast_df: DataFrame,
    observed_df: DataFrame,
    group_col: str,
    measures: tuple[str, ...],
) -> DataFrame:
    """Inner join on circle-month and unpivot to a ``forecast``/``observed`` pair per measure."""
    left = forecast_df.select(
        *CIRCLE_MONTH, group_col, F.struct(*measures).alias("said")
    )
    right = observed_df.select(*CIRCLE_MONTH, F.struct(*measures).alias("seen"))
    stack_args = ", ".join(f"'{name}', said.{name}, seen.{name}" for name in measures)
    return left.join(right, list(CIRCLE_MONTH)).selectExpr(
        "date",
        group_col,
        f"stack({len(measures)}, {stack_args}) AS (measure, forecast, observed)",
    )


def compute_scenario_exceedance(scenarios: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute how often, and by how much, observed values exceeded the month's stress scenario."""
    excess = F.col("observed") - F.col("forecast")
    is_exceeded = excess > TOLERANCE
    return (
        _join_forecast_and_observed(
            scenarios, panel, "fallback_level", SCENARIO_MEASURES
        )
        .groupBy("date", "fallback_level", "measure")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(is_exceeded).alias("exceeded"),
            F.avg(is_exceeded.cast("int")).alias("exceeded_share"),
            F.avg(F.when(is_exceeded, excess)).alias("mean_excess"),
        )
    )


def compute_bulletin_skill(bulletins: DataFrame, records: DataFrame) -> DataFrame:
    """Compute bulletin error by measure and lead time in weeks, skipping incomplete pairs."""
    lead_days = F.datediff("date", F.col("issued_at").cast("date"))
    forecast_df = usable_bulletins(bulletins).select(
        "bulletin_id",
        *CIRCLE_MONTH,
        F.floor(lead_days / 7).cast("int").alias("lead_weeks"),
        *BULLETIN_MEASURES,
    )
    observed_df = coerce_measures(
        deduplicate_records(records), BULLETIN_MEASURES, default=None
    )
    return (
        _join_forecast_and_observed(
            forecast_df.distinct(), observed_df, "lead_weeks", BULLETIN_MEASURES
        )
        .dropna(subset=["forecast", "observed"])
        .groupBy("measure", "lead_weeks")
        .agg(
            F.count("*").alias("pairs"),
            F.avg("forecast").alias("mean_forecast"),
            F.avg("observed").alias("mean_observed"),
            F.avg(F.abs(F.col("forecast") - F.col("observed"))).alias(
                "mean_absolute_error"
            ),
        )
    )
