"""Accuracy queries for partner estimates and naive baselines."""

from pyspark.sql import DataFrame, SparkSession

from rationcast.columns import DISTRICT_MONTH, TARGET
from rationcast.operators import evaluation
from rationcast.queries import starting_points as start
from rationcast.sources.outputs import publish_csv, publish_json
from rationcast.sources.workspace import scratch_path, stage


def _district_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(
        evaluation.aggregate_district_outcomes(
            start.load_scored_estimates(spark, data_dir)
        )
    )


def estimate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each circle's estimate with the recorded outcome and weather, as stored in CSV."""
    errors = evaluation.compute_prediction_errors(
        start.load_scored_estimates(spark, data_dir)
    )
    return publish_csv(errors, scratch_path(spark, "estimate_errors"))


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy metrics for the estimates, as stored in JSON."""
    metrics = evaluation.compute_accuracy_metrics(
        start.load_scored_estimates(spark, data_dir)
    )
    return publish_json(metrics, start.create_scratch_layout(spark).metrics)


def accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimate accuracy by month, district and season."""
    return evaluation.compute_accuracy_by_segment(
        start.load_scored_estimates(spark, data_dir)
    )


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout accuracy of naive baselines that repeat past demand."""
    return evaluation.compute_baseline_accuracy(start.load_panel(spark, data_dir))


def band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often district demand fell within one measured MAE of the estimate."""
    scored = start.load_scored_estimates(spark, data_dir)
    scored = stage(
        scored.select(*DISTRICT_MONTH, TARGET, "clamped_kits", "predicted_kits")
    )
    mae = evaluation.compute_accuracy_metrics(scored).first().mae_kits
    return evaluation.compute_band_coverage(
        evaluation.aggregate_district_outcomes(scored), mae
    )


def risk_level_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of estimated versus actual risk levels."""
    return evaluation.build_risk_confusion_matrix(_district_outcomes(spark, data_dir))


def top_need_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each month's actual demand its ten top-ranked districts captured."""
    return evaluation.compute_top_need_hit_rate(_district_outcomes(spark, data_dir))
