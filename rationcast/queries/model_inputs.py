"""Model input queries: train/test splits, imputation, one-hot encoding and feature checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.columns import (
    ATTRIBUTES,
    CATEGORICAL_INPUTS,
    CIRCLE_MONTH,
    NUMERIC_INPUTS,
    SCENARIO_MEASURES,
    TARGET,
)
from rationcast.functions.months import is_period
from rationcast.functions.text import is_not_blank
from rationcast.model import encoding, imputation
from rationcast.operators import panel, profiling, scenario, splits
from rationcast.queries import starting_points as start
from rationcast.settings import HOLDOUT_START
from rationcast.sources.outputs import publish_document, publish_parquet
from rationcast.sources.workspace import scratch_path, stage


def time_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the train and test sets, including the number of circles unseen in training."""
    return splits.summarize_split(
        splits.holdout_split(start.stage_panel(spark, data_dir, TARGET))
    )


def positional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows 80/20 chronologically, the fallback when the holdout date leaves a set empty."""
    panel_df = start.load_panel(spark, data_dir).select(*CIRCLE_MONTH, TARGET)
    return splits.with_side_by_position(panel_df)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with training set medians instead of zeros."""
    columns = (*SCENARIO_MEASURES, *ATTRIBUTES)
    deduplicated_df = panel.deduplicate_records(start.records(spark, data_dir))
    staged_df = stage(deduplicated_df.select(*CIRCLE_MONTH, *columns))
    medians = imputation.fit_medians(splits.training_rows(staged_df), columns)
    publish_document(spark, medians, scratch_path(spark, "medians"))
    with_counts_df = staged_df.withColumn(
        "filled_values", imputation.missing_numbers(columns)
    )
    return imputation.fill_numbers(with_counts_df, medians)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing districts and circles in dated records with the training set mode."""
    dated_df = panel.normalize_keys(
        start.records(spark, data_dir).filter(is_period("timeperiod"))
    )
    staged_df = stage(
        dated_df.select("record_id", "date", *CATEGORICAL_INPUTS).distinct()
    )
    modes = imputation.fit_modes(splits.training_rows(staged_df), CATEGORICAL_INPUTS)
    publish_document(spark, modes, scratch_path(spark, "modes"))
    missing_flags = {
        f"{name}_missing": ~is_not_blank(name) for name in CATEGORICAL_INPUTS
    }
    return imputation.fill_categories(staged_df.withColumns(missing_flags), modes)


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one-hot categories on the training set and count their train and test rows."""
    panel_df = start.stage_panel(spark, data_dir)
    categories_df = encoding.fit_categories(splits.training_rows(panel_df))
    published_df = publish_parquet(categories_df, scratch_path(spark, "categories"))
    test_counts_df = encoding.count_categories(
        panel_df.filter(F.col("date") >= HOLDOUT_START), "test_rows"
    )
    return published_df.join(
        test_counts_df, ["source_column", "category"], "left"
    ).fillna(0, "test_rows")


def assemble_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix and target, representing one-hot features by their indices."""
    categories_df = encoding.fit_categories(
        splits.training_rows(start.load_panel(spark, data_dir))
    )
    return encoding.feature_matrix(
        start.load_features(spark, data_dir), stage(categories_df)
    )


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each feature with demand in both history modes to check for target leakage."""
    return profiling.compute_target_correlations(
        splits.training_rows(start.load_features(spark, data_dir))
    )


def forecast_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check next month's scenario against the training range, since a forest cannot extrapolate."""
    required_columns = [
        "date",
        *CATEGORICAL_INPUTS,
        *NUMERIC_INPUTS,
        "affected_population",
        TARGET,
    ]
    df = stage(start.load_features(spark, data_dir).select(*required_columns))
    return profiling.compute_input_drift(
        splits.training_rows(df), scenario.build_stress_scenario(df)
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate train and test quartiles for every numeric feature using sketches."""
    split_df = splits.with_side_by_date(start.load_features(spark, data_dir))
    return profiling.sketch_input_quartiles(split_df)
