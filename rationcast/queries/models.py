"""Training, evaluation and scoring queries for the demand model.

Each query fits the model independently. Training is deterministic, so the fits are identical.
"""

from pyspark.sql import DataFrame, SparkSession

from rationcast.model import season, studies
from rationcast.model.demand import DemandModel
from rationcast.operators import reports
from rationcast.operators.splits import holdout_split
from rationcast.plans import cycle, predict, train
from rationcast.queries import starting_points as start
from rationcast.settings import HistoryMode
from rationcast.sources import schemas
from rationcast.sources.inputs import read_table, table_path
from rationcast.sources.outputs import read_csv, read_json, read_parquet
from rationcast.sources.workspace import scratch_path


def train_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest on the earlier months and report its accuracy on the later ones."""
    return read_json(
        spark,
        start.create_trained_project(spark, data_dir).metrics,
        schemas.MODEL_METRICS,
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction and error for each circle-month in the holdout set."""
    layout = start.create_trained_project(spark, data_dir)
    return read_csv(spark, layout.holdout_predictions, schemas.HOLDOUT_PREDICTIONS)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of each encoded feature in the forest."""
    layout = start.create_trained_project(spark, data_dir)
    return read_csv(spark, layout.feature_importance, schemas.FEATURE_IMPORTANCE)


def top_model_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most important features with display names."""
    layout = start.create_trained_project(spark, data_dir)
    importance_df = read_csv(
        spark, layout.feature_importance, schemas.FEATURE_IMPORTANCE, optional=True
    )
    return reports.top_inputs(importance_df)


def score_forecast_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next month's demand per circle under the stress scenario using the saved model."""
    layout = start.create_scoring_project(spark, data_dir)
    model = DemandModel.load(spark, layout.model)
    scenario_df = predict.stored_forecast_input(spark, layout)
    return predict.publish_circle_predictions(model, scenario_df, layout)


def predict_allocation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next month's district plan under the stress scenario using the saved model."""
    return predict.predict(spark, start.create_scoring_project(spark, data_dir))


def past_only_forecast_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next month's district plan using a model trained without same-month outcomes.

    Unlike the default model, it does not treat a future month's missing outcome as zero demand.
    """
    layout = start.create_scoring_project(spark, data_dir, HistoryMode.PAST_ONLY)
    return predict.predict(spark, layout)


def live_forecast_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next month's decisions per district based on live weather and stock counts."""
    plan_df = predict.predict_live(
        read_table(spark, data_dir, "weather_bulletins"),
        read_table(spark, data_dir, "stock_counts"),
        start.create_scoring_project(spark, data_dir),
    )
    return plan_df.select(
        "date",
        "district",
        "revenue_circles",
        "live_circles",
        "mean_rain",
        "inundation_pct",
        "predicted_kits",
        "risk_level",
        "current_stock_kits",
        "shortage_kits",
        "decision",
    )


def run_forecast_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prepare, train and predict stages and summarize every stored output."""
    source_paths = table_path(data_dir, "flood_records"), table_path(
        data_dir, "district_centroids"
    )
    return cycle.run_cycle(spark, *source_paths, start.create_scratch_layout(spark))


def recursive_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand per circle for the next four months, feeding each month into the next."""
    layout = start.create_trained_project(spark, data_dir)
    training_df = read_parquet(spark, layout.training_table)
    return season.season_forecast(training_df, DemandModel.load(spark, layout.model))


def _build_study_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.study_table(start.records(spark, data_dir))


def compare_history_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how target leakage from same-month features affects holdout accuracy."""
    return studies.compare_history_modes(start.records(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each holdout month's demand its scenario forecast would have covered."""
    return studies.forecast_backtest(start.records(spark, data_dir))


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's error for a forest trained on the preceding years."""
    return studies.rolling_origin_backtest(_build_study_table(spark, data_dir))


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tree depths and leaf sizes on a validation year that precedes the holdout."""
    return train.tune(
        _build_study_table(spark, data_dir), scratch_path(spark, "forest_settings")
    )


def two_stage_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of positive demand and the conditional kit count per holdout row."""
    return studies.two_stage_predictions(
        holdout_split(_build_study_table(spark, data_dir))
    )


def calibrated_district_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout district demand with prediction intervals calibrated for 90% coverage."""
    return studies.calibrated_bands(holdout_split(_build_study_table(spark, data_dir)))
