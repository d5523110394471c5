"""First stage of a planning cycle: build the model's input tables from raw records."""

from pyspark.sql import DataFrame

from rationcast.concurrency import run_concurrently
from rationcast.operators import features, panel, scenario
from rationcast.plans.layout import Layout
from rationcast.settings import HistoryMode
from rationcast.sources.outputs import publish_parquet


def prepare_training(
    records: DataFrame,
    centroids: DataFrame,
    layout: Layout,
    mode: HistoryMode = HistoryMode.CURRENT_ROW,
) -> DataFrame:
    """Publish the training table and return the stored result.

    It is partitioned by month so that scenarios and train/test splits read only the months needed.
    """
    training = features.training_table(records, centroids, mode).hint(
        "rebalance", "date"
    )
    return publish_parquet(training, layout.training_table, partition_by=["date"])


def prepare_forecast(
    training: DataFrame, layout: Layout, mode: HistoryMode = HistoryMode.CURRENT_ROW
) -> DataFrame:
    """Publish next month's forecast input from a stored training table; return the stored result."""
    return publish_parquet(
        scenario.forecast_input(training, mode), layout.forecast_input
    )


def quarantine_records(records: DataFrame, path: str) -> DataFrame:
    """Publish rejected records with all their columns, partitioned by rejection reason."""
    return publish_parquet(
        panel.get_rejected_rows(records), path, partition_by=["reason"]
    )


def prepare(
    records: DataFrame,
    centroids: DataFrame,
    layout: Layout,
    mode: HistoryMode = HistoryMode.CURRENT_ROW,
) -> None:
    """Publish the training table, next month's forecast input and the rejected records."""
    run_concurrently(
        records.sparkSession,
        lambda: prepare_forecast(
            prepare_training(records, centroids, layout, mode), layout, mode
        ),
        lambda: quarantine_records(records, layout.rejected_records),
    )
