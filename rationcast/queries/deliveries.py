"""Ingestion queries for delivered CSV files that are not yet in the records table."""

from pyspark.sql import DataFrame, SparkSession

from rationcast.columns import CIRCLE_MONTH, REQUIRED_MEASURES, SOURCE_KEYS, TARGET
from rationcast.concurrency import run_concurrently
from rationcast.operators import deliveries
from rationcast.plans import ingest
from rationcast.queries import starting_points as start
from rationcast.sources.inputs import read_table
from rationcast.sources.outputs import publish_json
from rationcast.sources.workspace import scratch_path


def _load(spark: SparkSession, data_dir: str) -> DataFrame:
    store = ingest.DeliveryStore.under(spark, scratch_path(spark, "deliveries"))
    return ingest.ingest(read_table(spark, data_dir, "delivery_lines"), store)


def ingest_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered files into typed rows and quarantine invalid lines."""
    columns = [*deliveries.LINE_KEY, *SOURCE_KEYS, "date", *REQUIRED_MEASURES]
    return _load(spark, data_dir).select(*columns)


def delivery_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accepted and rejected line counts, missing columns and month coverage per file."""
    parsed_df = deliveries.parse_lines(read_table(spark, data_dir, "delivery_lines"))
    return publish_json(
        deliveries.build_file_manifest(parsed_df), scratch_path(spark, "manifest")
    )


def merge_delivery_into_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into the stored panel and return each row with its merge outcome."""
    table = ingest.panel_table(spark, scratch_path(spark, "panel"))
    _, deliveries_df = run_concurrently(
        spark,
        lambda: table.replace(ingest.to_stored_panel(start.records(spark, data_dir))),
        lambda: _load(spark, data_dir),
    )
    return ingest.merge_deliveries(deliveries_df, table).select(
        *CIRCLE_MONTH,
        "district",
        "mean_rain",
        "inundation_pct",
        "affected_population",
        TARGET,
        "previous_kits",
        "outcome",
        "file_name",
    )
