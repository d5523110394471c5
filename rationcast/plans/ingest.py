"""Ingest delivered CSV files and merge them into the stored panel."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.columns import CIRCLE_MONTH, TARGET
from rationcast.concurrency import run_concurrently
from rationcast.operators import deliveries
from rationcast.operators.deliveries import LINE_KEY
from rationcast.operators.joins import skew_join
from rationcast.operators.panel import clean_panel, collect_months, with_change_log
from rationcast.sources.keyed_table import KeyedTable
from rationcast.sources.outputs import publish_json
from rationcast.sources.workspace import stage, stage_with_metrics

# The panel's key columns in storage sort order. Steps that use this order share a single sort.
STORED_ORDER = ("date", "object_id")


@dataclass(frozen=True)
class DeliveryStore:
    """Tables of accepted rows, quarantined lines and loaded files for all ingested deliveries."""

    accepted: KeyedTable
    quarantine: KeyedTable
    loaded_files: KeyedTable
    manifest_path: str

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Self:
        """Return the store under ``root``. Its tables need not exist yet."""
        return cls(
            KeyedTable(spark, f"{root}/accepted", LINE_KEY),
            KeyedTable(spark, f"{root}/quarantine", LINE_KEY),
            KeyedTable(spark, f"{root}/loaded_files", ("file_name",)),
            f"{root}/manifest",
        )


def ingest(lines: DataFrame, store: DeliveryStore, *, force: bool = False) -> DataFrame:
    """Load new files, or all files if ``force`` is set, and return their accepted rows.

    A file is marked as loaded only after its rows are stored, and reloading it replaces its
    previous rows, so an interrupted run is safe to retry.
    """
    resuming = store.loaded_files.exists()
    if resuming and not force:
        lines = skew_join(lines, store.loaded_files.read(), ["file_name"], "left_anti")
    parsed, metrics = stage_with_metrics(
        deliveries.parse_lines(lines), lines=F.count("*")
    )
    accepted = deliveries.get_accepted_rows(parsed)
    rejected = deliveries.rejected_lines(parsed)

    def filter_to_batch_files(df: DataFrame) -> DataFrame:
        return skew_join(
            df, parsed.select("file_name").distinct(), ["file_name"], "left_semi"
        )

    if metrics["lines"] or not resuming:
        accepted, _ = run_concurrently(
            lines.sparkSession,
            partial(store.accepted.replace_part, accepted, filter_to_batch_files),
            partial(store.quarantine.replace_part, rejected, filter_to_batch_files),
        )
        store.loaded_files.upsert(deliveries.build_file_manifest(parsed))
    publish_json(store.loaded_files.read(), store.manifest_path)
    return accepted


def panel_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the panel table at ``path``, partitioned by month."""
    return KeyedTable(spark, path, CIRCLE_MONTH, partition_by=("date",))


def to_stored_panel(records: DataFrame) -> DataFrame:
    """Clean records into the stored panel schema, where only delivered rows have a ``file_name``."""
    return clean_panel(records, STORED_ORDER).withColumn(
        "file_name", F.lit(None).cast("string")
    )


def merge_deliveries(delivered: DataFrame, panel: KeyedTable) -> DataFrame:
    """Upsert accepted rows into the stored panel and return it with each row's ``outcome``.

    A delivered row replaces the entire stored row unless the stored row came from a later file.
    The merge reads and writes only months with delivered rows, runs as a single commit, and is
    idempotent.
    """
    key_cols = list(panel.key)
    incoming = stage(deliveries.deduplicate_deliveries(delivered))
    stored = panel.read()
    previous = stored.filter(F.col("date").isin(collect_months(incoming))).select(
        *key_cols,
        F.col(TARGET).alias("previous_kits"),
        F.col("file_name").alias("previous_file"),
    )
    previous_file = F.col("previous_file")
    upserts = stage(
        incoming.join(previous, key_cols, "left").filter(
            previous_file.isNull() | (F.col("file_name") >= previous_file)
        )
    )
    schema_aligned = stored.limit(0).unionByName(upserts, allowMissingColumns=True)
    panel.upsert(schema_aligned.select(*stored.columns))

    outcome = F.when(F.col("previous_kits").isNull(), "inserted").otherwise("replaced")
    change_log = upserts.select(*key_cols, "previous_kits", outcome.alias("outcome"))
    return with_change_log(panel.read(), change_log, "outcome")
