"""Backfill an archive of point-in-time stress scenarios for past months."""

from collections.abc import Collection
from datetime import date
from itertools import batched
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rationcast.columns import SCENARIO_MEASURES
from rationcast.operators.panel import collect_months
from rationcast.operators.scenario import past_scenarios
from rationcast.settings import HOLDOUT_START
from rationcast.sources import files
from rationcast.sources.outputs import current_version, empty_table, new_version
from rationcast.sources.schemas import DATE, DOUBLE, LONG, TEXT, build_schema

_ARCHIVE = build_schema(
    (DATE, ["date"]),
    (TEXT, ["object_id", "district", "fallback_level"]),
    (LONG, ["basis_rows"]),
    (DOUBLE, SCENARIO_MEASURES),
)


def month_path(archive_path: str, month: date) -> str:
    """Return the output path for one month of the archive."""
    return f"{archive_path}/{month:%Y_%m}"


def backfill_scenarios(
    panel: DataFrame,
    archive_path: str,
    first_month: date = HOLDOUT_START,
    *,
    redo: Collection[date] = (),
    months_per_pass: int = 24,
) -> DataFrame:
    """Archive and return the scenarios for every panel month from ``first_month`` onward.

    Each month is a separate output. Months already archived are skipped unless listed in ``redo``,
    so an interrupted backfill resumes with the remaining months. Months in the same batch share
    their scans of the panel.
    """
    spark = panel.sparkSession
    months = [month for month in collect_months(panel) if month >= first_month]
    if not months:
        return empty_table(spark, _ARCHIVE)
    pending_months = [
        month
        for month in months
        if month in redo
        or current_version(spark, month_path(archive_path, month)) is None
    ]
    for batch in batched(pending_months, months_per_pass):
        _publish_months(past_scenarios(panel, batch), batch, archive_path)
    paths = [
        current_version(spark, month_path(archive_path, month)).path for month in months
    ]
    return spark.read.schema(_ARCHIVE).parquet(*paths)


def _publish_months(
    scenarios: DataFrame, months: Collection[date], archive_path: str
) -> None:
    """Write all months in one job, then commit each as a new version of its own output."""
    spark = scenarios.sparkSession
    staging_path = f"{archive_path}/_pending-{uuid4().hex}"
    files.create_temporary_folder(spark, staging_path)
    by_month = scenarios.withColumn("month", F.col("date")).hint("rebalance", "month")
    by_month.write.parquet(staging_path, mode="append", partitionBy="month")
    for month in months:
        partition_path = f"{staging_path}/month={month.isoformat()}"
        with new_version(
            spark, month_path(archive_path, month), schema=_ARCHIVE.jsonValue()
        ) as version:
            # The panel's first month has no history, so no partition is written for it.
            if files.exists(spark, partition_path):
                files.move(spark, partition_path, version.path)
