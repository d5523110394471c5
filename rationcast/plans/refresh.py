"""Incrementally refresh a stored training table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rationcast.columns import CIRCLE_MONTH, RECORD_VERSION, TARGET
from rationcast.operators.features import (
    extend_history_features,
    build_feature_table,
    get_recent_history,
    require_history_mode,
    with_calendar_features,
)
from rationcast.operators.latest import keep_latest
from rationcast.operators.panel import clean_panel, with_change_log, with_coordinates
from rationcast.settings import HistoryMode
from rationcast.sources.keyed_table import KeyedTable
from rationcast.sources.workspace import stage, stage_with_metrics


def refresh_training_table(
    records: DataFrame,
    centroids: DataFrame,
    path: str,
    mode: HistoryMode = HistoryMode.CURRENT_ROW,
) -> DataFrame:
    """Upsert new, late-arriving and revised records into the table, creating it if needed.

    The table holds the training columns plus each row's record version. A circle's features are
    recomputed only from its earliest incoming month onward, and only changed rows are written, in
    a single commit. Returns the full table with each row's ``status`` and ``previous_kits``. The
    history mode cannot change after the table is created.
    """
    table = KeyedTable(records.sparkSession, path, CIRCLE_MONTH)
    if not table.exists():
        created = table.replace(
            with_coordinates(build_feature_table(records, mode), centroids)
        )
        null_kits = F.lit(None).cast("long")
        return created.withColumns({"status": F.lit("new"), "previous_kits": null_kits})

    key_cols, stored = list(table.key), table.read()
    require_history_mode(stored, mode, path)
    incoming, metrics = stage_with_metrics(
        clean_panel(records), first_year=F.year(F.min("date"))
    )
    stored_first_year = stored.agg(F.min("year")).first()[0]
    base_year = min(filter(None, [stored_first_year, metrics["first_year"]]), default=0)
    if base_year == stored_first_year:
        affected, history = _split_at_first_change(stored, incoming)
    else:
        # A record that predates the table's first year shifts the time index of every row.
        affected, history = stored, stored.limit(0)

    latest = keep_latest(
        affected.select(*incoming.columns).union(incoming), key_cols, RECORD_VERSION
    )
    with_calendar = with_calendar_features(latest, F.lit(base_year))
    rebuilt = extend_history_features(with_calendar, get_recent_history(history), mode)
    changed_rows = stage(
        _find_changed_rows(with_coordinates(rebuilt, centroids), affected)
    )
    table.upsert(changed_rows.select(*stored.columns))
    return with_change_log(table.read(), changed_rows, "status")


def _split_at_first_change(
    stored: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split each incoming circle's stored rows at its earliest incoming month.

    Returns the rows from that month onward, then the rows before it.
    """
    first_changes = stage(
        incoming.groupBy("object_id").agg(F.min("date").alias("first_change"))
    )
    matched = stored.join(first_changes, "object_id")
    is_earlier = F.col("date") < F.col("first_change")
    return stage(matched.filter(~is_earlier).select(*stored.columns)), matched.filter(
        is_earlier
    )


def _find_changed_rows(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rebuilt rows that are new or changed, with ``status`` and ``previous_kits``."""
    row_hash = F.xxhash64(*stored.columns)
    previous = stored.select(
        *CIRCLE_MONTH,
        row_hash.alias("previous_content"),
        F.col("record_id").alias("previous_record"),
        F.col(TARGET).alias("previous_kits"),
    )
    status = (
        F.when(F.col("previous_record").isNull(), "new")
        .when(F.col("previous_record") != F.col("record_id"), "revised")
        .otherwise("kept")
    )
    joined = rebuilt.join(previous, list(CIRCLE_MONTH), "left").withColumn(
        "status", status
    )
    return joined.filter(~row_hash.eqNullSafe(F.col("previous_content")))
