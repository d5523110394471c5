"""Streaming jobs for monthly records, which may be late, duplicated or revised."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rationcast.columns import CIRCLE_MONTH, HISTORY_SERIES, RECORD_VERSION, TARGET
from rationcast.functions.numbers import total
from rationcast.operators import panel
from rationcast.operators.estimates import ESTIMATE_VERSION, get_valid_estimates
from rationcast.operators.features import HISTORY_DEPTH, with_history_features
from rationcast.operators.joins import skew_join
from rationcast.operators.latest import keep_latest, aggregate_latest_values
from rationcast.plans.ingest import STORED_ORDER, panel_table, to_stored_panel
from rationcast.sources.keyed_table import KeyedTable
from rationcast.sources.workspace import release_staged, stage
from rationcast.streaming.runner import StreamJob, read_once

# Monthly errors are pre-aggregated into buckets so that a late row recomputes only one bucket.
_ERROR_BUCKETS = 64


def build_panel_upsert_job(records_df: DataFrame, root: str) -> StreamJob:
    """Build a job that upserts into the panel and quarantines rejected records with a reason.

    The rows are too wide for Spark's state store, so versions are checked against the target table.
    """
    table = panel_table(records_df.sparkSession, f"{root}/panel")
    quarantine_table = KeyedTable(
        records_df.sparkSession, f"{root}/quarantine", ("record_id",)
    )

    @read_once
    def process_batch(batch_df: DataFrame) -> None:
        quarantine_table.upsert(
            keep_latest(
                panel.get_rejected_rows(batch_df), quarantine_table.key, RECORD_VERSION
            )
        )
        updates_df = to_stored_panel(batch_df)
        if table.exists():
            version = F.struct(*RECORD_VERSION)
            month_filter = panel.build_month_filter(panel.get_valid_rows(batch_df))
            existing_df = (
                table.read()
                .filter(month_filter)
                .select(*CIRCLE_MONTH, version.alias("held"))
            )
            joined_df = updates_df.join(existing_df, list(STORED_ORDER), "left")
            is_newer = F.col("held").isNull() | (version > F.col("held"))
            updates_df = joined_df.filter(is_newer).select(*updates_df.columns)
        table.upsert(updates_df)

    return StreamJob(records_df, process_batch, root, table, [quarantine_table])


def district_history(records_df: DataFrame, root: str) -> StreamJob:
    """Build a job that maintains demand totals per district and month.

    A revision can lower a maximum or move a circle to another district, and running aggregates
    can't retract values. The job therefore also stores each circle's latest values and recomputes
    both the previous and the current district-month of every updated circle.
    """
    circles_table = KeyedTable(
        records_df.sparkSession, f"{root}/circles", CIRCLE_MONTH, ("date",)
    )
    totals_table = KeyedTable(
        records_df.sparkSession, f"{root}/totals", ("district", "date")
    )

    def process_batch(batch_df: DataFrame) -> None:
        # Materialize the batch so Spark knows its size and can broadcast it when it is small.
        updates_df = stage(batch_df)
        month_filter = panel.build_month_filter(updates_df)
        district_month_key = list(totals_table.key)
        existing_df = (
            circles_table.read().filter(month_filter)
            if circles_table.exists()
            else updates_df.limit(0)
        )
        superseded_df = existing_df.join(updates_df, list(CIRCLE_MONTH), "left_semi")
        affected_keys_df = (
            updates_df.select(district_month_key)
            .union(superseded_df.select(district_month_key))
            .distinct()
        )

        def filter_affected_rows(df: DataFrame) -> DataFrame:
            return skew_join(
                df.filter(month_filter),
                affected_keys_df,
                district_month_key,
                "left_semi",
            )

        recomputed_df = (
            filter_affected_rows(existing_df)
            .join(updates_df, list(CIRCLE_MONTH), "left_anti")
            .unionByName(updates_df)
            .groupBy(district_month_key)
            .agg(
                F.count("*").alias("circles"),
                F.count_if(F.col(TARGET) > 0).alias("affected_circles"),
                F.sum(TARGET).alias(TARGET),
                F.max(TARGET).alias("peak_circle_kits"),
                F.avg("mean_rain").alias("mean_rain"),
            )
        )
        # Upsert the circles last so that a retried batch can still find their previous districts.
        totals_table.replace_part(recomputed_df, filter_affected_rows)
        circles_table.upsert(updates_df)
        release_staged(updates_df)

    cleaned_df = panel.clean_values(panel.get_valid_rows(records_df))
    value_columns = ["district", "mean_rain", TARGET]
    latest_df = aggregate_latest_values(
        cleaned_df, CIRCLE_MONTH, RECORD_VERSION, value_columns
    )
    return StreamJob(latest_df, process_batch, root, totals_table, [circles_table])


def build_latest_features_job(records_df: DataFrame, root: str) -> StreamJob:
    """Build a job that maintains the history features for scoring each circle's latest month.

    Each row stores its lookback window in ``recent``. That is enough to merge late or revised
    records, since a month that has left the window never re-enters it.
    """
    table = KeyedTable(records_df.sparkSession, f"{root}/features", ("object_id",))
    history_columns = ["date", "district", *HISTORY_SERIES.values(), *RECORD_VERSION]

    @read_once
    def process_batch(batch_df: DataFrame) -> None:
        history_df = panel.clean_panel(batch_df).select("object_id", *history_columns)
        if table.exists():
            batch_keys_df = batch_df.select("object_id").distinct()
            existing_df = table.read().join(batch_keys_df, "object_id", "left_semi")
            history_df = history_df.unionByName(
                existing_df.select("object_id", F.inline("recent"))
            )
        # At most two rows per month means a circle fits in one task, so all steps share a shuffle.
        deduplicated_df = keep_latest(
            history_df.repartition("object_id"), CIRCLE_MONTH, RECORD_VERSION
        )
        features_df = with_history_features(
            keep_latest(deduplicated_df, ["object_id"], ["date"], HISTORY_DEPTH)
        )
        output_columns = features_df.drop("object_id", *RECORD_VERSION).columns
        latest_df = features_df.groupBy("object_id").agg(
            F.max_by(F.struct(*output_columns), "date").alias("row"),
            F.sort_array(F.collect_list(F.struct(*history_columns))).alias("recent"),
        )
        table.upsert(latest_df.select("object_id", "row.*", "recent"))

    return StreamJob(records_df, process_batch, root, table)


def build_estimate_accuracy_job(
    estimates_df: DataFrame, records_df: DataFrame, root: str
) -> StreamJob:
    """Build a job that updates monthly error as estimates and actuals arrive or change in any order.

    A stream-stream join can't retract a match. Instead, both streams are unioned into a single
    aggregation that keeps the latest estimate and the latest actual for each circle and month.
    """
    spark = records_df.sparkSession
    bucket_key = ("date", "bucket")
    pairs_table = KeyedTable(
        spark, f"{root}/pairs", (*bucket_key, "object_id"), ("date",)
    )
    bucket_sums_table = KeyedTable(spark, f"{root}/sums", bucket_key)
    monthly_table = KeyedTable(spark, f"{root}/monthly", ("date",))
    predicted = F.col("predicted_kits")
    actual = F.col(TARGET)
    aggregations = {
        "matched": F.count(actual),
        "waiting": F.count_if(actual.isNull()),
        "predicted_kits": total(F.when(actual.isNotNull(), predicted)),
        "actual_kits": total(actual),
        "error": F.sum(F.abs(predicted - actual)),
    }

    def process_batch(updates_df: DataFrame) -> None:
        bucket = F.pmod(F.hash("object_id"), _ERROR_BUCKETS)
        upserted_df = pairs_table.upsert(updates_df.withColumn("bucket", bucket))
        months, buckets = upserted_df.agg(*map(F.collect_set, bucket_key)).first()
        month_filter = F.col("date").isin(months)
        estimated_df = pairs_table.read().filter(predicted.isNotNull())
        affected_df = estimated_df.filter(month_filter & F.col("bucket").isin(buckets))
        bucket_sums_table.upsert(
            affected_df.groupBy(*bucket_key).agg(
                *(aggregations[name].alias(name) for name in aggregations)
            )
        )
        sums_by_month = bucket_sums_table.read().filter(month_filter).groupBy("date")
        metrics_df = sums_by_month.agg(
            *(F.sum(name).alias(name) for name in aggregations)
        )
        mean_error = F.try_divide("error", "matched")
        monthly_table.upsert(
            metrics_df.withColumn("mean_absolute_error", mean_error).drop("error")
        )

    valid_estimates_df = get_valid_estimates(estimates_df).select(
        *CIRCLE_MONTH, F.struct(*ESTIMATE_VERSION, predicted).alias("estimate")
    )
    actuals_df = panel.clean_values(panel.get_valid_rows(records_df)).select(
        *CIRCLE_MONTH, F.struct(*RECORD_VERSION, actual).alias("outcome")
    )
    latest_df = (
        valid_estimates_df.unionByName(actuals_df, allowMissingColumns=True)
        .groupBy(*CIRCLE_MONTH)
        .agg(
            F.max("estimate")["predicted_kits"].alias("predicted_kits"),
            F.max("outcome")[TARGET].alias(TARGET),
        )
    )
    return StreamJob(
        latest_df, process_batch, root, monthly_table, [pairs_table, bucket_sums_table]
    )
