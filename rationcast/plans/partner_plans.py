"""Build plans from partner estimates instead of model predictions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.columns import DISTRICT_MONTH, FORECAST_CONTEXT
from rationcast.concurrency import run_concurrently
from rationcast.operators import allocation, estimates
from rationcast.operators.panel import with_coordinates
from rationcast.plans.layout import Layout
from rationcast.settings import DEFAULT_POLICY, AllocationPolicy
from rationcast.sources.keyed_table import KeyedTable
from rationcast.sources.outputs import publish_csv, publish_parquet
from rationcast.sources.workspace import stage, stage_with_metrics

# Relative tolerance for floating-point sums, which vary with summation order.
_SUM_TOLERANCE = 1e-10


def build_circle_estimates(raw_estimates: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return the final estimate per circle and month, in the model's circle prediction schema."""
    geocoded = with_coordinates(estimates.get_final_estimates(raw_estimates), centroids)
    return geocoded.select(*FORECAST_CONTEXT, "clamped_kits", "predicted_kits")


def quarantine_estimates(raw_estimates: DataFrame, path: str) -> DataFrame:
    """Publish rejected estimates with all their columns, partitioned by rejection reason."""
    return publish_parquet(
        estimates.get_rejected_estimates(raw_estimates), path, partition_by=["reason"]
    )


def publish_plan(
    raw_estimates: DataFrame,
    centroids: DataFrame,
    layout: Layout,
    policy: AllocationPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish circle estimates and the district plan for all estimated months; return the plan."""
    circle_estimates = stage(
        build_circle_estimates(raw_estimates, centroids).drop("clamped_kits")
    )
    plan = allocation.district_plan(circle_estimates, policy=policy)
    run_concurrently(
        raw_estimates.sparkSession,
        lambda: publish_csv(circle_estimates, layout.circle_predictions),
        lambda: publish_csv(allocation.sort_by_need(plan), layout.district_plan),
    )
    return plan


def plan_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the published plans table at ``path``."""
    return KeyedTable(spark, path, DISTRICT_MONTH)


def republish(plan: DataFrame, table_path: str, changes_path: str) -> DataFrame:
    """Sync the published plans table with a revised plan and return the change log.

    Only changed rows are written. The change log is published before the table is updated, so a
    failure in between loses no changes. If nothing changed, neither output is modified.
    """
    table = plan_table(plan.sparkSession, table_path)
    new_plan = stage(plan)
    old_plan = table.read() if table.exists() else new_plan.limit(0)
    key_cols = list(table.key)

    def has_changed(name: str, dtype: str) -> Column:
        before, after = F.col(f"_old.{name}"), F.col(name)
        not_equal = ~before.eqNullSafe(after)
        if dtype != "double":
            return not_equal
        return F.coalesce(
            F.abs(before - after) > _SUM_TOLERANCE * F.abs(before), not_equal
        )

    joined = new_plan.withColumn("_stays", F.lit(True)).join(
        old_plan.select(*key_cols, F.struct("*").alias("_old")), key_cols, "full"
    )
    changed_rows, metrics = stage_with_metrics(
        joined.filter(
            F.greatest(*(has_changed(*column) for column in new_plan.dtypes))
        ).drop("_old"),
        edits=F.count("*"),
    )
    change_log = allocation.plan_changes(old_plan, new_plan)
    if metrics["edits"]:
        change_log = publish_csv(change_log, changes_path)
        deleted_rows = changed_rows.filter(F.col("_stays").isNull())
        table.upsert(
            changed_rows.filter("_stays").select(*new_plan.columns), deleted_rows
        )
    return change_log
