"""Scratch space in the cluster's shared checkpoint folder.

Reused intermediate results and the state of iterative jobs are materialized there as tables.
Unlike cached blocks, they survive executor loss and truncate the lineage. Spark also gets accurate
size statistics, so it broadcasts them in a join only if they are below the broadcast threshold.
"""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rationcast.session import is_local
from rationcast.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maps each DataFrame returned by ``stage`` to its scratch folder.
_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# DataFrames staged so far within this thread's active ``stage_and_release_intermediates`` call.
_intermediate_dfs: ContextVar[list[DataFrame]] = ContextVar("intermediate")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors; it must be set outside local mode."""
    context = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir():
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rationcast-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/rationcast-{uuid4().hex}"
    files.create_temporary_folder(spark, folder)
    return f"{folder}/{label}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in scratch space and read the result back."""
    spark = rows.sparkSession
    path = scratch_path(spark, "stage")
    rows.write.parquet(path)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    _staged_folders[staged_df] = path.rpartition("/")[0]
    _intermediate_dfs.get([]).append(staged_df)
    return staged_df


def release_staged(*dfs: DataFrame) -> None:
    """Delete the files of staged DataFrames that are no longer needed; ignore unstaged ones."""
    for df in dfs:
        if folder := _staged_folders.pop(df, None):
            files.remove_folder(df.sparkSession, folder)


def stage_and_release_intermediates(step: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``step``, then release the intermediate DataFrames it staged."""
    intermediates: list[DataFrame] = []
    token = _intermediate_dfs.set(intermediates)
    try:
        result_df = step()
    finally:
        _intermediate_dfs.reset(token)
    staged_df = stage(result_df)
    release_staged(*intermediates)
    return staged_df


def stage_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return stage(rows.observe(observation, *metric_cols)), observation.get
