"""Upserts on plain Parquet, which has no MERGE.

A keyed table is a merge-on-read output whose later versions contain only changed rows. Writes scale
with the size of the change and are atomic, so an interrupted job can safely be rerun.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rationcast.operators.latest import keep_latest
from rationcast.operators.panel import collect_months
from rationcast.sources import files
from rationcast.sources.outputs import (
    MissingOutputError,
    Version,
    live_versions,
    new_version,
    version_folder,
)


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with one row per ``key``. Key columns must not be null."""

    spark: SparkSession
    path: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return bool(live_versions(self.spark, self.path))

    def read(self) -> DataFrame:
        """Read the current snapshot, isolated from later writes until its files are deleted."""
        versions = live_versions(self.spark, self.path)
        if not versions:
            raise MissingOutputError(self.path)
        base_df = (
            None
            if versions[0].note.get("changes_only")
            else self._load(versions.pop(0))
        )
        if not versions:
            return base_df
        change_sets = [
            self._load(v).withColumn("_set", F.lit(v.number)) for v in versions
        ]
        changes_df = reduce(DataFrame.unionByName, change_sets)
        latest_df = (
            changes_df
            if len(change_sets) == 1
            else keep_latest(changes_df, self.key, ["_set"])
        )
        upserts_df = _drop_tombstones(latest_df.drop("_set"))
        if base_df is None:
            return upserts_df
        return upserts_df.unionByName(
            base_df.join(changes_df, list(self.key), "left_anti")
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        return self._store_whole(rows)

    def upsert(
        self, rows: DataFrame, deleted_keys: DataFrame | None = None
    ) -> DataFrame:
        """Atomically upsert ``rows`` and delete ``deleted_keys``; return the written rows.

        The two inputs must not share keys.
        """
        changes_df = rows.withColumn("_deleted", F.lit(False))
        if deleted_keys is not None:
            tombstones_df = deleted_keys.select(
                *self.key, F.lit(True).alias("_deleted")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return self._store_changes(changes_df)

    def replace_part(
        self, rows: DataFrame, selector: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Replace the existing rows selected by ``selector`` with ``rows``."""
        if not self.exists():
            return self.replace(rows)
        old_keys_df = selector(self.read()).select(*self.key)
        joined_df = rows.withColumn("_stays", F.lit(True)).join(
            old_keys_df, list(self.key), "full"
        )
        return self._store_changes(
            joined_df.select(*rows.columns, F.isnull("_stays").alias("_deleted"))
        )

    def compact(self, max_change_sets: int = 0) -> None:
        """Compact the change sets into a full version if there are more than ``max_change_sets``.

        For tables partitioned by month, only changed partitions are rewritten. The new version
        references the unchanged partitions in earlier versions.
        """
        base, *change_sets = live_versions(self.spark, self.path) or [None]
        if len(change_sets) <= max_change_sets:
            return
        if self.partition_by != ("date",) or base.note["changes_only"]:
            self.replace(self.read())
            return
        changed_months = collect_months(
            reduce(DataFrame.union, (self._load(v).select("date") for v in change_sets))
        )
        base_partitions = {
            str(base.number): files.list_child_names(self.spark, base.path, "date=*")
        }
        stale_partitions = {f"date={month}" for month in changed_months}
        reused_partitions = {
            number: sorted(unchanged)
            for number, partitions in (
                base.note.get("borrows", {}) | base_partitions
            ).items()
            if (unchanged := set(partitions) - stale_partitions)
        }
        self._store_whole(
            self.read().filter(F.col("date").isin(changed_months)),
            borrows=reused_partitions,
        )

    def _store_whole(self, rows: DataFrame, **metadata: Any) -> DataFrame:
        # Rebalancing gives small partitions one file each and splits large ones across tasks.
        if self.partition_by:
            rebalanced_df = rows.hint("rebalance", *self.partition_by)
            rows = rebalanced_df.sortWithinPartitions(*self.partition_by, *self.key)
        return self._store(rows, self.partition_by, changes_only=False, **metadata)

    def _store_changes(self, changes_df: DataFrame) -> DataFrame:
        # Partitioning a change set would create many small files. Sort it instead, so readers can
        # use Parquet statistics for data skipping.
        if self.partition_by:
            changes_df = changes_df.sortWithinPartitions(
                *dict.fromkeys([*self.partition_by, *self.key])
            )
        return _drop_tombstones(self._store(changes_df, (), changes_only=True))

    def _store(
        self, rows: DataFrame, partition_cols: tuple[str, ...], **metadata: Any
    ) -> DataFrame:
        metadata |= {"key": self.key, "partition_by": self.partition_by}
        with new_version(
            self.spark, self.path, schema=rows.schema.jsonValue(), **metadata
        ) as version:
            rows.write.parquet(version.path, partitionBy=list(partition_cols))
        return self._load(version)

    def _load(self, version: Version) -> DataFrame:
        if "schema" not in version.note:
            raise ValueError(f"{self.path} is not a Parquet table")
        schema = StructType.fromJson(version.note["schema"]).toNullable()
        dfs = [self.spark.read.schema(schema).parquet(version.path)]
        for number, partitions in version.note.get("borrows", {}).items():
            base_path = version_folder(self.path, int(number))
            reader = self.spark.read.schema(schema).option("basePath", base_path)
            dfs.append(
                reader.parquet(
                    *(f"{base_path}/{partition}" for partition in partitions)
                )
            )
        return reduce(DataFrame.unionByName, dfs).to(schema)


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    """Filter out tombstone rows and drop the ``_deleted`` flag."""
    return changes_df.filter(~F.col("_deleted")).drop("_deleted")


def open_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open an existing keyed table with the key and partitioning it was written with."""
    versions = live_versions(spark, path)
    if not versions:
        raise MissingOutputError(path)
    metadata = versions[-1].note
    return KeyedTable(
        spark,
        path,
        tuple(metadata.get("key", ())),
        tuple(metadata.get("partition_by", ())),
    )
