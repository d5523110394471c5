"""Distributed row numbers and running totals for groups that are too large for one task.

A window would sort each group in a single task, and here a group is a whole table or a whole
month. Instead the rows are range-partitioned. Each partition is processed independently and then
offset by the totals of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rationcast.sources.workspace import stage

Order = Sequence[Column | str]

_SLICE_KEY = ["_group", "_slice"]


def _range_partition(df: DataFrame, order: Order, within: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows, then stage them so the range bounds aren't resampled."""
    sorted_df = df.repartitionByRange(*within, *order).sortWithinPartitions(
        *within, *order
    )
    temp_cols = {
        "_group": F.struct(*within) if within else F.lit(0),
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return stage(sorted_df.withColumns(temp_cols))


def _slice_offset(partition_total: Column) -> Column:
    """Sum the group's preceding partitions. The window processes only one row per partition."""
    group_window = Window.partitionBy("_group").orderBy("_slice")
    return F.sum(partition_total).over(group_window) - partition_total


def with_row_number(
    df: DataFrame,
    order: Order,
    *,
    within: Sequence[str] = (),
    output_col: str = "place",
) -> DataFrame:
    """Number the rows from 1 in each ``within`` group. The sort order should have no ties."""
    partitioned_df = _range_partition(df, order, within)
    offset = _slice_offset(F.count("*")) - F.min("_serial") + 1
    offsets = partitioned_df.groupBy(_SLICE_KEY).agg(offset.alias("_shift"))
    # Ungrouped offsets have one row per partition. Grouped ones are staged so Spark can size them.
    offsets = stage(offsets) if within else F.broadcast(offsets)
    row_number = F.col("_serial") + F.col("_shift")
    return (
        partitioned_df.join(offsets, _SLICE_KEY)
        .withColumn(output_col, row_number)
        .drop(*offsets.columns, "_serial")
    )


def with_running_totals(
    df: DataFrame,
    order: Order,
    amounts: Mapping[str, Column],
    *,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total column per entry in ``amounts``. Values must be non-null."""
    partitioned_df = _range_partition(df.withColumns(dict(amounts)), order, within)
    offsets = partitioned_df.groupBy(_SLICE_KEY).agg(
        *(_slice_offset(F.sum(name)).alias(f"_before_{name}") for name in amounts)
    )
    running_window = Window.partitionBy(_SLICE_KEY).orderBy("_serial")
    totals = {
        name: F.col(f"_before_{name}") + F.sum(name).over(running_window)
        for name in amounts
    }
    return (
        partitioned_df.join(offsets, _SLICE_KEY)
        .withColumns(totals)
        .drop(*offsets.columns, "_serial")
    )


def with_chain_start(
    df: DataFrame, group_col: str, value_col: str, tolerance: float
) -> DataFrame:
    """Cluster each group's distinct non-null values into chains (gaps and islands).

    Consecutive values at most ``tolerance`` apart share a chain. ``chain_start`` is its minimum.
    """
    ranked_df = stage(
        with_row_number(
            df.select(group_col, value_col).dropna().distinct(), [group_col, value_col]
        )
    )
    lagged_df = ranked_df.select(
        group_col, F.expr("place + 1 AS place"), F.col(value_col).alias("_below")
    )
    is_start = F.coalesce(F.col(value_col) - F.col("_below") > tolerance, F.lit(True))
    joined_df = ranked_df.join(lagged_df, [group_col, "place"], "left")
    chains = stage(
        with_running_totals(joined_df, ["place"], {"_chain": is_start.cast("long")})
    )
    chain_starts = chains.filter(is_start).select(
        "_chain", F.col(value_col).alias("chain_start")
    )
    return chains.join(chain_starts, "_chain").select(
        group_col, value_col, "chain_start"
    )
