"""Deduplicate versioned records and select the top N rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies a small ``row_number`` limit before the shuffle, so even a heavily skewed
    key shuffles only ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
    return top_df.withColumn(rank_col, F.col(rank_col).cast("long"))


def keep_latest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the latest ``n`` rows per key, as determined by ``version_cols``."""
    descending_order = [F.desc(name) for name in version_cols]
    return top_n_per_key(df, keys, descending_order, n, "_age").drop("_age")


def keep_earliest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key, as determined by ``version_cols``."""
    return top_n_per_key(df, keys, version_cols, 1, "_turn").drop("_turn")


def aggregate_latest_values(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Aggregate the latest ``value_cols`` per key. Unlike ``keep_latest``, supports streaming."""
    latest = F.max(F.struct(*version_cols, *value_cols)).alias("newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "newest.*")
