"""Joins on potentially skewed keys, such as a district or a file name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join two DataFrames, spreading the hot keys of ``skewed_df`` across tasks.

    If ``other_df`` is under Spark's broadcast threshold, nothing is shuffled. Otherwise adaptive
    query execution splits skewed partitions, but only if the join doesn't share its shuffle with
    an upstream or downstream aggregation. Adding a hash of the keys to the join condition forces
    separate shuffles for the join.
    """
    if any(
        skewed_df.schema[key].dataType != other_df.schema[key].dataType
        for key in join_keys
    ):
        raise TypeError(
            f"The keys {list(join_keys)} differ in type, so their hashes wouldn't match"
        )
    left, right = (
        df.withColumn("_key_hash", F.xxhash64(*join_keys))
        for df in (skewed_df, other_df)
    )
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")
