"""Helpers for unpivoting columns so that a single aggregation can summarize them all."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_by_position(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Unpivot ``value_cols`` to one row per input row and column, with ``position`` and ``value``.

    Grouping by position is much cheaper than grouping by name.
    """
    values = F.expr(f"CAST(array({', '.join(value_cols)}) AS array<double>)")
    return df.select(*id_cols, F.posexplode(values).alias("position", "value"))


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a string array literal without a JVM call per value. Values must not contain commas."""
    return F.split(F.lit(",".join(values)), ",")


def name_at_position(names: Sequence[str]) -> Column:
    """Look up the name at each row's ``position``."""
    return F.get(string_array_literal(names), "position")


def replace_positions_with_names(
    stats: DataFrame, names: Sequence[str], name_col: str
) -> DataFrame:
    """Replace ``position`` with the column name. Names without statistics get a row of nulls."""
    lookup = stats.sparkSession.tvf.posexplode(string_array_literal(names)).toDF(
        "position", name_col
    )
    return lookup.join(stats, "position", "left").drop("position")
