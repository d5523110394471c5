"""Time-based train/test splits of the panel."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rationcast.columns import TARGET
from rationcast.functions.numbers import total
from rationcast.operators.ordering import with_row_number
from rationcast.settings import FALLBACK_TRAIN_FRACTION, HOLDOUT_START

TRAIN, TEST = SIDES = ("train", "test")


@dataclass(frozen=True)
class Split:
    """Train and test sets, and the split rule (``date`` or ``position``) that produced them."""

    train: DataFrame
    test: DataFrame
    rule: str

    def labelled(self) -> DataFrame:
        """Union the train and test sets, labelling each row with its ``side``."""
        train = self.train.withColumn("side", F.lit(TRAIN))
        return train.unionByName(self.test.withColumn("side", F.lit(TEST)))


def training_rows(df: DataFrame, holdout_start: date = HOLDOUT_START) -> DataFrame:
    """Return the rows dated before ``holdout_start``."""
    return df.filter(F.col("date") < holdout_start)


def with_side_by_date(df: DataFrame, holdout_start: date = HOLDOUT_START) -> DataFrame:
    """Add ``side``: train for rows before ``holdout_start``, test otherwise."""
    return df.withColumn(
        "side", F.when(F.col("date") < holdout_start, TRAIN).otherwise(TEST)
    )


def with_side_by_position(
    df: DataFrame, train_fraction: float = FALLBACK_TRAIN_FRACTION
) -> DataFrame:
    """Add a chronological row number (``place``) and ``side``.

    The first ``train_fraction`` of rows, rounded down, form the training set.
    """
    numbered = with_row_number(df, ["date", "object_id"])
    train_count = numbered.select(F.floor(F.count("*") * train_fraction)).scalar()
    return numbered.withColumn(
        "side", F.when(F.col("place") <= train_count, TRAIN).otherwise(TEST)
    )


def holdout_split(df: DataFrame, holdout_start: date = HOLDOUT_START) -> Split:
    """Split at the holdout date, falling back to row position if either set would be empty."""
    min_date, max_date = df.agg(F.min("date"), F.max("date")).first()
    if min_date is not None and min_date < holdout_start <= max_date:
        test = df.filter(F.col("date") >= holdout_start)
        return Split(training_rows(df, holdout_start), test, "date")
    labelled = with_side_by_position(df)
    train, test = (
        labelled.filter(F.col("side") == side).drop("place", "side") for side in SIDES
    )
    return Split(train, test, "position")


def summarize_split(split: Split) -> DataFrame:
    """Return one summary row per side, including the number of circles exclusive to that side."""
    # Aggregate every circle for both sides so that an empty side still appears, with zeros.
    matches_side = F.col("side") == F.col("described")
    per_circle = (
        split.labelled()
        .withColumn("described", F.explode(F.lit(list(SIDES))))
        .groupBy("described", "object_id")
        .agg(
            F.count_if(matches_side).alias("rows"),
            F.count_if(matches_side & (F.col(TARGET) > 0)).alias("positive_rows"),
            F.sum(F.when(matches_side, F.col(TARGET))).alias("kits"),
            F.min(F.when(matches_side, F.col("date"))).alias("first_date"),
            F.max(F.when(matches_side, F.col("date"))).alias("last_date"),
            F.bool_and(matches_side).alias("only_here"),
        )
    )
    placeholders = split.train.sparkSession.tvf.explode(F.lit(list(SIDES))).toDF(
        "described"
    )
    return (
        per_circle.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(
            F.col("described").alias("side"), F.lit(split.rule).alias("split_rule")
        )
        .agg(
            total("rows").alias("row_count"),
            total("positive_rows").alias("positive_rows"),
            total("kits").alias("total_kits"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.count_if(F.col("rows") > 0).alias("circles"),
            F.count_if("only_here").alias("circles_only_here"),
        )
    )
