"""The model's feature matrix: numeric features, then one-hot encoded districts and circles.

A *slot* is a column index in that matrix. There is one indicator per circle, so the fitted
categories are kept as a lookup table to join, and each row stores only its active slots.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rationcast.columns import (
    CATEGORICAL_INPUTS,
    CIRCLE_MONTH,
    NUMERIC_INPUTS,
    TARGET,
    require_columns,
)
from rationcast.functions.text import is_not_blank
from rationcast.operators.joins import skew_join
from rationcast.operators.ordering import with_row_number
from rationcast.operators.shapes import string_array_literal

_NO_SLOT = -1

# Maximum number of categories to broadcast, at about 100 bytes each.
SHARED_CATEGORIES = 1 << 19


def count_categories(rows: DataFrame, name: str) -> DataFrame:
    """Count the rows per ``source_column`` and non-blank ``category``."""
    unpivoted = rows.unpivot([], list(CATEGORICAL_INPUTS), "source_column", "category")
    non_blank = unpivoted.filter(is_not_blank("category"))
    return non_blank.groupBy("source_column", "category").agg(F.count("*").alias(name))


def fit_categories(train: DataFrame) -> DataFrame:
    """Assign a ``feature`` name and a ``slot`` to every category in the training data."""
    column_order = F.array_position(
        string_array_literal(CATEGORICAL_INPUTS), F.col("source_column")
    )
    return with_row_number(
        count_categories(train, "train_rows"), [column_order, "category"]
    ).select(
        "source_column",
        "category",
        F.format_string("cat__%s_%s", "source_column", "category").alias("feature"),
        (F.col("place") - 1 + len(NUMERIC_INPUTS)).alias("slot"),
        "train_rows",
    )


def broadcast_if_small(categories: DataFrame) -> DataFrame:
    """Broadcast the staged categories if small enough, to avoid shuffling wide rows per column."""
    return (
        F.broadcast(categories)
        if categories.count() <= SHARED_CATEGORIES
        else categories
    )


def slot_names(
    categories: DataFrame, numeric_cols: Sequence[str] = NUMERIC_INPUTS
) -> DataFrame:
    """Return the ``feature`` name of every ``slot`` in the feature matrix."""
    names = string_array_literal([f"num__{name}" for name in numeric_cols])
    numeric_slots = categories.sparkSession.tvf.posexplode(names).toDF(
        "slot", "feature"
    )
    return categories.select("slot", "feature").unionByName(numeric_slots)


def with_slots(
    rows: DataFrame,
    categories: DataFrame,
    categorical_cols: Sequence[str] = CATEGORICAL_INPUTS,
) -> DataFrame:
    """Add ``<column>_slot`` for each categorical column; null for a value unseen in training."""
    for name in categorical_cols:
        lookup = categories.filter(F.col("source_column") == name).select(
            "category", "slot"
        )
        rows = skew_join(rows, lookup.toDF(name, f"{name}_slot"), [name], "left")
    return rows


def with_inputs(
    rows: DataFrame,
    categories: DataFrame,
    numeric_cols: Sequence[str] = NUMERIC_INPUTS,
    categorical_cols: Sequence[str] = CATEGORICAL_INPUTS,
) -> DataFrame:
    """Add the ``inputs`` feature array that the forest reads. Numeric features must be finite."""
    # The lambda stops Spark's codegen from fusing all columns into a method too large for the JVM
    # to compile. Its argument is interpreted rather than compiled, so only the slots are wrapped.
    slots = (
        f"transform(array({name}_slot), slot -> coalesce(slot, {_NO_SLOT}))[0]"
        for name in categorical_cols
    )
    inputs = F.expr(
        f"array({', '.join(f'double({value})' for value in [*numeric_cols, *slots])})"
    )
    return with_slots(rows, categories, categorical_cols).withColumn("inputs", inputs)


def examples(encoded: DataFrame, target: Column) -> DataFrame:
    """Convert rows with ``inputs`` into training examples for the forest."""
    example_id = F.xxhash64(*CIRCLE_MONTH).alias("example_id")
    return encoded.select(example_id, "inputs", target.cast("long").alias("target"))


def select_model_columns(rows: DataFrame) -> DataFrame:
    """Select the key, feature and target columns, or raise an error listing all missing ones."""
    names = ["date", *CATEGORICAL_INPUTS, *NUMERIC_INPUTS, TARGET]
    require_columns(rows, names, "The training table")
    return rows.select(*names)


def feature_matrix(rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the matrix as a table: numeric features, both active slots, total width and target."""
    width = categories.select(F.count("*") + len(NUMERIC_INPUTS)).scalar()
    return with_slots(select_model_columns(rows), categories).select(
        *CIRCLE_MONTH,
        *(F.expr(f"double({name}) AS {name}") for name in NUMERIC_INPUTS),
        "district_slot",
        F.col("object_id_slot").alias("circle_slot"),
        width.alias("input_width"),
        TARGET,
    )
