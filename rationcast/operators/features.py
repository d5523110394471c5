"""Build calendar features, history features and the training table.

History windows are partitioned by circle. The panel has at most one row per circle and month, so
window partitions stay small no matter how many raw records a circle has.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rationcast.columns import (
    CIRCLE_MONTH,
    HISTORY_SERIES,
    LAGS,
    RECORD_VERSION,
    ROLLING_SPANS,
)
from rationcast.functions.months import in_monsoon
from rationcast.operators.latest import keep_latest
from rationcast.operators.panel import (
    coerce_measures,
    get_valid_rows,
    with_coordinates,
    with_demand,
    with_density,
)
from rationcast.settings import HistoryMode

# Maximum number of rows that a feature spans. Past-only rolling means start one row earlier.
HISTORY_DEPTH = max(max(ROLLING_SPANS), max(LAGS) + 1)

# Maximum number of raw records per circle to shuffle to a single task.
CIRCLE_ROW_LIMIT = 20_000

_OUTCOME_PREFIXES = ("affected", "kits")

# The features that differ between the two history modes.
OUTCOME_MEANS = tuple(
    f"{prefix}_rolling_{span}" for prefix in _OUTCOME_PREFIXES for span in ROLLING_SPANS
)

# The mode is stored in column metadata, which is also preserved in Parquet and published CSV.
_MODE_METADATA_KEY = "history_mode"


class HistoryModeError(ValueError):
    """Raised when features don't match the history mode that a model or table expects."""


def first_year(df: DataFrame) -> Column:
    """Return the earliest year in the DataFrame as a scalar subquery."""
    return df.select(F.year(F.min("date"))).scalar()


def with_calendar_features(df: DataFrame, base_year: Column) -> DataFrame:
    """Add year, month, the monsoon flag and ``time_index`` (1 in January of ``base_year``)."""
    year, month = F.year("date"), F.month("date")
    return df.withColumns(
        {
            "year": year,
            "month": month,
            "time_index": (year - base_year) * 12 + month,
            "is_monsoon": in_monsoon("date").cast("int"),
        }
    )


def _get_history_series(df: DataFrame) -> dict[str, str]:
    return {
        prefix: name for prefix, name in HISTORY_SERIES.items() if name in df.columns
    }


def with_history_features(
    df: DataFrame, mode: HistoryMode = HistoryMode.CURRENT_ROW
) -> DataFrame:
    """Add lags and rolling means for each history series present in the DataFrame.

    Windows count rows, not months, so they span gaps. A short history uses the available rows, and
    an empty window yields 0. Mode-dependent features record the mode in their column metadata.
    """
    circle_window = Window.partitionBy("object_id").orderBy("date")
    features = {}
    for prefix, name in _get_history_series(df).items():
        frame_end = (
            -1 if mode == HistoryMode.PAST_ONLY and prefix in _OUTCOME_PREFIXES else 0
        )
        value = F.col(name).cast("double")
        for lag in LAGS:
            features[f"{prefix}_lag_{lag}"] = F.lag(value, lag).over(circle_window)
        for span in ROLLING_SPANS:
            frame = circle_window.rowsBetween(frame_end - span + 1, frame_end)
            features[f"{prefix}_rolling_{span}"] = F.avg(value).over(frame)
    zero = F.lit(0.0)
    df = df.withColumns(
        {name: F.coalesce(value, zero) for name, value in features.items()}
    )
    for name in features.keys() & OUTCOME_MEANS:
        df = df.withMetadata(name, {_MODE_METADATA_KEY: mode.value})
    return df


def get_history_mode(df: DataFrame) -> HistoryMode | None:
    """Read the history mode from column metadata. Return None for externally built features."""
    modes = (column.metadata.get(_MODE_METADATA_KEY) for column in df.schema)
    return next((HistoryMode(mode) for mode in modes if mode), None)


def require_history_mode(df: DataFrame, mode: HistoryMode | None, label: str) -> None:
    """Raise ``HistoryModeError`` if the column metadata records a different history mode."""
    if mode and (actual_mode := get_history_mode(df)) and actual_mode != mode:
        raise HistoryModeError(
            f"{label} has {actual_mode} history features, but {mode} ones are needed"
        )


def get_recent_history(panel: DataFrame) -> DataFrame:
    """Return the lookback rows per circle that are needed to compute features for later months."""
    series = panel.select(*CIRCLE_MONTH, *_get_history_series(panel).values())
    return keep_latest(series, ["object_id"], ["date"], HISTORY_DEPTH)


def with_earlier_row_count(df: DataFrame) -> DataFrame:
    """Add ``earlier_rows``, the number of preceding rows for the same circle.

    This lets a rolling mean be updated for a new current value without rereading the history.
    """
    row_number = F.row_number().over(Window.partitionBy("object_id").orderBy("date"))
    return df.withColumn("earlier_rows", row_number - 1)


def extend_history_features(
    future_df: DataFrame,
    history_df: DataFrame,
    mode: HistoryMode = HistoryMode.CURRENT_ROW,
) -> DataFrame:
    """Add history features to future rows, using ``history_df`` as the lookback."""
    series = future_df.withColumn("_future", F.lit(True)).unionByName(
        history_df, allowMissingColumns=True
    )
    return (
        with_history_features(with_earlier_row_count(series), mode)
        .filter("_future")
        .drop("_future")
    )


def override_current_values(
    df: DataFrame, overrides: Mapping[str, Column]
) -> DataFrame:
    """Override columns of a feature table and update the rolling means that include them.

    Requires the ``earlier_rows`` column. An outcome may be overridden only in current-row mode,
    since past-only means exclude its current value.
    """
    updates = dict(overrides)
    for prefix, name in HISTORY_SERIES.items():
        for span in ROLLING_SPANS if name in overrides else ():
            mean_col = f"{prefix}_rolling_{span}"
            rows_in_mean = F.least(F.col("earlier_rows") + 1, F.lit(span))
            updates[mean_col] = (
                F.col(mean_col) + (overrides[name] - F.col(name)) / rows_in_mean
            )
    return df.withColumns(updates)


def build_feature_table(
    records: DataFrame,
    mode: HistoryMode = HistoryMode.CURRENT_ROW,
    *,
    circle_row_limit: int = CIRCLE_ROW_LIMIT,
) -> DataFrame:
    """Build the panel from raw records and add all model features.

    An initial scan of the key columns finds the base year and the largest circle. Normally that
    circle fits into a task, and a single shuffle by circle serves both deduplication and the
    history windows. Otherwise records are deduplicated first, at the cost of a second shuffle.
    """
    valid_df = coerce_measures(get_valid_rows(records))
    circle_stats = valid_df.groupBy("object_id").agg(
        F.count("*").alias("rows"), F.min("date").alias("date")
    )
    max_circle_rows, base_year = circle_stats.agg(
        F.max("rows"), F.year(F.min("date"))
    ).first()
    if (max_circle_rows or 0) <= circle_row_limit:
        valid_df = valid_df.repartition("object_id")
    panel = with_demand(
        with_density(keep_latest(valid_df, CIRCLE_MONTH, RECORD_VERSION))
    )
    return with_history_features(
        with_calendar_features(panel, F.lit(base_year).cast("int")), mode
    )


def training_table(
    records: DataFrame,
    centroids: DataFrame,
    mode: HistoryMode = HistoryMode.CURRENT_ROW,
) -> DataFrame:
    """Build the feature table with coordinates, used for training, scenarios and reports."""
    return with_coordinates(
        build_feature_table(records, mode).drop(*RECORD_VERSION), centroids
    )
