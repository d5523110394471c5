"""Clean raw monthly records into the panel: one row per circle and month."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rationcast.columns import CIRCLE_MONTH, RECORD_VERSION, SOURCE_KEYS, TARGET
from rationcast.functions.months import is_period, calendar_months_between, period_start
from rationcast.functions.numbers import (
    clip_at_zero,
    finite_number,
    kits_for_population,
)
from rationcast.functions.text import normalize_district_name, is_not_blank
from rationcast.operators.joins import skew_join
from rationcast.operators.latest import keep_latest
from rationcast.settings import DEFAULT_LATITUDE, DEFAULT_LONGITUDE

# Key and lineage columns. Every other column of a record is a measure.
_NON_MEASURE_COLUMNS = {
    *SOURCE_KEYS,
    *RECORD_VERSION,
    "date",
    "dtname",
    "file_name",
    "line_no",
    "other_columns",
}


def has_valid_keys() -> Column:
    """Return whether a row has a non-blank circle ID and district, and a valid time period."""
    return (
        is_not_blank("object_id") & is_not_blank("district") & is_period("timeperiod")
    )


def rejection_reason() -> Column:
    """Return a row's first key validation failure, or null if its keys are valid."""
    return (
        F.when(~is_not_blank("object_id"), "missing_object_id")
        .when(~is_not_blank("district"), "missing_district")
        .when(~is_period("timeperiod"), "bad_timeperiod")
    )


def get_rejected_rows(records: DataFrame) -> DataFrame:
    """Return the raw rows that fail key validation, with an added ``reason`` column."""
    return records.filter(~has_valid_keys()).withColumn("reason", rejection_reason())


def normalize_keys(records: DataFrame) -> DataFrame:
    """Normalize the district to its official spelling and add the month as ``date``."""
    return records.withColumns(
        {
            "district": normalize_district_name("district"),
            "date": period_start("timeperiod"),
        }
    )


def get_valid_rows(records: DataFrame) -> DataFrame:
    """Return the rows with valid keys, normalized. Duplicates and revisions are retained."""
    return normalize_keys(records.filter(has_valid_keys()))


def deduplicate_records(
    records: DataFrame, keys: Sequence[str] = CIRCLE_MONTH
) -> DataFrame:
    """Return the latest valid version of each circle-month, with its measures unchanged."""
    return keep_latest(get_valid_rows(records), keys, RECORD_VERSION)


def coerce_measures(
    records: DataFrame,
    measures: Collection[str] | None = None,
    *,
    default: float | None = 0.0
) -> DataFrame:
    """Cast measures to double, replacing anything that is not a finite number with ``default``.

    If ``measures`` is omitted, all columns other than key and lineage columns are cast, so that
    extra source columns pass through as numbers.
    """
    measure_columns = (
        set(records.columns) - _NON_MEASURE_COLUMNS if measures is None else measures
    )
    return records.withColumns(
        {
            name: finite_number(name, is_text=dtype == "string", default=default)
            for name, dtype in records.dtypes
            if name in measure_columns
        }
    )


def with_density(rows: DataFrame) -> DataFrame:
    """Add the population density per square kilometre, or 0 where the area is unknown."""
    area = F.col("rc_area")
    density = F.when(area > 0, F.col("sum_population") / area).otherwise(0.0)
    return rows.withColumn("population_density", density)


def with_demand(rows: DataFrame) -> DataFrame:
    """Add the affected population, clipped at zero, and the resulting kit demand."""
    affected = clip_at_zero(F.col("population_affected_total"))
    return rows.withColumns(
        {"affected_population": affected, TARGET: kits_for_population(affected)}
    )


def clean_values(rows: DataFrame) -> DataFrame:
    """Cast raw measures to double and derive density and demand for each row."""
    return (
        rows.transform(coerce_measures).transform(with_density).transform(with_demand)
    )


def clean_panel(records: DataFrame, keys: Sequence[str] = CIRCLE_MONTH) -> DataFrame:
    """Build the panel: the latest valid record per circle and month, with its demand.

    ``keys`` lists the circle and month columns in the sort order to use within each partition.
    """
    # Doubles are smaller than their string form, so cast before the sort and shuffle.
    return with_demand(
        with_density(deduplicate_records(coerce_measures(records), keys))
    )


def coordinates_or_default() -> list[Column]:
    """Return ``latitude`` and ``longitude``, replacing nulls with the default coordinates."""
    return [
        F.coalesce("latitude", F.lit(DEFAULT_LATITUDE)).alias("latitude"),
        F.coalesce("longitude", F.lit(DEFAULT_LONGITUDE)).alias("longitude"),
    ]


def with_coordinates(rows: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the district's centroid, or the default coordinates if it has none."""
    coordinates = centroids.select("district", "latitude", "longitude")
    joined = skew_join(rows, coordinates, ["district"], "left")
    return joined.select(rows["*"], *coordinates_or_default())


def last_month(rows: DataFrame) -> Column:
    """Return the latest date of a table as a scalar subquery."""
    return rows.select(F.max("date")).scalar()


def collect_months(rows: DataFrame) -> list[date]:
    """Return the sorted distinct months. Their low cardinality makes them safe to collect."""
    return sorted(row.date for row in rows.select("date").distinct().collect())


def build_month_filter(rows: DataFrame) -> Column:
    """Build a predicate matching the months in ``rows``. Literal values allow partition pruning."""
    return F.col("date").isin(collect_months(rows))


def get_latest_per_circle(panel: DataFrame) -> DataFrame:
    """Return the latest row for each circle, with all columns."""
    return keep_latest(panel, ["object_id"], ["date"])


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest panel row for each circle, without shuffling the rest of the panel."""
    return clean_values(
        keep_latest(get_valid_rows(records), ["object_id"], ["date", *RECORD_VERSION])
    )


def with_staleness(rows: DataFrame, reference_month: Column) -> DataFrame:
    """Add the number of months by which each row lags ``reference_month``."""
    return rows.withColumn(
        "months_behind", calendar_months_between("date", reference_month)
    )


def with_change_log(
    panel: DataFrame, change_log: DataFrame, status_column: str
) -> DataFrame:
    """Join each row's change status and ``previous_kits`` onto an updated panel.

    Rows absent from the change log get the status 'kept' and their current kits as ``previous_kits``.
    """
    changes = change_log.select(*CIRCLE_MONTH, status_column, "previous_kits")
    previous_kits = F.when(F.col(status_column).isNull(), F.col(TARGET)).otherwise(
        F.col("previous_kits")
    )
    joined = panel.join(changes, list(CIRCLE_MONTH), "left")
    return joined.withColumn("previous_kits", previous_kits).fillna(
        {status_column: "kept"}
    )
