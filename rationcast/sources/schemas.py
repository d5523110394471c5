"""Schemas for the input tables and for outputs stored in text formats."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rationcast.columns import (
    ATTRIBUTES,
    BULLETIN_MEASURES,
    CALENDAR_FEATURES,
    DAMAGE_MEASURES,
    EXTRA_MEASURES,
    HISTORY_FEATURES,
    MEASURES,
    SCENARIO_MEASURES,
    SOURCE_KEYS,
)
from rationcast.functions.metrics import METRIC_DECIMALS

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
# Timestamps are UTC without a zone, so the session's time zone never shifts them.
TIMESTAMP = TimestampNTZType()


def build_schema(*groups: tuple[DataType, Iterable[str]]) -> StructType:
    """Build a schema from ordered ``(data type, column names)`` groups."""
    return StructType(
        [StructField(name, dtype) for dtype, names in groups for name in names]
    )


RECORD_VERSION = build_schema((LONG, ["record_id"]), (TIMESTAMP, ["received_at"]))

FLOOD_RECORDS = build_schema(
    (LONG, ["record_id"]),
    (TIMESTAMP, ["received_at"]),
    (TEXT, [*SOURCE_KEYS, "dtname"]),
    (DOUBLE, [*SCENARIO_MEASURES, *ATTRIBUTES]),
    (TEXT, DAMAGE_MEASURES),
    (DOUBLE, EXTRA_MEASURES),
)

DELIVERY_LINES = build_schema(
    (TEXT, ["file_name"]), (INT, ["line_no"]), (TEXT, ["line_text"])
)

DISTRICT_CENTROIDS = build_schema(
    (TEXT, ["district"]), (DOUBLE, ["latitude", "longitude"])
)

PARTNER_ESTIMATES = build_schema(
    (LONG, ["estimate_id"]),
    (TIMESTAMP, ["issued_at"]),
    (TEXT, [*SOURCE_KEYS, "forecast_scenario"]),
    (
        DOUBLE,
        ["mean_rain", "sum_rain", "inundation_pct", "sum_population", "estimated_kits"],
    ),
)

WEATHER_BULLETINS = build_schema(
    (LONG, ["bulletin_id"]),
    (TIMESTAMP, ["issued_at"]),
    (TEXT, ["object_id"]),
    (DATE, ["forecast_date"]),
    (TEXT, ["feed"]),
    (DOUBLE, BULLETIN_MEASURES),
)

STOCK_COUNTS = build_schema(
    (LONG, ["count_id"]),
    (TIMESTAMP, ["counted_at"]),
    (LONG, ["warehouse_id"]),
    (TEXT, ["district"]),
    (LONG, ["current_stock_kits"]),
)

FIELD_REPORTS = build_schema(
    (LONG, ["report_id"]),
    (TIMESTAMP, ["observed_at", "received_at"]),
    (TEXT, ["object_id", "district", "reporter_role"]),
    (LONG, ["people_affected"]),
    (TEXT, ["remarks"]),
)

TRANSPORT_LINKS = build_schema(
    (LONG, ["link_id"]),
    (TEXT, ["from_district", "to_district"]),
    (INT, ["distance_km"]),
    (BOOLEAN, ["is_open"]),
)

INPUT_TABLES = {
    "flood_records": FLOOD_RECORDS,
    "delivery_lines": DELIVERY_LINES,
    "district_centroids": DISTRICT_CENTROIDS,
    "partner_estimates": PARTNER_ESTIMATES,
    "weather_bulletins": WEATHER_BULLETINS,
    "stock_counts": STOCK_COUNTS,
    "field_reports": FIELD_REPORTS,
    "transport_links": TRANSPORT_LINKS,
}

TRAINING_TABLE = build_schema(
    (TEXT, [*SOURCE_KEYS, "dtname"]),
    (DOUBLE, MEASURES),
    (DATE, ["date"]),
    (DOUBLE, ["population_density", "affected_population"]),
    (LONG, ["kits_required"]),
    (INT, CALENDAR_FEATURES),
    (DOUBLE, [*HISTORY_FEATURES, "latitude", "longitude"]),
)

FORECAST_INPUT = StructType(
    [
        *TRAINING_TABLE,
        *build_schema((TEXT, ["forecast_scenario"]), (INT, ["earlier_rows"])),
    ]
)

CIRCLE_PREDICTIONS = build_schema(
    (DATE, ["date"]),
    (TEXT, ["timeperiod", "district", "object_id"]),
    (DOUBLE, ["latitude", "longitude"]),
    (DOUBLE, ["mean_rain", "sum_rain", "inundation_pct", "sum_population"]),
    (TEXT, ["forecast_scenario"]),
    (LONG, ["predicted_kits"]),
)

DISTRICT_PLAN = build_schema(
    (DATE, ["date"]),
    (TEXT, ["timeperiod", "district", "forecast_scenario"]),
    (DOUBLE, ["latitude", "longitude"]),
    (LONG, ["revenue_circles"]),
    (DOUBLE, ["mean_rain", "sum_rain", "inundation_pct", "population"]),
    (LONG, ["predicted_kits", "lower_bound_kits", "upper_bound_kits"]),
    (TEXT, ["risk_level"]),
    (LONG, ["current_stock_kits", "shortage_kits"]),
    (TEXT, ["recommended_action", "forecast_note"]),
)

HOLDOUT_PREDICTIONS = build_schema(
    (DATE, ["date"]),
    (TEXT, ["timeperiod", "district", "object_id"]),
    (DOUBLE, ["mean_rain", "sum_rain", "inundation_pct", "population_affected_total"]),
    (LONG, ["kits_required", "predicted_kits", "absolute_error"]),
)

ACCURACY_RECORD = build_schema(
    (DOUBLE, METRIC_DECIMALS),
    (LONG, ["positive_target_rows_in_test", "test_rows"]),
    (DATE, ["test_start_date", "test_end_date"]),
)

MODEL_METRICS = build_schema(
    (DOUBLE, METRIC_DECIMALS),
    (LONG, ["positive_target_rows_in_test", "test_rows", "train_rows"]),
    (DATE, ["test_start_date", "test_end_date"]),
    (TEXT, ["target_definition"]),
)

FEATURE_IMPORTANCE = build_schema(
    (TEXT, ["feature"]), (DOUBLE, ["importance"]), (LONG, ["place"])
)
