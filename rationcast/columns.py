"""Column groups shared across jobs.

A *circle* (``object_id``) is a subdivision of a *district*. The *panel* has one row per circle
and month, with ``date`` set to the first day of the month.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

CIRCLE_MONTH = ("object_id", "date")
DISTRICT_MONTH = ("date", "district")
TARGET = "kits_required"

# Source columns that identify a row's circle and month.
SOURCE_KEYS = ("object_id", "district", "timeperiod")

# Ordering columns for deduplication: the record version with the greatest values is kept.
RECORD_VERSION = ("received_at", "record_id")

# Measures forecast by the live rainfall, inundation and river feeds.
BULLETIN_MEASURES = (
    "max_rain",
    "mean_rain",
    "sum_rain",
    "inundation_pct",
    "inundation_intensity_mean",
    "inundation_intensity_sum",
    "riverlevel_mean",
    "riverlevel_min",
    "riverlevel_max",
)

# Weather and land-cover measures that a stress scenario sets for a future month.
SCENARIO_MEASURES = (
    *BULLETIN_MEASURES,
    "mean_ndvi",
    "mean_ndbi",
    "water",
    "flooded_vegetation",
    "crops",
    "built_area",
    "bare_ground",
)

# Slowly changing circle attributes, carried forward from the circle's latest record.
ATTRIBUTES = (
    "rc_area",
    "sum_population",
    "road_length",
    "rail_length",
    "health_centres_count",
    "schools_count",
    "distance_from_river",
    "drainage_density",
    "elevation_mean",
    "slope_mean",
    "net_sown_area_in_hac",
    "avg_electricity",
    "avg_tele",
    "rc_piped_hhds_pct",
    "rc_nosanitation_hhds_pct",
)

# Monthly flood outcomes. These are entered manually, so they arrive as strings.
DAMAGE_MEASURES = (
    "population_affected_total",
    "total_animal_washed_away",
    "total_animal_affected",
    "crop_area",
    "male_camp",
    "female_camp",
    "children_camp",
    "total_house_fully_damaged",
    "human_live_lost",
    "human_live_lost_children",
    "human_live_lost_female",
    "human_live_lost_male",
    "embankments_affected",
    "roads",
    "bridge",
    "embankment_breached",
    "relief_camps",
    "relief_centers",
    "relief_inmates",
    "relief_camp_inmates",
)

EXTRA_MEASURES = ("village_count", "embankment_km")
MEASURES = (*SCENARIO_MEASURES, *ATTRIBUTES, *DAMAGE_MEASURES, *EXTRA_MEASURES)

# Columns required in every source file; all others are optional.
REQUIRED_MEASURES = (*SCENARIO_MEASURES, *ATTRIBUTES, "population_affected_total")
REQUIRED_SOURCE_COLUMNS = (*SOURCE_KEYS, *REQUIRED_MEASURES)

# Schema columns that an input table may omit. No value in a plan depends on them.
OPTIONAL_COLUMNS = {*MEASURES, "dtname", "remarks"} - set(REQUIRED_MEASURES)

CALENDAR_FEATURES = ("year", "month", "time_index", "is_monsoon")

# Source columns for the lag and rolling features, keyed by feature prefix.
HISTORY_SERIES = {
    "rain": "mean_rain",
    "affected": "affected_population",
    "kits": TARGET,
}
LAGS = (1, 2, 3)
ROLLING_SPANS = (3, 6)


def history_features(prefix: str) -> tuple[str, ...]:
    """Return the lag and rolling-mean feature names for one series."""
    return (
        *(f"{prefix}_lag_{lag}" for lag in LAGS),
        *(f"{prefix}_rolling_{span}" for span in ROLLING_SPANS),
    )


HISTORY_FEATURES = tuple(
    name for prefix in HISTORY_SERIES for name in history_features(prefix)
)

# The model's numeric features, in feature matrix order.
NUMERIC_INPUTS = (
    "rc_area",
    "month",
    "year",
    "time_index",
    "is_monsoon",
    "max_rain",
    "mean_rain",
    "sum_rain",
    *HISTORY_FEATURES,
    "inundation_pct",
    "inundation_intensity_mean",
    "inundation_intensity_sum",
    "riverlevel_mean",
    "riverlevel_min",
    "riverlevel_max",
    "sum_population",
    "population_density",
    "road_length",
    "rail_length",
    "health_centres_count",
    "schools_count",
    "distance_from_river",
    "drainage_density",
    "elevation_mean",
    "slope_mean",
    "mean_ndvi",
    "mean_ndbi",
    "water",
    "flooded_vegetation",
    "crops",
    "built_area",
    "bare_ground",
    "net_sown_area_in_hac",
    "avg_electricity",
    "avg_tele",
    "rc_piped_hhds_pct",
    "rc_nosanitation_hhds_pct",
)

# The model's categorical features. Their one-hot columns follow the numeric ones in this order.
CATEGORICAL_INPUTS = ("district", "object_id")

# Context columns included with predictions for a future month.
FORECAST_CONTEXT = (
    "date",
    "timeperiod",
    "district",
    "object_id",
    "latitude",
    "longitude",
    "mean_rain",
    "sum_rain",
    "inundation_pct",
    "sum_population",
    "forecast_scenario",
)

# Context columns included with predictions for a month whose outcome is known.
OUTCOME_CONTEXT = (
    "date",
    "timeperiod",
    "district",
    "object_id",
    "mean_rain",
    "sum_rain",
    "inundation_pct",
    "population_affected_total",
    TARGET,
)


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def find_missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in ``columns`` that are missing from ``df``."""
    existing = set(df.columns)
    return [name for name in columns if name not in existing]


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise if any columns are missing, listing them all so they can be fixed in one pass."""
    if missing := find_missing_columns(df, columns):
        raise MissingColumnsError(
            f"{table_name} lacks the columns: {', '.join(missing)}"
        )
