"""DuckDB SQL for the individual pipeline steps."""

from rationcast.columns import (
    ATTRIBUTES,
    DAMAGE_MEASURES,
    EXTRA_MEASURES,
    NUMERIC_INPUTS,
    SCENARIO_MEASURES,
)
from rationcast.queries.accuracy_sql import ESTIMATE_ACCURACY
from rationcast.queries.scenarios_sql import (
    PREPARE_FORECAST_INPUT,
    SAME_MONTH_ROWS,
    SEASONAL_P90_BY_CIRCLE,
)
from rationcast.queries.starting_points_sql import (
    HAS_KEYS,
    MONTH,
    PANEL,
    DISTRICT_PLAN_SQL,
    TRAINING_TABLE,
    expand_template,
    finite_or_null,
    normalize_district,
    parse_decimal,
    whole,
)

NORMALIZE_KEYS = f"""
    SELECT district AS as_typed, {normalize_district("district")} AS district, count(*) AS records
    FROM flood_records WHERE {HAS_KEYS} GROUP BY 1, 2"""

PARSE_PERIOD = f"""
    SELECT timeperiod, {MONTH} AS date, count(*) AS records
    FROM flood_records GROUP BY timeperiod"""

COERCE_NUMERIC = f"""
    SELECT record_id, {expand_template(f"coalesce({finite_or_null('@')}, 0) AS @", SCENARIO_MEASURES + ATTRIBUTES)},
        {expand_template(f"coalesce({parse_decimal('@')}, 0) AS @", DAMAGE_MEASURES)},
        {expand_template(f"coalesce({finite_or_null('@')}, 0) AS @", EXTRA_MEASURES)}
    FROM flood_records"""

POPULATION_DENSITY = f"""
    SELECT object_id, date, sum_population, rc_area, population_density FROM ({PANEL})"""

DEMAND_TARGET = f"""
    SELECT object_id, date, population_affected_total, affected_population, kits_required
    FROM ({PANEL})"""

CALENDAR_FEATURES = f"""
    SELECT object_id, date, year, month, time_index, is_monsoon FROM ({TRAINING_TABLE})"""

LAG_FEATURES = f"""
    SELECT object_id, date, mean_rain, affected_population, kits_required, COLUMNS('_lag_')
    FROM ({TRAINING_TABLE})"""

ROLLING_FEATURES = f"""
    SELECT object_id, date, mean_rain, affected_population, kits_required, COLUMNS('_rolling_')
    FROM ({TRAINING_TABLE})"""

SELECT_FEATURES = f"""
    SELECT date, district, object_id, {expand_template("@", NUMERIC_INPUTS)}, kits_required
    FROM ({TRAINING_TABLE})"""

SPLIT_BY_DATE = f"""
    SELECT object_id, date, kits_required,
        CASE WHEN date < DATE '2025-01-01' THEN 'train' ELSE 'test' END AS side
    FROM ({PANEL})"""

NEXT_PERIOD = f"SELECT DISTINCT date, timeperiod, forecast_scenario FROM ({PREPARE_FORECAST_INPUT})"

FILTER_SAME_MONTH = f"""
    SELECT object_id, date, district, {expand_template("@", SCENARIO_MEASURES)} FROM ({SAME_MONTH_ROWS})"""

P90_BY_ENTITY = f"""
    SELECT * FROM ({SEASONAL_P90_BY_CIRCLE})
    WHERE month = (SELECT month(max(date)) % 12 + 1 FROM ({PANEL}))"""

GROUP_FORECAST = f"""
    SELECT date, district, revenue_circles, predicted_kits, forecast_scenario, mean_rain, sum_rain,
        inundation_pct, population, timeperiod
    FROM ({DISTRICT_PLAN_SQL})"""

ERROR_BANDS = f"""
    WITH measured AS (SELECT coalesce(mae_kits, 250) FROM ({ESTIMATE_ACCURACY}))
    SELECT date, district, predicted_kits,
        {whole("predicted_kits - (FROM measured)")} AS lower_bound_kits,
        {whole("predicted_kits + (FROM measured)")} AS upper_bound_kits
    FROM ({DISTRICT_PLAN_SQL})"""

SHORTAGE_ACTION = f"""
    SELECT date, district, predicted_kits, current_stock_kits, shortage_kits, recommended_action
    FROM ({DISTRICT_PLAN_SQL})"""
