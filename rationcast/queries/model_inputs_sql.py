"""DuckDB SQL for the model input queries."""

from rationcast.columns import ATTRIBUTES, NUMERIC_INPUTS, SCENARIO_MEASURES
from rationcast.queries.scenarios_sql import PREPARE_FORECAST_INPUT
from rationcast.queries.starting_points_sql import (
    CALENDAR,
    CURRENT_RECORDS,
    HAS_PERIOD,
    MONTH,
    PANEL,
    TRAINING_TABLE,
    expand_template,
    is_not_blank,
    finite_or_null,
    history,
    normalize_district,
)

_IS_TRAIN = "date < DATE '2025-01-01'"
_IMPUTED_COLUMNS = (*SCENARIO_MEASURES, *ATTRIBUTES)
_FEATURE = f"""unnest([{expand_template("'@'", NUMERIC_INPUTS)}]) AS feature"""
_FEATURE_VALUE = (
    f"{_FEATURE}, unnest([{expand_template('@::DOUBLE', NUMERIC_INPUTS)}]) AS value"
)

POSITIONAL_SPLIT = f"""
    SELECT object_id, date, kits_required, row_number() OVER (ORDER BY date, object_id) AS place,
        CASE WHEN place <= count(*) OVER () * 4 // 5 THEN 'train' ELSE 'test' END AS side
    FROM ({PANEL})"""

TIME_SPLIT_SUMMARY = f"""
    WITH numbered AS ({POSITIONAL_SPLIT}),
    rule AS (SELECT count(DISTINCT {_IS_TRAIN}) = 2 AS by_date FROM numbered),
    sided AS (
        SELECT * REPLACE (CASE WHEN NOT (FROM rule) THEN side
            WHEN {_IS_TRAIN} THEN 'train' ELSE 'test' END AS side)
        FROM numbered),
    spread AS (SELECT *, count(DISTINCT side) OVER (PARTITION BY object_id) AS sides FROM sided)
    SELECT side, CASE WHEN (FROM rule) THEN 'date' ELSE 'position' END AS split_rule,
        count(date) AS row_count, count(*) FILTER (kits_required > 0) AS positive_rows,
        coalesce(sum(kits_required), 0)::BIGINT AS total_kits, min(date) AS first_date,
        max(date) AS last_date, count(DISTINCT object_id) AS circles,
        count(DISTINCT object_id) FILTER (sides = 1) AS circles_only_here
    FROM (VALUES ('train'), ('test')) named(side) LEFT JOIN spread USING (side) GROUP BY side"""

IMPUTE_MEDIAN = f"""
    WITH known AS MATERIALIZED (
        SELECT object_id, date, {expand_template(f"{finite_or_null('@')} AS @", _IMPUTED_COLUMNS)} FROM ({CURRENT_RECORDS})),
    medians AS MATERIALIZED (SELECT {expand_template("median(@) AS @", _IMPUTED_COLUMNS)} FROM known WHERE {_IS_TRAIN})
    SELECT object_id, date, {expand_template("coalesce(known.@, (SELECT @ FROM medians), 0) AS @", _IMPUTED_COLUMNS)},
        ({len(_IMPUTED_COLUMNS)} - list_count([{expand_template("known.@", _IMPUTED_COLUMNS)}]))::INT AS filled_values
    FROM known"""

_MODE = f"""(SELECT @ FROM dated WHERE {_IS_TRAIN} AND @ IS NOT NULL
    GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"""

IMPUTE_MODE = f"""
    WITH dated AS (
        SELECT DISTINCT record_id, {MONTH} AS date, nullif({normalize_district("district")}, '') AS district,
            CASE WHEN {is_not_blank("object_id")} THEN object_id END AS object_id
        FROM flood_records WHERE {HAS_PERIOD})
    SELECT record_id, date, {expand_template(f"coalesce(given.@, {_MODE}) AS @", ["district", "object_id"])},
        given.district IS NULL AS district_missing, given.object_id IS NULL AS object_id_missing
    FROM dated given"""

ONE_HOT_CATEGORIES = f"""
    SELECT source_column, category, 'cat__' || source_column || '_' || category AS feature,
        50 + row_number() OVER (ORDER BY source_column, category) AS slot,
        count(*) FILTER ({_IS_TRAIN}) AS train_rows, count(*) FILTER (NOT {_IS_TRAIN}) AS test_rows
    FROM (
        SELECT date, unnest(['district', 'object_id']) AS source_column,
            unnest([district, object_id]) AS category
        FROM ({PANEL}))
    GROUP BY source_column, category HAVING train_rows > 0"""

ASSEMBLE_FEATURE_MATRIX = f"""
    WITH fitted AS MATERIALIZED ({ONE_HOT_CATEGORIES})
    SELECT object_id, date, {expand_template("@::DOUBLE AS @", NUMERIC_INPUTS)}, d.slot AS district_slot,
        c.slot AS circle_slot, (SELECT 51 + count(*) FROM fitted) AS input_width, kits_required
    FROM ({TRAINING_TABLE})
    LEFT JOIN (FROM fitted WHERE source_column = 'district') d ON d.category = district
    LEFT JOIN (FROM fitted WHERE source_column = 'object_id') c ON c.category = object_id"""


def _correlations_sql(*, past_only: bool) -> str:
    return f"""
        SELECT feature, {finite_or_null("corr(value, kits_required)")} AS r FROM (
            SELECT kits_required, {_FEATURE_VALUE}
            FROM (SELECT *, {CALENDAR}, {history(past_only=past_only)} FROM ({PANEL}))
            WHERE {_IS_TRAIN})
        GROUP BY feature HAVING min(value) < max(value)"""


FEATURE_TARGET_CORRELATION = f"""
    SELECT feature, present.r AS correlation, past.r AS past_only_correlation
    FROM (SELECT {_FEATURE})
    LEFT JOIN ({_correlations_sql(past_only=False)}) present USING (feature)
    LEFT JOIN ({_correlations_sql(past_only=True)}) past USING (feature)"""

FORECAST_INPUT_DRIFT = f"""
    WITH ranges AS (
        SELECT feature, min(value) AS train_min, max(value) AS train_max, avg(value) AS train_mean
        FROM (SELECT {_FEATURE_VALUE} FROM ({TRAINING_TABLE}) WHERE {_IS_TRAIN}) GROUP BY feature)
    SELECT feature, train_min, train_max, train_mean, avg(value) AS forecast_mean,
        count(*) FILTER (value < train_min - 1e-6) AS circles_below,
        count(*) FILTER (value > train_max + 1e-6) AS circles_above
    FROM (SELECT {_FEATURE}) LEFT JOIN ranges USING (feature)
    LEFT JOIN (SELECT {_FEATURE_VALUE} FROM ({PREPARE_FORECAST_INPUT})) USING (feature)
    GROUP BY ALL"""
