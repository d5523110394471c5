"""DuckDB SQL for the queries on the monthly records."""

from rationcast.columns import ATTRIBUTES, DAMAGE_MEASURES, HISTORY_FEATURES, MEASURES
from rationcast.queries.starting_points_sql import (
    CLEAN_VERSIONS,
    CURRENT_RECORDS,
    HAS_KEYS,
    IS_LATEST_VERSION,
    PANEL,
    COORDINATE_COLUMNS,
    TRAINING_TABLE,
    expand_template,
    is_not_blank,
    finite_or_null,
    history,
    parse_decimal,
)

CLEAN_PANEL = PANEL

PREPARE_TRAINING_TABLE = TRAINING_TABLE

HISTORY_FEATURES_PAST_ONLY = f"""
    SELECT object_id, date, district, kits_required, {history(past_only=True)} FROM ({PANEL})"""

REFRESH_TRAINING_TABLE = f"""
    WITH earlier AS (
        SELECT object_id, date, record_id AS previous_record, kits_required AS previous_kits
        FROM ({CLEAN_VERSIONS}) WHERE received_at < TIMESTAMP '2026-01-01' QUALIFY {IS_LATEST_VERSION})
    SELECT object_id, date, district, time_index, kits_required, {expand_template("@", HISTORY_FEATURES)},
        latitude, longitude,
        CASE WHEN previous_record IS NULL THEN 'new'
            WHEN previous_record = record_id THEN 'kept' ELSE 'revised' END AS status,
        previous_kits
    FROM ({TRAINING_TABLE})
    JOIN (SELECT object_id, date, record_id FROM ({PANEL})) USING (object_id, date)
    LEFT JOIN earlier USING (object_id, date)"""

STAGE_TABLE_ROUNDTRIP = f"""
    SELECT record_id, object_id, date, district, timeperiod, nullif(dtname, '') AS dtname,
        mean_rain, inundation_pct, population_density, population_affected_total, kits_required
    FROM ({PANEL})"""

REJECTED_RECORDS = f"""
    SELECT record_id, object_id, district, timeperiod,
        CASE WHEN NOT {is_not_blank("object_id")} THEN 'missing_object_id'
            WHEN NOT {is_not_blank("district")} THEN 'missing_district'
            ELSE 'bad_timeperiod' END AS reason,
        count(*) AS copies
    FROM flood_records WHERE NOT {HAS_KEYS} GROUP BY ALL"""

_AUDITS = " UNION ALL ".join(
    f"""SELECT '{name}' AS measure, count(*) - count(raw) AS null_values,
        count(raw) - count(value) AS unreadable_values,
        count(*) FILTER (value < 0) AS negative_values, count(*) FILTER (value = 0) AS zero_values,
        count(*) FILTER (value > 0) AS positive_values,
        (count(*) - count(value)) / nullif(count(*), 0) AS zero_filled_share
    FROM (
        SELECT {name} AS raw, {parse_decimal(name) if name in DAMAGE_MEASURES else finite_or_null(name)} AS value
        FROM kept)""" for name in MEASURES
)

COERCION_AUDIT = f"WITH kept AS MATERIALIZED ({CURRENT_RECORDS}) {_AUDITS}"

REPEATED_CIRCLE_MONTHS = f"""
    SELECT object_id, date, count(*) AS row_count, count(DISTINCT record_id) AS versions,
        last(record_id ORDER BY received_at, record_id) AS kept_record_id,
        last(kits_required ORDER BY received_at, record_id) AS kept_kits,
        min(kits_required) AS least_kits, max(kits_required) AS most_kits,
        least_kits <> most_kits AS conflict
    FROM ({CLEAN_VERSIONS}) GROUP BY object_id, date HAVING count(*) > 1"""

PANEL_GAPS = f"""
    WITH panel AS ({PANEL}),
    calendar AS (
        SELECT object_id, unnest(generate_series(
            min(date), (SELECT max(date) FROM panel), INTERVAL 1 MONTH))::DATE AS date
        FROM panel GROUP BY object_id)
    SELECT calendar.object_id, min(calendar.date) AS gap_start, max(calendar.date) AS gap_end,
        count(*)::INT AS missing_months, district,
        max(calendar.date) = (SELECT max(date) FROM panel) AS still_open
    FROM calendar ASOF JOIN panel
        ON calendar.object_id = panel.object_id AND calendar.date >= panel.date
    WHERE calendar.date <> panel.date
    GROUP BY calendar.object_id, panel.date, district"""

LATE_REVISION_IMPACT = f"""
    WITH in_time AS (
        SELECT object_id, date, kits_required AS timely FROM ({CLEAN_VERSIONS})
        WHERE received_at < date + INTERVAL 2 MONTH QUALIFY {IS_LATEST_VERSION})
    SELECT date, count(*) AS circles, count(*) - count(timely) AS late_circles,
        count(*) FILTER (timely <> kits_required) AS revised_circles,
        coalesce(sum(timely), 0)::BIGINT AS timely_kits, sum(kits_required)::BIGINT AS final_kits
    FROM ({PANEL}) LEFT JOIN in_time USING (object_id, date) GROUP BY date"""

DISTRICT_COORDINATES = f"""
    SELECT district, {COORDINATE_COLUMNS}, listed.latitude IS NULL AS used_default,
        count(DISTINCT object_id) AS circles, sum(kits_required)::BIGINT AS kits_required
    FROM ({PANEL}) LEFT JOIN district_centroids listed USING (district) GROUP BY ALL"""

LATEST_CIRCLE_RECORDS = f"""
    SELECT object_id, record_id, date, district, {expand_template("@", ATTRIBUTES)}, population_density,
        kits_required, date_diff('month', date, max(date) OVER ())::INT AS months_behind
    FROM ({PANEL}) QUALIFY date = max(date) OVER (PARTITION BY object_id)"""

PANEL_PROFILE = f"""
    SELECT count(*) AS row_count, 82 AS column_count, count(DISTINCT object_id) AS circles,
        count(DISTINCT district) AS districts, count(DISTINCT date) AS months,
        min(date) AS first_date, max(date) AS last_date,
        count(*) FILTER (kits_required > 0) AS positive_rows,
        row_count / nullif(circles * months, 0) AS fill_rate
    FROM ({PANEL})"""

_SUMMARY_STATS = " UNION ALL ".join(
    f"""SELECT '{name}' AS measure, count(x) AS value_count, avg(x) AS mean_value,
        stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
        quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM panel)"""
    for name in (
        "mean_rain",
        "inundation_pct",
        "population_affected_total",
        "kits_required",
    )
)

DESCRIBE_MEASURES = f"WITH panel AS ({PANEL}) {_SUMMARY_STATS}"

DISTRICT_HISTORY = f"""
    SELECT district, date, count(*) AS circles, avg(mean_rain) AS mean_rain,
        avg(inundation_pct) AS inundation_pct, sum(kits_required)::BIGINT AS kits_required
    FROM ({PANEL}) GROUP BY ALL"""

TOP_HISTORICAL_DEMAND = f"""
    SELECT row_number() OVER (ORDER BY kits DESC, district) AS place, district,
        kits AS kits_required
    FROM (SELECT district, sum(kits_required)::BIGINT AS kits FROM ({PANEL}) GROUP BY district)
    QUALIFY place <= 15"""
