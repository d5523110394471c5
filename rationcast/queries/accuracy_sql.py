"""DuckDB SQL for the accuracy queries."""

from rationcast.queries.starting_points_sql import (
    FINAL_ESTIMATES,
    PANEL,
    classify_risk,
    whole,
)

_SCORED_ESTIMATES = f"""
    SELECT panel.*, clamped_kits, predicted_kits, clamped_kits - kits_required AS miss
    FROM ({PANEL}) panel JOIN ({FINAL_ESTIMATES}) USING (object_id, date)"""

_DISTRICT_OUTCOMES = f"""
    SELECT date, district, sum(predicted_kits)::BIGINT AS predicted,
        sum(kits_required)::BIGINT AS actual
    FROM ({_SCORED_ESTIMATES}) GROUP BY ALL"""

_METRICS = """
    avg(abs(miss)) AS mae_kits, sqrt(avg(miss * miss)) AS rmse_kits,
    100 * avg(abs(miss) / nullif(kits_required, 0)) AS mape_positive_months_percent,
    CASE WHEN count(DISTINCT kits_required) > 1
        THEN 1 - sum(miss * miss) / regr_sxx(kits_required, kits_required)
        ELSE bool_and(miss = 0)::DOUBLE END AS r2_all_rows"""

ESTIMATE_ERRORS = f"""
    SELECT date, timeperiod, district, object_id, mean_rain, sum_rain, inundation_pct,
        population_affected_total, kits_required, predicted_kits,
        abs(kits_required - predicted_kits) AS absolute_error
    FROM ({_SCORED_ESTIMATES})"""

ESTIMATE_ACCURACY = f"""
    SELECT * REPLACE (
        round_even(mae_kits, 3) AS mae_kits, round_even(rmse_kits, 3) AS rmse_kits,
        round_even(mape_positive_months_percent, 3) AS mape_positive_months_percent,
        round_even(r2_all_rows, 4) AS r2_all_rows)
    FROM (
        SELECT {_METRICS}, count(*) FILTER (kits_required > 0) AS positive_target_rows_in_test,
            count(*) AS test_rows, min(date) AS test_start_date, max(date) AS test_end_date
        FROM ({_SCORED_ESTIMATES}))"""

ACCURACY_BY_SEGMENT = f"""
    SELECT segment_kind, segment, count(*) AS row_count,
        count(*) FILTER (kits_required > 0) AS positive_rows,
        sum(kits_required)::BIGINT AS actual_kits, {_METRICS}
    FROM (
        SELECT kits_required, miss, unnest(['month', 'district', 'season']) AS segment_kind,
            unnest([strftime(date, '%Y_%m'), district,
                CASE WHEN month(date) BETWEEN 6 AND 9 THEN 'monsoon' ELSE 'dry' END]) AS segment
        FROM ({_SCORED_ESTIMATES}))
    GROUP BY segment_kind, segment"""

_BASELINES = (
    "unnest(['zero', 'previous_row', 'mean_of_3', 'same_month_last_year']) AS baseline"
)

BASELINE_ACCURACY = f"""
    WITH panel AS ({PANEL}),
    guessed AS (
        SELECT date, kits_required, [
            0, lag(kits_required) OVER in_time,
            avg(kits_required) OVER (in_time ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), year_ago
        ] AS guesses
        FROM panel LEFT JOIN (
            SELECT object_id, (date + INTERVAL 1 YEAR)::DATE AS date, kits_required AS year_ago
            FROM panel
        ) USING (object_id, date)
        WINDOW in_time AS (PARTITION BY object_id ORDER BY date)),
    misses AS (
        SELECT kits_required, {_BASELINES}, coalesce(unnest(guesses), 0) - kits_required AS miss
        FROM guessed WHERE date >= DATE '2025-01-01')
    SELECT baseline, count(miss) AS test_rows, {_METRICS}
    FROM (SELECT {_BASELINES}) LEFT JOIN misses USING (baseline) GROUP BY baseline"""

BAND_COVERAGE = f"""
    WITH measured AS (SELECT mae_kits FROM ({ESTIMATE_ACCURACY}))
    SELECT date, count(*) AS districts, count(*) FILTER (actual < low) AS below,
        count(*) FILTER (actual BETWEEN low AND high) AS inside,
        count(*) FILTER (actual > high) AS above,
        count(*) FILTER (actual > 0) AS positive_districts,
        count(*) FILTER (actual > 0 AND actual BETWEEN low AND high) AS positive_inside,
        sum(greatest(actual - high, 0))::BIGINT AS uncovered_kits
    FROM (
        SELECT *, {whole("predicted - (FROM measured)")} AS low,
            {whole("predicted + (FROM measured)")} AS high
        FROM ({_DISTRICT_OUTCOMES}))
    GROUP BY date"""

RISK_LEVEL_CONFUSION = f"""
    WITH cells AS (
        SELECT predicted_level, unnest(['Low', 'Medium', 'High']) AS actual_level
        FROM (SELECT unnest(['Low', 'Medium', 'High']) AS predicted_level))
    SELECT predicted_level, actual_level, count(actual) AS district_months,
        coalesce(sum(predicted), 0)::BIGINT AS predicted_kits,
        coalesce(sum(actual), 0)::BIGINT AS actual_kits
    FROM cells LEFT JOIN (
        SELECT *, {classify_risk("predicted")} AS predicted_level, {classify_risk("actual")} AS actual_level
        FROM ({_DISTRICT_OUTCOMES})
    ) USING (predicted_level, actual_level) GROUP BY ALL"""

TOP_NEED_HIT_RATE = f"""
    SELECT date, count(*) FILTER (is_flagged) AS flagged, count(*) FILTER (is_needy) AS neediest,
        count(*) FILTER (is_flagged AND is_needy) AS hits,
        sum(actual * is_flagged::INT)::BIGINT AS captured_kits,
        sum(actual * is_needy::INT)::BIGINT AS best_possible_kits,
        sum(actual)::BIGINT AS actual_kits
    FROM (
        SELECT date, actual,
            predicted > 0 AND rank() OVER (PARTITION BY date ORDER BY -predicted, district) <= 10
                AS is_flagged,
            actual > 0 AND rank() OVER (PARTITION BY date ORDER BY -actual, district) <= 10
                AS is_needy
        FROM ({_DISTRICT_OUTCOMES}))
    GROUP BY date"""
