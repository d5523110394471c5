"""DuckDB SQL for the final state of each streaming job after all rows are processed."""

from rationcast.columns import HISTORY_FEATURES
from rationcast.queries.scenarios_sql import CURRENT_FORECASTS
from rationcast.queries.starting_points_sql import (
    FINAL_ESTIMATES,
    PANEL,
    PLAN_WITH_STOCK,
    TRAINING_TABLE,
    expand_template,
    is_not_blank,
    normalize_district,
)

STREAM_PANEL_UPSERT = f"""
    SELECT object_id, date, record_id, district, mean_rain, inundation_pct, population_density,
        affected_population, kits_required
    FROM ({PANEL})"""

STREAM_DISTRICT_HISTORY = f"""
    SELECT district, date, count(*) AS circles,
        count(*) FILTER (kits_required > 0) AS affected_circles,
        sum(kits_required)::BIGINT AS kits_required, max(kits_required) AS peak_circle_kits,
        avg(mean_rain) AS mean_rain
    FROM ({PANEL}) GROUP BY ALL"""

STREAM_LATEST_FEATURES = f"""
    SELECT object_id, date, district, mean_rain, affected_population, kits_required,
        {expand_template("@", HISTORY_FEATURES)}
    FROM ({TRAINING_TABLE}) QUALIFY date = max(date) OVER (PARTITION BY object_id)"""

STREAM_ESTIMATE_ACCURACY = f"""
    SELECT date, count(kits_required) AS matched, count(*) - count(kits_required) AS waiting,
        sum(predicted_kits * (kits_required IS NOT NULL)::INT)::BIGINT AS predicted_kits,
        coalesce(sum(kits_required), 0)::BIGINT AS actual_kits,
        avg(abs(predicted_kits - kits_required)) AS mean_absolute_error
    FROM ({FINAL_ESTIMATES}) LEFT JOIN ({PANEL}) USING (object_id, date) GROUP BY date"""

STREAM_BULLETIN_OVERRIDES = CURRENT_FORECASTS

STREAM_STOCK_ALERTS = f"""
    SELECT district, risk_level, predicted_kits, warehouses, current_stock_kits, shortage_kits,
        CASE risk_level WHEN 'High' THEN 'move_kits' ELSE 'prepare_suppliers' END AS decision
    FROM ({PLAN_WITH_STOCK}) WHERE risk_level <> 'Low' AND shortage_kits > 0"""

STREAM_FIELD_REPORT_DAYS = f"""
    SELECT {normalize_district("district")} AS district, observed_at::DATE AS report_day, count(*) AS reports,
        count(*) FILTER (received_at > observed_at + INTERVAL 24 HOUR) AS late_reports,
        count(*) FILTER (people_affected > 0) AS flood_reports,
        max(people_affected) FILTER (people_affected >= 0) AS peak_people,
        (peak_people + 4) // 5 AS peak_kits
    FROM (SELECT DISTINCT * FROM field_reports)
    WHERE observed_at IS NOT NULL AND {is_not_blank("district")} GROUP BY 1, 2"""
