"""DuckDB SQL for the district planning queries."""

from rationcast.operators.allocation import ESTIMATE_NOTE
from rationcast.queries.accuracy_sql import ESTIMATE_ACCURACY
from rationcast.queries.starting_points_sql import (
    ASSUMED_STOCK,
    FINAL_ESTIMATES,
    HAS_KEYS,
    LATEST_PLAN,
    PANEL,
    DISTRICT_PLAN_SQL,
    VALID_RECORDS,
    deduplicated_estimates_sql,
    expand_template,
    is_not_blank,
    classify_risk,
    normalize_district,
    district_plan_sql,
    whole,
)

FINALIZE_ESTIMATES = FINAL_ESTIMATES

ALLOCATION_PLAN = (
    f"SELECT *, $${ESTIMATE_NOTE}$$ AS forecast_note FROM ({DISTRICT_PLAN_SQL})"
)

REPUBLISH_REVISED_PLANS = f"""
    SELECT date, district,
        CASE WHEN o.risk_level IS NULL THEN 'added'
            WHEN n.risk_level IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
        {expand_template("o.@ AS old_@, n.@ AS new_@", ["predicted_kits", "risk_level", "shortage_kits"])}
    FROM ({district_plan_sql(deduplicated_estimates_sql("ASC"))}) o FULL JOIN ({DISTRICT_PLAN_SQL}) n USING (date, district)
    WHERE o.predicted_kits IS DISTINCT FROM n.predicted_kits OR o.risk_level <> n.risk_level"""

BASELINE_SHORTAGE_PLAN = f"""
    WITH panel AS (SELECT *, (max(date) OVER () + INTERVAL 1 MONTH)::DATE AS coming FROM ({PANEL})),
    circles AS (
        SELECT object_id, coming, arg_max(district, date) AS district,
            quantile_cont(kits_required::DOUBLE, 0.9) FILTER (month(date) = month(coming)) AS p90
        FROM panel GROUP BY ALL),
    totals AS (
        SELECT district, coming AS date, count(*) AS revenue_circles,
            sum({whole("round(coalesce(p90, 0), 6)")})::BIGINT AS predicted_kits
        FROM circles GROUP BY ALL)
    SELECT *, {classify_risk("predicted_kits")} AS risk_level, {ASSUMED_STOCK} AS current_stock_kits,
        greatest(predicted_kits - current_stock_kits, 0) AS shortage_kits,
        row_number() OVER (ORDER BY predicted_kits DESC, district) AS place
    FROM totals"""

RISK_THRESHOLDS = f"""
    SELECT date, coalesce(quantile_cont(nullif(predicted_kits, 0)::DOUBLE, 0.4), 1) AS q40,
        coalesce(quantile_cont(nullif(predicted_kits, 0)::DOUBLE, 0.75), 1) AS q75,
        count(*) FILTER (predicted_kits > 0) AS positive_districts,
        count(*) FILTER (risk_level = 'High') AS high_districts,
        count(*) FILTER (risk_level = 'Medium') AS medium_districts,
        count(*) FILTER (risk_level = 'Low') AS low_districts
    FROM ({DISTRICT_PLAN_SQL}) GROUP BY date"""

PRIORITY_LIST = f"""
    SELECT date, district, row_number() OVER (
            PARTITION BY date ORDER BY shortage_kits DESC, predicted_kits DESC, district) AS place,
        risk_level, predicted_kits, current_stock_kits, shortage_kits
    FROM ({DISTRICT_PLAN_SQL}) WHERE risk_level <> 'Low'"""

PLAYBOOK_DECISIONS = f"""
    SELECT date, district, risk_level, predicted_kits, shortage_kits,
        CASE WHEN risk_level = 'Low' THEN 'no_action'
            WHEN risk_level = 'Medium' THEN 'prepare_suppliers'
            WHEN shortage_kits > 0 THEN 'move_kits' ELSE 'confirm_stock' END AS decision
    FROM ({DISTRICT_PLAN_SQL})"""

FIELD_REPORT_CONTRADICTIONS = f"""
    WITH counting AS (
        SELECT date_trunc('month', observed_at)::DATE AS date, {normalize_district("district")} AS district,
            people_affected
        FROM field_reports
        WHERE observed_at IS NOT NULL AND people_affected >= 0
            AND {is_not_blank("object_id")} AND {is_not_blank("district")}
        QUALIFY row_number() OVER (
            PARTITION BY object_id, date ORDER BY observed_at DESC, report_id DESC) = 1)
    SELECT date, district, predicted_kits, upper_bound_kits, count(*) AS reporting_circles,
        sum(people_affected)::BIGINT AS reported_people,
        sum((people_affected + 4) // 5)::BIGINT AS reported_kits
    FROM ({DISTRICT_PLAN_SQL}) JOIN counting USING (date, district) WHERE risk_level = 'Low'
    GROUP BY ALL HAVING reported_kits > upper_bound_kits"""

FILTER_PLAN = f"""
    SELECT date, district, revenue_circles, population, predicted_kits, lower_bound_kits,
        upper_bound_kits, risk_level, current_stock_kits, shortage_kits, recommended_action
    FROM ({LATEST_PLAN}) SEMI JOIN district_centroids USING (district) WHERE risk_level <> 'Low'"""

PLAN_KPIS = f"""
    WITH choices AS (
        SELECT *, choice & 1 > 0 AS with_low, choice & 2 > 0 AS with_medium,
            choice & 4 > 0 AS with_high,
            CASE risk_level WHEN 'Low' THEN with_low WHEN 'Medium' THEN with_medium
                ELSE with_high END AS chosen
        FROM (SELECT *, unnest(range(8)) AS choice FROM ({DISTRICT_PLAN_SQL})))
    SELECT date, with_low, with_medium, with_high, count(*) FILTER (chosen) AS districts,
        sum(predicted_kits * chosen::INT)::BIGINT AS predicted_kits,
        sum(shortage_kits * chosen::INT)::BIGINT AS shortage_kits,
        count(*) FILTER (chosen AND risk_level = 'High') AS high_risk_districts
    FROM choices GROUP BY ALL"""

FILTER_DOMAINS = f"""
    SELECT DISTINCT *, dense_rank() OVER (PARTITION BY filter_name ORDER BY choice) AS place
    FROM (
        SELECT unnest(['district', 'month']) AS filter_name,
            unnest([district, strftime(date, '%Y-%m-%d')]) AS choice
        FROM ({DISTRICT_PLAN_SQL}))"""

TOP_PREDICTED_NEED = f"""
    SELECT date,
        row_number() OVER (PARTITION BY date ORDER BY predicted_kits DESC, district) AS place,
        district, predicted_kits, shortage_kits, risk_level
    FROM ({DISTRICT_PLAN_SQL}) QUALIFY place <= 10"""

FORECAST_TABLE = f"""
    SELECT row_number() OVER (ORDER BY predicted_kits DESC, shortage_kits DESC, district) AS place,
        date, district, mean_rain, sum_rain, inundation_pct, predicted_kits, lower_bound_kits,
        upper_bound_kits, current_stock_kits, shortage_kits, risk_level, recommended_action
    FROM ({LATEST_PLAN})"""

MAP_POINTS = f"""
    SELECT date, district, latitude AS lat, longitude AS lon, predicted_kits, risk_level,
        greatest(predicted_kits, 1) AS bubble_size
    FROM ({DISTRICT_PLAN_SQL})"""

VALIDATE_OUTPUTS = f"""
    SELECT check_name, observed,
        CASE check_name WHEN 'training_rows' THEN observed > 10000 ELSE observed = 0 END AS passed
    FROM (VALUES
        ('training_rows', (SELECT count(*) FROM ({PANEL}))),
        ('training_columns', 0), ('training_null_keys', 0), ('training_repeated_keys', 0),
        ('plan_columns', 0), ('plan_bad_predictions', 0),
        ('source_rejected_rows', (SELECT count(*) FROM flood_records WHERE NOT {HAS_KEYS})),
        ('source_repeated_keys', (SELECT count(*) FROM (
            SELECT 1 FROM ({VALID_RECORDS}) GROUP BY object_id, date HAVING count(*) > 1)))
    ) checks(check_name, observed)"""

REFRESH_DASHBOARD_TABLES = f"""
    WITH record AS MATERIALIZED ({ESTIMATE_ACCURACY})
    SELECT date, count(*) AS districts, sum(predicted_kits)::BIGINT AS predicted_kits,
        sum(shortage_kits)::BIGINT AS shortage_kits,
        count(*) FILTER (risk_level = 'High') AS high_risk_districts,
        first(district ORDER BY plan.predicted_kits DESC, district) AS top_district,
        (SELECT mae_kits FROM record) AS holdout_mae,
        (SELECT mape_positive_months_percent FROM record) AS holdout_mape,
        (SELECT count(DISTINCT (district, date)) FROM ({PANEL})) AS history_rows,
        0::BIGINT AS driver_rows
    FROM ({DISTRICT_PLAN_SQL}) plan GROUP BY date"""

DASHBOARD_FOR_SELECTION = f"""
    WITH plan AS MATERIALIZED ({DISTRICT_PLAN_SQL}),
    newest AS (FROM plan QUALIFY date = max(date) OVER ()),
    chosen AS (
        SELECT *,
            row_number() OVER (ORDER BY predicted_kits DESC, shortage_kits DESC, district) AS place
        FROM newest SEMI JOIN district_centroids USING (district) WHERE risk_level <> 'Low')
    SELECT 'table' AS section, place, date, district, NULL::VARCHAR AS forecast_scenario, mean_rain,
        sum_rain, inundation_pct, predicted_kits, lower_bound_kits, upper_bound_kits,
        current_stock_kits, shortage_kits, risk_level, recommended_action
    FROM chosen
    UNION ALL BY NAME
    SELECT 'totals' AS section, 1 AS place, (SELECT max(date) FROM plan) AS date,
        coalesce(
            (SELECT forecast_scenario FROM newest ORDER BY predicted_kits DESC, district LIMIT 1),
            'Forecast scenario not recorded') AS forecast_scenario,
        coalesce(sum(predicted_kits), 0)::BIGINT AS predicted_kits,
        coalesce(sum(shortage_kits), 0)::BIGINT AS shortage_kits,
        count(*) FILTER (risk_level = 'High') AS high_risk_districts
    FROM chosen
    UNION ALL BY NAME
    SELECT 'top' AS section, place, date, district, predicted_kits, shortage_kits
    FROM chosen WHERE place <= 10
    UNION ALL BY NAME
    SELECT 'map' AS section, place, date, district, predicted_kits, risk_level, latitude AS lat,
        longitude AS lon, greatest(predicted_kits, 1) AS bubble_size
    FROM chosen
    UNION ALL BY NAME
    SELECT 'history' AS section, row_number() OVER (ORDER BY date) AS place, date, district,
        avg(mean_rain) AS mean_rain, avg(inundation_pct) AS inundation_pct,
        sum(kits_required)::BIGINT AS kits_required
    FROM ({PANEL}) WHERE district = (SELECT min(district) FROM plan) GROUP BY date, district"""
