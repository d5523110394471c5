"""DuckDB SQL for the stock and transport queries."""

from rationcast.queries.scenarios_sql import CURRENT_FORECASTS
from rationcast.queries.starting_points_sql import (
    CURRENT_RECORDS,
    PANEL,
    DISTRICT_PLAN_SQL,
    PLAN_WITH_STOCK,
    VALID_STOCK_COUNTS,
    LATEST_WAREHOUSE_COUNTS,
    is_not_blank,
    finite_or_null,
    normalize_district,
)

_LINK_ENDPOINTS = normalize_district("from_district"), normalize_district("to_district")

OPEN_ROADS = f"""
    SELECT unnest([{_LINK_ENDPOINTS[0]}, {_LINK_ENDPOINTS[1]}]) AS a, unnest([{_LINK_ENDPOINTS[1]}, {_LINK_ENDPOINTS[0]}]) AS b,
        distance_km AS km
    FROM transport_links
    WHERE is_open AND distance_km >= 0 AND {is_not_blank("from_district")} AND {is_not_blank("to_district")}"""

PLAN_WITH_COUNTED_STOCK = PLAN_WITH_STOCK

OPENING_STOCK_SHORTAGES = f"""
    WITH plan AS (SELECT date, district, predicted_kits FROM ({DISTRICT_PLAN_SQL})),
    opening AS (
        SELECT * FROM (SELECT DISTINCT date FROM plan) JOIN ({VALID_STOCK_COUNTS}) ON counted_at < date
        QUALIFY row_number() OVER (
            PARTITION BY date, warehouse_id ORDER BY counted_at DESC, count_id DESC) = 1)
    SELECT date, district, predicted_kits, count(warehouse_id) AS warehouses,
        coalesce(sum(current_stock_kits), 250)::BIGINT AS opening_stock_kits,
        greatest(predicted_kits - opening_stock_kits, 0) AS shortage_kits,
        min(counted_at)::DATE AS oldest_count_date
    FROM plan LEFT JOIN opening USING (date, district) GROUP BY date, district, predicted_kits"""

SHARE_SURPLUS_BY_PRIORITY = f"""
    WITH plan AS MATERIALIZED ({PLAN_WITH_STOCK}),
    queue AS (
        SELECT *, row_number() OVER in_turn AS place, greatest(
            (SELECT sum(surplus_kits) FROM plan) + shortage_kits - sum(shortage_kits) OVER in_turn,
            0)::BIGINT AS pool
        FROM plan WHERE risk_level <> 'Low' AND shortage_kits > 0
        WINDOW in_turn AS (ORDER BY shortage_kits DESC, predicted_kits DESC, district))
    SELECT district, place, risk_level, shortage_kits, least(shortage_kits, pool) AS granted_kits,
        shortage_kits - granted_kits AS unmet_kits, pool - granted_kits AS pool_left_kits
    FROM queue"""

REACHABLE_SUPPLY_GROUPS = f"""
    WITH RECURSIVE plan AS MATERIALIZED ({PLAN_WITH_STOCK}), roads AS MATERIALIZED ({OPEN_ROADS}),
    reach(origin, place) AS (
        SELECT district, district FROM plan
        UNION SELECT origin, b FROM reach JOIN roads ON a = place)
    SELECT origin AS district, min(place) AS group_name, count(*) AS group_districts,
        sum(shortage_kits)::BIGINT AS group_shortage_kits,
        sum(surplus_kits)::BIGINT AS group_surplus_kits,
        greatest(group_shortage_kits - group_surplus_kits, 0) AS outside_kits
    FROM reach JOIN plan ON place = plan.district GROUP BY origin"""

CYCLE_INPUT_READINESS = f"""
    WITH records AS MATERIALIZED ({CURRENT_RECORDS}),
    circles AS (
        SELECT object_id, arg_max(district, date) AS district, max(max(date)) OVER () AS last_month
        FROM records GROUP BY object_id),
    weather AS (
        SELECT circles.district, (last_month + INTERVAL 1 MONTH)::DATE AS date, count(*) AS circles,
            count(coalesce(live.mean_rain, {finite_or_null("seen.mean_rain")})) AS rain_circles,
            count(coalesce(live.inundation_pct, {finite_or_null("seen.inundation_pct")}))
                AS inundation_circles,
            count(live.riverlevel_mean - {finite_or_null("seen.riverlevel_mean")}) AS river_circles,
            avg(live.riverlevel_mean - {finite_or_null("seen.riverlevel_mean")}) AS river_trend
        FROM circles
        LEFT JOIN records seen ON seen.object_id = circles.object_id AND seen.date = last_month
        LEFT JOIN ({CURRENT_FORECASTS}) live
            ON live.object_id = circles.object_id AND live.date = last_month + INTERVAL 1 MONTH
        GROUP BY ALL)
    SELECT weather.*, coalesce(stores, 0) AS warehouses, coalesce(others, 0) AS open_neighbours,
        concat_ws(',', if(rain_circles = 0, 'rainfall', NULL),
            if(inundation_circles = 0, 'inundation', NULL), if(river_circles = 0, 'river', NULL),
            if(stores IS NULL, 'stock', NULL), if(others IS NULL, 'transport', NULL)
        ) AS missing_inputs,
        missing_inputs = '' AS ready
    FROM weather
    LEFT JOIN (SELECT district, count(*) AS stores FROM ({LATEST_WAREHOUSE_COUNTS}) GROUP BY 1) USING (district)
    LEFT JOIN (
        SELECT a AS district, count(DISTINCT b) AS others FROM ({OPEN_ROADS}) WHERE a <> b
        GROUP BY 1
    ) USING (district)"""

_DISTRICT_DEMAND = f"""
    SELECT district, date, sum(kits_required)::BIGINT AS demand_kits FROM ({PANEL}) GROUP BY ALL"""

REPLAY_PREPOSITIONING = f"""
    WITH RECURSIVE plan AS MATERIALIZED ({DISTRICT_PLAN_SQL}), demand AS MATERIALIZED ({_DISTRICT_DEMAND}),
    months AS MATERIALIZED (
        SELECT unnest(['lower', 'predicted', 'upper']) AS policy, district, date,
            unnest([coalesce(x, 0) FOR x IN [lower_bound_kits, predicted_kits, upper_bound_kits]])
                AS target_kits,
            coalesce(demand_kits, 0) AS demand_kits,
            row_number() OVER (PARTITION BY district ORDER BY date) AS turn
        FROM plan FULL JOIN demand USING (district, date)
        WHERE date BETWEEN (SELECT min(date) FROM plan) AND (SELECT max(date) FROM demand)),
    openings(policy, district, turn, opening_kits) AS (
        SELECT policy, district, turn, 250::BIGINT FROM months WHERE turn = 1
        UNION ALL
        SELECT policy, district, turn + 1,
            greatest(greatest(opening_kits, target_kits) - demand_kits, 0)
        FROM openings JOIN months USING (policy, district, turn))
    SELECT policy, district, date, target_kits, demand_kits, opening_kits,
        greatest(target_kits - opening_kits, 0) AS delivered_kits,
        least(demand_kits, opening_kits + delivered_kits) AS served_kits,
        demand_kits - served_kits AS unmet_kits,
        opening_kits + delivered_kits - served_kits AS closing_kits
    FROM months JOIN openings USING (policy, district, turn)"""

STOCK_DRAWDOWN_VS_DEMAND = f"""
    WITH standing AS (
        FROM ({VALID_STOCK_COUNTS})
        QUALIFY row_number() OVER (
            PARTITION BY warehouse_id, counted_at ORDER BY count_id DESC) = 1),
    changes AS (
        SELECT *, current_stock_kits - lag(current_stock_kits) OVER (
            PARTITION BY warehouse_id ORDER BY counted_at) AS change
        FROM standing QUALIFY change IS NOT NULL),
    moved AS (
        SELECT district, date_trunc('month', counted_at)::DATE AS date,
            count(DISTINCT warehouse_id) AS stores, sum(greatest(-change, 0))::BIGINT AS drawn_kits,
            sum(greatest(change, 0))::BIGINT AS restocked_kits
        FROM changes GROUP BY ALL)
    SELECT district, date, coalesce(stores, 0) AS warehouses, drawn_kits, restocked_kits,
        demand_kits, demand_kits - drawn_kits AS gap_kits
    FROM moved FULL JOIN ({_DISTRICT_DEMAND}) USING (district, date)"""
