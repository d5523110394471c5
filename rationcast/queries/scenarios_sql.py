"""DuckDB SQL for the queries on stress scenarios and bulletins."""

from rationcast.columns import (
    BULLETIN_MEASURES,
    DAMAGE_MEASURES,
    SCENARIO_MEASURES,
    history_features,
)
from rationcast.queries.starting_points_sql import (
    CALENDAR,
    CURRENT_RECORDS,
    PANEL,
    COORDINATE_COLUMNS,
    expand_template,
    is_not_blank,
    history,
)

_MEASURES = expand_template("@", SCENARIO_MEASURES)
_P90 = expand_template("quantile_cont(@, 0.9) AS @", SCENARIO_MEASURES)
_LATEST_VALUE = "last(@ ORDER BY issued_at, bulletin_id) FILTER (isfinite(@)) AS @"


def _scenarios_cte(months_sql: str) -> str:
    """Build a WITH clause defining ``scenarios`` for each ``target`` month in ``months_sql``."""
    same_month_condition = "date < target AND month(date) = month(target)"
    fallback_exprs = expand_template(
        "coalesce(by_circle.@, by_district.@, overall.@) AS @",
        ["fallback_level", "basis_rows", *SCENARIO_MEASURES],
    )
    return f"""
        WITH panel AS MATERIALIZED ({PANEL}), months AS ({months_sql}),
        targets AS (
            SELECT target, object_id, arg_max(district, date) AS district
            FROM panel JOIN months ON date < target GROUP BY ALL),
        by_circle AS (
            SELECT target, object_id, 'circle' AS fallback_level, count(*) AS basis_rows, {_P90}
            FROM panel JOIN months ON {same_month_condition} GROUP BY target, object_id),
        by_district AS (
            SELECT target, district, 'district' AS fallback_level, count(*) AS basis_rows, {_P90}
            FROM panel JOIN months ON {same_month_condition} GROUP BY target, district),
        overall AS (
            SELECT target, 'global' AS fallback_level, count(*) AS basis_rows, {_P90}
            FROM panel JOIN months ON date < target GROUP BY target),
        scenarios AS (
            SELECT target AS date, object_id, district, {fallback_exprs}
            FROM targets LEFT JOIN by_circle USING (target, object_id)
            LEFT JOIN by_district USING (target, district) JOIN overall USING (target))"""


def _forecast_months_sql(horizon: int) -> str:
    return f"""
        SELECT ((SELECT max(date) FROM panel) + to_months(step::INT))::DATE AS target
        FROM generate_series(1, {horizon}) steps(step)"""


_HOLDOUT_MONTHS = (
    "SELECT DISTINCT date AS target FROM panel WHERE date >= DATE '2025-01-01'"
)

CURRENT_FORECASTS = f"""
    SELECT object_id, date_trunc('month', forecast_date)::DATE AS date,
        {expand_template(_LATEST_VALUE, BULLETIN_MEASURES)}, count(DISTINCT bulletin_id) AS bulletins
    FROM weather_bulletins WHERE forecast_date IS NOT NULL AND {is_not_blank("object_id")} GROUP BY ALL"""

PREPARE_FORECAST_INPUT = f"""
    {_scenarios_cte(_forecast_months_sql(1))},
    latest AS (SELECT * FROM panel QUALIFY date = max(date) OVER (PARTITION BY object_id)),
    future AS (
        SELECT latest.* REPLACE (
            scenarios.date AS date, strftime(scenarios.date, '%Y_%m') AS timeperiod,
            {expand_template("scenarios.@ AS @", SCENARIO_MEASURES)},
            {expand_template("0 AS @", [*DAMAGE_MEASURES, "affected_population", "kits_required"])})
        FROM latest JOIN scenarios USING (object_id))
    SELECT series.* EXCLUDE (record_id), {CALENDAR}, {history()}, {COORDINATE_COLUMNS},
        'Historical P90 same-month stress scenario for ' || strftime(date, '%B %Y')
            AS forecast_scenario,
        least(count(*) OVER (PARTITION BY object_id) - 1, 6)::INT AS earlier_rows
    FROM (FROM panel UNION ALL FROM future) series LEFT JOIN district_centroids USING (district)
    QUALIFY date = max(date) OVER ()"""

SEASONAL_P90_BY_CIRCLE = f"""
    SELECT object_id, month(date)::INT AS month, count(*) AS basis_rows, {_P90}
    FROM ({PANEL}) GROUP BY ALL"""

SAME_MONTH_ROWS = f"""
    SELECT *, (max(date) OVER () + INTERVAL 1 MONTH)::DATE AS forecast_date
    FROM ({PANEL}) QUALIFY month(date) = month(forecast_date)"""

SAME_MONTH_P90_BY_DISTRICT = f"""
    SELECT district, forecast_date, count(*) AS basis_rows, count(DISTINCT object_id) AS circles,
        {_P90}
    FROM ({SAME_MONTH_ROWS}) GROUP BY ALL"""

GLOBAL_P90 = f"""
    SELECT unnest([{expand_template("'@'", SCENARIO_MEASURES)}]) AS measure, basis_rows,
        unnest([{_MEASURES}]) AS p90
    FROM (SELECT count(*) AS basis_rows, {_P90} FROM ({PANEL}))"""

SCENARIO_FALLBACK_LEVELS = f"""
    {_scenarios_cte(_forecast_months_sql(1))}
    SELECT object_id, district, date AS forecast_date, fallback_level, basis_rows, mean_rain,
        inundation_pct, riverlevel_max
    FROM scenarios"""

OVERRIDE_SCENARIO = f"""
    {_scenarios_cte(_forecast_months_sql(1))},
    overridden AS (
        SELECT object_id, district, date,
            {expand_template("coalesce(live.@, scenarios.@) AS @", BULLETIN_MEASURES)},
            list_count([{expand_template("live.@", BULLETIN_MEASURES)}])::INT AS overridden_measures
        FROM scenarios LEFT JOIN ({CURRENT_FORECASTS}) live USING (object_id, date)),
    series AS (FROM overridden UNION ALL BY NAME SELECT object_id, date, mean_rain FROM panel)
    SELECT object_id, district, date, {expand_template("@", BULLETIN_MEASURES)}, rain_lag_1, rain_rolling_3,
        rain_rolling_6, overridden_measures
    FROM (SELECT *, {history(["rain"])} FROM series) WHERE overridden_measures IS NOT NULL"""

SEASON_STRESS_SCENARIO = f"""
    {_scenarios_cte(_forecast_months_sql(4))},
    series AS (FROM scenarios UNION ALL BY NAME SELECT object_id, date, mean_rain FROM panel)
    SELECT object_id, date_diff('month', (SELECT max(date) FROM panel), date)::INT AS step, date,
        district, fallback_level, time_index, is_monsoon, {_MEASURES},
        {expand_template("@", history_features("rain"))}
    FROM (SELECT *, {CALENDAR}, {history(["rain"])} FROM series) WHERE fallback_level IS NOT NULL"""

BACKFILL_STRESS_SCENARIOS = f"{_scenarios_cte(_HOLDOUT_MONTHS)} SELECT * FROM scenarios"

SCENARIO_EXCEEDANCE = f"""
    {_scenarios_cte(_HOLDOUT_MONTHS)}
    SELECT date, fallback_level, measure, count(*) AS pairs,
        count(*) FILTER (excess > 1e-6) AS exceeded, exceeded / pairs AS exceeded_share,
        avg(excess) FILTER (excess > 1e-6) AS mean_excess
    FROM (
        SELECT date, fallback_level, unnest([{expand_template("'@'", SCENARIO_MEASURES)}]) AS measure,
            unnest([{expand_template("panel.@ - scenarios.@", SCENARIO_MEASURES)}]) AS excess
        FROM scenarios JOIN panel USING (object_id, date))
    GROUP BY date, fallback_level, measure"""

BULLETIN_SKILL = f"""
    SELECT measure, lead_weeks, count(*) AS pairs, avg(said) AS mean_forecast,
        avg(seen) AS mean_observed, avg(abs(said - seen)) AS mean_absolute_error
    FROM (
        SELECT floor((date - issued_at::DATE) / 7)::INT AS lead_weeks,
            unnest([{expand_template("'@'", BULLETIN_MEASURES)}]) AS measure,
            unnest([{expand_template("bulletin.@", BULLETIN_MEASURES)}]) AS said,
            unnest([{expand_template("record.@", BULLETIN_MEASURES)}]) AS seen
        FROM (SELECT DISTINCT * FROM weather_bulletins) bulletin JOIN ({CURRENT_RECORDS}) record
            ON bulletin.object_id = record.object_id AND date_trunc('month', forecast_date) = date)
    WHERE isfinite(said) AND isfinite(seen) GROUP BY ALL"""
