"""DuckDB SQL expressions and subqueries shared by the other queries.

All queries expect each input table to be registered as a view with the same name.
"""

from collections.abc import Iterable

from rationcast.columns import (
    ATTRIBUTES,
    DAMAGE_MEASURES,
    EXTRA_MEASURES,
    HISTORY_SERIES,
    SCENARIO_MEASURES,
)

_WHITESPACE = r"[\t-\r\x85\pZ]"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def expand_template(template: str, names: Iterable[str]) -> str:
    """Substitute each name for ``@`` in the template and join the results with commas."""
    return ", ".join(template.replace("@", name) for name in names)


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g')"


def is_not_blank(expr: str) -> str:
    """Return a SQL predicate that is true when ``expr`` is neither null nor blank."""
    return f"coalesce({strip_whitespace(expr)} <> '', false)"


def normalize_district(district: str) -> str:
    """Return SQL that trims and uppercases a district name to its canonical form."""
    return f"upper({strip_whitespace(district)})"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def parse_decimal(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, or null if invalid or non-finite."""
    parsed_expr = finite_or_null(f"try_cast({strip_whitespace(expr)} AS DOUBLE)")
    return f"(CASE WHEN regexp_full_match({strip_whitespace(expr)}, '{_DECIMAL}') THEN {parsed_expr} END)"


def whole(expr: str) -> str:
    """Return SQL that rounds a kit quantity half to even, clamping negative values to 0."""
    return f"round_even(greatest(({expr})::DOUBLE, 0), 0)::BIGINT"


def history(
    prefixes: Iterable[str] = HISTORY_SERIES, *, past_only: bool = False
) -> str:
    """Return the SELECT list for the lag and rolling mean features."""
    window_spec = "PARTITION BY object_id ORDER BY date"
    select_exprs = []
    for prefix in prefixes:
        value = f"{HISTORY_SERIES[prefix]}::DOUBLE"
        offset = int(past_only and prefix != "rain")
        for n in (1, 2, 3):
            select_exprs.append(
                f"lag({value}, {n}, 0) OVER ({window_spec}) AS {prefix}_lag_{n}"
            )
        for n in (3, 6):
            frame = f"{window_spec} ROWS BETWEEN {n - 1 + offset} PRECEDING AND {offset} PRECEDING"
            select_exprs.append(
                f"coalesce(avg({value}) OVER ({frame}), 0) AS {prefix}_rolling_{n}"
            )
    return ", ".join(select_exprs)


def classify_risk(kits: str) -> str:
    """Return SQL that assigns a risk level using monthly quantiles of nonzero district totals."""
    cutoff = f"quantile_cont(nullif({kits}, 0)::DOUBLE, @) OVER (PARTITION BY date)"
    return f"""CASE WHEN {kits} = 0 THEN 'Low'
        WHEN {kits} >= {expand_template(cutoff, ["0.75"])} - 1e-9 THEN 'High'
        WHEN {kits} >= {expand_template(cutoff, ["0.4"])} - 1e-9 THEN 'Medium' ELSE 'Low' END"""


HAS_PERIOD = (
    "coalesce(regexp_full_match(timeperiod, '[0-9]{4}[_-](0[1-9]|1[0-2])'), false)"
)
HAS_KEYS = (
    f"({is_not_blank('object_id')} AND {is_not_blank('district')} AND {HAS_PERIOD})"
)
MONTH = f"CASE WHEN {HAS_PERIOD} THEN try_cast(replace(timeperiod, '_', '-') || '-01' AS DATE) END"
ASSUMED_STOCK = f"greatest(250, {whole('0.35::DOUBLE * predicted_kits')})"

CALENDAR = """
    year(date)::INT AS year, month(date)::INT AS month,
    ((year(date) - min(year(date)) OVER ()) * 12 + month(date))::INT AS time_index,
    (month(date) BETWEEN 6 AND 9)::INT AS is_monsoon"""

DERIVED_COLUMNS = """
    CASE WHEN rc_area > 0 THEN sum_population / rc_area ELSE 0 END AS population_density,
    greatest(population_affected_total, 0) AS affected_population,
    ceil(greatest(population_affected_total, 0) / 5)::BIGINT AS kits_required"""

IS_LATEST_VERSION = """row_number() OVER (
    PARTITION BY object_id, date ORDER BY received_at DESC, record_id DESC) = 1"""

VALID_RECORDS = f"""
    SELECT * REPLACE ({normalize_district("district")} AS district), {MONTH} AS date
    FROM flood_records WHERE {HAS_KEYS}"""

CURRENT_RECORDS = f"SELECT * FROM ({VALID_RECORDS}) QUALIFY {IS_LATEST_VERSION}"

CLEAN_VERSIONS = f"""
    SELECT *, {DERIVED_COLUMNS} FROM (
        SELECT * REPLACE (
            {expand_template(f"coalesce({finite_or_null('@')}, 0) AS @", SCENARIO_MEASURES + ATTRIBUTES)},
            {expand_template(f"coalesce({finite_or_null('@')}, 0) AS @", EXTRA_MEASURES)},
            {expand_template(f"coalesce({parse_decimal('@')}, 0) AS @", DAMAGE_MEASURES)})
        FROM ({VALID_RECORDS}))"""

PANEL = f"SELECT * EXCLUDE (received_at) FROM ({CLEAN_VERSIONS}) QUALIFY {IS_LATEST_VERSION}"

COORDINATE_COLUMNS = (
    "coalesce(latitude, 26.2) AS latitude, coalesce(longitude, 92.6) AS longitude"
)

TRAINING_TABLE = f"""
    SELECT panel.* EXCLUDE (record_id), {CALENDAR}, {history()}, {COORDINATE_COLUMNS}
    FROM ({PANEL}) panel LEFT JOIN district_centroids USING (district)"""


def deduplicated_estimates_sql(sort_order: str) -> str:
    """Return SQL for the last (``DESC``) or first (``ASC``) valid estimate per circle and month."""
    assumption_cols = ["mean_rain", "sum_rain", "inundation_pct", "sum_population"]
    return f"""
        SELECT date, strftime(date, '%Y_%m') AS timeperiod, district, object_id, {COORDINATE_COLUMNS},
            {expand_template(f"coalesce({finite_or_null('@')}, 0) AS @", assumption_cols)}, forecast_scenario,
            greatest(estimated_kits, 0) AS clamped_kits, {whole("estimated_kits")} AS predicted_kits
        FROM (
            SELECT * REPLACE ({normalize_district("district")} AS district), {MONTH} AS date
            FROM partner_estimates WHERE {HAS_KEYS} AND isfinite(estimated_kits)
        ) LEFT JOIN district_centroids USING (district)
        QUALIFY row_number() OVER (
            PARTITION BY object_id, date ORDER BY issued_at {sort_order}, estimate_id {sort_order}
        ) = 1"""


def district_plan_sql(predictions_sql: str) -> str:
    """Return SQL that aggregates circle predictions into the district plan, omitting its note."""
    return f"""
        SELECT *, greatest(predicted_kits - 250, 0) AS lower_bound_kits,
            predicted_kits + 250 AS upper_bound_kits, {classify_risk("predicted_kits")} AS risk_level,
            {ASSUMED_STOCK} AS current_stock_kits,
            greatest(predicted_kits - current_stock_kits, 0) AS shortage_kits,
            CASE WHEN shortage_kits > 0
                THEN 'Pre-position additional kits before the forecast month'
                ELSE 'Monitor; current stock sufficient' END AS recommended_action
        FROM (
            SELECT date, timeperiod, district, min(forecast_scenario) AS forecast_scenario,
                latitude, longitude, count(DISTINCT object_id) AS revenue_circles,
                avg(mean_rain) AS mean_rain, sum(sum_rain) AS sum_rain,
                avg(inundation_pct) AS inundation_pct, sum(sum_population) AS population,
                sum(predicted_kits)::BIGINT AS predicted_kits
            FROM ({predictions_sql}) GROUP BY ALL)"""


FINAL_ESTIMATES = deduplicated_estimates_sql("DESC")
DISTRICT_PLAN_SQL = district_plan_sql(FINAL_ESTIMATES)
LATEST_PLAN = f"SELECT * FROM ({DISTRICT_PLAN_SQL}) QUALIFY date = max(date) OVER ()"

VALID_STOCK_COUNTS = f"""
    SELECT * REPLACE ({normalize_district("district")} AS district)
    FROM stock_counts WHERE current_stock_kits >= 0 AND {is_not_blank("district")}"""

LATEST_WAREHOUSE_COUNTS = f"""
    SELECT * FROM ({VALID_STOCK_COUNTS})
    QUALIFY row_number() OVER (
        PARTITION BY warehouse_id ORDER BY counted_at DESC, count_id DESC) = 1"""

PLAN_WITH_STOCK = f"""
    SELECT district, date, predicted_kits, risk_level, coalesce(counted, 0) AS warehouses,
        coalesce(held, 250) AS current_stock_kits,
        greatest(predicted_kits - coalesce(held, 250), 0) AS shortage_kits,
        greatest(coalesce(held, 0) - predicted_kits, 0) AS surplus_kits
    FROM ({LATEST_PLAN}) LEFT JOIN (
        SELECT district, count(*) AS counted, sum(current_stock_kits)::BIGINT AS held
        FROM ({LATEST_WAREHOUSE_COUNTS}) GROUP BY district
    ) USING (district)"""
