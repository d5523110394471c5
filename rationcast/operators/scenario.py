"""Stress scenarios: model inputs for future months, based on historical P90 values."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rationcast.columns import (
    ATTRIBUTES,
    CALENDAR_FEATURES,
    CIRCLE_MONTH,
    DAMAGE_MEASURES,
    DISTRICT_MONTH,
    HISTORY_FEATURES,
    SCENARIO_MEASURES,
    TARGET,
)
from rationcast.functions.months import (
    month_array,
    format_period,
    period_start,
    shift_month,
)
from rationcast.functions.numbers import quoted, round_to_kits
from rationcast.operators.features import (
    extend_history_features,
    first_year,
    get_recent_history,
    with_calendar_features,
    with_earlier_row_count,
    override_current_values,
)
from rationcast.operators.joins import skew_join
from rationcast.operators.panel import (
    clean_panel,
    last_month,
    get_latest_per_circle,
    get_valid_rows,
)
from rationcast.operators.percentiles import (
    GROUP_ROW_LIMIT,
    exact_percentiles,
    percentiles_before,
    small_group_percentiles,
)
from rationcast.operators.validity import as_of_months
from rationcast.settings import SCENARIO_LABEL, STRESS_QUANTILE, HistoryMode
from rationcast.sources.workspace import stage, stage_with_metrics

_OUTCOME_COLUMNS = (*DAMAGE_MEASURES, "affected_population", TARGET)


def get_forecast_months(panel: DataFrame, count: int = 1) -> list[date]:
    """Return the ``count`` months after the panel's latest month, or [] if the panel is empty."""
    latest = panel.agg(F.max("date")).first()[0]
    return [shift_month(latest, step) for step in range(1, count + 1)] if latest else []


def get_same_month_history(panel: DataFrame, months: Sequence[date]) -> DataFrame:
    """Return earlier years' rows for each target calendar month, with ``date`` set to the target."""
    recorded_date = F.col("_recorded")
    return (
        panel.filter(F.month("date").isin([month.month for month in months]))
        .withColumnRenamed("date", "_recorded")
        .withColumn("date", F.explode(month_array(months)))
        .filter(
            (recorded_date < F.col("date"))
            & (F.month(recorded_date) == F.month("date"))
        )
    )


def with_stress_values(
    targets: DataFrame,
    panel: DataFrame,
    months: Sequence[date],
    measures: Sequence[str] = SCENARIO_MEASURES,
    quantile: float = STRESS_QUANTILE,
    *,
    group_row_limit: int = GROUP_ROW_LIMIT,
) -> DataFrame:
    """Add stress values to each target row (a circle, its district and one of ``months``).

    All measures come from the first fallback level with rows before the target month: the circle
    in that calendar month, its district in that calendar month, or all circles in all months.
    ``fallback_level`` is the level used and ``basis_rows`` is its row count. Broader levels are
    more expensive, so each is computed only for the districts and months still unresolved.
    """

    def join_stress(
        df: DataFrame, values: DataFrame, keys: Sequence[str], level: str
    ) -> DataFrame:
        stress = F.struct(F.lit(level).alias("fallback_level"), "basis_rows", *measures)
        return skew_join(
            df, values.select(*keys, stress.alias("_stress")), keys, "left"
        )

    history = get_same_month_history(panel, months)
    # Groups are small: a circle has one row per year for each calendar month.
    by_circle = small_group_percentiles(history, CIRCLE_MONTH, measures, quantile)
    district_row_counts = history.groupBy(*DISTRICT_MONTH).agg(
        F.count("*").alias("_pool")
    )
    has_stress = F.col("_stress").isNotNull()
    has_pool = F.col("_pool").isNotNull()
    joined = join_stress(targets, by_circle, CIRCLE_MONTH, "circle")
    joined, metrics = stage_with_metrics(
        skew_join(joined, district_row_counts, DISTRICT_MONTH, "left"),
        largest_pool=F.max(F.when(~has_stress, F.col("_pool"))),
        global_months=F.collect_set(
            F.when(~has_stress & ~has_pool, F.col("date").cast("string"))
        ),
    )

    resolved = joined.filter(has_stress)
    if metrics["largest_pool"]:
        pending = joined.filter(~has_stress & has_pool).drop("_stress")
        pending_keys = pending.select(*DISTRICT_MONTH).distinct()
        pooled = skew_join(history, pending_keys, DISTRICT_MONTH, "left_semi")
        if metrics["largest_pool"] <= group_row_limit:
            by_district = small_group_percentiles(
                pooled, DISTRICT_MONTH, measures, quantile
            )
        else:
            by_district = exact_percentiles(
                pooled,
                DISTRICT_MONTH,
                measures,
                quantile,
                group_row_limit=group_row_limit,
            )
        resolved = resolved.unionByName(
            join_stress(pending, by_district, DISTRICT_MONTH, "district")
        )
    if global_months := sorted(map(date.fromisoformat, metrics["global_months"])):
        pending = joined.filter(~has_stress & ~has_pool).drop("_stress")
        overall = percentiles_before(
            panel, global_months, measures, quantile, group_row_limit=group_row_limit
        )
        # Safe to broadcast: one row per target month.
        resolved = resolved.unionByName(
            join_stress(pending, F.broadcast(overall), ["date"], "global")
        )
    return resolved.select("*", "_stress.*").drop("_stress", "_pool")


def scenario_label(date_col: str) -> Column:
    """Return a label describing the forecast assumptions for the month in ``date_col``."""
    return F.format_string(SCENARIO_LABEL, F.date_format(date_col, "MMMM yyyy"))


def zero_outcomes(df: DataFrame) -> DataFrame:
    """Set any outcome columns present to 0, since future months have no outcomes yet."""
    return df.withColumns(
        {
            name: F.expr(f"CAST(0 AS {dtype})")
            for name, dtype in df.dtypes
            if name in _OUTCOME_COLUMNS
        }
    )


def build_future_rows(panel: DataFrame, months: Sequence[date]) -> DataFrame:
    """Build one row per circle and forecast month (``step`` 1, 2, ...), without history features.

    Scenario measures present in the panel are set to their stress values. District, attributes
    and other columns are carried forward from the circle's latest row, regardless of its age.
    """
    measures = [name for name in SCENARIO_MEASURES if name in panel.columns]
    latest_rows = zero_outcomes(
        get_latest_per_circle(panel).drop(
            "date", *measures, *CALENDAR_FEATURES, *HISTORY_FEATURES
        )
    )
    targets = latest_rows.select(
        "*", F.posexplode(month_array(months)).alias("step", "date")
    )
    scenario = with_stress_values(targets, panel, months, measures)
    labels = {
        "step": F.col("step") + 1,
        "timeperiod": format_period("date"),
        "forecast_scenario": scenario_label("date"),
    }
    return with_calendar_features(scenario.withColumns(labels), first_year(panel))


def build_stress_scenario(
    panel: DataFrame, month_count: int = 1, mode: HistoryMode = HistoryMode.CURRENT_ROW
) -> DataFrame:
    """Build scenario rows for the forecast months, extending the panel's history features."""
    future_rows = build_future_rows(panel, get_forecast_months(panel, month_count))
    return extend_history_features(future_rows, get_recent_history(panel), mode)


def forecast_input(
    training: DataFrame, mode: HistoryMode = HistoryMode.CURRENT_ROW
) -> DataFrame:
    """Build next month's model input: the training columns, a scenario label and ``earlier_rows``.

    ``earlier_rows`` counts the circle's preceding rows, capped at the rolling mean's six-row
    window. It lets live weather override the scenario values without rereading the history.
    """
    scenario = build_stress_scenario(training, mode=mode)
    return scenario.select(
        *map(quoted, training.columns), "forecast_scenario", "earlier_rows"
    )


def past_scenarios(panel: DataFrame, months: Sequence[date]) -> DataFrame:
    """Compute point-in-time stress values for each month, using only earlier rows."""
    districts = panel.select(
        "object_id", "district", F.add_months("date", 1).alias("known_from")
    )
    targets = as_of_months(districts, ["object_id"], "known_from", months)
    return with_stress_values(targets, panel, months).select(
        "date",
        "object_id",
        "district",
        "fallback_level",
        "basis_rows",
        *SCENARIO_MEASURES,
    )


def with_forecast_inputs(
    features: DataFrame, scenarios: DataFrame, mode: HistoryMode
) -> DataFrame:
    """Replace the inputs of historical rows with those a one-month-ahead forecast would have used.

    Weather comes from ``scenarios``, attributes come from the previous row, and outcomes are
    zeroed. Actual demand is kept as ``actual_kits``. ``features`` must be built with ``mode``.
    """
    circle_window = Window.partitionBy("object_id").orderBy("date")
    attribute_cols = ("district", *ATTRIBUTES, "population_density")
    lagged_cols = {name: F.lag(name).over(circle_window) for name in attribute_cols}
    df = with_earlier_row_count(features).withColumns(
        {**lagged_cols, "actual_kits": F.col(TARGET)}
    )
    stress = scenarios.select(
        *CIRCLE_MONTH, F.struct(*SCENARIO_MEASURES).alias("_stress")
    )
    overrides = {name: F.col(f"_stress.{name}") for name in SCENARIO_MEASURES}
    if mode == HistoryMode.CURRENT_ROW:
        overrides |= {"affected_population": F.lit(0.0), TARGET: F.lit(0).cast("long")}
    forecast_rows = override_current_values(
        df.join(stress, list(CIRCLE_MONTH)), overrides
    )
    return zero_outcomes(forecast_rows.drop("_stress"))


def build_circle_stress_calendar(panel: DataFrame) -> DataFrame:
    """Compute stress values per circle and calendar month. Each group has one row per year."""
    df = panel.withColumn("month", F.month("date"))
    return small_group_percentiles(
        df, ["object_id", "month"], SCENARIO_MEASURES, STRESS_QUANTILE
    )


def filter_next_calendar_month(records: DataFrame) -> DataFrame:
    """Filter raw records to the calendar month after the latest valid month, across all years."""
    next_month = F.add_months(last_month(get_valid_rows(records)), 1)
    return records.filter(F.month(period_start("timeperiod")) == F.month(next_month))


def compute_district_stress(records: DataFrame) -> DataFrame:
    """Compute next month's stress values per district, pooling the rows of its circles."""
    next_month = F.add_months(last_month(get_valid_rows(records)), 1).alias(
        "forecast_date"
    )
    same_month = clean_panel(filter_next_calendar_month(records))
    history = stage(
        same_month.select("district", next_month, "object_id", *SCENARIO_MEASURES)
    )
    keys = ["district", "forecast_date"]
    stress = exact_percentiles(history, keys, SCENARIO_MEASURES, STRESS_QUANTILE)
    circle_counts = history.groupBy(keys).agg(
        F.count_distinct("object_id").alias("circles")
    )
    return stress.join(circle_counts, keys).select(
        *keys, "basis_rows", "circles", *SCENARIO_MEASURES
    )


def compute_overall_stress(panel: DataFrame) -> DataFrame:
    """Compute stress values over the whole panel, returning one row per measure."""
    stress = exact_percentiles(panel, [], SCENARIO_MEASURES, STRESS_QUANTILE)
    unpivoted = stress.unpivot("basis_rows", list(SCENARIO_MEASURES), "measure", "p90")
    return unpivoted.select("measure", "basis_rows", "p90")


def compute_stress_demand(panel: DataFrame) -> DataFrame:
    """Compute a model-free forecast: each circle's P90 demand for the next calendar month."""
    months = get_forecast_months(panel)
    history = get_same_month_history(panel, months)
    demand = small_group_percentiles(history, ["object_id"], [TARGET], STRESS_QUANTILE)
    circles = get_latest_per_circle(panel).select("object_id", "district")
    # Round to 6 decimals first so floating-point error from interpolation can't affect .5 ties.
    kits = round_to_kits(F.round(F.coalesce(TARGET, F.lit(0.0)), 6))
    return circles.join(demand, "object_id", "left").select(
        "object_id",
        "district",
        F.explode(month_array(months)).alias("date"),
        kits.alias("predicted_kits"),
    )
