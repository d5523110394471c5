"""Check whether each district has the inputs that the next planning cycle needs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rationcast.columns import RECORD_VERSION
from rationcast.functions.months import month_array
from rationcast.functions.numbers import finite_number
from rationcast.operators import bulletins
from rationcast.operators.latest import keep_latest
from rationcast.operators.panel import get_valid_rows
from rationcast.operators.scenario import get_forecast_months
from rationcast.sources.workspace import stage

# Maps each input to the count column that is 0 when a district is missing that input.
_INPUT_COUNTS = {
    "rainfall": "rain_circles",
    "inundation": "inundation_circles",
    "river": "river_circles",
    "stock": "warehouses",
    "transport": "open_neighbours",
}
_WEATHER_MEASURES = ("mean_rain", "inundation_pct", "riverlevel_mean")


def assess_input_readiness(
    records: DataFrame, weather: DataFrame, warehouses: DataFrame, roads: DataFrame
) -> DataFrame:
    """Report each district's input coverage, ``missing_inputs`` and ``ready`` for the forecast month.

    A cycle still runs with missing inputs, falling back to zeros and assumed stock. This shows where.
    """
    road_endpoints = roads.filter(F.col("a") != F.col("b")).select(
        F.explode(F.array("a", "b"))
    )
    coverage_tables = [
        _compute_weather_coverage(records, weather),
        warehouses.groupBy("district").agg(F.count("*").alias("warehouses")),
        road_endpoints.toDF("district")
        .groupBy("district")
        .agg(F.count("*").alias("open_neighbours")),
    ]
    coverage = reduce(lambda acc, df: acc.join(df, "district", "left"), coverage_tables)
    missing_inputs = (
        F.when(F.col(column) == 0, name) for name, column in _INPUT_COUNTS.items()
    )
    return (
        coverage.fillna(0, list(_INPUT_COUNTS.values()))
        .withColumn("missing_inputs", F.concat_ws(",", *missing_inputs))
        .withColumn("ready", F.col("missing_inputs") == "")
    )


def _compute_weather_coverage(records: DataFrame, weather: DataFrame) -> DataFrame:
    """Count circles with a current forecast or a prior-month observation; the river trend needs both."""
    latest_records = keep_latest(
        get_valid_rows(records), ["object_id"], ["date", *RECORD_VERSION]
    )
    readings = F.struct(
        *(finite_number(name).alias(name) for name in _WEATHER_MEASURES)
    )
    latest_readings = stage(
        latest_records.select("object_id", "district", "date", readings.alias("seen"))
    )
    months = get_forecast_months(latest_readings)
    forecasts = bulletins.current_forecasts(bulletins.about(weather, months))

    circles = latest_readings.withColumn("coming", F.explode(month_array(months))).join(
        forecasts.select("object_id", F.struct(*_WEATHER_MEASURES).alias("live")),
        "object_id",
        "left",
    )
    observed = F.when(F.add_months("date", 1) == F.col("coming"), F.col("seen"))
    forecast = F.col("live")
    river_level_change = forecast["riverlevel_mean"] - observed["riverlevel_mean"]
    rain, inundation = (
        F.coalesce(forecast[name], observed[name]) for name in _WEATHER_MEASURES[:2]
    )
    return circles.groupBy("district", F.col("coming").alias("date")).agg(
        F.count("*").alias("circles"),
        F.count(rain).alias("rain_circles"),
        F.count(inundation).alias("inundation_circles"),
        F.count(river_level_change).alias("river_circles"),
        F.avg(river_level_change).alias("river_trend"),
    )
