"""Tests for stress scenario fallback levels, live overrides and historical backfills."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from rationcast.columns import NUMERIC_INPUTS
from rationcast.functions.months import month_array
from rationcast.operators import features, scenario
from rationcast.operators.panel import get_latest_per_circle
from rationcast.plans import backfill
from rationcast.queries import starting_points
from rationcast.settings import HistoryMode
from rationcast.sources import outputs, schemas
from rationcast.sources.workspace import stage
from tests.builders import make_input_df, collect_sorted, month, record
from tests.comparison import assert_same_rows

RAINFALL_ROWS = [
    ("a", "NORTH", "2021_06", 10),
    ("a", "NORTH", "2022_06", 20),
    ("a", "NORTH", "2023_06", 40),
    ("a", "NORTH", "2024_05", 1),
    ("b", "NORTH", "2023_06", 100),
    ("b", "NORTH", "2024_05", 2),
    ("c", "NORTH", "2024_05", 3),
    ("d", "SOUTH", "2024_04", 4),
]


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        record(
            n,
            circle,
            period,
            district=district,
            mean_rain=rain,
            people=50,
            road_length=n,
        )
        for n, (circle, district, period, rain) in enumerate(RAINFALL_ROWS)
    ]
    centroids_df = make_input_df(spark, "district_centroids", [])
    return stage(
        features.training_table(
            make_input_df(spark, "flood_records", rows), centroids_df
        )
    )


@pytest.fixture(scope="module")
def forecast(training):
    return stage(scenario.forecast_input(training))


def test_stress_scenario_falls_back_from_circle_to_district_to_global(training):
    stress_df = scenario.build_stress_scenario(training)
    assert collect_sorted(
        stress_df, "object_id", "fallback_level", "basis_rows", "mean_rain"
    ) == [
        ("a", "circle", 3, pytest.approx(36)),
        ("b", "circle", 1, pytest.approx(100)),
        ("c", "district", 4, pytest.approx(82)),
        ("d", "global", 8, pytest.approx(58)),
    ]


def test_stress_values_are_unchanged_when_districts_exceed_row_limit(
    spark, awkward_dir
):
    panel_df = starting_points.stage_panel(spark, awkward_dir, "mean_rain", "water")
    months = [month("2025_06"), month("2026_06")]
    circles_df = get_latest_per_circle(panel_df).select("object_id", "district")
    targets_df = circles_df.withColumn("date", F.explode(month_array(months)))

    def compute_stress_values(**kwargs):
        return scenario.with_stress_values(
            targets_df, panel_df, months, ["mean_rain", "water"], **kwargs
        )

    baseline_df = compute_stress_values()
    assert set(collect_sorted(baseline_df, "fallback_level")) == {
        ("circle",),
        ("district",),
        ("global",),
    }
    assert collect_sorted(compute_stress_values(group_row_limit=5)) == collect_sorted(
        baseline_df
    )


def test_forecast_input_carries_attributes_forward_and_zeroes_outcome(forecast):
    assert forecast.schema.simpleString() == schemas.FORECAST_INPUT.simpleString()
    assert features.get_history_mode(forecast) == "current_row"
    assert collect_sorted(forecast, "object_id", "road_length") == [
        ("a", 3),
        ("b", 5),
        ("c", 6),
        ("d", 7),
    ]
    constant_columns = [
        "date",
        "timeperiod",
        "time_index",
        "population_affected_total",
        "kits_lag_1",
    ]
    assert set(collect_sorted(forecast, *constant_columns)) == {
        (date(2024, 6, 1), "2024_06", 42, 0, 10)
    }


@pytest.mark.parametrize("mode", HistoryMode)
def test_replayed_month_matches_point_in_time_forecast_inputs(spark, awkward_dir, mode):
    records_df = starting_points.records(spark, awkward_dir)
    last_month = month("2026_05")
    features_df = stage(features.build_feature_table(records_df, mode))
    replayed_df = scenario.with_forecast_inputs(
        features_df, scenario.past_scenarios(features_df, [last_month]), mode
    )
    as_of_df = scenario.build_stress_scenario(
        features_df.filter(F.col("date") < last_month), mode=mode
    )
    expected_df = as_of_df.join(features_df, ["object_id", "date"], "left_semi")
    columns = ["object_id", "district", *NUMERIC_INPUTS]
    assert_same_rows(replayed_df.select(*columns), expected_df.select(*columns))


def test_interrupted_backfill_resumes_and_redo_overwrites_one_month(
    spark, training, tmp_path, monkeypatch
):
    archive_dir = str(tmp_path)
    first_month = month("2023_06")
    months = [first_month, month("2024_04"), month("2024_05")]

    def get_version_numbers():
        versions = (
            outputs.current_version(spark, backfill.month_path(archive_dir, m))
            for m in months
        )
        return [version and version.number for version in versions]

    def fail_on_second_batch(panel_df, batch):
        if first_month not in batch:
            raise InterruptedError
        return scenario.past_scenarios(panel_df, batch)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "past_scenarios", fail_on_second_batch)
        backfill.backfill_scenarios(
            training, archive_dir, first_month, months_per_pass=2
        )
    assert get_version_numbers() == [1, 1, None]

    backfilled_df = backfill.backfill_scenarios(training, archive_dir, first_month)
    assert get_version_numbers() == [1, 1, 1]
    assert backfilled_df.count() == 6
    assert_same_rows(
        backfill.backfill_scenarios(
            training, archive_dir, first_month, redo=[first_month]
        ),
        backfilled_df,
    )
    assert get_version_numbers() == [2, 1, 1]


def test_backfill_of_first_panel_month_is_empty(training, tmp_path):
    first_month_df = training.filter(F.col("date") == month("2021_06"))
    assert backfill.backfill_scenarios(
        first_month_df, str(tmp_path), month("2021_01")
    ).isEmpty()
