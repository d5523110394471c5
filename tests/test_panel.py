"""Tests for cleaning rules and history features, on cases small enough to verify by hand."""

from datetime import date, datetime

import pytest

from rationcast.operators import features, panel
from rationcast.settings import HistoryMode
from rationcast.sources import schemas
from tests.builders import make_input_df, collect_sorted, record
from tests.comparison import assert_same_rows


def records(spark, *rows):
    return make_input_df(spark, "flood_records", rows)


def test_only_finite_decimals_are_parsed_as_numbers(spark):
    # Synthetic dirty values typical of manual data entry.
    expected = {
        " 7 ": 7,
        "+7": 7,
        "7.5": 7.5,
        "1.20e+03": 1200,
        ".5": 0.5,
        "5.": 5,
        "-4": -4,
    }
    expected |= dict.fromkeys(
        ["1,000", "NaN", "inf", "1e999", "1d", "12f", "0x1F", "", None], 0
    )
    rows = [
        record(n, f"c{n:02d}", "2025_01", people=text)
        for n, text in enumerate(expected)
    ]
    cleaned_df = panel.clean_panel(records(spark, *rows))
    actual = collect_sorted(cleaned_df, "record_id", "population_affected_total")
    assert actual == list(enumerate(expected.values()))


def test_rejected_rows_report_first_applicable_reason(spark):
    df = records(
        spark,
        record(1, "\N{NO-BREAK SPACE}", "never", district=None),
        record(2, "a", "never", district="\t"),
        record(3, "a", "2021_13"),
        record(4, "a", "2021_04\n"),
        record(5, "a", None),
        record(6, "a", "2021-04", district="\t north "),
    )
    assert collect_sorted(panel.get_rejected_rows(df), "record_id", "reason") == [
        (1, "missing_object_id"),
        (2, "missing_district"),
        *((record_id, "bad_timeperiod") for record_id in (3, 4, 5)),
    ]
    assert collect_sorted(panel.clean_panel(df), "district", "date") == [
        ("NORTH", date(2021, 4, 1))
    ]


def test_deduplication_keeps_latest_version_and_breaks_ties_by_id(spark):
    df = records(
        spark,
        record(9, "a", "2025_01", received_at=datetime(2025, 2, 1)),
        record(1, "a", "2025-01"),
        record(2, "a", "2025_01"),
        record(2, "a", "2025_01"),
        record(3, "a", "2025_01", district=None),
    )
    assert collect_sorted(panel.clean_panel(df), "record_id") == [(2,)]


def test_density_is_zero_for_null_or_non_positive_areas(spark):
    rows = [
        record(n, f"c{n}", "2025_01", sum_population=100.0, rc_area=area)
        for n, area in enumerate([4.0, 0.0, -1.0, None])
    ]
    densities = collect_sorted(
        panel.clean_panel(records(spark, *rows)), "record_id", "population_density"
    )
    assert densities == [(0, 25), (1, 0), (2, 0), (3, 0)]


@pytest.fixture
def series(spark):
    """Return seven monthly records for one circle, with a gap before the last."""
    periods = [
        "2021_09",
        "2021_10",
        "2021_11",
        "2021_12",
        "2022_01",
        "2022_02",
        "2022_07",
    ]
    people = [0, 11, 30, -4, 56, 15, 26]
    pairs = enumerate(zip(periods, people, strict=True))
    return records(
        spark, *(record(n, "a", period, people=count) for n, (period, count) in pairs)
    )


def test_history_windows_are_row_based_and_include_current_row(series):
    table = features.build_feature_table(series).orderBy("date").toArrow().to_pydict()
    assert table["kits_required"] == [0, 3, 6, 0, 12, 3, 6]
    assert table["kits_lag_1"] == [0, 0, 3, 6, 0, 12, 3]
    assert table["kits_rolling_3"] == pytest.approx([0, 1.5, 3, 3, 6, 5, 7])
    assert table["kits_rolling_6"] == pytest.approx([0, 1.5, 3, 2.25, 4.2, 4, 5])
    assert table["time_index"] == [9, 10, 11, 12, 13, 14, 19]
    assert table["is_monsoon"] == [1, 0, 0, 0, 0, 0, 1]


def test_past_only_history_excludes_current_target(series):
    table = (
        features.build_feature_table(series, HistoryMode.PAST_ONLY)
        .orderBy("date")
        .toArrow()
    )
    assert table["kits_rolling_3"].to_pylist() == pytest.approx([0, 0, 1.5, 3, 3, 6, 5])


def test_early_deduplication_of_skewed_circle_preserves_features(series):
    duplicated_df = series.union(series).union(series)
    features_df = features.build_feature_table(duplicated_df, circle_row_limit=10)
    assert_same_rows(features_df, features.build_feature_table(series))


def test_training_table_has_declared_schema_and_default_coordinates(spark, series):
    df = features.training_table(series, make_input_df(spark, "district_centroids", []))
    assert df.schema.simpleString() == schemas.TRAINING_TABLE.simpleString()
    assert [field.name for field in df.schema if field.metadata] == list(
        features.OUTCOME_MEANS
    )
    assert set(collect_sorted(df, "latitude", "longitude")) == {(26.2, 92.6)}
