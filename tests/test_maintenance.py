"""Tests for jobs that update or validate persisted tables."""

from datetime import date, datetime

import pytest

from rationcast.columns import RECORD_VERSION
from rationcast.operators import allocation, features
from rationcast.plans import dashboard, partner_plans
from rationcast.plans.layout import Layout
from rationcast.plans.refresh import refresh_training_table
from rationcast.settings import NO_SCENARIO_LABEL, HistoryMode
from rationcast.sources import outputs
from tests.builders import make_df, make_input_df, collect_sorted, record
from tests.comparison import assert_same_rows

JUNE = date(2026, 6, 1)
EXISTING_RECORDS = [
    record(n, "ab"[n % 2], f"2025_{n + 1:02d}", people=10 * n) for n in range(10)
]


def read_current_version(spark, path):
    return spark.read.parquet(outputs.current_version(spark, path).path)


@pytest.mark.parametrize(
    ("arrivals", "statuses", "written"),
    [
        ([record(20, "a", "2025_07", people=999)], [("revised", 12)], 2),
        ([record(20, "a", "2025_08", people=999)], [("new", None)], 2),
        ([record(20, "a", "2025_07", received_at=datetime(2025, 8, 1))], [], 0),
        ([record(20, "c", "2024_12")], [("new", None)], 11),
    ],
    ids=["revision", "late month", "outdated version", "earlier year"],
)
def test_incremental_refresh_matches_full_rebuild_and_writes_only_changes(
    spark, tmp_path, arrivals, statuses, written
):
    path = str(tmp_path)
    centroids_df = make_input_df(spark, "district_centroids", [])
    existing_df, new_df = (
        make_input_df(spark, "flood_records", rows)
        for rows in (EXISTING_RECORDS, arrivals)
    )
    refresh_training_table(existing_df, centroids_df, path)
    refreshed_df = refresh_training_table(new_df, centroids_df, path)

    assert (
        collect_sorted(
            refreshed_df.filter("status <> 'kept'"), "status", "previous_kits"
        )
        == statuses
    )
    assert read_current_version(spark, path).count() == written
    rebuilt_df = features.training_table(existing_df.union(new_df), centroids_df)
    assert_same_rows(
        refreshed_df.drop(*RECORD_VERSION).select(*rebuilt_df.columns), rebuilt_df
    )


def test_replaying_same_records_writes_no_rows(spark, tmp_path):
    existing_df = make_input_df(spark, "flood_records", EXISTING_RECORDS)
    sources = existing_df, make_input_df(spark, "district_centroids", [])
    refresh_training_table(*sources, str(tmp_path))
    refresh_training_table(*sources, str(tmp_path))
    assert read_current_version(spark, str(tmp_path)).isEmpty()


def test_refresh_preserves_past_only_features_and_rejects_mode_mismatch(
    spark, tmp_path
):
    path = str(tmp_path)
    centroids_df = make_input_df(spark, "district_centroids", [])
    existing_df, new_df = (
        make_input_df(spark, "flood_records", rows)
        for rows in (EXISTING_RECORDS[:6], EXISTING_RECORDS[6:])
    )
    refresh_training_table(existing_df, centroids_df, path, HistoryMode.PAST_ONLY)
    refreshed_df = refresh_training_table(
        new_df, centroids_df, path, HistoryMode.PAST_ONLY
    )
    rebuilt_df = features.training_table(
        existing_df.union(new_df), centroids_df, HistoryMode.PAST_ONLY
    )
    assert_same_rows(refreshed_df.select(*rebuilt_df.columns), rebuilt_df)
    with pytest.raises(features.HistoryModeError, match="has past_only"):
        refresh_training_table(new_df, centroids_df, path)


def make_district_plan(spark, *districts):
    schema = "date date, district string, predicted_kits long, mean_rain double"
    return allocation.district_plan(
        make_df(spark, schema, [(JUNE, *row) for row in districts])
    )


def test_republish_syncs_table_with_plan_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "plans")
    changes_path = str(tmp_path / "changes")
    table = partner_plans.plan_table(spark, path)
    table.replace(
        make_district_plan(
            spark, ("A", 10, 1.0), ("B", 0, 1.0), ("C", 0, 1.0), ("D", 0, 1.0)
        )
    )
    revised_df = make_district_plan(
        spark, ("A", 10, 1.0), ("B", 0, 2.0), ("C", 0, 1.0), ("E", 90, 1.0)
    )

    changes_df = partner_plans.republish(revised_df, path, changes_path)
    assert collect_sorted(
        changes_df, "district", "change_type", "old_risk_level", "new_risk_level"
    ) == [
        ("A", "changed", "High", "Low"),
        ("D", "removed", "Low", None),
        ("E", "added", None, "High"),
    ]
    assert_same_rows(table.read(), revised_df)
    assert collect_sorted(read_current_version(spark, path), "district") == [
        ("A",),
        ("B",),
        ("D",),
        ("E",),
    ]

    assert partner_plans.republish(revised_df, path, changes_path).isEmpty()
    assert outputs.current_version(spark, path).number == 2
    assert outputs.current_version(spark, changes_path).number == 1


def test_validation_reports_data_quality_failures_without_raising(spark, tmp_path):
    layout = Layout.under(str(tmp_path))
    records_df = make_input_df(
        spark,
        "flood_records",
        [EXISTING_RECORDS[0], EXISTING_RECORDS[0], record(5, None, None)],
    )
    with pytest.raises(outputs.MissingOutputError, match="training_table"):
        dashboard.validate(records_df, layout)

    rows = [("a", "NORTH", JUNE, 1), ("a", "NORTH", JUNE, 2), ("b", None, JUNE, 3)]
    schema = "object_id string, district string, date date, kits_required long"
    outputs.publish_parquet(make_df(spark, schema, rows), layout.training_table)
    plan_df = make_df(
        spark,
        "district string, predicted_kits long",
        [("A", -1), ("B", None), ("C", 0)],
    )
    outputs.publish_csv(plan_df, layout.district_plan)
    assert collect_sorted(dashboard.validate(records_df, layout, minimum_rows=2)) == [
        ("plan_bad_predictions", 2, False),
        ("plan_columns", 4, False),
        ("source_rejected_rows", 1, False),
        ("source_repeated_keys", 1, False),
        ("training_columns", 1, False),
        ("training_null_keys", 1, False),
        ("training_repeated_keys", 1, False),
        ("training_rows", 3, True),
    ]


def test_dashboard_requires_only_district_plan(spark, tmp_path):
    layout = Layout.under(str(tmp_path))
    with pytest.raises(outputs.MissingOutputError, match="district_plan"):
        dashboard.refresh_dashboard(spark, layout)

    estimate = {
        "estimate_id": 1,
        "object_id": "a",
        "district": "x",
        "timeperiod": "2026_06",
    }
    estimates_df = make_input_df(
        spark, "partner_estimates", [{**estimate, "estimated_kits": 300.0}]
    )
    partner_plans.publish_plan(
        estimates_df, make_input_df(spark, "district_centroids", []), layout
    )
    summary_df = dashboard.refresh_dashboard(spark, layout)
    assert collect_sorted(summary_df) == [(JUNE, 1, 300, 50, 1, "X", None, None, 0, 0)]
    points_df = outputs.read_parquet(spark, f"{layout.dashboard}/map_points")
    assert collect_sorted(points_df, "lat", "lon", "bubble_size") == [(26.2, 92.6, 300)]
    labels_df = outputs.read_parquet(spark, f"{layout.dashboard}/scenario_labels")
    assert collect_sorted(labels_df) == [
        (JUNE, NO_SCENARIO_LABEL, allocation.ESTIMATE_NOTE)
    ]


def test_dashboard_filters_apply_to_all_sections_but_not_scenario_label(
    spark, tmp_path
):
    layout = Layout.under(str(tmp_path))
    may = date(2026, 5, 1)
    with pytest.raises(outputs.MissingOutputError, match="district_plan"):
        dashboard.build_dashboard_view(spark, layout)

    columns = (
        "object_id",
        "district",
        "timeperiod",
        "forecast_scenario",
        "estimated_kits",
    )
    rows = [("a", "A", "2026_05", "wet", 900), ("b", "B", "2026_05", "dry", 300)]
    rows += [("c", "C", "2026_05", "dry", 0), ("a", "A", "2026_06", None, 1)]
    estimates_df = make_input_df(
        spark, "partner_estimates", [dict(zip(columns, row)) for row in rows]
    )
    partner_plans.publish_plan(
        estimates_df, make_input_df(spark, "district_centroids", []), layout
    )

    def collect_view(**filters):
        view_df = dashboard.build_dashboard_view(spark, layout, **filters)
        return collect_sorted(
            view_df,
            "section",
            "place",
            "district",
            "forecast_scenario",
            "predicted_kits",
        )

    ranked_rows = [(1, "B", None, 300), (2, "C", None, 0)]
    assert collect_view(districts=["C", "B"], month=may) == [
        *(
            (section, *row)
            for section in ("map", "table", "top")
            for row in ranked_rows
        ),
        ("totals", 1, None, "wet", 300),
    ]
    assert collect_view(districts=[], month=may) == [("totals", 1, None, "wet", 0)]
    assert collect_view(risk_levels=[]) == [("totals", 1, None, NO_SCENARIO_LABEL, 0)]
