"""Test queries on small synthetic inputs against hand-calculated results."""

from datetime import date, datetime
from functools import partial
from itertools import count

import pytest
from rationcast.queries import (
    accuracy,
    model_inputs,
    planning,
    records,
    scenarios,
    supply,
)
from rationcast.sources import outputs
from rationcast.sources.inputs import table_path
from tests.builders import collect_sorted, month, record, rewrite_table, write_tables

JAN, FEB, MAR, APR, MAY = (date(2025, month_num, 1) for month_num in range(1, 6))
_IDS = count()


def estimate(circle, period, kits, district="NORTH", **values):
    keys = {"object_id": circle, "district": district, "timeperiod": period}
    metadata = {"estimate_id": next(_IDS), "issued_at": datetime(2024, 1, 1)}
    return {**metadata, **keys, "estimated_kits": kits, **values}


def make_stock_count(warehouse_id, counted_at, kits, district="north"):
    metadata = {
        "count_id": next(_IDS),
        "counted_at": datetime.fromisoformat(counted_at),
    }
    return {
        **metadata,
        "warehouse_id": warehouse_id,
        "district": district,
        "current_stock_kits": kits,
    }


def bulletin(circle, issued_at, period, **values):
    metadata = {
        "bulletin_id": next(_IDS),
        "issued_at": datetime.fromisoformat(issued_at),
        "feed": "any",
    }
    return {**metadata, "object_id": circle, "forecast_date": month(period), **values}


def make_transport_link(from_district, to_district, is_open=True):
    endpoints = {"from_district": from_district, "to_district": to_district}
    return {"link_id": next(_IDS), **endpoints, "distance_km": 5, "is_open": is_open}


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a helper that runs a query on the given tables and returns its sorted rows."""
    return lambda query, **tables: collect_sorted(
        query(spark, write_tables(tmp_path / "data", **tables))
    )


@pytest.fixture
def stored(tmp_path, monkeypatch):
    """Redirect the queries' scratch output to a temporary directory and return its path."""
    for module in (model_inputs, planning):
        monkeypatch.setattr(
            module, "scratch_path", lambda _, label: f"{tmp_path}/{label}"
        )
    return tmp_path


def test_panel_gaps_finds_interior_and_trailing_gaps(answer):
    rows = [record(1, "a", "2025_01"), record(2, "a", "2025_04", district="south")]
    rows += [record(3, "b", "2025_05"), record(4, "a", "2025_02", district=None)]
    assert answer(records.panel_gaps, flood_records=rows) == [
        ("a", FEB, MAR, 2, "NORTH", False),
        ("a", MAY, MAY, 1, "SOUTH", True),
    ]


def test_district_history_excludes_circle_reassigned_by_revision(answer):
    rows = [
        record(n, circle, "2025_01", people=10, mean_rain=n)
        for n, circle in enumerate("abc")
    ]
    rows += [record(3, "c", "2025_01", district="SOUTH")]
    north_query = partial(records.district_history, district="NORTH")
    assert answer(north_query, flood_records=rows) == [("NORTH", JAN, 2, 0.5, 0, 4)]


def test_distinguishes_late_arrivals_from_revisions(answer):
    on_time = datetime(2025, 2, 28, 23, 59)
    late = datetime(2025, 3, 1)
    arrivals = [("a", 10, on_time), ("a", 50, late), ("b", 15, late)]
    arrivals += [("c", 4, on_time), ("c", 5, late)]
    rows = [
        record(record_id, circle, "2025_01", people=people, received_at=received_at)
        for record_id, (circle, people, received_at) in enumerate(arrivals)
    ]
    assert answer(records.late_revision_impact, flood_records=rows) == [
        (JAN, 3, 1, 1, 3, 14)
    ]


def test_bulletin_skill_is_grouped_by_lead_time_in_weeks(answer):
    forecasts = [("2025-02-16", 14.0), ("2025-02-22", 8.0), ("2025-03-02", 10.5)]
    bulletins = [
        bulletin("a", day, "2025_03", mean_rain=rain, max_rain=1.0)
        for day, rain in forecasts
    ]
    rows = [record(1, "a", "2025_03", mean_rain=10.0, max_rain=float("nan"))]
    assert answer(
        scenarios.bulletin_skill, flood_records=rows, weather_bulletins=bulletins * 2
    ) == [
        ("mean_rain", -1, 1, 10.5, 10.0, 0.5),
        ("mean_rain", 1, 2, 11.0, 10.0, 3.0),
    ]


def make_accuracy_inputs(kit_pairs):
    """Build input tables with a single-circle district for each (estimated, required) kit pair."""
    district_kits = [(f"D{index:02d}", *pair) for index, pair in enumerate(kit_pairs)]
    return {
        "partner_estimates": [
            estimate(name, "2025_01", kits, name) for name, kits, _ in district_kits
        ],
        "flood_records": [
            record(next(_IDS), name, "2025_01", district=name, people=5 * kits)
            for name, _, kits in district_kits
        ],
    }


def test_mae_band_coverage_uses_inclusive_bounds(answer):
    # Absolute errors are 0, 10, 12 and 18, so the MAE band is +/- 10 kits.
    tables = make_accuracy_inputs([(0, 0), (20, 30), (12, 0), (2, 20)])
    assert answer(accuracy.band_coverage, **tables) == [(JAN, 4, 1, 2, 1, 2, 1, 8)]


def test_predicted_top_ten_can_miss_highest_need_district(answer):
    tables = make_accuracy_inputs([(9, 1)] * 10 + [(9, 100), (0, 0)])
    assert answer(accuracy.top_need_hit_rate, **tables) == [
        (JAN, 10, 10, 9, 10, 109, 110)
    ]


def test_opening_stock_uses_counts_before_month_start(answer):
    estimates = [estimate("a", f"2025_0{month_num}", 400) for month_num in (1, 2, 3)]
    counts = [
        make_stock_count(1, "2025-01-01", 100),
        make_stock_count(2, "2025-01-20", 30),
    ]
    counts += [
        make_stock_count(1, "2025-02-01", 900),
        make_stock_count(2, "2025-02-10", 30, "south"),
    ]
    assert answer(
        supply.opening_stock_shortages, partner_estimates=estimates, stock_counts=counts
    ) == [
        (JAN, "NORTH", 400, 0, 250, 150, None),
        (FEB, "NORTH", 400, 2, 130, 270, JAN),
        (MAR, "NORTH", 400, 1, 900, 0, FEB),
    ]


def test_replay_carries_over_stock_but_not_unmet_demand(answer):
    estimates = [
        estimate("a", f"2025_0{n}", kits) for n, kits in ((1, 300), (4, 80), (5, 9))
    ]
    people_by_period = {"2024_12": 5000, "2025_01": 500, "2025_02": 1300, "2025_04": 50}
    rows = [
        record(next(_IDS), "a", period, people=people)
        for period, people in people_by_period.items()
    ]
    replayed = answer(
        supply.replay_prepositioning, partner_estimates=estimates, flood_records=rows
    )
    assert [(policy, *values) for policy, _, *values in replayed] == [
        ("lower", JAN, 50, 100, 250, 0, 100, 0, 150),
        ("lower", FEB, 0, 260, 150, 0, 150, 110, 0),
        ("lower", APR, 0, 10, 0, 0, 0, 10, 0),
        ("predicted", JAN, 300, 100, 250, 50, 100, 0, 200),
        ("predicted", FEB, 0, 260, 200, 0, 200, 60, 0),
        ("predicted", APR, 80, 10, 0, 80, 10, 0, 70),
        ("upper", JAN, 550, 100, 250, 300, 100, 0, 450),
        ("upper", FEB, 0, 260, 450, 0, 260, 0, 190),
        ("upper", APR, 330, 10, 190, 140, 10, 0, 320),
    ]


def test_stock_decreases_and_increases_are_not_netted(answer):
    counts = [
        make_stock_count(1, "2025-01-30", 500),
        make_stock_count(1, "2025-02-03 08:00", 999),
    ]
    counts += [
        make_stock_count(1, "2025-02-03 08:00", 400),
        make_stock_count(1, "2025-02-03 17:00", 450),
    ]
    counts += [
        make_stock_count(1, "2025-02-20", -1),
        make_stock_count(1, "2025-04-01", 430, " south"),
    ]
    counts += [make_stock_count(2, "2025-02-01", 70)]
    rows = [record(1, "a", "2025_02", people=300), record(2, "a", "2025_03", people=5)]
    assert answer(
        supply.stock_drawdown_vs_demand, stock_counts=counts * 2, flood_records=rows
    ) == [
        ("NORTH", FEB, 1, 100, 50, 60, -40),
        ("NORTH", MAR, 0, None, None, 1, None),
        ("SOUTH", APR, 1, 20, 0, None, None),
    ]


def test_readiness_uses_only_live_values_and_previous_month_readings(answer):
    readings = {"mean_rain": 0.0, "inundation_pct": 0.1, "riverlevel_mean": 4.0}
    rows = [record(1, "a", "2025_02", **readings), record(2, "b", "2025_02")]
    rows += [record(3, "c", "2025_01", district="SOUTH", **readings)]
    bulletins = [
        bulletin(circle, "2025-02-20", "2025_03", riverlevel_mean=5.5)
        for circle in "abc"
    ]
    bulletins += [bulletin("b", "2025-02-20", "2025_03", mean_rain=1.0)]
    bulletins += [bulletin("c", "2025-02-20", "2025_04", mean_rain=1.0)]
    links = [
        make_transport_link("north", "east"),
        make_transport_link("EAST", "NORTH"),
        make_transport_link("south", "south"),
    ]
    assert answer(
        supply.cycle_input_readiness,
        flood_records=rows,
        weather_bulletins=bulletins,
        stock_counts=[make_stock_count(1, "2025-01-01", 0)],
        transport_links=[*links, make_transport_link("north", "south", is_open=None)],
    ) == [
        ("NORTH", MAR, 2, 2, 1, 1, 1.5, 1, 1, "", True),
        (
            "SOUTH",
            MAR,
            1,
            0,
            0,
            0,
            None,
            0,
            0,
            "rainfall,inundation,river,stock,transport",
            False,
        ),
    ]


def test_invalid_estimates_are_quarantined_with_reason(spark, answer, stored):
    estimates = [estimate("a", "2025_01", 2.5), estimate("a", "2025_13", 7)]
    estimates += [estimate(" ", "2025_01", 8)]
    assert [
        row[-1]
        for row in answer(planning.finalize_estimates, partner_estimates=estimates)
    ] == [2]
    quarantine_df = spark.read.parquet(f"{stored}/quarantine")
    expected = [(7, "bad_timeperiod"), (8, "missing_object_id")]
    assert collect_sorted(quarantine_df, "estimated_kits", "reason") == expected


def test_fitted_values_are_persisted_and_use_only_training_months(
    spark, answer, stored
):
    rows = [
        record(n, "ab"[n % 2], f"2024_0{n}", mean_rain=float(n * n))
        for n in (1, 2, 3, 4)
    ]
    rows += [
        record(n, "c", f"2025_0{n}", district="SOUTH", mean_rain=99.0)
        for n in range(5, 10)
    ]
    answer(model_inputs.impute_median, flood_records=rows)
    medians = outputs.read_document(spark, f"{stored}/medians")
    assert (medians["mean_rain"], medians["water"]) == (6.5, 0)
    answer(model_inputs.impute_mode, flood_records=rows)
    modes = outputs.read_document(spark, f"{stored}/modes")
    assert modes == {"district": "NORTH", "object_id": "a"}
    answer(model_inputs.one_hot_categories, flood_records=rows)
    assert collect_sorted(
        spark.read.parquet(f"{stored}/categories"), "slot", "feature", "train_rows"
    ) == [
        (51, "cat__district_NORTH", 4),
        (52, "cat__object_id_a", 2),
        (53, "cat__object_id_b", 2),
    ]


def test_allows_missing_optional_columns_and_preserves_extra_columns(spark, tmp_path):
    def alter_schema(table):
        return table.drop_columns(["dtname", "roads"]).append_column(
            "boats (no.)", [[" 7 "]]
        )

    data_dir = write_tables(
        tmp_path, flood_records=[record(1, "a", "2025_01", people=9)]
    )
    rewrite_table(data_dir, "flood_records", alter_schema)
    training_df = records.prepare_training_table(spark, data_dir)
    columns = ["kits_required", "dtname", "roads", "`boats (no.)`"]
    assert collect_sorted(training_df, *columns) == [(2, None, 0, 7)]
