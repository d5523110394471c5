"""Boundary tests for allocation rules and error metrics."""

from datetime import date
from itertools import permutations

import pytest

from rationcast.operators import allocation, evaluation, playbook
from rationcast.queries import planning
from rationcast.queries.records_sql import LATEST_CIRCLE_RECORDS
from rationcast.queries.starting_points_sql import LATEST_PLAN
from rationcast.settings import AllocationPolicy
from tests.builders import make_df, collect_sorted
from tests.comparison import assert_same_rows, run_sql

JUNE = date(2026, 6, 1)


def make_district_plan(spark, kits, **options):
    rows = [(JUNE, f"D{i}", kit_count) for i, kit_count in enumerate(kits)]
    predictions_df = make_df(
        spark, "date date, district string, predicted_kits long", rows
    )
    return allocation.district_plan(predictions_df, **options)


def test_bounds_risk_levels_and_stock_use_half_even_rounding_on_doubles(spark):
    expected = [
        (0, 0, 28, "Low", 250, 0),
        (6, 0, 34, "Low", 250, 0),
        (250, 222, 278, "Low", 250, 0),
        (251, 223, 279, "Low", 250, 1),
        (507, 479, 535, "Medium", 250, 257),
        (730, 702, 758, "Medium", 255, 475),
        (750, 722, 778, "High", 262, 488),
        (2000, 1972, 2028, "High", 700, 1300),
    ]
    plan_df = make_district_plan(spark, [row[0] for row in expected], error_kits=27.944)
    columns = plan_df.columns[plan_df.columns.index("predicted_kits") : -2]
    assert collect_sorted(plan_df, *columns) == expected


@pytest.mark.parametrize(
    ("kits", "levels"),
    [
        ([0, 0], ["Low", "Low"]),
        ([0, 3], ["Low", "High"]),
        ([0, 6, 507], ["Low", "Low", "High"]),
    ],
)
def test_risk_level_is_relative_to_positive_totals(spark, kits, levels):
    assert [
        level
        for _, level in collect_sorted(
            make_district_plan(spark, kits), "district", "risk_level"
        )
    ] == levels


def test_policy_sets_stock_error_margin_and_action_text(spark):
    policy = AllocationPolicy(
        default_error_kits=5, default_stock_kits=10, shortage_action="Send"
    )
    plan_df = make_district_plan(spark, [20], policy=policy)
    columns = ["upper_bound_kits", "shortage_kits", "recommended_action"]
    assert collect_sorted(plan_df, *columns) == [(25, 10, "Send")]


def test_limited_surplus_partially_covers_one_district(spark):
    plan_df = make_df(
        spark,
        "district string, risk_level string, predicted_kits long, "
        "shortage_kits long, surplus_kits long",
        [
            ("A", "High", 90, 60, 0),
            ("B", "Medium", 80, 50, 0),
            ("C", "Medium", 70, 50, 0),
            ("D", "Low", 99, 99, 0),
            ("E", "Low", 0, 0, 100),
        ],
    )
    allocated_df = playbook.allocate_surplus(plan_df)
    assert collect_sorted(
        allocated_df,
        "place",
        "district",
        "granted_kits",
        "unmet_kits",
        "pool_left_kits",
    ) == [
        (1, "A", 60, 0, 40),
        (2, "B", 40, 10, 0),
        (3, "C", 0, 50, 0),
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_priority_ranking_respects_pareto_dominance(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    ranking = planning.priority_signals(spark, data_dir).toArrow()
    signals_sql = f"""
        SELECT district, predicted_kits, shortage_kits, inundation_pct, mean_rain, road_density
        FROM ({LATEST_PLAN}) LEFT JOIN (
            SELECT district, sum(road_length) / sum(rc_area) AS road_density
            FROM ({LATEST_CIRCLE_RECORDS}) WHERE road_length > 0 AND rc_area > 0 GROUP BY district
        ) USING (district) WHERE risk_level <> 'Low'"""
    assert_same_rows(ranking.drop_columns("place"), run_sql(signals_sql, data_dir))
    assert sorted(ranking["place"].to_pylist()) == list(range(1, len(ranking) + 1))

    def get_urgency_signals(row):
        values = [row[name] for name in ranking.column_names[1:5]]
        return [*values, -(row["road_density"] or float("inf"))]

    for left, right in permutations(ranking.to_pylist(), 2):
        if all(
            a >= b
            for a, b in zip(
                get_urgency_signals(left), get_urgency_signals(right), strict=True
            )
        ):
            assert left["place"] < right["place"]


def test_floating_point_noise_does_not_outweigh_real_signal_difference(spark):
    # Adjacent inundation values (C to B, B to A) are within tolerance; only C has more rain.
    signals = [
        ("A", 0.5 + 18e-10, 300.0),
        ("B", 0.5 + 9e-10, 300.0),
        ("C", 0.5, 300.0 + 1e-7),
    ]
    plan_df = make_df(
        spark, "district string, inundation_pct double, mean_rain double", signals
    )
    plan_df = plan_df.selectExpr(
        "*", "'High' AS risk_level", "9 AS predicted_kits", "0 AS shortage_kits"
    )
    circles_df = make_df(
        spark, "district string, road_length double, rc_area double", []
    )
    ranking_df = playbook.rank_by_signals(plan_df, circles_df)
    assert collect_sorted(ranking_df, "place", "district") == [
        (1, "C"),
        (2, "A"),
        (3, "B"),
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(0, 0.0), (0, 2.5), (10, 7.5), (20, 25.0)], (2.5, 3.062, 25.0, 0.8636, 2, 4)),
        ([(0, 0.0), (0, 0.0)], (0.0, 0.0, None, 1.0, 0, 2)),
        ([(4, 4.0), (4, 6.0)], (1.0, 1.414, 25.0, 0.0, 2, 2)),
        ([], (None, None, None, None, 0, 0)),
    ],
    ids=["ordinary", "constant and met", "constant and missed", "no rows"],
)
def test_computes_accuracy_metrics(spark, pairs, expected):
    rows = [(JUNE, *pair) for pair in pairs]
    scored_df = make_df(
        spark, "date date, kits_required long, clamped_kits double", rows
    )
    assert evaluation.compute_accuracy_metrics(scored_df).first()[:6] == expected
