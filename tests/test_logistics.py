"""Tests for routes, components and shipments against all-pairs shortest paths in plain Python."""

import math
from collections import Counter, defaultdict
from itertools import pairwise, product
from random import Random

import pytest

from rationcast.operators.graph import (
    find_connected_components,
    build_move_table,
    find_nearest_origin,
)
from rationcast.operators.logistics import build_transfer_plan
from rationcast.queries import starting_points_sql, supply, supply_sql
from tests.builders import make_df, collect_sorted
from tests.comparison import run_sql

LINK_SCHEMA = "a string, b string, km int"


def all_pairs_shortest_distances(edges, extra_nodes=()) -> dict[tuple[str, str], float]:
    nodes = {endpoint for a, b, _ in edges for endpoint in (a, b)} | set(extra_nodes)
    dist = defaultdict(lambda: math.inf, {(node, node): 0 for node in nodes})
    for a, b, length in edges:
        dist[a, b] = dist[b, a] = min(dist[a, b], length)
    for via, a, b in product(nodes, repeat=3):
        dist[a, b] = min(dist[a, b], dist[a, via] + dist[via, b])
    return dist


@pytest.fixture
def tangle() -> list[tuple[str, str, int]]:
    """Build a shuffled path, a star and random edges (self-loops, parallel edges, zero weights)."""
    rng = Random(2)
    names = rng.sample([f"n{i:02d}" for i in range(70)], 70)
    edges = [(a, b, rng.randint(0, 2)) for a, b in pairwise(names[:25])]
    edges += [(names[25], name, 1) for name in names[26:40]]
    return edges + [
        (*rng.choices(names[38:], k=2), rng.randint(0, 3)) for _ in range(28)
    ]


def test_nearest_origin_breaks_ties_by_name_before_and_after_origin_removal(
    spark, tangle, many_partitions
):
    names = [tangle[25][1], tangle[0][0], tangle[26][1], "island"]
    dist = all_pairs_shortest_distances(tangle, names)
    routes_df = None
    moves = build_move_table(
        make_df(spark, LINK_SCHEMA, tangle), make_df(spark, "node string", zip(names))
    )
    for origins in (names, names[1:]):
        nearest = {
            node: min((dist[origin, node], origin) for origin in origins)
            for node, _ in list(dist)
        }
        routes_df = find_nearest_origin(
            moves, make_df(spark, "node string", zip(origins)), routes_df
        )
        assert collect_sorted(routes_df, "node", "origin", "route_km") == sorted(
            (node, origin, length)
            for node, (length, origin) in nearest.items()
            if length < math.inf
        )


def test_connected_components_are_labeled_by_smallest_node(
    spark, tangle, many_partitions
):
    dist = all_pairs_shortest_distances(tangle, ["island"])
    nodes = sorted({node for node, _ in dist})
    components_df = find_connected_components(
        make_df(spark, LINK_SCHEMA, tangle), make_df(spark, "node string", zip(nodes))
    )
    assert collect_sorted(components_df) == [
        (a, min(b for b in nodes if dist[a, b] < math.inf)) for a in nodes
    ]


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def region(request):
    """Return a data directory, its plan with counted stock by district, and all road distances."""
    data_dir = request.getfixturevalue(request.param)
    rows = run_sql(supply_sql.PLAN_WITH_COUNTED_STOCK, data_dir).to_pylist()
    plan = {row["district"]: row for row in rows}
    roads = [
        tuple(road.values())
        for road in run_sql(supply_sql.OPEN_ROADS, data_dir).to_pylist()
    ]
    return data_dir, plan, all_pairs_shortest_distances(roads, plan)


def test_each_district_with_shortage_is_assigned_nearest_source(spark, region):
    data_dir, plan, dist = region
    sources = [name for name, row in plan.items() if row["surplus_kits"] > 0]
    expected = []
    for name, row in plan.items():
        if row["shortage_kits"] > 0:
            length, source = min((dist[source, name], source) for source in sources)
            surplus = plan[source]["surplus_kits"]
            nearest = (
                (source, length, surplus) if length < math.inf else (None, None, None)
            )
            expected.append((name, row["shortage_kits"], *nearest))
    assert collect_sorted(supply.nearest_surplus_source(spark, data_dir)) == sorted(
        expected
    )


def assert_feasible_and_maximal(shipments_df, plan, stock_counts, dist):
    """Assert shipments fit supply and demand, use shortest routes and maximize component flow."""
    warehouses = {row["warehouse_id"]: row for row in stock_counts}
    withdrawn = Counter()
    sent = Counter()
    received = Counter()
    for shipment in shipments_df.collect():
        source = shipment.from_district
        destination = shipment.to_district
        assert shipment.kits > 0
        assert warehouses[shipment.warehouse_id]["district"] == source
        assert shipment.route_km == dist[source, destination]
        withdrawn[shipment.warehouse_id] += shipment.kits
        sent[source] += shipment.kits
        received[destination] += shipment.kits

    assert withdrawn
    assert all(
        kits <= warehouses[warehouse_id]["current_stock_kits"]
        for warehouse_id, kits in withdrawn.items()
    )
    demand = {
        d: row["shortage_kits"] * (row["risk_level"] == "High")
        for d, row in plan.items()
    }
    for name, row in plan.items():
        assert sent[name] <= row["surplus_kits"]
        assert received[name] <= demand[name]
        component = [other for other in plan if dist[name, other] < math.inf]
        max_flow = min(
            sum(plan[d]["surplus_kits"] for d in component),
            sum(demand[d] for d in component),
        )
        assert sum(received[other] for other in component) == max_flow


def test_shipments_are_feasible_and_maximal(spark, region):
    data_dir, plan, dist = region
    stock_counts = run_sql(
        starting_points_sql.LATEST_WAREHOUSE_COUNTS, data_dir
    ).to_pylist()
    assert_feasible_and_maximal(
        supply.stock_transfer_plan(spark, data_dir), plan, stock_counts, dist
    )


@pytest.mark.parametrize(
    "balances",
    [
        [10, -7, 10, -10, 10, -10, 10, -10, 10, -10, -10],
        [500, *[-10] * 40],
        [-50, *[10] * 8],
    ],
    ids=["ten passes", "one large store", "one large need"],
)
def test_hub_and_spoke_shipments_use_shortest_routes(spark, balances):
    names = [f"D{i:02d}" for i in range(len(balances))]
    edges = [("HUB", name, 10 + i) for i, name in enumerate(names)]
    edges.append((names[0], names[1], 3))
    districts = [
        (name, "High" if kits < 0 else "Low", max(-kits, 0), max(kits, 0))
        for name, kits in zip([*names, "ISLAND"], [*balances, -9], strict=True)
    ]
    schema = "district string, risk_level string, shortage_kits long, surplus_kits long"
    plan_df = make_df(spark, schema, districts)
    stock_rows = [
        (n, name, surplus - 3)
        for n, (name, _, _, surplus) in enumerate(districts * 2)
        if surplus
    ]
    warehouses_df = make_df(
        spark, "warehouse_id long, district string, current_stock_kits long", stock_rows
    )

    shipments_df = build_transfer_plan(
        plan_df, warehouses_df, make_df(spark, LINK_SCHEMA, edges)
    )
    plan_by_district = {row.district: row for row in plan_df.collect()}
    dist = all_pairs_shortest_distances(edges, plan_by_district)
    assert_feasible_and_maximal(
        shipments_df, plan_by_district, warehouses_df.collect(), dist
    )
