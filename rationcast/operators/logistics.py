"""Plan transfers of surplus kits to districts with a shortage, over open roads.

The operators take one month's plan with stock counts, and the edges from ``get_open_roads``.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rationcast.functions.numbers import clip_at_zero
from rationcast.functions.text import normalize_district_name, is_not_blank
from rationcast.operators.graph import (
    find_connected_components,
    build_move_table,
    find_nearest_origin,
)
from rationcast.operators.joins import skew_join
from rationcast.operators.matching import match_in_order, allocate_up_to_limit
from rationcast.settings import HIGH
from rationcast.sources.outputs import empty_table
from rationcast.sources.schemas import LONG, TEXT, build_schema
from rationcast.sources.workspace import (
    release_staged,
    stage_and_release_intermediates,
    stage_with_metrics,
)

_SHIPMENT_COLUMNS = ("warehouse_id", "from_district", "to_district", "route_km", "kits")
_FLOW_SCHEMA = build_schema(
    (TEXT, ["from_district", "to_district"]), (LONG, ["route_km", "kits"])
)


def get_open_roads(links: DataFrame) -> DataFrame:
    """Return the shortest link known to be open for each pair of districts ``a`` and ``b``."""
    open_links = links.filter(
        F.col("is_open")
        & (F.col("distance_km") >= 0)
        & is_not_blank("from_district")
        & is_not_blank("to_district")
    )
    endpoints = normalize_district_name("from_district"), normalize_district_name(
        "to_district"
    )
    pairs = open_links.groupBy(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    )
    return pairs.agg(F.min("distance_km").alias("km"))


def _with_component_root(districts: DataFrame, roads: DataFrame) -> DataFrame:
    """Add ``root``, which identifies each district's connected component."""
    components = find_connected_components(
        roads, districts.withColumnRenamed("district", "node")
    )
    return components.withColumnRenamed("node", "district")


def find_nearest_sources(plan: DataFrame, roads: DataFrame) -> DataFrame:
    """Find the nearest surplus district for each one with a shortage (nulls if unreachable)."""
    sources = plan.filter(F.col("surplus_kits") > 0).select("district", "surplus_kits")
    origins = sources.selectExpr("district AS node")
    routes = find_nearest_origin(build_move_table(roads, origins), origins)
    routes = routes.selectExpr(
        "node AS district", "origin AS source_district", "route_km"
    )
    surpluses = sources.toDF("source_district", "source_surplus_kits")
    nearest_sources = skew_join(routes, surpluses, ["source_district"])
    shortages = plan.filter(F.col("shortage_kits") > 0).select(
        "district", "shortage_kits"
    )
    return shortages.join(nearest_sources, "district", "left")


def supply_groups(plan: DataFrame, roads: DataFrame) -> DataFrame:
    """Return each district with the shortage and surplus totals of its connected component."""
    members = _with_component_root(plan, roads)
    shortage = F.sum("shortage_kits")
    surplus = F.sum("surplus_kits")
    balances = members.groupBy("root").agg(
        F.min("district").alias("group_name"),
        F.count("*").alias("group_districts"),
        shortage.alias("group_shortage_kits"),
        surplus.alias("group_surplus_kits"),
        clip_at_zero(shortage - surplus).alias("outside_kits"),
    )
    return skew_join(members.select("district", "root"), balances, ["root"]).drop(
        "root"
    )


def build_transfer_plan(
    plan: DataFrame, warehouses: DataFrame, roads: DataFrame
) -> DataFrame:
    """Plan shipments of surplus kits from warehouses to High-risk districts with a shortage.

    Transfers come from ``district_flows`` and always use the shortest open route. A district ships
    only its surplus, starting with its best-stocked warehouse. Each connected component transfers
    as many kits as possible: the lesser of its surplus and its High-risk shortage. The total
    distance isn't minimized.
    """
    high_risk_shortage = F.when(
        F.col("risk_level") == HIGH, F.col("shortage_kits")
    ).otherwise(0)
    balances = plan.select("district", F.col("surplus_kits") - high_risk_shortage).toDF(
        "node", "balance"
    )
    stock = warehouses.selectExpr(
        "warehouse_id", "district AS from_district", "current_stock_kits AS kits"
    )
    shipments = match_in_order(
        stock,
        [F.desc("kits"), "warehouse_id"],
        stage_and_release_intermediates(partial(district_flows, balances, roads)),
        ["route_km", "to_district"],
        group="from_district",
        amount="kits",
    )
    return shipments.select(*_SHIPMENT_COLUMNS)


def district_flows(balances: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute the flow of ``kits`` from nodes with a positive ``balance`` to negative ones.

    Greedy matching repeats until no transfer is possible. In each iteration, the side (supply or
    demand) with the smaller average amount makes the requests. Each requester is matched to the
    nearest district on the other side, which fills requests nearest first until its balance is
    exhausted. A hub with a large surplus or shortage thus serves all neighbours in one iteration.
    """
    moves = build_move_table(roads, balances)
    balance = F.col("balance")
    amounts = {"givers": balance, "takers": -balance}
    avg_amounts = {
        side: F.avg(F.when(amount > 0, amount)) for side, amount in amounts.items()
    }
    flows = [empty_table(roads.sparkSession, _FLOW_SCHEMA)]
    routes = {}
    pending_df, metrics = stage_with_metrics(
        balances.filter(balance != 0), **avg_amounts
    )
    while metrics["givers"] and metrics["takers"]:
        sign = 1 if metrics["givers"] > metrics["takers"] else -1
        origins, previous_routes = pending_df.filter(sign * balance > 0), routes.get(
            sign
        )
        routes[sign] = find_nearest_origin(moves, origins, previous_routes)
        requesters = pending_df.filter(sign * balance < 0)
        matches = stage_and_release_intermediates(
            partial(_match_to_nearest_origin, requesters, origins, routes[sign])
        )
        from_col, to_col = ("origin", "node")[::sign]
        flows.append(
            matches.filter("taken > 0").select(from_col, to_col, "route_km", "taken")
        )

        # Drop requesters with no reachable origin, since later iterations can't match them either.
        remaining_df = origins.union(
            matches.select("node", balance + sign * F.col("taken"))
        )
        remaining_df = remaining_df.union(
            matches.select("origin", -sign * F.col("taken"))
        )
        remaining_df, previous_df = (
            remaining_df.groupBy("node").agg(F.sum(balance).alias("balance")),
            pending_df,
        )
        pending_df, metrics = stage_with_metrics(
            remaining_df.filter(balance != 0), **avg_amounts
        )
        release_staged(
            *(table for table in (previous_df, previous_routes) if table is not None)
        )
    return reduce(DataFrame.union, flows)


def _match_to_nearest_origin(
    requesters: DataFrame, origins: DataFrame, routes: DataFrame
) -> DataFrame:
    """Match each requester to its nearest ``origin`` and add the allocated amount as ``taken``."""
    limits = origins.select(
        F.col("node").alias("origin"), F.abs("balance").alias("limit")
    )
    requests = requesters.withColumn("amount", F.abs("balance")).join(routes, "node")
    return allocate_up_to_limit(
        skew_join(requests, limits, ["origin"]),
        group="origin",
        order=["route_km", F.desc("amount"), "node"],
        amount="amount",
        limit="limit",
    )
