"""Shortest paths and connected components on an undirected graph, using iterative joins.

Edges have the columns ``a``, ``b`` and ``km``. Both algorithms run until convergence and stage
their state after every iteration. They rely on min aggregations that Spark combines map-side, so
the neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rationcast.operators.joins import skew_join
from rationcast.sources.workspace import release_staged, stage, stage_with_metrics

# Number of hops chained into one Spark query before the state is staged again.
_HOPS_PER_PASS = 6

# Broadcast threshold for the move table, and the estimated row size excluding node names.
_MAX_BROADCAST_BYTES = 16 << 20
_BYTES_PER_MOVE = 64


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    return edges.select(F.inline(both_directions), *edges.drop("a", "b").columns)


def build_move_table(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build and stage the moves (directed edges ``a`` to ``b``) for searches from these nodes.

    Only routes flagged ``is_new`` propagate along edges. Zero-length self-loops carry every route
    forward, so each hop reads the state only once.
    """
    directed_edges = (
        _symmetrize_edges(edges)
        .filter(F.col("a") != F.col("b"))
        .withColumn("is_new", F.lit(True))
    )
    all_nodes = directed_edges.select("a").union(nodes.select("node")).distinct()
    self_loops = all_nodes.selectExpr(
        "a", "a AS b", "0 AS km", "explode(array(true, false)) AS is_new"
    )
    estimated_bytes = F.sum(F.octet_length(F.concat_ws("", "a", "b")) + _BYTES_PER_MOVE)
    moves, metrics = stage_with_metrics(
        directed_edges.unionByName(self_loops), size=estimated_bytes
    )
    # Without this hint, Spark would rebroadcast the routes on every hop instead.
    return (
        F.broadcast(moves) if (metrics["size"] or 0) <= _MAX_BROADCAST_BYTES else moves
    )


def find_nearest_origin(
    moves: DataFrame, origins: DataFrame, known_routes: DataFrame | None = None
) -> DataFrame:
    """Find the nearest ``origin`` and its distance ``route_km`` for every reachable ``node``.

    ``origins`` has the column ``node``. Ties go to the smallest origin. This is a multi-source
    search that keeps one route per node, so the state is no larger than the graph.
    ``known_routes`` warm-starts it with the result for a superset of the origins: routes to the
    remaining origins are still optimal, so only the other nodes are recomputed.
    """
    routes = origins.selectExpr("node", "node AS origin", "0L AS route_km")
    if known_routes is not None:
        routes = skew_join(
            known_routes, routes.select("origin"), ["origin"], "left_semi"
        )
    routes = routes.withColumn("is_new", F.lit(True))
    previous_routes = []
    # False sorts first, so a route is flagged as new only if it improves on the node's current one.
    candidate_route = F.expr(
        "struct(route_km + km AS route_km, origin, a <> b AS is_new)"
    )
    while True:
        for _ in range(_HOPS_PER_PASS):
            routes = (
                skew_join(moves, routes.withColumnRenamed("node", "a"), ["a", "is_new"])
                .groupBy(F.col("b").alias("node"))
                .agg(F.min(candidate_route).alias("best"))
                .select("node", "best.*")
            )
        routes, metrics = stage_with_metrics(routes, improved=F.count_if("is_new"))
        release_staged(*previous_routes)
        if not metrics["improved"]:
            return routes
        previous_routes = [routes]


def find_connected_components(input_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``root``, the smallest node in each ``node``'s connected component (itself if isolated).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge in few iterations even on a long path graph.
    """
    a = F.col("a")
    b = F.col("b")
    min_neighbour = F.col("least")
    # Orient every edge from its larger endpoint a to its smaller endpoint b.
    edges = stage(
        input_edges.filter(a != b)
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct()
    )
    while True:
        # Large-star: connect each node's larger neighbours to its smallest neighbour.
        parents = edges.groupBy(a.alias("b")).agg(F.min(b).alias("least"))
        large_star_edges, large_star_metrics = stage_with_metrics(
            skew_join(edges, parents, ["b"], "left")
            .groupBy(a, F.coalesce(min_neighbour, b).alias("b"))
            .agg(F.bool_or(min_neighbour.isNotNull()).alias("moved")),
            moved=F.count_if("moved"),
        )
        release_staged(edges)
        # Small-star: connect each node's smaller neighbours to the smallest of them.
        small_star_parents = large_star_edges.groupBy("a").agg(F.min(b).alias("least"))
        edges, small_star_metrics = stage_with_metrics(
            skew_join(large_star_edges, small_star_parents, ["a"])
            .groupBy(
                F.when(b == min_neighbour, a).otherwise(b).alias("a"),
                min_neighbour.alias("b"),
            )
            .agg(F.bool_or(b != min_neighbour).alias("moved")),
            moved=F.count_if("moved"),
        )
        release_staged(large_star_edges)
        if not large_star_metrics["moved"] and not small_star_metrics["moved"]:
            roots = edges.select(a.alias("node"), b.alias("root"))
            return nodes.join(roots, "node", "left").withColumn(
                "root", F.coalesce("root", "node")
            )
