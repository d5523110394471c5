"""A distributed random forest regressor that splits nodes from shuffled histograms and rows.

MLlib's forest keeps a bin for every feature of every row and node. With one indicator per circle
that is circles x rows, which becomes unusable at a few thousand circles. Here a row stores only the
slots of its active indicators, so its width is fixed while every indicator can still be split on.

Each tree trains on a bootstrap sample of the whole table: a hash gives each row a Poisson(1) weight
per tree. Large nodes are split level by level: tasks build histograms by feature and bin, and Spark
merges them per node. Only the smaller child of a split is aggregated, since its sibling follows by
histogram subtraction from the parent. Once a node fits in a task, its rows are shuffled there and
its whole subtree is grown locally, so deep levels need no further pass over the table. Targets are
integers, which makes the sums exact: the forest is deterministic regardless of partitioning and
task retries.

Nodes are numbered like a heap: the root is 1, and node n has the children 2n and 2n + 1. A row
goes to the first child if its bin is at most the split's ``cut``, or if its slot equals it.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rationcast.model import growth, node_statistics
from rationcast.model.growth import (
    BINNED,
    BLOCK,
    BUNDLE,
    FOUND,
    PIECE,
    POISSON_STEPS,
    GrowthPlan,
)
from rationcast.model.node_statistics import BinGrid, Tree, bin_inputs, leaf_means
from rationcast.sources.workspace import release_staged, stage

# Pickle these modules by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(growth)
cloudpickle.register_pickle_by_value(node_statistics)

SPLIT_SCHEMA = (
    "tree int, node long, input int, cut int, gain double, means array<double>"
)

# Maximum number of splits per broadcast, at about 35 bytes each. Trees are trained in batches if
# the forest could exceed this limit, and scored in batches if it does.
SHARED_SPLITS = 1 << 23

# Maximum number of one node's rows to shuffle to a single task.
TASK_ROWS = 1 << 18

# Aggregating takes less memory than growing a subtree, so a shard has this many times more rows.
_SHARD_FACTOR = 2

# To amortize startup overhead, each task sequentially splits nodes totalling about this many rows.
_WAVE_ROWS = 4 * TASK_ROWS


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters. ``min_leaf_rows`` counts distinct rows, regardless of bootstrap weight."""

    trees: int = 160
    max_depth: int = 16
    min_leaf_rows: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.max_depth, self.min_leaf_rows) < 1
            or self.max_depth > 50
        ):
            raise ValueError(
                f"Sizes must be positive, and the depth at most 50: {self}"
            )


DEFAULT_FOREST = ForestSettings()


@dataclass(frozen=True)
class Forest:
    """Fitted trees over an ``inputs`` array: one numeric feature per ``origins`` entry, then slots.

    ``splits`` holds the ``means`` of each split's children. Node 0 is a sentinel whose second child
    is the tree's root.
    """

    splits: DataFrame
    origins: Sequence[float]

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the trees' mean prediction as column ``name``; 0 if the training data was empty."""
        rows = rows.withColumn(name, F.lit(0.0))
        for trees in self._portions[1:]:
            trees_bc = _broadcast_trees(self.splits, trees, len(self.origins))
            rows = stage(rows.withColumn(name, F.col(name) + self._summed(trees_bc)))
            trees_bc.unpersist()
        if not self._portions:
            return rows
        total = F.col(name) + self._summed(self._first_portion)
        return rows.withColumn(name, total / sum(map(len, self._portions)))

    def cut_to(self, max_depth: int) -> "Forest":
        """Truncate to ``max_depth``. This equals retraining, as no split depends on deeper ones."""
        return Forest(self.splits.where(F.col("node") < 2**max_depth), self.origins)

    def importances(self) -> DataFrame:
        """Return each used ``slot``'s share of a tree's total gain, averaged over the trees."""
        slot = F.expr(f"if(input < {len(self.origins)}, input, cut - 1)")
        splits = self.splits.where(F.col("node") > 0)
        tree_gains = splits.groupBy("tree").agg(F.sum("gain").alias("tree_gain"))
        shares = (
            splits.join(tree_gains, "tree")
            .groupBy(slot.cast("long").alias("slot"))
            .agg(F.sum(F.col("gain") / F.col("tree_gain")).alias("shares"))
        )
        n_trees = tree_gains.select(F.count("*")).scalar()
        return shares.select("slot", (F.col("shares") / n_trees).alias("importance"))

    @cached_property
    def _portions(self) -> list[tuple[int, ...]]:
        """Tree ids in batches small enough to broadcast, based on their actual split counts."""
        split_counts = dict(self.splits.groupBy("tree").count().collect())
        return _batch_trees(sorted(split_counts), max(split_counts.values(), default=1))

    @cached_property
    def _first_portion(self) -> Broadcast:
        return _broadcast_trees(self.splits, self._portions[0], len(self.origins))

    def _summed(self, trees_bc: Broadcast) -> Column:
        origins = self.origins

        @F.arrow_udf("double")
        def sum_predictions(inputs: pa.Array) -> pa.Array:
            bins = np.asfortranarray(bin_inputs(inputs, origins))
            return pa.array(sum(leaf_means(tree, bins) for tree in trees_bc.value))

        return sum_predictions("inputs")


def bootstrap_weight(tree: Column, seed: int) -> Column:
    """Return a row's Poisson(1) bootstrap weight for a tree, derived from its ``example_id``.

    Training computes the same weights from the same hashes, for many trees at once.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64("example_id", tree, F.lit(seed)), 11) / 2.0**53
    )
    weight = F.when(uniform < POISSON_STEPS[0], 0)
    for count, threshold in enumerate(POISSON_STEPS[1:], 1):
        weight = weight.when(uniform < threshold, count)
    return weight.otherwise(len(POISSON_STEPS)).cast("tinyint")


def fit_forest(
    examples: DataFrame,
    numeric_count: int,
    settings: ForestSettings,
    *,
    task_rows: int = TASK_ROWS,
) -> Forest:
    """Train on rows of ``example_id``, ``inputs`` and an integer ``target``.

    A slot of -1 means no active indicator. ``task_rows`` only affects how the work is partitioned.
    """
    with persist_examples(examples) as bundles:
        return fit_persisted(bundles, numeric_count, settings, task_rows=task_rows)


def persist_examples(examples: DataFrame) -> AbstractContextManager[DataFrame]:
    """Pack the examples into bundles and lazily persist them on disk until the context exits."""
    row_hash = F.xxhash64("example_id").alias("hash")
    projected = examples.select(row_hash, "inputs", F.col("target").cast("long"))
    bundles = projected.mapInArrow(growth.bundles, from_arrow_schema(BUNDLE))
    return _persisted(bundles, StorageLevel.DISK_ONLY)


def fit_persisted(
    bundles: DataFrame,
    numeric_count: int,
    settings: ForestSettings,
    *,
    task_rows: int = TASK_ROWS,
) -> Forest:
    """Train like ``fit_forest`` on one or more unioned outputs of ``persist_examples``.

    This lets several forests reuse the same persisted data.
    """
    minima = ", ".join(f"min(least[{i}])" for i in range(numeric_count))
    target_range = "array(min(least_target), max(most_target))"
    summary = bundles.selectExpr(
        "sum(count)", f"array({minima})", "max(width)", target_range
    )
    n_rows, minima, width, target_range = summary.first()
    origins = [value or 0.0 for value in minima]
    if not n_rows:
        return Forest(
            stage(bundles.sparkSession.createDataFrame([], SPLIT_SCHEMA)), origins
        )

    grid = _grid(bundles, origins, width)
    node_rows = min(task_rows, TASK_ROWS)
    sizes = settings.min_leaf_rows, n_rows, node_rows, _SHARD_FACTOR * node_rows
    max_routes = min(
        2**settings.max_depth, settings.max_depth * (n_rows // node_rows + 1)
    )
    levels = []
    for trees in _batch_trees(range(settings.trees), max_routes):
        plan = GrowthPlan(
            grid, origins, target_range, trees, settings.max_depth, *sizes
        )
        training_blocks = _build_training_blocks(bundles, plan, settings.seed)
        with _persisted(training_blocks, StorageLevel.MEMORY_AND_DISK_DESER) as blocks:
            levels += _grow_levels(blocks, plan)
    means = F.array("first_mean", "second_mean").alias("means")
    n_cores = bundles.sparkSession.sparkContext.defaultParallelism
    splits = (
        reduce(DataFrame.union, levels).where(F.isnotnull("input")).coalesce(n_cores)
    )
    forest = Forest(
        stage(splits.select("tree", "node", "input", "cut", "gain", means)), origins
    )
    release_staged(*levels)
    return forest


@contextmanager
def _persisted(rows: DataFrame, storage_level: StorageLevel) -> Iterator[DataFrame]:
    try:
        yield rows.persist(storage_level)
    finally:
        rows.unpersist()


def _batch_trees(trees: Sequence[int], splits_per_tree: int) -> list[tuple[int, ...]]:
    if splits_per_tree > SHARED_SPLITS:
        raise ValueError(
            f"One tree of {splits_per_tree} splits is too large; lower the depth"
        )
    return list(batched(trees, SHARED_SPLITS // splits_per_tree))


def _grid(bundles: DataFrame, origins: Sequence[float], width: int) -> BinGrid:
    """Build the grid spanning each feature's lowest positive bin to its highest.

    Binning is monotonic, so the bundles' min/max statistics avoid another pass over the rows.
    """
    origins_sql = ", ".join(
        f"double('{x}')" for x in [*origins, *[-1] * (width - len(origins))]
    )
    extrema = bundles.selectExpr(
        "posexplode(arrays_zip(least, second, most)) AS (input, ends)"
    )
    low = F.expr(
        f"min(if(ends.least > array({origins_sql})[input], ends.least, ends.second))"
    )
    _, lows, highs = zip(
        *sorted(extrema.groupBy("input").agg(low, F.max("ends.most")).collect())
    )
    lows, highs = bin_inputs(pa.array([np.fmin(lows, highs).tolist(), highs]), origins)
    # Pad both ends by one bin, since logarithms may differ in the last bit across machines.
    return BinGrid(lows - 1, highs + 1, len(origins))


def _build_training_blocks(
    bundles: DataFrame, plan: GrowthPlan, seed: int
) -> DataFrame:
    """Pack rows and their weights for the plan's trees into blocks, sharded across all cores."""
    n_cores = bundles.sparkSession.sparkContext.defaultParallelism
    # Sampled range partitions are uneven, so leave headroom in each shard. The last feature has the
    # highest cardinality, and co-locating rows by it leaves fewer partial sums to shuffle.
    n_shards = n_cores * math.ceil(1.25 * plan.row_count / plan.shard_rows / n_cores)
    return (
        bundles.select("examples")
        .coalesce(n_shards)
        .mapInArrow(lambda batches: plan.binned(batches), from_arrow_schema(BINNED))
        .repartitionByRange(n_shards, "last_bin", "hash")
        .mapInArrow(
            lambda batches: plan.blocks(batches, seed), from_arrow_schema(BLOCK)
        )
    )


def _grow_levels(blocks: DataFrame, plan: GrowthPlan) -> Iterator[DataFrame]:
    """Yield the staged results of each tree level until no nodes remain to be split."""
    pending_routes = F.expr(
        "collect_list(concat(array(tree, node, input), route)) AS routes"
    )
    routes, staged_level = {}, None
    for depth in range(plan.max_depth):
        routes_bc = blocks.sparkSession.sparkContext.broadcast(routes)
        level, observation = (
            _split_level(blocks, plan, routes_bc, depth, staged_level),
            Observation(),
        )
        staged_level = stage(level.observe(observation, pending_routes))
        routes_bc.unpersist()
        yield staged_level
        new_routes = {
            (tree, node): route for tree, node, *route in observation.get["routes"]
        }
        if not new_routes:
            break
        routes = growth.extend_routes(routes, new_routes)


def _split_level(
    blocks: DataFrame,
    plan: GrowthPlan,
    routes: Broadcast,
    depth: int,
    above: DataFrame | None,
) -> DataFrame:
    """Group per-shard partials and the histograms of the level ``above`` by parent, then split."""

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return plan.pieces(batches, routes.value, depth)

    def split_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return plan.split_children(batches)

    partials = blocks.mapInArrow(compute_partials, from_arrow_schema(PIECE))
    if above is not None:
        parent_histograms = above.where(F.isnull("input")).selectExpr(
            "tree", "node AS parent", "node", "sums"
        )
        partials = partials.unionByName(parent_histograms, allowMissingColumns=True)
    # A group's byte size is a poor proxy for its cost, so don't let AQE coalesce the partitions.
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    rows_per_core = plan.rows_read(routes.value, depth) / n_cores
    n_waves = (
        1 if plan.only_sums(depth) else min(4, math.ceil(rows_per_core / _WAVE_ROWS))
    )
    groups = _partition_by_task(partials, n_cores * n_waves).groupBy(
        "task", "tree", "parent"
    )
    return groups.applyInArrow(split_children, from_arrow_schema(FOUND))


def _partition_by_task(partials: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition by ``task``, round-robin over trees since a node costs about the same in each."""
    task = F.expr(f"int(pmod(bigint(hash(parent)) + tree, {n_tasks}))")
    return partials.withColumn("task", task).repartitionById(n_tasks, "task")


def _build_tree(splits: pa.Table, numeric_count: int) -> Tree:
    """Build one tree from its splits, linking each split to those of its children."""
    splits = splits.sort_by("node")
    nodes, inputs, cuts = (splits[name].to_numpy() for name in ("node", "input", "cut"))
    child_splits = np.full(2 * len(nodes), -1, np.int32)
    child_splits[2 * nodes.searchsorted(nodes[1:] // 2) + nodes[1:] % 2] = np.arange(
        1, len(nodes)
    )
    means = np.column_stack([splits["first_mean"], splits["second_mean"]]).ravel()
    lows = np.where(inputs < numeric_count, 0, cuts)
    return (
        means,
        child_splits,
        inputs.astype(np.int16),
        *np.array([lows, cuts - lows], np.uint32),
    )


def _broadcast_trees(
    splits: DataFrame, trees: Sequence[int], numeric_count: int
) -> Broadcast:
    """Broadcast a batch of trees, in order."""
    batch_splits = splits.where(F.col("tree").between(trees[0], trees[-1]))
    means = "means[0] AS first_mean", "means[1] AS second_mean"
    table = batch_splits.selectExpr("tree", "node", "input", "cut", *means).toArrow()
    table = table.combine_chunks().sort_by("tree")
    offsets = table["tree"].to_numpy().searchsorted([*trees, trees[-1] + 1])
    tree_batch = [
        _build_tree(table[start:end], numeric_count) for start, end in pairwise(offsets)
    ]
    return splits.sparkSession.sparkContext.broadcast(tree_batch)
