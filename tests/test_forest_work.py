"""Tests that training and scoring optimizations skip redundant work without changing results."""

import math
import re
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from rationcast.model import encoding, growth, node_statistics
from rationcast.model import forest as forests
from rationcast.model.forest import ForestSettings, bootstrap_weight, fit_forest
from tests.builders import make_df, collect_sorted

TINY_FOREST_SETTINGS = ForestSettings(trees=2, max_depth=4)
EXAMPLE_SCHEMA = "example_id long, inputs array<double>, target long"


def test_bootstrap_weights_from_row_hash_match_spark_expression(spark):
    cases = [
        (tree, seed)
        for tree in (0, 159)
        for seed in (42, -1, -(2**31), 2**31, -(2**40))
    ]
    weights = (bootstrap_weight(F.lit(tree), seed) for tree, seed in cases)
    ids_df = spark.range(-2000, 2000).toDF("example_id")
    hashes, *expected = np.array(
        ids_df.select(F.xxhash64("example_id"), *weights).collect()
    ).T
    actual = [
        growth.compute_bootstrap_weights(hashes.view(np.uint64), *case)
        for case in cases
    ]
    np.testing.assert_array_equal(actual, expected)


def test_origins_ignore_nulls_and_sort_nan_last(spark):
    inputs = [
        [None, None, math.nan, None, -math.inf, 5.0],
        [None, math.nan, 2.0, 3.0, 1.0, 5.0],
    ]
    df = make_df(spark, EXAMPLE_SCHEMA, [(i, row, i) for i, row in enumerate(inputs)])
    for partitioned_df in (df.coalesce(1), df.repartitionByRange(2, "example_id")):
        origins = fit_forest(partitioned_df, 5, TINY_FOREST_SETTINGS).origins
        np.testing.assert_array_equal(origins, [0.0, math.nan, 2.0, 3.0, -math.inf])


def test_numeric_features_bypass_interpreted_transform(spark, capsys):
    df = make_df(
        spark, "rain double, month int, district string", [(1.5, 6, "A"), (2.5, 7, "B")]
    )
    category_rows = [("district", "A", 2)]
    categories_df = make_df(
        spark, "source_column string, category string, slot long", category_rows
    )
    encoded_df = encoding.with_inputs(
        df, categories_df, ["rain", "month"], ["district"]
    )
    encoded_df.explain()
    (transform_input,) = re.findall(
        r"transform\((.*?)lambdafunction", capsys.readouterr().out
    )
    assert "rain" not in transform_input
    assert sorted(row.inputs for row in encoded_df.collect()) == [
        [1.5, 6, 2],
        [2.5, 7, -1],
    ]


def test_pure_child_nodes_need_no_extra_pass(spark, monkeypatch):
    df = make_df(
        spark, EXAMPLE_SCHEMA, [(n, [n % 2 * 1.0, 1.0], n % 2 * 9) for n in range(200)]
    )
    monkeypatch.setattr(
        forests, "_split_level", split_spy := Mock(wraps=forests._split_level)
    )
    splits_df = fit_forest(df, 1, TINY_FOREST_SETTINGS, task_rows=20).splits.filter(
        "node > 0"
    )
    assert (
        collect_sorted(splits_df, "node", "means")
        == [(1, [0.0, 9.0])] * TINY_FOREST_SETTINGS.trees
    )
    assert split_spy.call_count == 1


@pytest.mark.parametrize("dry_tenths", [3, 7])
def test_skipping_zero_target_children_preserves_splits(spark, dry_tenths):
    kits = (100 + n % 7 if n % 10 >= dry_tenths else 0 for n in range(400))
    inputs = ([n % 10 * 1.0, n % 7 * 1.0, 2.0] for n in range(400))
    df = make_df(spark, EXAMPLE_SCHEMA, zip(range(400), inputs, kits))
    expected = collect_sorted(fit_forest(df, 2, TINY_FOREST_SETTINGS).splits)
    assert (
        collect_sorted(fit_forest(df, 2, TINY_FOREST_SETTINGS, task_rows=60).splits)
        == expected
    )


def test_rows_read_per_level_counts_only_active_nodes():
    plan = growth.GrowthPlan(None, [], [0, 1], range(3), 16, 2, 1000, 100, 200)
    routes = {(0, 1): (0, 1, 600, 30), (0, 2): (0, 1, 595, 5), (0, 3): (0, 1, 10, 20)}
    routes |= {(1, 1): (0, 1, 0, 300)}
    assert [plan.rows_read(routes, depth) for depth in range(3)] == [3000, 330, 35]


@pytest.mark.parametrize("wet_share", [0, 0.1, 1])
def test_batched_root_histograms_match_per_tree_histograms(wet_share, monkeypatch):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, [1, 2, 70_000, 40], (900, 4))
    grid = node_statistics.BinGrid([1] * 4, bins.max(axis=0), 3)
    rows = grid.rows(bins, rng.integers(-5, 10**9, 900) * (rng.random(900) < wet_share))
    weights_by_tree = rng.poisson(1, (7, 900)).astype(np.uint8)
    weights_by_tree[0], weights_by_tree[1] = 0, len(growth.POISSON_STEPS)
    monkeypatch.setattr(node_statistics, "_ROOT_DRAWS", 3 * 900)
    histograms = node_statistics.build_root_histograms(grid, rows, weights_by_tree)
    for weights, histogram in zip(weights_by_tree, histograms, strict=True):
        rows["weight"] = weights
        expected = node_statistics.HistogramAccumulator(grid).histogram(
            rows[weights > 0]
        )
        np.testing.assert_array_equal(histogram.entries(), expected.entries())


def test_majority_path_rows_are_routed_in_bulk():
    # The root sends bins <= 4 left. The left child splits on slot 7, the right on bins <= 8.
    means = np.arange(8.0)
    split_indices = np.array([-1, 1, 2, 3, -1, -1, -1, -1])
    lower_bounds, spans = np.array([[0, 0, 7, 0], [0, 4, 0, 8]], np.uint32)
    tree = means, split_indices, np.array([-1, 0, 1, 0]), lower_bounds, spans
    bins = np.array(
        [[0, 6], [4, 8], [1, 0], [2, 7], [5, 7], [9, 7]], np.int32, order="F"
    )
    assert node_statistics.find_majority_path_exits(tree, bins).tolist() == [
        5,
        5,
        5,
        4,
        3,
        3,
    ]
    assert node_statistics.leaf_means(tree, bins).tolist() == [5, 5, 5, 4, 6, 7]


def test_splits_from_all_levels_use_at_most_one_file_per_core(spark):
    num_cores = spark.sparkContext.defaultParallelism
    df = make_df(spark, EXAMPLE_SCHEMA, [(n, [n * 1.0, 1.0], n) for n in range(200)])
    forest = fit_forest(
        df, 1, ForestSettings(trees=2 * num_cores, max_depth=3), task_rows=20
    )
    assert len(forest.splits.inputFiles()) <= num_cores
