"""Tests for the random forest against an exhaustive split search, across partitionings."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from rationcast.model import forest as forests
from rationcast.model.forest import Forest, ForestSettings, bootstrap_weight, fit_forest
from tests.builders import make_df, collect_sorted

NUM_NUMERIC_FEATURES = 2
SMALL_FOREST_SETTINGS = ForestSettings(trees=6, max_depth=5)


def make_examples_df(spark, inputs, target):
    rows = zip(
        range(len(target)), inputs.astype(float).tolist(), target.tolist(), strict=True
    )
    return make_df(spark, "example_id long, inputs array<double>, target long", rows)


def examples(spark, count, seed):
    """Generate rows whose target rises with feature 0 and category slot 7; feature 1 is noise."""
    rng = np.random.default_rng(seed)
    inputs = np.column_stack(
        [rng.random((count, NUM_NUMERIC_FEATURES)), rng.integers(2, 12, count)]
    )
    target = 100 * np.maximum(inputs[:, 0] - 0.4, 0) + 50 * (inputs[:, 2] == 7)
    return make_examples_df(spark, inputs, target.astype(int))


def gain(target, weights, is_left):
    def weighted_sse(mask):
        return (
            weights[mask]
            @ (target[mask] - np.average(target[mask], weights=weights[mask])) ** 2
        )

    return (
        weighted_sse(is_left | ~is_left)
        - weighted_sse(is_left)
        - weighted_sse(~is_left)
    )


def build_exhaustive_tree(inputs, target, weights, node, settings):
    """Yield the splits of the subtree rooted at node, trying every threshold and category."""
    candidates = [
        (c, inputs[:, c] <= threshold)
        for c in range(NUM_NUMERIC_FEATURES)
        for threshold in np.unique(inputs[:, c])
    ]
    candidates += [
        (NUM_NUMERIC_FEATURES, inputs[:, -1] == slot)
        for slot in np.unique(inputs[:, -1])
        if slot >= 0
    ]
    valid_splits = [
        s
        for s in candidates
        if min(s[1].sum(), (~s[1]).sum()) >= settings.min_leaf_rows
    ]
    gains = [round(gain(target, weights, is_left), 7) for _, is_left in valid_splits]
    if node >= 2 ** settings.max_depth or max(gains, default=0) <= 0:
        return
    feature, is_left = valid_splits[np.argmax(gains)]
    means = [
        np.average(target[mask], weights=weights[mask]) for mask in (is_left, ~is_left)
    ]
    yield node, feature, max(gains), *means
    for child, mask in enumerate((is_left, ~is_left), 2 * node):
        yield from build_exhaustive_tree(
            inputs[mask], target[mask], weights[mask], child, settings
        )


@pytest.mark.parametrize(
    ("count", "task_rows"),
    [(150, 1000), (150, 30), (3000, 2000)],
    ids=["one shard", "small shards", "large shards"],
)
def test_each_tree_matches_exhaustive_search_on_its_bootstrap_sample(
    spark, count, task_rows
):
    rng = np.random.default_rng(0)
    inputs = rng.integers([-3, -3, -1], [6, 6, 5], (count, NUM_NUMERIC_FEATURES + 1))
    target = rng.integers(0, 900, count) * (inputs[:, 0] > 0)
    df = make_examples_df(spark, inputs, target)
    settings = replace(SMALL_FOREST_SETTINGS, min_leaf_rows=3)

    expected = []
    weights_df = df.sort("example_id").select(
        [bootstrap_weight(F.lit(n), 42) for n in range(6)]
    )
    for tree, weights in enumerate(np.array(weights_df.collect()).T):
        in_bag = (values[weights > 0] for values in (inputs, target, weights))
        expected += [
            (tree, *split) for split in build_exhaustive_tree(*in_bag, 1, settings)
        ]
    splits_df = fit_forest(
        df, NUM_NUMERIC_FEATURES, settings, task_rows=task_rows
    ).splits.filter("node > 0")
    actual = collect_sorted(
        splits_df.selectExpr("tree", "node", "input", "gain", "means[0]", "means[1]")
    )
    np.testing.assert_allclose(actual, sorted(expected), rtol=1e-6)


@pytest.mark.parametrize("count", [5_000, 2_000_000])
def test_bootstrap_fraction_is_independent_of_table_size(spark, count):
    weight = bootstrap_weight(F.lit(159), 42)
    totals = (
        spark.range(count)
        .toDF("example_id")
        .agg(F.count_if(weight > 0), F.sum(weight))
        .first()
    )
    assert np.divide(totals, count) == pytest.approx(
        [1 - 1 / np.e, 1], abs=3 / count**0.5
    )


def test_forest_generalizes_and_recovers_feature_importances(spark):
    forest = fit_forest(
        examples(spark, 3000, seed=1),
        NUM_NUMERIC_FEATURES,
        replace(SMALL_FOREST_SETTINGS, max_depth=7),
    )
    scored_df = forest.predict(examples(spark, 500, seed=2), "kits")
    actual, predicted = np.array(collect_sorted(scored_df, "target", "kits")).T
    assert 1 - ((actual - predicted) ** 2).mean() / actual.var() > 0.97
    importance = dict(forest.importances().collect())
    assert sum(importance.values()) == pytest.approx(1)
    assert importance[0] == pytest.approx(0.63, abs=0.1)
    assert importance[7] == pytest.approx(0.37, abs=0.1)


def test_forest_depends_on_seed_but_not_on_partitioning(spark, monkeypatch):
    df = examples(spark, 400, seed=1)
    baseline = fit_forest(df.coalesce(1), NUM_NUMERIC_FEATURES, SMALL_FOREST_SETTINGS)
    expected = collect_sorted(baseline.predict(df, "kits"), "example_id", "kits")
    assert collect_sorted(
        fit_forest(
            df, NUM_NUMERIC_FEATURES, replace(SMALL_FOREST_SETTINGS, seed=1)
        ).splits
    ) != collect_sorted(baseline.splits)

    monkeypatch.setattr(forests, "SHARED_SPLITS", 100)
    partitioned_forest = fit_forest(
        df.repartition(7), NUM_NUMERIC_FEATURES, SMALL_FOREST_SETTINGS, task_rows=200
    )
    assert collect_sorted(partitioned_forest.splits) == collect_sorted(baseline.splits)
    batched_scores_df = Forest(baseline.splits, baseline.origins).predict(df, "kits")
    np.testing.assert_allclose(
        collect_sorted(batched_scores_df, "example_id", "kits"), expected
    )


@pytest.mark.parametrize(
    ("count", "kits"), [(0, 0), (30, 4)], ids=["no rows", "constant target"]
)
def test_forest_predicts_constant_for_empty_input_or_constant_target(
    spark, count, kits
):
    forest = fit_forest(
        examples(spark, count, 1).withColumn("target", F.lit(4)),
        NUM_NUMERIC_FEATURES,
        SMALL_FOREST_SETTINGS,
    )
    assert (
        collect_sorted(forest.predict(examples(spark, 2, seed=1), "kits"), "kits")
        == [(kits,)] * 2
    )
    assert forest.importances().isEmpty()


def test_subtrees_that_fit_in_one_task_need_no_extra_passes(spark, monkeypatch):
    original_stage, staged_dfs = forests.stage, []
    monkeypatch.setattr(
        forests, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    forest = fit_forest(
        examples(spark, 3000, seed=1),
        NUM_NUMERIC_FEATURES,
        replace(SMALL_FOREST_SETTINGS, max_depth=12),
    )
    assert forest.splits.agg(F.max("node")).first()[0] >= 2**6
    assert len(staged_dfs) == 2


def test_histogram_subtraction_matches_direct_aggregation(spark, monkeypatch):
    df = examples(spark, 3000, seed=1)
    expected = collect_sorted(
        fit_forest(df, NUM_NUMERIC_FEATURES, SMALL_FOREST_SETTINGS).splits
    )
    monkeypatch.setattr(forests, "SHARED_SPLITS", 100)
    assert (
        collect_sorted(
            fit_forest(
                df, NUM_NUMERIC_FEATURES, SMALL_FOREST_SETTINGS, task_rows=300
            ).splits
        )
        == expected
    )
