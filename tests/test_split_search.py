"""Check that tree training and scoring optimizations save work without changing splits or bins."""

import math

import numpy as np
import pyarrow as pa
import pytest

from rationcast.model import node_statistics as statistics
from rationcast.model.growth import extend_routes
from tests.builders import make_df

NUM_NUMERIC_FEATURES = 12


def make_sampled_rows(bins, targets):
    grid = statistics.BinGrid(
        np.ones(bins.shape[1], int), bins.max(axis=0), NUM_NUMERIC_FEATURES
    )
    rows = grid.rows(bins, targets)
    rows["weight"] = np.random.default_rng(1).integers(1, 5, len(rows))
    return grid, rows


def described(grid, splits):
    batches = (
        zip(batch.node, batch.input, grid.cuts(batch), batch.gain) for batch in splits
    )
    return sorted(split for batch in batches for split in batch)


def reference_histogram_splits(grid, node, rows, max_depth):
    """Yield the splits of the subtree rooted at `node`, computing the exact gain of every cell."""
    split = statistics.find_best_split(
        grid, node, statistics.HistogramAccumulator(grid).histogram(rows), 2
    )
    if split and node < 2**max_depth:
        yield split
        cells = grid.cells(rows)[:, split.input[0]]
        left_mask = (
            cells <= split.cell
            if split.input < NUM_NUMERIC_FEATURES
            else cells == split.cell
        )
        yield from reference_histogram_splits(
            grid, 2 * node, rows[left_mask], max_depth
        )
        yield from reference_histogram_splits(
            grid, 2 * node + 1, rows[~left_mask], max_depth
        )


def test_exact_search_is_limited_to_candidate_features():
    bins = np.random.default_rng(0).integers(0, 200, (200, NUM_NUMERIC_FEATURES + 1))
    bins[:, 9] = bins[:, 5]
    grid, rows = make_sampled_rows(bins, np.append(bins[:120, 3], bins[120:, 5]) // 100)
    candidate_masks = statistics.find_candidate_features(
        grid, np.array([120, 80]), rows, 2
    )
    assert [np.flatnonzero(mask).tolist() for mask in candidate_masks] == [
        [3, NUM_NUMERIC_FEATURES],
        [5, 9, NUM_NUMERIC_FEATURES],
    ]


@pytest.mark.parametrize("bin_count", [3, 300, 190_000])
@pytest.mark.parametrize("outlier", [0, 10**10], ids=["many ties", "near ties"])
def test_feature_pruning_preserves_splits(bin_count, outlier):
    rng = np.random.default_rng(2)
    bins = rng.integers(
        0,
        [bin_count] * NUM_NUMERIC_FEATURES + [4, 60],
        (1500, NUM_NUMERIC_FEATURES + 2),
    )
    targets = rng.integers(0, 3, len(bins)) + outlier * (rng.random(len(bins)) < 0.05)
    grid, rows = make_sampled_rows(bins, targets + (bins[:, 0] > bin_count // 2))
    splits = statistics.grow_subtree(
        grid, 1, rows, statistics.HistogramAccumulator(grid).histogram(rows), 10, 2
    )
    assert described(grid, splits) == described(
        grid, reference_histogram_splits(grid, 1, rows, 10)
    )


def test_binning_matches_spark_sql(spark):
    edge_cases = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        5e-324,
        1.0,
        math.e,
        -2.5,
        1.7e308,
    ]
    values = edge_cases + np.random.default_rng(3).lognormal(0, 6, 500).tolist()
    origins = [0.0, -2.5, -1.7e308, -math.inf, math.nan]
    bin_expr = "if(x > {0}, int(100000 + floor(128 * least(ln(x - {0}), 750))), 0)"
    df = make_df(spark, "id long, x double", enumerate(values)).sort("id")
    expected_df = df.selectExpr(
        *(bin_expr.format(f"double('{origin}')") for origin in origins)
    )
    inputs = pa.array([[value] * len(origins) + [-1.0, 7.0] for value in values])
    actual_bins = statistics.bin_inputs(inputs, origins).tolist()
    assert actual_bins == [[*row, 0, 8] for row in expected_df.collect()]


def test_extend_routes_drops_finished_branches():
    routes = dict.fromkeys([(0, 1), (0, 2), (0, 3), (1, 1), (1, 2)], (0, 1, 5, 5))
    assert sorted(extend_routes(routes, {(0, 6): (0, 1, 2, 3)})) == [
        (0, 1),
        (0, 3),
        (0, 6),
    ]
