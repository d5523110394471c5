"""Tests for block search step counts under loose bounds and for result caching."""

import numpy as np

from rationcast.llm.block_search import best_first_search
from rationcast.llm.inverted_index import BlockMaxIndex, SparseVectors, tf_idf


def test_full_scan_takes_few_steps_and_breaks_ties_by_id():
    scores = np.random.default_rng(0).integers(0, 50, (6, 200, 4))
    batch_sizes = []

    def score_blocks(query_ids, block_ids):
        batch_sizes.append(len(query_ids))
        return scores[query_ids, block_ids], block_ids[:, None] * 4 + np.arange(4)

    result = best_first_search(
        scores.max(axis=2) + 50, score_blocks, 5, 0, step_visits=300
    )
    expected = np.argsort(-scores.reshape(6, -1), kind="stable")[:, :5]
    np.testing.assert_array_equal(result.ids, expected)
    assert len(batch_sizes) < 20
    assert max(batch_sizes) <= 300


def test_caches_results_for_short_vectors(monkeypatch):
    counts = np.random.default_rng(0).integers(0, 3, (300, 6))
    sparse = SparseVectors(
        np.nonzero(counts)[1], counts[counts > 0], np.count_nonzero(counts, axis=1)
    )
    vectors = tf_idf(sparse, np.ones(6))
    query_counts = []
    index = BlockMaxIndex(vectors, 6)
    original_nearest = index.nearest
    expected = index.nearest(vectors, 3)[:2]
    monkeypatch.setattr(
        index,
        "nearest",
        lambda v, k: query_counts.append(len(v.lengths)) or original_nearest(v, k),
    )
    for _ in range(2):
        np.testing.assert_array_equal(index.neighbours(vectors, 3), expected)
    assert query_counts == [300, 0]
