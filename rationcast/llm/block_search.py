"""Exact top-k search that visits blocks by descending score bound, vectorized across queries."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Takes queries and one block per query; returns the blocks' member scores and ids, a row per query.
BlockScorer = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class Ranking(NamedTuple):
    """Per-query top scores in descending order, their ids, and the number of blocks scored."""

    scores: np.ndarray
    ids: np.ndarray
    visits: np.ndarray


def best_first_search(
    bounds: np.ndarray,
    score_blocks: BlockScorer,
    k: int,
    nothing: float,
    step_visits: int = 1,
) -> Ranking:
    """Return the top ``k`` members for each row of ``bounds``, which has an upper bound per block.

    A query stops at the first block whose bound is below its k-th score. A block that could only
    tie is still scored, because ties go to the smaller id. ``nothing`` is the sentinel score for
    non-candidates and also pads results with fewer than ``k`` candidates. Long-running queries
    score multiple blocks per step, as long as the step stays within ``step_visits`` block visits.
    """
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(bounds), k), nothing, bounds.dtype)
    ids = np.zeros(scores.shape, np.int64)
    visits = np.zeros(len(bounds), np.int64)
    queries, offset = np.arange(len(bounds)), 0
    while len(queries):
        num_blocks = max(min(offset // 2, step_visits // len(queries)), 1)
        blocks = order[queries, offset : offset + num_blocks]
        offset = offset + num_blocks
        block_bounds = bounds[queries[:, None], blocks]
        should_visit = (block_bounds >= scores[queries, -1:]) & (block_bounds > nothing)
        counts = should_visit.sum(axis=1)
        visits[queries] += counts
        batch_queries = queries.repeat(counts)
        queries = queries[counts == num_blocks]
        if not len(batch_queries):
            break
        new_scores, new_ids = score_blocks(batch_queries, blocks[should_visit])
        hits = np.flatnonzero(
            (new_scores >= scores[batch_queries, -1:]) & (new_scores > nothing)
        )
        hit_queries = batch_queries[hits // new_scores.shape[1]]
        updated = np.unique(hit_queries)
        all_queries = np.append(updated.repeat(k), hit_queries)
        all_scores = np.append(scores[updated], new_scores.take(hits))
        all_ids = np.append(ids[updated], new_ids.take(hits))
        ranked = np.lexsort((all_ids, -all_scores, all_queries))
        top_k = ranked[
            all_queries[ranked].searchsorted(updated)[:, None] + np.arange(k)
        ]
        scores[updated], ids[updated] = all_scores[top_k], all_ids[top_k]
    return Ranking(scores, ids, visits)
