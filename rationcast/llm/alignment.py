"""Smith-Waterman local alignment of word sequences, vectorized across pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rationcast.llm.arrays import padded

# Scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its alignment's start position into these low bits and its score above them.
_START_BITS = 32
_CELLS_PER_STEP = 1 << 16


def align(items: pa.Array, passages: pa.Array) -> pa.Array:
    """Find the best local alignment for each pair of 32-bit word lists.

    Returns the ``score`` and the ``start`` and ``end`` positions in the passage. Ties are broken by
    earliest end, then by shortest length.
    """
    item_lens, passage_lens = (
        pc.list_value_length(seqs).to_numpy() for seqs in (items, passages)
    )
    # Bucket pairs by length to reduce padding overhead.
    buckets = 64 * np.frexp(item_lens)[1] + np.frexp(passage_lens)[1]
    results = np.zeros((3, len(items)), np.int32)
    for bucket in np.unique(buckets):
        indices = np.flatnonzero(buckets == bucket)
        batch_size = max(_CELLS_PER_STEP // (int(passage_lens[indices].max()) + 1), 1)
        for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
            # The padding values match neither each other nor any word.
            matrices = padded(items.take(batch), 1 << 32), padded(
                passages.take(batch), 1 << 33
            )
            results[:, batch] = _align_rows(*matrices)
    return pa.StructArray.from_arrays(list(results), ["score", "start", "end"])


def _align_rows(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, ...]:
    match, mismatch, gap = (score << _START_BITS for score in (MATCH, MISMATCH, GAP))
    initial_row = np.arange(passages.shape[1] + 1)
    row = np.tile(initial_row, (len(passages), 1))
    best = row.copy()
    gap_penalties = initial_row * gap
    for word in items.T:
        diagonal = row[:, :-1] + np.where(word[:, None] == passages, match, mismatch)
        row[:, 1:] = np.maximum(np.maximum(diagonal, row[:, 1:] + gap), initial_row[1:])
        # The gap penalty is linear, so all gaps along a row reduce to one cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, row, out=best)
    ends = (best >> _START_BITS).argmax(axis=1)
    return *np.divmod(best[np.arange(len(best)), ends], 1 << _START_BITS), ends
