"""TF-IDF vectors and exact cosine nearest-neighbour search using a block-max inverted index."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rationcast.llm.arrays import (
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    to_lists,
)
from rationcast.llm.block_search import Ranking, best_first_search
from rationcast.llm.words import Words, hash_slices, split_words

# Word prefixes of these byte lengths are also terms, so unseen word forms match in any language.
STEM_BYTES = (4, 5, 6, 7)

# A term is prominent in a text if it occurs at least once per this many words.
PROMINENCE_WORDS = 300

# A term's dilution feature is the number of words per occurrence, floor-divided by this value.
DILUTION_WORDS = 100

_PREFILTER_BITS = 20

# Number of blocks scored per search step, across all queries.
_VISITS_PER_STEP = 1024

# Most texts have only a few terms, so unrelated texts often share a vector. Each Python worker
# caches neighbours, with an approximate limit on cached vectors and a limit on terms per vector.
_MAX_CACHED_VECTORS = 30_000
_MAX_CACHED_TERMS = 8


class SparseVectors(NamedTuple):
    """Concatenated sparse vectors: ascending term ids, their values and each vector's length."""

    terms: np.ndarray
    values: np.ndarray
    lengths: np.ndarray


def term_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their stems, and the text index for each hash."""
    hashes, text_idx = [words.hashes], [words.text_of]
    for size in STEM_BYTES:
        longer = np.flatnonzero(words.lengths > size)
        # Invert the hash to distinguish a stem from a whole word with the same spelling.
        hashes.append(
            ~hash_slices(words.data, words.starts[longer], np.full(len(longer), size))
        )
        text_idx.append(words.text_of[longer])
    return np.concatenate(hashes).view(np.int64), np.concatenate(text_idx)


def prominent_terms(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct prominent terms, dropping incidental terms in long texts."""
    words = split_words(texts)
    hashes, text_idx = term_hashes(words)
    _, first_idx, counts = np.unique(
        hashes + text_idx, return_index=True, return_counts=True
    )
    first_idx = first_idx[
        counts * PROMINENCE_WORDS >= words.counts[text_idx[first_idx]]
    ]
    first_idx = first_idx[np.argsort(text_idx[first_idx])]
    return to_lists(
        hashes[first_idx], np.bincount(text_idx[first_idx], minlength=len(texts))
    )


@dataclass(frozen=True)
class Vocabulary:
    """Feature vocabulary: each term in the sorted ``hashes``, followed by its dilution feature.

    The dilution feature measures how sparsely the term occurs in a text. It makes a passing mention
    more similar to other passing mentions than to texts that use the term heavily.
    """

    hashes: np.ndarray

    @property
    def is_twin(self) -> np.ndarray:
        """Boolean mask over term ids that is true for dilution features."""
        return np.tile([False, True], len(self.hashes))

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.hashes & (len(prefilter) - 1)] = True
        return prefilter

    def count(self, texts: pa.Array) -> SparseVectors:
        """Return a sparse vector of term counts for each text."""
        words = split_words(texts)
        hashes, text_idx = term_hashes(words)
        hits = np.flatnonzero(self._sieve[hashes & (len(self._sieve) - 1)])
        terms = np.searchsorted(self.hashes[:-1], hashes[hits])
        in_vocab = self.hashes[terms] == hashes[hits]
        keys, counts = np.unique(
            ((text_idx[hits] << 32) + 2 * terms)[in_vocab], return_counts=True
        )
        dilutions = words.counts[keys >> 32] // (DILUTION_WORDS * counts)
        counts = np.column_stack([counts, dilutions])
        keys = (keys[:, None] + [0, 1])[counts > 0]
        counts = counts[counts > 0]
        return SparseVectors(
            keys % (1 << 32), counts, np.bincount(keys >> 32, minlength=len(texts))
        )


def tf_idf(counts: SparseVectors, idf: np.ndarray) -> SparseVectors:
    """Return L2-normalised vectors with weights ``(1 + ln count) * idf``."""
    weights = (1 + np.log(counts.values)) * idf[counts.terms]
    row_idx = run_indices(counts.lengths)
    return counts._replace(
        values=weights / np.sqrt(np.bincount(row_idx, weights**2))[row_idx]
    )


class BlockMaxIndex:
    """Inverted index with postings split into fixed blocks of examples and a max weight per block.

    The block maxima give an upper bound on a query's cosine similarity to any example in a block
    (Ding and Suel, 2011), so blocks that can't beat its k-th neighbour are skipped.
    """

    def __init__(
        self, examples: SparseVectors, term_count: int, block_size: int = 64
    ) -> None:
        self.block_size = block_size
        self.block_count = -(-len(examples.lengths) // block_size)
        block, local_idx = np.divmod(run_indices(examples.lengths), block_size)
        keys = examples.terms * self.block_count + block
        order = np.argsort(keys, kind="stable")
        self.members = local_idx[order].astype(np.int32)
        self.weights = examples.values[order]
        self.offsets = lengths_to_offsets(
            np.bincount(keys, minlength=term_count * self.block_count)
        )
        self.maxima = np.zeros((term_count, self.block_count))
        np.maximum.at(self.maxima, (examples.terms, block), examples.values)
        self._remembered: dict[tuple[int, bytes], np.ndarray] = {}

    def neighbours(
        self, queries: SparseVectors, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return similarities and indices from ``nearest``, using cached results if available."""
        entries = np.column_stack([queries.terms, queries.values])
        spans = pairwise(lengths_to_offsets(queries.lengths).tolist())
        cache_keys = [(k, entries[start:stop].tobytes()) for start, stop in spans]
        results = np.zeros((len(cache_keys), 2, k))
        is_miss = np.ones(len(cache_keys), bool)
        for query_idx, key in enumerate(cache_keys):
            if key in self._remembered:
                results[query_idx], is_miss[query_idx] = self._remembered[key], False
        mask = is_miss.repeat(queries.lengths)
        misses = SparseVectors(
            queries.terms[mask], queries.values[mask], queries.lengths[is_miss]
        )
        results[is_miss, 0], results[is_miss, 1], _ = self.nearest(misses, k)
        if len(self._remembered) < _MAX_CACHED_VECTORS:
            for query_idx in np.flatnonzero(
                is_miss & (queries.lengths <= _MAX_CACHED_TERMS)
            ):
                self._remembered[cache_keys[query_idx]] = results[query_idx].copy()
        return results[:, 0].copy(), results[:, 1].astype(np.int64)

    def nearest(self, queries: SparseVectors, k: int) -> Ranking:
        """Find each query's ``k`` nearest example indices. Similarity 0 marks an empty slot."""
        query_offsets = lengths_to_offsets(queries.lengths)
        query_idx = run_indices(queries.lengths)
        upper_bounds = np.zeros((len(queries.lengths), self.block_count))
        # Sum bounds and scores in the same term order so rounding can't put a bound below a score.
        for block, maxima in enumerate(self.maxima.T):
            products = queries.values * maxima[queries.terms]
            upper_bounds[:, block] = np.bincount(query_idx, products, len(upper_bounds))

        def score_blocks(
            query_ids: np.ndarray, blocks: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            entries = concat_ranges(
                query_offsets[query_ids], queries.lengths[query_ids]
            )
            row_idx = run_indices(queries.lengths[query_ids])
            keys = queries.terms[entries] * self.block_count + blocks[row_idx]
            sizes = self.offsets[keys + 1] - self.offsets[keys]
            postings = concat_ranges(self.offsets[keys], sizes)
            score_idx = (
                np.repeat(row_idx * self.block_size, sizes) + self.members[postings]
            )
            products = (
                np.repeat(queries.values[entries], sizes) * self.weights[postings]
            )
            similarities = np.bincount(
                score_idx, products, len(query_ids) * self.block_size
            )
            example_ids = blocks[:, None] * self.block_size + np.arange(self.block_size)
            return similarities.reshape(example_ids.shape), example_ids

        return best_first_search(
            upper_bounds, score_blocks, k, nothing=0.0, step_visits=_VISITS_PER_STEP
        )
