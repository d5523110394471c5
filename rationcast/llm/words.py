"""Vectorized word tokenization and hashing for batches of texts, with no Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rationcast.llm.arrays import (
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    to_utf8_buffers,
)

# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that they spread evenly over all bits."""
    values = values * _GOLDEN_GAMMA
    values ^= values >> 32
    values *= _MIX_MULTIPLIER
    return values ^ (values >> 29)


def combine_hashes(*parts: np.ndarray) -> np.ndarray:
    """Combine equal-length integer arrays element-wise into order-sensitive hashes."""
    combined = parts[0].astype(np.uint64)
    for part in parts[1:]:
        combined *= _MIX_MULTIPLIER
        combined += part.astype(np.uint64, copy=False)
    return mix64(combined)


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice, reading eight bytes at a time."""
    padded_data = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded_data, strides=1)
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_slices = np.flatnonzero(lengths > 8)
    if len(long_slices):
        chunk_counts = (lengths[long_slices] - 1) // 8
        slice_indices = np.repeat(long_slices, chunk_counts)
        offsets = 8 * concat_ranges(1, chunk_counts)
        tail_chunks = uint64_view[starts[slice_indices] + offsets]
        tail_chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[slice_indices] - offsets, 8)]
        hashes[long_slices] += np.add.reduceat(
            combine_hashes(offsets, tail_chunks), lengths_to_offsets(chunk_counts)[:-1]
        )
    return hashes


@dataclass
class Words:
    """The words of all texts in order, as slices of ``data``; ``counts`` has one entry per text."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_slices(self.data, self.starts, self.lengths)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return run_indices(self.counts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's first word index and hash. N-grams never cross text boundaries."""
        count = max(len(self.starts) - n + 1, 0)
        ngram_starts = np.flatnonzero(self.text_of[:count] == self.text_of[n - 1 :])
        return (
            ngram_starts,
            combine_hashes(*(self.hashes[i : i + count] for i in range(n)))[
                ngram_starts
            ],
        )


def split_words(texts: pa.Array, *, fold_case: bool = True) -> Words:
    """Tokenize texts into runs of letters and digits.

    All non-ASCII characters except common punctuation count as word characters.
    """
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts) if fold_case else texts)
    in_word = translate(data, _IS_WORD_BYTE).view(bool)
    # In UTF-8, Latin-1 symbols begin with C2, and general and CJK punctuation with E2 80 and E3 80.
    symbols = np.flatnonzero(data == 0xC2)
    second_bytes = np.flatnonzero(data == 0x80)
    punct = second_bytes[np.isin(data[second_bytes - 1], (0xE2, 0xE3))]
    in_word[np.concatenate([symbols, symbols + 1, punct - 1, punct, punct + 1])] = False

    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        data, offsets, starts, ends - starts, np.diff(np.searchsorted(starts, offsets))
    )
