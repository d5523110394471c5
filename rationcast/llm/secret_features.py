"""Tokenize texts and extract shape, context and document features for the secret tagger."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rationcast.llm.arrays import lengths_to_offsets, run_indices, to_utf8_buffers
from rationcast.llm.words import hash_slices, translate

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_WIDE = 8
_SIGN = 16
_CHAR_CLASSES = {
    " \t\r\v\f": 0,
    string.ascii_lowercase: _LOWER,
    string.ascii_uppercase: _UPPER,
    string.digits: _DIGIT,
    "".join(map(chr, range(128, 256))): _WIDE,
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            char_class
            for chars, char_class in _CHAR_CLASSES.items()
            if chr(byte) in chars
        ),
        _SIGN,
    )
    for byte in range(256)
)
_LOWERCASE_TABLE = bytes(range(256)).lower()

# Maps each length to a bucket, using these inclusive upper bounds.
_LENGTH_BUCKETS = np.searchsorted([1, 3, 5, 7, 11, 15, 19, 31, 63], range(65)).astype(
    np.uint32
)

NUM_FEATURE_KINDS = 13


class Tokens(NamedTuple):
    """Alphanumeric runs, single symbols and newlines, stored as byte ranges of ``data``.

    Every text ends with an empty separator token.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def code_points(self, byte_offsets: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the given texts."""
        continuation_offsets = np.flatnonzero(self.data >> 6 == 2)
        text_starts = self.text_offsets[text_ids]
        n_continuation_bytes = np.searchsorted(
            continuation_offsets, byte_offsets
        ) - np.searchsorted(continuation_offsets, text_starts)
        return byte_offsets - text_starts - n_continuation_bytes


def tokenize(texts: pa.Array) -> Tokens:
    """Split non-null texts into tokens."""
    data, offsets = to_utf8_buffers(texts)
    classes = translate(data, _BYTE_TO_CLASS)
    in_token = classes > 0
    in_word = in_token & (classes < _SIGN)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_token & ~continues_word[:-1])
    ends = np.flatnonzero(in_token & ~continues_word[1:]) + 1
    text_bounds = np.searchsorted(starts, offsets)
    starts, ends = (
        np.insert(bounds, text_bounds[1:], offsets[1:]) for bounds in (starts, ends)
    )
    return Tokens(data, offsets, starts, ends, np.diff(text_bounds) + 1)


def token_features(tokens: Tokens) -> np.ndarray:
    """Return a 16-bit hash slot per feature kind and token. No feature crosses a text boundary."""
    lengths = tokens.ends - tokens.starts
    text_starts = lengths_to_offsets(tokens.counts)[:-1]
    word_hash = hash_slices(
        translate(tokens.data, _LOWERCASE_TABLE), tokens.starts, lengths
    ).astype(np.uint32)
    classes, transitions = _char_class_stats(tokens)
    shape = _token_shape(classes, lengths, transitions)
    shape = np.where(classes == _SIGN, word_hash, shape)

    def get_neighbour(values: np.ndarray, offset: int) -> np.ndarray:
        shifted = np.roll(values, -offset)
        for distance in range(min(-offset, 0), max(-offset, 0)):
            shifted[(text_starts + distance) % len(shifted)] = 0
        return shifted

    # A run is a sequence of tokens with no whitespace between them, such as a full URL or key.
    continues_run = (tokens.starts == get_neighbour(tokens.ends, -1)) & (lengths > 0)
    continues_run[text_starts] = False
    newlines = np.searchsorted(
        tokens.ends, np.flatnonzero(tokens.data == ord("\n")), side="right"
    )
    continues_run[newlines] = continues_run[newlines + 1] = False
    run_starts = np.flatnonzero(~continues_run)
    run_stats = np.add.reduceat(lengths, run_starts), np.add.reduceat(
        transitions, run_starts
    )
    run_shape = _token_shape(np.bitwise_or.reduceat(classes, run_starts), *run_stats)
    run_shape = run_shape[run_indices(np.diff(run_starts, append=len(lengths)))]

    doc_type = np.repeat(
        _document_features(classes, text_starts, tokens.counts), tokens.counts
    )
    features = [
        (shape, continues_run),
        (word_hash,),
        (run_shape, classes, continues_run),
        (get_neighbour(shape, -1), classes, continues_run),
        (get_neighbour(shape, 1), classes, get_neighbour(continues_run, 1)),
        (
            get_neighbour(shape, 2),
            classes,
            get_neighbour(continues_run, 1),
            get_neighbour(continues_run, 2),
        ),
        (get_neighbour(word_hash, -1),),
        (get_neighbour(word_hash, -2), get_neighbour(classes, -1)),
        (
            get_neighbour(word_hash, -3),
            get_neighbour(classes, -2),
            get_neighbour(classes, -1),
        ),
        (get_neighbour(word_hash, -2), get_neighbour(word_hash, -1)),
        (get_neighbour(word_hash, 1),),
        (doc_type, classes),
        (classes,),
    ]
    return np.stack(
        [_slots(feature_id, *parts) for feature_id, parts in enumerate(features)]
    )


def _char_class_stats(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's character class bitmask and number of class transitions."""
    byte_classes = translate(tokens.data, _BYTE_TO_CLASS)
    non_empty = np.flatnonzero(tokens.ends > tokens.starts)
    classes = np.zeros(len(tokens.starts), np.uint32)
    classes[non_empty] = np.bitwise_or.reduceat(byte_classes, tokens.starts[non_empty])
    alnum = byte_classes & (_LOWER | _UPPER | _DIGIT)
    transitions = np.flatnonzero(
        (alnum[1:] != alnum[:-1]) & (alnum[1:] > 0) & (alnum[:-1] > 0)
    )
    token_ids = np.searchsorted(tokens.ends, transitions, side="right")
    return classes, np.bincount(
        token_ids[transitions + 1 < tokens.ends[token_ids]], minlength=len(classes)
    )


def _token_shape(
    classes: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Pack character classes, length bucket and class transition rate into a shape code.

    The transition rate identifies random strings, which change class about every other character.
    """
    transition_bucket = np.minimum(np.ceil(6 * transitions / (lengths + 1)), 3).astype(
        np.uint32
    )
    return (
        classes << 8 | _LENGTH_BUCKETS[np.minimum(lengths, 64)] << 2 | transition_bucket
    )


def _document_features(
    classes: np.ndarray, text_starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Bucket texts by length and by symbol and numeric token ratios to separate prose from code."""
    n_symbols, n_numeric = (
        np.add.reduceat(classes & bit, text_starts) / bit for bit in (_SIGN, _DIGIT)
    )
    buckets = (
        np.digitize(counts, [30, 1000]),
        np.digitize(n_symbols / counts, [0.25, 0.5]),
        np.digitize(n_numeric / counts, [0.1]),
    )
    return np.ravel_multi_index(buckets, (3, 3, 2)).astype(np.uint32)


def _slots(feature_id: int, *parts: np.ndarray) -> np.ndarray:
    hashes = np.full(len(parts[0]), feature_id * 0x01000193, np.uint32)
    for part in parts:
        hashes += part
        hashes *= 0x9E3779B1
    return (hashes >> 16).astype(np.uint16)
