"""Detect credentials with regex rules, plus a conditional random field (CRF) for other formats.

The tagger assigns each token a BIO tag (beginning, inside or outside of a secret). Its features are
the shape of the token and of its whitespace-delimited run, the neighbouring words, and the document
type. Viterbi decoding selects the best tag sequence for the whole text. The tagger is trained on a
bounded number of token windows. Scanning is a single pass over the corpus with no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rationcast.llm.arrays import from_lists, to_lists
from rationcast.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainModel, fit_crf
from rationcast.llm.frames import bounded_sample, map_texts, share, text_or_empty
from rationcast.llm.secret_features import NUM_FEATURE_KINDS, token_features, tokenize
from rationcast.llm.secret_rules import RULES, find_rule_matches
from rationcast.sources.workspace import stage

TAGGED = "tagged"
KINDS = (*RULES, TAGGED)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_WINDOW_TOKENS = 16

# Downsampling factor for training windows that contain neither a secret nor a digit.
_NEGATIVE_WINDOW_STRIDE = 8


def fit_secret_tagger(
    examples: DataFrame, *, max_windows: int = 30_000, steps: int = 300, seed: int = 42
) -> ChainModel:
    """Train the tagger on rows of ``text`` and ``spans`` (``start`` and ``end`` in code points).

    Uses at most ``max_windows`` 16-token windows, sampled by hash. Null spans mean no secrets. With
    no examples, the tagger adds nothing to the rule matches. Use ``generate_weak_examples`` to
    build examples from an unlabelled corpus.
    """
    labelled = examples.select(text_or_empty().alias("text"), "spans")
    windows = stage(
        labelled.mapInArrow(_training_windows, "slots array<int>, tags array<tinyint>")
    )
    sample = bounded_sample(windows, F.xxhash64("slots", "tags"), max_windows).toArrow()
    slots = from_lists(sample["slots"])[0].reshape(
        -1, NUM_FEATURE_KINDS, _WINDOW_TOKENS
    )
    return fit_crf(
        slots, from_lists(sample["tags"])[0].reshape(-1, _WINDOW_TOKENS), steps, seed
    )


def find_secrets(documents: DataFrame, tagger: ChainModel) -> DataFrame:
    """Add a ``secrets`` column of spans: ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans are sorted by start, then by ``KINDS`` order. Rule spans cover the full match and are
    always reported. A ``tagged`` span is included unless a rule span contains it. Null or empty
    texts have no spans, and long texts are scanned in full. Duplicate rows and rows with null ids
    are scanned normally. An existing ``secrets`` column is overwritten and all others are
    preserved. Empty input returns an empty DataFrame.
    """
    shared_tagger = share(documents.sparkSession, tagger)
    return_type = "array<struct<kind: string, start: long, end: long>>"
    spans = map_texts(lambda texts: scan(texts, shared_tagger.value), return_type)
    return documents.withColumn("secrets", spans)


def scan(texts: pa.Array, tagger: ChainModel) -> pa.ListArray:
    """Return the secret spans for each text in a batch of non-null texts."""
    spans_by_row: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
    for kind, (pattern, _) in RULES.items():
        # Prefilter with Arrow, which rejects most texts much faster than Python can search them.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = find_rule_matches(texts[row].as_py(), kind)
            spans_by_row[row] += [(kind, *match.span()) for match in matches]
    for row, start, end in _tagged_spans(texts, tagger):
        spans_by_row[row].append((TAGGED, start, end))
    return pa.array(
        [list(_deduplicate_spans(spans)) for spans in spans_by_row], _SPANS_TYPE
    )


def _tagged_spans(
    texts: pa.Array, tagger: ChainModel
) -> Iterator[tuple[int, int, int]]:
    tokens = tokenize(texts)
    tags = tagger.decode(token_features(tokens), tokens.starts == tokens.ends)
    is_secret = tags != OUTSIDE
    continues_span = (tags == INSIDE) & np.roll(is_secret, 1)
    first_tokens = np.flatnonzero(is_secret & ~continues_span)
    last_tokens = np.flatnonzero(is_secret & ~np.roll(continues_span, -1))
    rows = np.searchsorted(np.cumsum(tokens.counts), first_tokens, side="right")
    span_bounds = (
        tokens.code_points(offsets, rows)
        for offsets in (tokens.starts[first_tokens], tokens.ends[last_tokens])
    )
    return zip(rows.tolist(), *(bounds.tolist() for bounds in span_bounds))


def _deduplicate_spans(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    """Yield spans sorted by start, dropping tagged spans contained in a rule span."""
    max_end = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != TAGGED or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def _training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for example in (row for batch in batches for row in batch.to_pylist()):
        tokens = tokenize(pa.array([example["text"]]))
        starts, ends = (
            tokens.code_points(offsets, 0) for offsets in (tokens.starts, tokens.ends)
        )
        tags = np.full(len(starts), OUTSIDE, np.int8)
        for span in example["spans"] or ():
            first = ends.searchsorted(span["start"], "right")
            stop = starts.searchsorted(span["end"])
            tags[first:stop] = np.where(np.arange(first, stop) == first, BEGIN, INSIDE)

        # Pad the last window with the text's trailing separator token.
        indices = np.arange(0, len(tags), _WINDOW_TOKENS)[:, None] + np.arange(
            _WINDOW_TOKENS
        )
        indices = np.minimum(indices, len(tags) - 1)
        slots = token_features(tokens)[:, indices].transpose(1, 0, 2).astype(np.int32)
        has_secret_or_digit = tags != OUTSIDE
        digit_offsets = np.flatnonzero(
            (tokens.data >= ord("0")) & (tokens.data <= ord("9"))
        )
        has_secret_or_digit[tokens.ends.searchsorted(digit_offsets, "right")] = True
        keep_mask = has_secret_or_digit[indices].any(axis=1) | (
            slots.sum(axis=(1, 2)) % _NEGATIVE_WINDOW_STRIDE == 0
        )
        window_sizes = np.full(keep_mask.sum(), _WINDOW_TOKENS)
        columns = {
            "slots": to_lists(
                slots[keep_mask].ravel(), window_sizes * NUM_FEATURE_KINDS
            ),
            "tags": to_lists(tags[indices[keep_mask]].ravel(), window_sizes),
        }
        yield pa.record_batch(columns)
