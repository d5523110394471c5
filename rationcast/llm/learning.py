"""Shared classifier utilities: holdout split, bounded labelled sampling and an Adam optimiser."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rationcast.llm.arrays import to_lists
from rationcast.llm.frames import bounded_sample, map_texts, text_or_empty
from rationcast.llm.words import mix64, split_words
from rationcast.sources.workspace import stage

Weights = dict[str, np.ndarray]

_SIGNATURE_SIZE = 8
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the number of examples and total text bytes in a training sample."""

    max_examples: int = 20_000
    max_bytes: int = 64 << 20


DEFAULT_SAMPLE = SampleLimits()


def is_held_out(folds: int = 5) -> Column:
    """Return whether the row's ``doc_id`` is in the test fold, or false if the id is null."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False)
    )


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits = DEFAULT_SAMPLE,
) -> DataFrame:
    """Sample staged examples (``doc_id``, ``text``, ``label``, ``draw``) by hash, within limits.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Conflicting labels
    for an id or a text are resolved by majority vote, with ties going to 1. Duplicate and
    near-duplicate texts are kept once so that they aren't overweighted. ``draw`` is the text hash.
    """
    majority_label = F.round(F.avg("label")).cast("int").alias("label")
    numeric_labels = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    )
    doc_labels = (
        numeric_labels.filter("label IN (0, 1)").groupBy("doc_id").agg(majority_label)
    )
    matched = stage(
        doc_labels.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = bounded_sample(matched, F.xxhash64("doc_id"), limits.max_examples)
    examples = stage(
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), majority_label)
        .withColumn("draw", F.xxhash64("text"))
    )

    size = F.octet_length("text")
    signature = map_texts(_compute_signatures, "array<long>")
    metadata = stage(
        examples.select("draw", "label", size.alias("size"), signature.alias("marks"))
    )
    hashes = _select_distinct_draws(
        metadata.sort("draw").take(limits.max_examples), limits.max_bytes
    )
    hashes_df = documents.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(hashes, pa.int64())})
    )
    return examples.join(F.broadcast(hashes_df), "draw", "left_semi")


def _select_distinct_draws(candidates: list[Row], byte_budget: int) -> list[int]:
    """Select text hashes in order within the byte budget, skipping same-label near-duplicates."""
    selected_hashes, seen = [], (set(), set())
    for text_hash, label, size, signature in candidates:
        if (
            size <= byte_budget
            and 2 * len(seen[label].intersection(signature)) < _SIGNATURE_SIZE
        ):
            selected_hashes.append(text_hash)
            byte_budget -= size
        seen[label].update(signature)
    return selected_hashes


def _compute_signatures(texts: pa.Array) -> pa.Array:
    """Compute a MinHash signature over each text's word shingles for near-duplicate detection."""
    words = split_words(texts)
    shingle_starts, shingles = words.ngrams(_SHINGLE_WORDS)
    offsets = np.flatnonzero(np.diff(words.text_of[shingle_starts], prepend=-1))
    minhashes = [
        np.minimum.reduceat(mix64(shingles + seed), offsets)
        for seed in range(_SIGNATURE_SIZE)
    ]
    flat_signatures = np.column_stack(minhashes).ravel().view(np.int64)
    return to_lists(flat_signatures, _SIGNATURE_SIZE * (words.counts >= _SHINGLE_WORDS))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimise(
    weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    steps: int,
    rate: float,
    decay: float,
) -> Weights:
    """Run AdamW with linear learning rate decay. ``gradient_fn`` samples its own mini-batch."""
    weights = {name: values.copy() for name, values in weights.items()}
    moment1 = {name: np.zeros_like(values) for name, values in weights.items()}
    moment2 = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        lr = rate * (1 - (step - 1) / steps)
        for name, gradient in gradient_fn(weights).items():
            moment1[name] += 0.1 * (gradient - moment1[name])
            moment2[name] += 0.01 * (gradient**2 - moment2[name])
            denom = np.sqrt(moment2[name] / (1 - 0.99**step)) + 1e-8
            weights[name] -= lr * (
                moment1[name] / (1 - 0.9**step) / denom + decay * weights[name]
            )
    return weights
