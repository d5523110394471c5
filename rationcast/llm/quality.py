"""Quality classifier that learns passage importance from document-level labels.

Uses multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018). Each
document is a bag of passages. A small network encodes each passage, a gated attention layer weights
the encodings, and a logistic output layer scores their weighted mean. Depending on the training
labels, one low-quality passage can therefore dominate a long document's score or be ignored. All
three layers are trained jointly.

Passage splitting and feature extraction run in Spark. The network has a few thousand weights and is
trained on the features of a bounded sample. Scoring is a single pass with no shuffle.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rationcast.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    to_lists,
)
from rationcast.llm.frames import map_texts, share
from rationcast.llm.learning import (
    SampleLimits,
    Weights,
    labelled_sample,
    minimise,
    sigmoid,
)
from rationcast.llm.words import Words, combine_hashes, split_words, translate

PASSAGE_WORDS = 64
QUALITY_SAMPLE = SampleLimits(max_examples=10_000, max_bytes=32 << 20)

# Byte classes for passage features. Each ASCII punctuation character has its own class, and the
# last two classes catch all remaining bytes.
_CHAR_CLASSES = [
    "aeiouy",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
]
_CHAR_CLASSES += [
    *string.punctuation,
    "".join(map(chr, range(128))),
    "".join(map(chr, range(256))),
]
_BYTE_TO_CLASS = bytes(
    [chr(byte) in chars for chars in _CHAR_CLASSES].index(True) for byte in range(256)
)
_WORD_LENGTH_BINS = 16
_REPEAT_MEASURES, _SIZE_MEASURES = 3, 2
NUM_FEATURES = (
    len(_CHAR_CLASSES) + _WORD_LENGTH_BINS + _REPEAT_MEASURES + _SIZE_MEASURES
)

_ENCODING_SIZE, _ATTENTION_SIZE = 32, 16
_BAGS_PER_BATCH = 128
_PREDICTION_SCHEMA = "score double, attention array<double>"


class Activations(NamedTuple):
    """Forward pass outputs: four per-passage arrays followed by two per-document arrays."""

    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Network weights, plus the mean and scale used to standardise features."""

    weights: Weights
    mean: np.ndarray
    scale: np.ndarray

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``score`` and per-passage ``attention`` weights for each text."""
        features, bag_sizes = passage_features(texts)
        result = forward(self.weights, (features - self.mean) / self.scale, bag_sizes)
        # Round because the low-order bits of a matrix product vary with batch size.
        fields = [
            result.scores.round(9),
            to_lists(result.attention.round(6), bag_sizes),
        ]
        return pa.StructArray.from_arrays(fields, ["score", "attention"])


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    limits: SampleLimits = QUALITY_SAMPLE,
    steps: int = 600,
    seed: int = 42,
) -> QualityModel:
    """Train on a ``labelled_sample`` bounded by ``limits``. With no labels, every score is 0.5."""

    def extract_flat_features(texts: pa.Array) -> pa.Array:
        features, bag_sizes = passage_features(texts)
        return to_lists(features.astype(np.float32).ravel(), bag_sizes * NUM_FEATURES)

    rng = np.random.default_rng(seed)
    sample = labelled_sample(documents, labels, label, limits)
    passages = map_texts(extract_flat_features, "array<float>").alias("passages")
    bags = sample.select("draw", "label", passages).toArrow().sort_by("draw")
    if not len(bags):
        return QualityModel(
            initial_weights(rng), np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES)
        )

    values, lengths = from_lists(bags["passages"])
    features = values.reshape(-1, NUM_FEATURES)
    bag_sizes = lengths // NUM_FEATURES
    mean = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0).astype(float) + 0.05
    bag_offsets = lengths_to_offsets(bag_sizes)
    targets = bags["label"].to_numpy()

    def compute_batch_gradients(weights: Weights) -> Weights:
        batch = rng.integers(len(bag_sizes), size=_BAGS_PER_BATCH)
        inputs = (
            features[concat_ranges(bag_offsets[batch], bag_sizes[batch])] - mean
        ) / scale
        return compute_gradients(weights, inputs, bag_sizes[batch], targets[batch])

    weights = minimise(
        initial_weights(rng), compute_batch_gradients, steps, rate=0.01, decay=0.2
    )
    return QualityModel(weights, mean, scale)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``attention`` (one weight per passage).

    Scores depend only on the full text, so duplicate rows get the same score and ids may be null.
    A text with no words, including a null or empty one, counts as one passage. Existing columns
    with these names are overwritten and all others are preserved. Empty input returns an empty
    DataFrame.
    """
    shared_model = share(documents.sparkSession, model)
    prediction = map_texts(
        lambda texts: shared_model.value.judge(texts), _PREDICTION_SCHEMA
    )
    scored = documents.withColumn("score", prediction)
    return scored.withColumns(
        {name: F.col("score")[name] for name in ("score", "attention")}
    )


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words. Features are the
    proportions of each byte class, each word length and repeated words, plus the passage and text
    lengths. They need no vocabulary, so they work for any space-delimited language.
    """
    words = split_words(texts, fold_case=False)
    bag_sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_ids = run_indices(bag_sizes)
    positions = concat_ranges(0, bag_sizes)
    word_offsets = (
        lengths_to_offsets(words.counts)[text_ids]
        + positions * words.counts[text_ids] // bag_sizes[text_ids]
    )
    byte_offsets = words.text_offsets[text_ids]
    byte_offsets[positions > 0] = words.starts[word_offsets[positions > 0]]
    n_words = np.diff(word_offsets, append=len(words.starts))
    n_bytes = np.diff(byte_offsets, append=len(words.data))

    proportions = [
        _class_proportions(
            translate(words.data, _BYTE_TO_CLASS), len(_CHAR_CLASSES), n_bytes
        ),
        _class_proportions(
            np.minimum(words.lengths, _WORD_LENGTH_BINS) - 1, _WORD_LENGTH_BINS, n_words
        ),
        *(
            _class_proportions(is_repeat, 2, n_words)[:, 1:]
            for is_repeat in _repetition_flags(words, run_indices(n_words))
        ),
    ]
    log_lengths = np.log1p([n_words, words.counts[text_ids]]).T
    return np.hstack([np.sqrt(np.hstack(proportions)), log_lengths]), bag_sizes


def _class_proportions(
    class_ids: np.ndarray, n_classes: int, lengths: np.ndarray
) -> np.ndarray:
    """Compute the proportion of each class within consecutive segments of the given lengths."""
    bin_ids = np.repeat(np.arange(len(lengths)) * n_classes, lengths) + class_ids
    counts = np.bincount(bin_ids, minlength=len(lengths) * n_classes).reshape(
        -1, n_classes
    )
    return counts / np.maximum(lengths, 1)[:, None]


def _repetition_flags(words: Words, passage_ids: np.ndarray) -> np.ndarray:
    """Return three repetition flags per word.

    The flags mark words that repeat the previous word, repeat an earlier word in the passage, or
    start a 4-gram seen earlier in the text.
    """
    flags = np.zeros((_REPEAT_MEASURES, len(passage_ids)), bool)
    word_keys, (ngram_starts, ngram_hashes) = combine_hashes(
        passage_ids, words.hashes
    ), words.ngrams(4)
    flags[0, 1:] = word_keys[1:] == word_keys[:-1]
    flags[1] = _is_duplicate(word_keys)
    flags[2, ngram_starts] = _is_duplicate(
        combine_hashes(words.text_of[ngram_starts], ngram_hashes)
    )
    return flags


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    # Dictionary codes are assigned in order of first occurrence.
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def initial_weights(rng: np.random.Generator) -> Weights:
    """Initialise the hidden layers randomly, and the biases and output layer to zero."""
    shapes = {
        "encoder": (NUM_FEATURES, _ENCODING_SIZE),
        "content": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "attention": (_ATTENTION_SIZE,),
    }
    zero_init_sizes = {
        "encoder_bias": _ENCODING_SIZE,
        "output": _ENCODING_SIZE,
        "output_bias": 1,
    }
    weights = {
        name: rng.normal(0, 0.5 / shape[0] ** 0.5, shape)
        for name, shape in shapes.items()
    }
    return weights | {name: np.zeros(size) for name, size in zero_init_sizes.items()}


def forward(weights: Weights, inputs: np.ndarray, bag_sizes: np.ndarray) -> Activations:
    """Run the forward pass on passages grouped into bags of the given sizes."""
    bag_offsets = lengths_to_offsets(bag_sizes)[:-1]
    bag_ids = run_indices(bag_sizes)
    encodings = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encodings @ weights["content"])
    gate = sigmoid(encodings @ weights["gate"])
    attn_logits = (content * gate) @ weights["attention"]
    attention = np.exp(
        attn_logits - np.maximum.reduceat(attn_logits, bag_offsets)[bag_ids]
    )
    attention /= np.add.reduceat(attention, bag_offsets)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encodings, bag_offsets)
    scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Activations(encodings, content, gate, attention, pooled, scores)


def compute_gradients(
    weights: Weights, inputs: np.ndarray, bag_sizes: np.ndarray, targets: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    encodings, content, gate, attention, pooled, scores = forward(
        weights, inputs, bag_sizes
    )
    bag_ids = run_indices(bag_sizes)
    d_logits = (scores - targets) / len(bag_sizes)
    d_passage_logits = attention * d_logits[bag_ids]
    d_attn_logits = d_passage_logits * (
        (encodings - pooled[bag_ids]) @ weights["output"]
    )
    d_gated = np.outer(d_attn_logits, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encodings = np.outer(d_passage_logits, weights["output"])
    d_encodings += d_content @ weights["content"].T + d_gate @ weights["gate"].T
    d_encodings *= 1 - encodings**2
    return {
        "encoder": inputs.T @ d_encodings,
        "encoder_bias": d_encodings.sum(axis=0),
        "content": encodings.T @ d_content,
        "gate": encodings.T @ d_gate,
        "attention": d_attn_logits @ (content * gate),
        "output": d_logits @ pooled,
        "output_bias": d_logits.sum(keepdims=True),
    }
