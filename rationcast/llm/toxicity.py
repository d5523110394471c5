"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Toxicity depends on a few words, while similarity over the full vocabulary mostly reflects topic.
Vectors are therefore restricted to terms that are prominent significantly more often in toxic
examples, plus dilution features for the terms that non-toxic examples mention in passing. Inverse
document frequencies are computed over the whole corpus. A text's nearest examples by exact TF-IDF
cosine similarity cast a distance-weighted vote, and a logistic curve, fitted to the examples'
leave-one-out votes, calibrates that vote into a probability.

The index holds a bounded sample of examples and is broadcast to the executors, so scoring is a
single pass over the corpus with no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rationcast.llm.arrays import from_lists, to_lists
from rationcast.llm.frames import map_texts, share
from rationcast.llm.inverted_index import (
    BlockMaxIndex,
    SparseVectors,
    Vocabulary,
    prominent_terms,
    tf_idf,
)
from rationcast.llm.learning import (
    DEFAULT_SAMPLE,
    SampleLimits,
    labelled_sample,
    sigmoid,
)
from rationcast.sources.workspace import stage_with_metrics

_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<example_id: long, label: int, cosine: double>>"
)

# A neighbour's weight is cosine / (distance + _MIN_DISTANCE). _PRIOR_WEIGHT is the weight of a
# constant "not toxic" vote, which keeps a few weak matches from producing a high score.
_MIN_DISTANCE = 0.1
_PRIOR_WEIGHT = 1.0

_MIN_DOC_FREQUENCY = 3


@dataclass(frozen=True)
class ToxicityModel:
    """The indexed examples, and the slope and intercept of the calibration curve."""

    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    curve: np.ndarray

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``score``, and its neighbours as ``evidence``, nearest first."""
        vectors = tf_idf(self.vocabulary.count(texts), self.idf)
        cosines, indices = self.index.neighbours(vectors, self.neighbours)
        scores = sigmoid(
            np.polyval(self.curve, _weighted_votes(cosines, indices, self.labels))
        )
        matched = cosines > 0
        fields = [
            self.example_ids[indices[matched]],
            self.labels[indices[matched]],
            cosines[matched],
        ]
        matches = pa.StructArray.from_arrays(fields, ["example_id", "label", "cosine"])
        evidence = to_lists(matches, matched.sum(axis=1))
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    limits: SampleLimits = DEFAULT_SAMPLE,
    neighbours: int = 10,
    max_terms: int = 4096,
    false_discovery_rate: float = 0.01,
) -> ToxicityModel:
    """Index the ``labelled_sample`` within ``limits``, using at most ``max_terms`` words and stems.

    If no term separates the classes, every text scores about the fraction of toxic examples. With
    no toxic examples, or no labels at all, every text scores close to 0.
    """
    sample = labelled_sample(documents, labels, label, limits)
    n_total, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    vocabulary = _select_significant_terms(
        sample, n_total, n_toxic, max_terms, false_discovery_rate
    )
    vocabulary_bc = share(documents.sparkSession, vocabulary)

    def count_terms(texts: pa.Array) -> pa.Array:
        terms, counts, lengths = vocabulary_bc.value.count(texts)
        fields = [to_lists(terms, lengths), to_lists(counts, lengths)]
        return pa.StructArray.from_arrays(fields, ["terms", "counts"])

    vector = map_texts(count_terms, "terms array<long>, counts array<long>")
    idf = _compute_idf(documents.select(vector["terms"].alias("terms")), vocabulary)
    vectors = sample.select(
        F.col("doc_id").cast("long"), "label", "draw", vector.alias("vector")
    )
    # Cluster examples by their top term to keep the blocks' upper bounds tight.
    top_term = F.expr("array_max(arrays_zip(counts, terms)).terms")
    examples = vectors.select("doc_id", "label", "draw", "vector.*").withColumn(
        "leading", top_term
    )
    examples = examples.toArrow().drop_null()
    examples = examples.sort_by([("leading", "ascending"), ("draw", "ascending")])

    # Ignore dilution for terms that no non-toxic example mentions in passing, so that surrounding
    # text can't reduce their weight.
    example_labels = examples["label"].to_numpy()
    non_toxic_terms = from_lists(examples["terms"].filter(example_labels == 0))[0]
    idf[np.setdiff1d(np.flatnonzero(vocabulary.is_twin), non_toxic_terms)] = 0

    index = BlockMaxIndex(_to_tf_idf_vectors(examples, idf), len(idf))
    curve = _calibrate(
        _leave_one_out_votes(index, examples, idf, neighbours),
        example_labels,
        n_total,
        n_toxic,
    )
    ids = examples["doc_id"].to_numpy()
    return ToxicityModel(vocabulary, idf, index, ids, example_labels, neighbours, curve)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, and the nearest examples as ``evidence``.

    The score depends only on the full text, so duplicate rows score the same and ids may be null.
    Ties between neighbours are broken deterministically by their own texts. A text with none of the
    model's terms, including a null or empty one, has no evidence and a vote of 0. Existing columns
    with either name are replaced, all others pass through, and empty input gives empty output.
    """
    scored = documents.withColumn("score", _prediction_column(documents, model))
    return scored.withColumns(
        {name: F.col("score")[name] for name in ("score", "evidence")}
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return documents.filter(_prediction_column(documents, model)["score"] < threshold)


def _prediction_column(documents: DataFrame, model: ToxicityModel) -> Column:
    model_bc = share(documents.sparkSession, model)
    return map_texts(lambda texts: model_bc.value.judge(texts), _PREDICTION_SCHEMA)


def _select_significant_terms(
    sample: DataFrame, n_total: int, n_toxic: int, max_terms: int, fdr: float
) -> Vocabulary:
    """Select terms over-represented in toxic examples by G-test with Benjamini-Hochberg control."""

    def log_likelihood(successes: Column, trials: Column) -> Column:
        parts = (
            F.when(n > 0, n * F.log(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        )
        return sum(parts)

    terms = map_texts(prominent_terms, "array<long>")
    n_with_term = F.col("examples")
    n_toxic_with_term = F.col("toxic_examples")
    g_stat = 2 * (
        log_likelihood(n_toxic_with_term, n_with_term)
        + log_likelihood(n_toxic - n_toxic_with_term, n_total - n_with_term)
        - log_likelihood(F.lit(n_toxic), F.lit(n_total))
    )
    term_counts, metrics = stage_with_metrics(
        sample.select("label", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("examples"), F.sum("label").alias("toxic_examples"))
        .filter(n_with_term >= _MIN_DOC_FREQUENCY),
        count=F.count("*"),
    )
    candidates = term_counts.filter(
        n_toxic_with_term * n_total > n_with_term * n_toxic
    ).select("term", g_stat.alias("g"))
    ranked = candidates.sort(F.desc("g"), "term").take(max_terms)
    significant_ranks = [
        rank
        for rank, row in enumerate(ranked, 1)
        if math.erfc(math.sqrt(max(row.g, 0) / 2)) / 2 <= fdr * rank / metrics["count"]
    ]
    selected_terms = [row.term for row in ranked[: max(significant_ranks, default=0)]]
    return Vocabulary(np.array(sorted(selected_terms), np.int64))


def _compute_idf(corpus: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute smoothed IDF from ``terms``. A sentinel term in every row counts the documents."""
    size = len(vocabulary.is_twin)
    terms = corpus.selectExpr(f"explode(array_append(terms, {size}L)) AS term")
    term_counts = terms.groupBy("term").count().toArrow()
    doc_freqs = np.zeros(size + 1)
    doc_freqs[term_counts["term"].to_numpy()] = term_counts["count"].to_numpy()
    return 1 + np.log((1 + doc_freqs[size]) / (1 + doc_freqs[:size]))


def _to_tf_idf_vectors(examples: pa.Table, idf: np.ndarray) -> SparseVectors:
    terms, lengths = from_lists(examples["terms"])
    return tf_idf(SparseVectors(terms, from_lists(examples["counts"])[0], lengths), idf)


def _weighted_votes(
    cosines: np.ndarray, indices: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the toxic fraction of the total vote weight for each row of neighbours."""
    weights = cosines / (1 - cosines + _MIN_DISTANCE)
    is_toxic = np.zeros(cosines.shape)
    is_toxic[cosines > 0] = labels[indices[cosines > 0]]
    return (weights * is_toxic).sum(axis=1) / (weights.sum(axis=1) + _PRIOR_WEIGHT)


def _leave_one_out_votes(
    index: BlockMaxIndex, examples: pa.Table, idf: np.ndarray, k: int
) -> np.ndarray:
    """Compute the vote for each indexed example, excluding it from its own neighbours."""
    votes = np.zeros(len(examples))
    labels = examples["label"].to_numpy()
    batch_size = 512
    for start in range(0, len(examples), batch_size):
        cosines, indices, _ = index.nearest(
            _to_tf_idf_vectors(examples[start : start + batch_size], idf), k + 1
        )
        is_other = indices != start + np.arange(len(indices))[:, None]
        cosines *= is_other & (is_other.cumsum(axis=1) <= k)
        votes[start : start + batch_size] = _weighted_votes(cosines, indices, labels)
    return votes


def _calibrate(
    votes: np.ndarray, labels: np.ndarray, n_total: int, n_toxic: int
) -> np.ndarray:
    """Fit Platt scaling by Newton's method. Examples with no vocabulary terms get a vote of 0."""
    if not n_toxic:
        return np.array([0.0, -20.0])
    unindexed_labels = np.arange(n_total - len(votes)) < n_toxic - labels.sum()
    inputs = np.column_stack(
        [np.pad(votes, (0, len(unindexed_labels))), np.ones(n_total)]
    )
    targets = np.where(
        np.append(labels, unindexed_labels),
        1 - 1 / (n_toxic + 2),
        1 / (n_total - n_toxic + 2),
    )
    coefficients = np.zeros(2)
    for _ in range(50):
        scores = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * scores * (1 - scores)) @ inputs + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (scores - targets))
    return coefficients
