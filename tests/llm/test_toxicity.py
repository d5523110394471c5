"""Tests for the inverted index against dense cosine similarity, and the toxicity classifier."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from rationcast.llm import queries
from rationcast.llm.inverted_index import BlockMaxIndex, SparseVectors, tf_idf
from rationcast.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted_tuples,
    documents,
    sort_null_safe,
    generate_prose,
)

# Synthetic placeholders for abusive terms.
INSULTS = ["zug", "vex", "quog", "wurf"]


def abusive(seed, words=60):
    return f"{generate_prose(seed, words)} {INSULTS[seed % 4].title()}! {INSULTS[seed // 4 % 4]}"


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def to_sparse_vectors(counts):
    row_indices, term_ids = np.nonzero(counts)
    return SparseVectors(
        term_ids, counts[row_indices, term_ids], np.count_nonzero(counts, axis=1)
    )


def test_neighbours_are_exact_and_most_blocks_are_skipped():
    rng = np.random.default_rng(1)
    counts = rng.poisson(2, (540, 60)) * (rng.random((540, 60)) < 0.04)
    counts[:500] = counts[:500][np.argsort(counts[:500].argmax(axis=1))]
    idf = rng.uniform(1, 3, 60)
    dense = np.where(counts > 0, 1 + np.log(counts.clip(1)), 0) * idf
    dense /= np.linalg.norm(dense, axis=1, keepdims=True).clip(1e-9)
    similarities = dense[500:] @ dense[:500].T

    index = BlockMaxIndex(
        tf_idf(to_sparse_vectors(counts[:500]), idf), 60, block_size=8
    )
    neighbours = index.nearest(tf_idf(to_sparse_vectors(counts[500:]), idf), 3)
    np.testing.assert_allclose(neighbours.scores, -np.sort(-similarities)[:, :3])
    np.testing.assert_allclose(
        np.take_along_axis(similarities, neighbours.ids, axis=1), neighbours.scores
    )
    assert neighbours.visits.mean() < index.block_count / 5


def test_similarity_ties_are_broken_by_index_order():
    identical_vectors = tf_idf(to_sparse_vectors(np.ones((20, 2))), np.ones(2))
    assert (
        BlockMaxIndex(identical_vectors, 2, block_size=3)
        .nearest(identical_vectors, 4)
        .ids.tolist()
        == [[0, 1, 2, 3]] * 20
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, abusive(n // 5) if n % 5 == 0 else generate_prose(n + 1000, 60))
        for n in range(300)
    ]
    rows += [(n, "zug") for n in range(1000, 1700)]
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    return fit_toxicity(documents(spark, rows, "label", "terms"), labels_df)


def test_document_frequencies_include_unlabelled_documents(model):
    (common_term, rare_term), _, _ = model.vocabulary.count(pa.array(["zug", "vex"]))
    assert model.idf[[common_term, rare_term]] == pytest.approx(
        1 + np.log([1001 / 728, 1001 / 28])
    )


def test_abuse_scores_high_with_toxic_examples_as_evidence(spark, model):
    rows = [(500, abusive(500)), (501, abusive(501, 100_000)), *EDGE_CASE_DOCUMENTS]
    scored_rows = score_toxicity(
        documents(spark, rows, "score", "evidence"), model
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        if row.doc_id in (500, 501):
            similarities = [neighbour.cosine for neighbour in row.evidence]
            assert (
                row.score > 0.9
                and len(similarities) == 10
                and similarities == sorted(similarities)[::-1]
            )
            assert all(
                neighbour.label == 1 and neighbour.example_id % 5 == 0
                for neighbour in row.evidence
            )
        else:
            assert row.score < 0.05 and row.evidence == []


def test_incidental_term_scores_low_only_if_seen_in_non_toxic_examples(spark):
    # Variants of a synthetic word that is toxic in a short rant but benign in a long report.
    def make_rant(seed):
        return f"{generate_prose(seed, 40)} snarkle{seed}"

    def make_report(seed):
        return f"{generate_prose(seed, 1500)} snarkle{seed}"

    text_factories = [
        make_rant,
        abusive,
        make_report,
        *[lambda seed: generate_prose(seed, 60)] * 4,
    ]
    rows = [(n, text_factories[n % 7](n)) for n in range(280)]
    labels_df = labels(spark, [(n, int(n % 7 < 2)) for n in range(280)])
    texts = pa.array([make_rant(900), make_report(901), abusive(902, 1500)])
    scores = fit_toxicity(documents(spark, rows), labels_df).judge(texts).field("score")
    assert scores.to_pylist() == pytest.approx([1, 0, 1], abs=0.2)


def test_drop_toxic_leaves_non_toxic_rows_unchanged(spark, model):
    docs_df = documents(
        spark, [(5, abusive(1)), (None, abusive(2)), *EDGE_CASE_DOCUMENTS], "score"
    )
    assert collect_sorted_tuples(drop_toxic(docs_df, model)) == sort_null_safe(
        (*r, "mine") for r in EDGE_CASE_DOCUMENTS
    )
    assert drop_toxic(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("count", "share"), [(0, 0.0), (40, 0.25)])
def test_scores_fall_back_to_class_prior_without_informative_terms(spark, count, share):
    rows = [(n, f"w{n}") for n in range(count)]
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in range(count)])
    predictions = fit_toxicity(documents(spark, rows), labels_df).judge(
        pa.array(["w0", ""])
    )
    assert predictions.field("score").to_pylist() == pytest.approx(
        [share] * 2, abs=0.01
    )


def test_query_is_accurate_and_calibrated_on_held_out_fold(spark, large_sample_dir):
    scored_pdf = queries.toxicity_scores(spark, large_sample_dir).toPandas()
    labels_pdf = pd.read_parquet(f"{large_sample_dir}/labels.parquet")
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(labels_pdf)
    true_positives = (held_out_pdf.predicted & held_out_pdf.toxic).sum()
    assert (
        true_positives / held_out_pdf.toxic.sum() > 0.9
        and true_positives / held_out_pdf.predicted.sum() > 0.95
    )
    assert held_out_pdf.score.mean() == pytest.approx(
        held_out_pdf.toxic.mean(), abs=0.02
    )
