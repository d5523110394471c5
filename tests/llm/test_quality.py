"""Tests for the quality model's gradients, attention weights and held-out accuracy."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from rationcast.llm import quality, queries
from rationcast.llm.learning import SampleLimits, labelled_sample
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted_tuples,
    documents,
    generate_prose,
)

# Synthetic spam, one passage long.
JUNK = " ".join(["BUY!!! NOW$$$"] * (quality.PASSAGE_WORDS // 2))


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").selectExpr(
        "*", "0 AS text"
    )


def make_passage_bag(seed, junk_index=None):
    """Build a five-passage document, optionally replacing one passage with junk."""
    passages = (generate_prose(10 * seed + i, quality.PASSAGE_WORDS) for i in range(5))
    return " ".join(
        JUNK if i == junk_index else text for i, text in enumerate(passages)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = quality.initial_weights(rng)
    weights = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(9, quality.NUM_FEATURES))
    bag_sizes = np.array([1, 3, 5])
    targets = np.array([1, 0, 1])

    def compute_loss(name, delta):
        scores = quality.forward(
            weights | {name: weights[name] + delta}, inputs, bag_sizes
        ).scores
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for name, gradient in quality.compute_gradients(
        weights, inputs, bag_sizes, targets
    ).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        finite_diff = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert (gradient * delta).sum() == pytest.approx(finite_diff, rel=1e-4, abs=0)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_passage_bag(seed, None if seed % 2 else seed % 5))
        for seed in range(120)
    ]
    labels_df = labels(spark, [(seed, seed % 2) for seed in range(120)])
    return quality.fit_quality(
        documents(spark, rows, "label", "draw"), labels_df, steps=150
    )


def test_attention_locates_junk_passage_using_only_document_labels(model):
    predictions = model.judge(
        pa.array([make_passage_bag(500 + i, i) for i in range(6)])
    ).to_pylist()
    assert [prediction["score"] > 0.5 for prediction in predictions] == [False] * 5 + [
        True
    ]
    assert [np.argmax(prediction["attention"]) for prediction in predictions[:5]] == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_score_depends_only_on_text(spark, model):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS, "score", "attention", "source")
    scored_rows = quality.score_quality(docs_df, model).collect()
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS)
    for row in scored_rows:
        assert (
            0
            <= row.score
            == model.judge(pa.array([row.text or ""]))[0]["score"].as_py()
            <= 1
        )
        assert sum(row.attention) == pytest.approx(1, abs=0.01) and row.source == "mine"
    assert quality.score_quality(documents(spark, []), model).collect() == []


def test_model_without_labels_returns_neutral_score(spark):
    untrained_model = quality.fit_quality(documents(spark, []), labels(spark, []))
    assert untrained_model.judge(pa.array([JUNK])).field("score").to_pylist() == [0.5]


def test_labelled_sample_cleans_labels_deduplicates_and_respects_limits(spark):
    rows = [(n, generate_prose(n, 200)) for n in range(6)] + [
        (None, "no id"),
        (6, None),
        (0, generate_prose(0, 200)),
    ]
    rows += [(n, f"{generate_prose(99, 200)} {n}") for n in range(100, 140)]
    label_rows = [
        (0, 0),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 1),
        (6, 0),
        (None, 1),
        (50, 1),
    ]
    docs_df = documents(spark, rows)
    labels_df = labels(spark, label_rows + [(n, 0) for n in range(100, 140)])

    sample = sorted(
        collect_sorted_tuples(
            labelled_sample(docs_df, labels_df, "quality").select("doc_id", "label")
        )
    )
    assert sample[:-1] == [(0, 0), (1, 1), (4, 1), (6, 0)] and sample[-1][0] >= 100
    subset_df = docs_df.where("doc_id < 6")
    assert (
        labelled_sample(
            subset_df, labels_df, "quality", SampleLimits(max_examples=2)
        ).count()
        == 2
    )
    assert (
        labelled_sample(
            subset_df, labels_df, "quality", SampleLimits(max_bytes=1500)
        ).count()
        == 1
    )


def test_query_is_accurate_on_held_out_fold(spark, sample_dir):
    scored_pdf = queries.quality_scores(spark, sample_dir).toPandas()
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scored_pdf.doc_id
    ]
    assert (scored_pdf.predicted == (scored_pdf.score >= 0.3)).all()
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.95
    training_ids = {
        row.doc_id for row in queries.training_labels(spark, sample_dir).collect()
    }
    assert training_ids.isdisjoint(held_out_pdf.doc_id)
