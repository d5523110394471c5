"""Tests for linear-chain CRF inference and credential scanning.

All credentials in this file are fake.
"""

import hashlib
import random
import re
import string
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rationcast.llm import queries
from rationcast.llm.crf import marginals, viterbi
from rationcast.llm.secret_examples import generate_weak_examples
from rationcast.llm.secret_features import token_features, tokenize
from rationcast.llm.secret_scan import find_secrets, fit_secret_tagger, scan
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_prose

EXAMPLE_SCHEMA = "text string, spans array<struct<start: long, end: long>>"


def path_score(scores, transitions, tags):
    return scores[range(len(tags)), tags].sum() + sum(
        transitions[pair] for pair in pairwise(tags)
    )


@pytest.mark.parametrize("length", [1, 5, 128, 129, 700])
def test_chunked_viterbi_finds_optimal_path(length):
    rng = np.random.default_rng(length)
    scores = rng.integers(-9, 9, (length, 3))
    transitions = rng.integers(-20, 20, (3, 3))
    best_scores = transitions[0] + scores[0]
    for token_scores in scores[1:]:
        best_scores = (best_scores[:, None] + transitions).max(axis=0) + token_scores
    tags = viterbi(scores, transitions)
    assert (
        transitions[0, tags[0]] + path_score(scores, transitions, tags)
        == best_scores.max()
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(3, 3))
    tag_totals = np.zeros((4, 3))
    transition_totals = np.zeros((3, 3))
    for tags in product(range(3), repeat=4):
        weight = np.exp(path_score(scores, transitions, tags))
        tag_totals[range(4), tags] += weight
        np.add.at(transition_totals, (tags[:-1], tags[1:]), weight)
    tag_marginals, transition_marginals = marginals(scores[:, None], transitions)
    np.testing.assert_allclose(tag_marginals[:, 0], tag_totals / tag_totals[0].sum())
    np.testing.assert_allclose(
        transition_marginals, transition_totals / tag_totals[0].sum()
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["", "a", "", "", "key = aB3", "9z\n", "é", " x y z ", "\n", "A"]
    per_text_features = [token_features(tokenize(pa.array([text]))) for text in texts]
    assert np.array_equal(
        token_features(tokenize(pa.array(texts))), np.hstack(per_text_features)
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_secret_tagger(generate_weak_examples(documents(spark, [])))


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [(n, generate_prose(n, 20 + n)) for n in range(300)] + EDGE_CASE_DOCUMENTS
    return fit_secret_tagger(generate_weak_examples(documents(spark, rows, "spans")))


def detect_secret_spans(text, model):
    spans = scan(pa.array([text]), model)[0].as_py()
    return [(span["kind"], text[span["start"] : span["end"]]) for span in spans]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é😀 API_Key' : 'xyzxyzxyzxyz'", [("assign", "API_Key' : 'xyzxyzxyzxyz")]),
        ("token=xyzxyzxyzxy", []),
        ("token=secret: xyzxyzxyzxyz", []),
        ("to\N{KELVIN SIGN}en=xyzxyzxyzxyz", []),
        ("AKIA" + "X" * 13 + " xAKIA" + "X" * 14, [("access", "AKIA" + "X" * 14)]),
        ("passwd=" + "0f" * 8, [("assign", "passwd=" + "0f" * 8), ("hex", "0f" * 8)]),
        ("0F" * 8 + " " + "a" * 15, []),
    ],
)
def test_rules_report_full_matches_meeting_minimum_length(untrained, text, expected):
    assert detect_secret_spans(text, untrained) == expected


def test_tagger_detects_unseen_credentials_not_covered_by_rules(tagger):
    rng, detected_count = random.Random(5), 0
    templates = [
        "Authorization: Bearer {}",
        "private_key: {}",
        "db://admin:{}@host.example",
        "{}",
    ]
    for seed, template in enumerate(templates * 25):
        secret = "".join(rng.choices(string.ascii_letters + string.digits, k=28))
        text = f"{generate_prose(900 + seed, 30)} {template.format(secret)} {generate_prose(seed, 30)}"
        detected_count += detect_secret_spans(text, tagger) == [("tagged", secret)]
    assert detected_count >= 95


def test_tagger_classifies_same_value_by_context(tagger):
    assert detect_secret_spans(f"{generate_prose(1, 40)} pwd: Rolimas84", tagger) == [
        ("tagged", "Rolimas84")
    ]
    benign_text = "room Rolimas84, see https://a.example/b/1.html or call +1 (555) 010-0000, port = 80"
    assert detect_secret_spans(f"{generate_prose(1, 40)} {benign_text}", tagger) == []


def test_tagger_learns_custom_format_from_labelled_examples(spark):
    rows = [
        (f"{generate_prose(n, 9)} pin {n}-{n} or {n}-{n}", f" pin {n}-{n}")
        for n in range(100, 300)
    ]
    examples = [
        (text, [(text.index(pin) + 5, text.index(pin) + 12)]) for text, pin in rows
    ]
    model = fit_secret_tagger(
        spark.createDataFrame([*examples, (None, None)], EXAMPLE_SCHEMA), steps=60
    )
    assert detect_secret_spans("pin 777-888 or 555-666", model) == [
        ("tagged", "777-888")
    ]


def test_scans_every_row_without_truncation(spark, tagger):
    long_text = f"{generate_prose(3, 100_000)} secret={'xY7' * 5}"
    docs_df = documents(spark, [*EDGE_CASE_DOCUMENTS, (50, long_text)], "secrets")
    scanned_rows = find_secrets(docs_df, tagger).collect()
    assert len(scanned_rows) == len(EDGE_CASE_DOCUMENTS) + 1
    detected_spans = [
        (row.doc_id, *span) for row in scanned_rows for span in row.secrets
    ]
    assert detected_spans == [(50, "assign", len(long_text) - 22, len(long_text))]
    assert find_secrets(documents(spark, []), tagger).collect() == []


def test_query_preserves_all_rule_based_spans(spark, sample_dir):
    patterns = {
        "assign": r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?[\w+/.=-]{12,}",
        "access": "AKIA[A-Z0-9]{14,}",
        "hex": "[0-9a-f]{16,}",
    }
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, sample_dir).collect()
    }
    for document in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        matches = {
            kind: list(re.finditer(patterns[kind], document["text"]))
            for kind in patterns
        }
        spans = sorted(
            (*match.span(), kind) for kind in patterns for match in matches[kind]
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        row = rows_by_id.pop(document["doc_id"])
        assert row[1:4] == tuple(map(len, matches.values()))
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert (
            ",".join(s for s in row.spans.split(",") if "tagged" not in s)
            == serialized_spans
        )
    assert not rows_by_id
