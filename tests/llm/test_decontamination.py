"""Tests for alignment against reference Smith-Waterman, and for exact, edited and partial leaks."""

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from rationcast.llm import queries
from rationcast.llm.alignment import GAP, MATCH, MISMATCH, align
from rationcast.llm.bloom import build_bloom_filter
from rationcast.llm.decontamination import (
    LeakSettings,
    contamination_report,
    drop_contaminated,
)
from rationcast.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted_tuples,
    documents,
    sort_null_safe,
    generate_prose,
)

# Synthetic benchmark items whose vocabulary doesn't overlap with the other texts.
BENCHMARK_WORDS = [f"q{index}" for index in range(30)]
LONG_BENCHMARK_WORDS = [f"z{index}" for index in range(300)]
BENCHMARK_ITEMS = [
    (1, " ".join(BENCHMARK_WORDS)),
    (1, " ".join(BENCHMARK_WORDS)),
    (2, " ".join(BENCHMARK_WORDS)),
    (3, " ".join(LONG_BENCHMARK_WORDS)),
]
BENCHMARK_ITEMS += [
    (4, "who wrote this short question"),
    (5, "two words"),
    (6, None),
    (7, ""),
]
BENCHMARK_ITEMS += [(None, "an item that nobody gave an id")]

SEQUENCES = st.lists(st.integers(-1, 2), max_size=12)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items, "item", "gram").withColumnRenamed(
        "doc_id", "item_id"
    )


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in product(range(len(item)), range(len(passage))):
        diagonal_score = scores[i, j] + (MATCH if item[i] == passage[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=6))
def test_alignment_scores_and_spans_match_reference(pairs):
    alignments = align(
        *(pa.array(sequences, pa.list_(pa.int32())) for sequences in zip(*pairs))
    ).to_pylist()
    for (item, passage), alignment in zip(pairs, alignments, strict=True):
        assert alignment["score"] == reference_alignment_score(item, passage)
        assert alignment["score"] == reference_alignment_score(
            item, passage[alignment["start"] : alignment["end"]]
        )


def test_split_words_ignores_case_and_punctuation_and_respects_document_boundaries():
    words = split_words(
        pa.array(["“Ünïcode”—«ok»\xa0extraordinarily", "", "ünïcode, OK", "b"])
    )
    assert words.counts.tolist() == [3, 0, 2, 1]
    assert words.hashes[:2].tolist() == words.hashes[3:5].tolist()
    assert words.ngrams(2)[0].tolist() == [0, 1, 3]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(5000).selectExpr("xxhash64(id) AS key")
    keys = keys_df.toArrow()["key"].to_numpy()
    bloom_filter = build_bloom_filter(keys_df, "key")
    assert len(bloom_filter.select(keys)) == 5000
    assert (
        len(bloom_filter.select(np.random.default_rng(0).integers(2**63, size=100_000)))
        < 3
    )


def test_detects_edited_and_partial_copies_but_not_near_misses(spark, many_partitions):
    injected_passages = {
        100: BENCHMARK_WORDS,
        101: [f"{word.upper()},\n" for word in BENCHMARK_WORDS],
        102: [
            "other" if index % 4 == 3 else word
            for index, word in enumerate(BENCHMARK_WORDS)
        ],
        103: [
            *BENCHMARK_WORDS[:10],
            "three",
            "added",
            "words",
            *BENCHMARK_WORDS[10:20],
            *BENCHMARK_WORDS[22:],
        ],
        104: LONG_BENCHMARK_WORDS[100:113],
        105: ["Who wrote this short question?", *LONG_BENCHMARK_WORDS],
        106: ["an item that nobody gave an id"],
        200: BENCHMARK_WORDS[:12],
        201: BENCHMARK_WORDS[::-1],
        202: ["who wrote this short answer, two words"],
    }
    rows = [
        (n, f"{generate_prose(n, 700)} {' '.join(passage)} {generate_prose(n, 9)}")
        for n, passage in injected_passages.items()
    ]
    rows.append((107, f"{generate_prose(0, 100_000)} {' '.join(BENCHMARK_WORDS)}"))
    report_df = contamination_report(
        documents(spark, rows + EDGE_CASE_DOCUMENTS), benchmark(spark)
    )

    clean_ids = [200, 201, 202, *(doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS)]
    assert collect_sorted_tuples(report_df) == sort_null_safe(
        [
            (100, True, 2, 1, 60, 1.0, 700, 730),
            (101, True, 2, 1, 60, 1.0, 700, 730),
            (102, True, 2, 1, 39, 39 / 60, 700, 730),
            (103, True, 2, 1, 51, 51 / 60, 700, 731),
            (104, True, 1, 3, 26, 26 / 600, 700, 713),
            (105, True, 2, 3, 600, 1.0, 705, 1005),
            (106, True, 1, None, 14, 1.0, 700, 707),
            (107, True, 2, 1, 60, 1.0, 100_000, 100_030),
            *((doc_id, False, 0, None, None, None, None, None) for doc_id in clean_ids),
        ]
    )


def test_detects_any_excerpt_of_very_long_item(spark):
    item_words = [f"b{index}" for index in range(20_001)]
    offsets = [0, 250, 506, 10_235, len(item_words) - 13]
    rows = [
        (offset, f"{generate_prose(offset, 50)} {' '.join(item_words[offset:][:13])}")
        for offset in offsets
    ]
    rows += [(1, " ".join(item_words)), (2, " ".join(item_words[506:518]))]
    report_df = contamination_report(
        documents(spark, rows), benchmark(spark, [(9, " ".join(item_words))])
    )
    assert collect_sorted_tuples(report_df) == sort_null_safe(
        [
            *((offset, True, 1, 9, 26, 26 / 1024, 50, 63) for offset in offsets),
            (1, True, 1, 9, 1024, 1.0, 0, 512),
            (2, False, 0, None, None, None, None, None),
        ]
    )


def test_drops_frequent_leak_and_keeps_clean_rows_with_same_id(spark):
    leaks = [
        (n % 7 or None, f"before{n} {' '.join(BENCHMARK_WORDS)} after{n}")
        for n in range(300)
    ]
    docs_df = documents(
        spark, leaks + EDGE_CASE_DOCUMENTS, "row_key", "leaked_key", "score"
    )
    clean_df = drop_contaminated(
        docs_df, benchmark(spark), LeakSettings(max_contexts=5)
    )
    assert collect_sorted_tuples(clean_df) == sort_null_safe(
        (*row, "mine", "mine", "mine") for row in EDGE_CASE_DOCUMENTS
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert contamination_report(documents(spark, []), benchmark(spark)).isEmpty()
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    def read_rows(table_name):
        return pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()

    items = [" ".join(item["text"].split()) for item in read_rows("benchmark")]
    normalized_texts = {
        row["doc_id"]: " ".join(row["text"].split()) for row in read_rows("documents")
    }
    exact_match_ids = {
        doc_id
        for doc_id, text in normalized_texts.items()
        if any(item in text for item in items)
    }
    flagged_rows = (
        queries.benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    )
    assert exact_match_ids and exact_match_ids <= {row.doc_id for row in flagged_rows}
    assert len(flagged_rows) <= 1.2 * len(exact_match_ids)
