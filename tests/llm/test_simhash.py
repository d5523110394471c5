"""Tests for SimHash fingerprints, pairs and groups against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from rationcast.llm import queries
from rationcast.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted_tuples,
    documents,
    sort_null_safe,
    generate_prose,
)


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - 2, 1) if words else 0)
    shingles = (" ".join(words[start : start + 3]).encode() for start in starts)
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def reference_duplicate_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(components, 2):
        if hamming_distance(a, b) <= 2:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    doc_fingerprints = [
        (doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints, strict=True)
    ]
    docs_with_id = [
        (doc_id, fp) for doc_id, fp in doc_fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(st.text("aAbÉé \t\n\v\x1c\x85\xa0", max_size=20))
def test_simhash_matches_reference(text):
    assert simhash(text.encode()) == reference_simhash(text)


@pytest.mark.parametrize(("max_distance", "cell_rows"), [(2, 256), (2, 12), (3, 60)])
def test_pivot_partitioning_finds_all_pairs_regardless_of_cell_size(
    spark, max_distance, cell_rows
):
    rng = random.Random(3)
    fingerprints = [rng.getrandbits(64) for _ in range(30)] + [0, 1, 2**63, 2**64 - 1]
    for _ in range(300):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        fingerprints.append(
            rng.choice([fingerprints[0], rng.choice(fingerprints)]) ^ flip_mask
        )
    distinct_fingerprints = sorted(set(map(signed, fingerprints)))
    fingerprints_df = spark.createDataFrame(
        zip(distinct_fingerprints), "fingerprint long"
    )
    expected = [
        pair
        for pair in combinations(distinct_fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert (
        sorted(
            collect_sorted_tuples(
                find_close_pairs(fingerprints_df, max_distance, cell_rows=cell_rows)
            )
        )
        == expected
    )


# Each text slightly extends the previous one, so groups form through transitive matches.
NEAR_DUPLICATE_CHAIN = [
    (200 - n, " ".join(generate_prose(77, 900).split()[: 600 + 3 * n]))
    for n in range(40)
]


def test_groups_are_transitive_and_include_edge_case_rows(spark, many_partitions):
    rows = NEAR_DUPLICATE_CHAIN + EDGE_CASE_DOCUMENTS
    expected = reference_duplicate_groups(rows)
    assert any(
        a[2] == b[2] and hamming_distance(a[1], b[1]) > 2
        for a, b in combinations(expected, 2)
    )
    docs_df = documents(spark, rows, "fingerprint", "component_id")
    assert collect_sorted_tuples(near_duplicate_groups(docs_df)) == sort_null_safe(
        expected
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = NEAR_DUPLICATE_CHAIN + EDGE_CASE_DOCUMENTS
    canonical_rows = {
        row
        for row, group in zip(rows, reference_duplicate_groups(rows))
        if row[0] == group[2]
    }
    deduplicated_df = drop_near_duplicates(documents(spark, rows, "kept_key", "key"))
    assert collect_sorted_tuples(deduplicated_df) == sort_null_safe(
        (*row, "mine", "mine") for row in canonical_rows
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_formats_fingerprints_as_hex(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    groups = reference_duplicate_groups(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )
    expected = sort_null_safe(
        (doc_id, f"{fp % 2**64:016x}", component_id)
        for doc_id, fp, component_id in groups
    )
    assert collect_sorted_tuples(queries.simhash_groups(spark, sample_dir)) == expected
