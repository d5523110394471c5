"""Tests for Simple-8b against a reference encoder, and token stores against the tokenizer."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rationcast.llm import queries
from rationcast.llm.simple8b import BITS, BLOCK_IDS, SLOTS, pack, unpack
from rationcast.llm.token_store import (
    read_token_range,
    read_token_store,
    write_token_store,
)
from rationcast.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted_tuples,
    documents,
    sort_null_safe,
    generate_prose,
)

ID_RUN_SPECS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 400)), max_size=6)


def random_ids(run_specs):
    """Generate `count` random ids of at most `bits` bits for each (bits, count) pair."""
    rng = np.random.default_rng(0)
    runs = [
        rng.integers(2**bits, size=count, dtype=np.uint64) for bits, count in run_specs
    ]
    return np.concatenate([np.zeros(0, np.uint64), *runs])


def reference_greedy_pack(ids, slot_bits):
    slots = [token_id + 1 if token_id + 1 < 2**slot_bits else 0 for token_id in ids]
    for block_start in range(0, len(slots), BLOCK_IDS):
        remaining = slots[block_start : block_start + BLOCK_IDS]
        while remaining:
            for selector, (count, bits) in enumerate(zip(SLOTS, BITS, strict=True)):
                chunk = remaining[:count]
                if len(chunk) == count and all(
                    s < 2**bits if bits else s == 1 for s in chunk
                ):
                    yield selector << 60 | sum(
                        s << bits * n for n, s in enumerate(chunk) if bits
                    )
                    remaining = remaining[count:]
                    break


@settings(max_examples=80, deadline=None, database=None)
@given(ID_RUN_SPECS, st.integers(1, 30))
def test_pack_matches_greedy_reference_and_round_trips(run_specs, slot_bits):
    ids = random_ids(run_specs)
    packed = pack(ids, slot_bits)
    assert packed.words.tolist() == list(reference_greedy_pack(ids.tolist(), slot_bits))
    assert unpack(packed).tolist() == ids.tolist()


def test_blocks_decode_independently():
    ids = np.append(random_ids([(16, 1300), (0, 300)]), np.uint64(2**64 - 1))
    packed = pack(ids)
    for block in range(4):
        assert np.array_equal(
            unpack(packed, block, block + 1), ids[block * 512 :][:512]
        )


def test_escaping_large_id_avoids_widening_adjacent_slots():
    packed = pack(np.array([1] * 29 + [50_000], np.uint32))
    assert (len(packed.words), packed.escapes.tolist()) == (1, [50_000])


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path(queries.TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)

    def encode_to_bytes(text):
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        return struct.pack(f"<{len(ids)}I", *ids)

    return encode_to_bytes


def read_token_stream(spark, path):
    """Assert that token offsets are contiguous and return the documents in stream order."""
    rows = read_token_store(spark, str(path)).sort("start").collect()
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    assert all(len(row.ids) == 4 * row.n_tokens for row in rows)
    return [(row.doc_id, bytes(row.ids)) for row in rows]


def test_edge_case_rows_round_trip_in_id_order(
    spark, many_partitions, tmp_path, tokenizer_path, ids_of
):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS, "run", "start", "ids")
    manifest = write_token_store(docs_df, str(tmp_path), tokenizer_path, end_id=2)
    stream = read_token_stream(spark, tmp_path)
    assert [doc_id for doc_id, _ in stream] == [
        None,
        None,
        -7,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
        8,
        9,
    ]
    assert sort_null_safe(stream) == sort_null_safe(
        (doc_id, ids_of(text)) for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert manifest["n_tokens"] == sum(len(ids) for _, ids in stream) // 4
    stored_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("segments/*.parquet")
    )
    assert stored_bytes < 2.2 * manifest["n_tokens"]

    stream_bytes = b"".join(ids for _, ids in stream)
    for start, stop in [(0, 1), (700, 700), (3, 2000), (1024, 1536), (300_000, 10**9)]:
        chunks = read_token_range(spark, str(tmp_path), start, stop).collect()
        assert (
            b"".join(chunk.ids for chunk in sorted(chunks))
            == stream_bytes[4 * start : 4 * stop]
        )


def test_preserves_input_order_when_order_by_is_none(
    spark, tmp_path, tokenizer_path, ids_of
):
    rows = [(n * 37 % 50, generate_prose(n, n)) for n in range(60)]
    input_path = str(tmp_path / "shuffled")
    documents(spark, rows).write.option("maxRecordsPerFile", 3).parquet(input_path)
    store_path = str(tmp_path / "store")
    write_token_store(
        spark.read.parquet(input_path),
        store_path,
        tokenizer_path,
        end_id=2,
        order_by=None,
    )
    assert read_token_stream(spark, store_path) == [
        (doc_id, ids_of(text)) for doc_id, text in rows
    ]

    joined_df = spark.read.parquet(input_path).join(
        spark.read.parquet(input_path), "doc_id", "left_semi"
    )
    descending_df, store_path = joined_df.sort("doc_id", ascending=False), str(
        tmp_path / "joined"
    )
    write_token_store(
        descending_df, store_path, tokenizer_path, end_id=2, order_by=None
    )
    assert [row[0] for row in read_token_stream(spark, store_path)] == sorted(
        row[0] for row in rows
    )[::-1]


def test_empty_store_is_readable_and_incomplete_store_raises(
    spark, tmp_path, tokenizer_path
):
    with pytest.raises(FileNotFoundError, match="no finished token store"):
        read_token_store(spark, str(tmp_path))
    write_token_store(documents(spark, []), str(tmp_path), tokenizer_path, end_id=2)
    assert read_token_stream(spark, tmp_path) == []
    assert read_token_range(spark, str(tmp_path), 0, 9).collect() == []


def test_query_returns_offsets_and_checksums(spark, sample_dir, ids_of):
    expected, offset = [], 0
    for row in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = ids_of(row["text"])
        expected.append((row["doc_id"], offset, len(ids) // 4, zlib.crc32(ids)))
        offset += len(ids) // 4
    assert collect_sorted_tuples(
        queries.packed_token_ids(spark, sample_dir)
    ) == sort_null_safe(expected)
