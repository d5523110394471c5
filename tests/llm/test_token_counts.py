"""Tests for token counts against the tokenizer libraries, and for cache reads and writes."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rationcast.llm import queries
from rationcast.llm.token_counts import count_tokens
from rationcast.llm.tokenizer import Encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted_tuples,
    documents,
    sort_null_safe,
)


def expected_counts(rows):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    texts = ((doc_id, text or "") for doc_id, text in rows)
    return sort_null_safe(
        (
            doc_id,
            len(text.encode()),
            len(reference_tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    )


def count_cache_entries(cache_dir):
    return sum(pq.read_metadata(file).num_rows for file in cache_dir.rglob("*.parquet"))


def test_each_distinct_text_is_encoded_once_across_runs(spark, tmp_path):
    def collect_counts(rows):
        docs_df = documents(spark, rows, "n_tokens", "content_digest")
        return collect_sorted_tuples(
            count_tokens(
                docs_df, resolve_tokenizer_path(queries.TOKENIZER), str(tmp_path)
            )
        )

    assert collect_counts([]) == [] and count_cache_entries(tmp_path) == 0
    distinct_count = len({text or "" for _, text in EDGE_CASE_DOCUMENTS})
    assert collect_counts(EDGE_CASE_DOCUMENTS) == expected_counts(EDGE_CASE_DOCUMENTS)
    assert count_cache_entries(tmp_path) == distinct_count
    next_batch = [*EDGE_CASE_DOCUMENTS[4:9], (20, "new"), (21, "new"), (22, "New")]
    assert collect_counts(next_batch) == expected_counts(next_batch)
    assert count_cache_entries(tmp_path) == distinct_count + 2


def test_cached_counts_are_reused_only_for_same_tokenizer(spark, tmp_path):
    byte_bpe_path = resolve_tokenizer_path(queries.TOKENIZER)
    sentencepiece_path = resolve_tokenizer_path("piece_bpe_32k.model")
    partition_dir = tmp_path / f"tokenizer_digest={Encoder(byte_bpe_path).version}"
    partition_dir.mkdir()
    # Seed the cache with a fake count, stored twice, to distinguish a cache hit from a recount.
    entry = {"content_digest": hashlib.sha256(b"a text").digest(), "n_tokens": 999}
    pq.write_table(
        pa.Table.from_pylist([entry, entry]), partition_dir / "earlier.parquet"
    )

    docs_df = documents(spark, [(1, "a text")])
    assert collect_sorted_tuples(
        count_tokens(docs_df, byte_bpe_path, str(tmp_path))
    ) == [(1, 6, 999)]
    true_count = len(SentencePieceProcessor(sentencepiece_path).encode("a text"))
    assert collect_sorted_tuples(
        count_tokens(docs_df, sentencepiece_path, str(tmp_path))
    ) == [(1, 6, true_count)]


def test_query_flags_texts_exceeding_context_length(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    expected = expected_counts(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    )
    expected_with_flags = [(*row, row[2] > 1024) for row in expected]
    assert (
        collect_sorted_tuples(queries.token_counts(spark, sample_dir))
        == expected_with_flags
    )
