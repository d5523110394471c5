"""Tests for pruned top-k vector search against brute-force scoring."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from rationcast.llm import queries
from rationcast.llm.vector_search import (
    ShardedIndex,
    build_blocks,
    quantize,
    search_blocks,
    top_k,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import collect_sorted_tuples, sort_null_safe


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return df.selectExpr("*", "1 AS row", "2 AS score", "3 AS shard")


def brute_force_top_k(query_rows, corpus_rows, k):
    for query_id, query in query_rows:
        candidates = (row for row in corpus_rows if row[0] != query_id)
        ranking = sorted(
            (-sum(map(int.__mul__, query, vector)), candidate_id)
            for candidate_id, vector in candidates
        )
        for rank, (negated_score, vec_id) in enumerate(ranking[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("largest", [2, 2**29], ids=["many ties", "beyond doubles"])
def test_results_are_exact_across_blocks_shards_and_batches(
    spark, many_partitions, largest
):
    vectors = np.random.default_rng(0).integers(-largest, largest, (200, 4)).tolist()
    rows = [
        *enumerate(vectors),
        (7, vectors[7]),
        (20, vectors[20]),
        (-1, [1]),
        (300, []),
        (301, [0] * 6),
    ]
    invalid_rows = [(None, [9] * 4), (400, None), (401, [1, None, 1, 1])]
    query_rows = [*rows[::10], *rows[-4:]]
    size_options = {"block_rows": 7, "shard_rows": 60, "batch_rows": 10}
    input_dfs = make_vectors_df(spark, query_rows + invalid_rows), make_vectors_df(
        spark, rows + invalid_rows
    )
    result_df = top_k(*input_dfs, 5, skip_own_id=True, **size_options)
    assert collect_sorted_tuples(result_df) == sort_null_safe(
        brute_force_top_k(query_rows, rows, 5)
    )


def test_prunes_blocks_that_cannot_reach_kth_score():
    noise = np.random.default_rng(0).integers(-5, 6, (320, 20))
    clustered = np.repeat(100 * np.eye(20, dtype=int), 16, axis=0) + noise
    batch = pa.record_batch(
        {"row": range(320), "vec_id": range(320), "vector": list(clustered)}
    )
    blocks = pa.table(build_blocks(batch, block_rows=8, width=20))
    ranking = search_blocks(blocks, pa.table(batch), 3, 20, skip_own_id=False)
    assert np.array_equal(ranking.scores, -np.sort(-clustered @ clustered.T)[:, :3])
    assert len(blocks) == 40 and ranking.visits.max() == 2


def test_prunes_shards_that_cannot_reach_kth_score(spark, monkeypatch):
    noise = np.random.default_rng(0).integers(-5, 6, (320, 20))
    rows = list(
        enumerate((np.repeat(100 * np.eye(20, dtype=int), 16, axis=0) + noise).tolist())
    )
    original_search = ShardedIndex.search
    probe_counts = []

    def search_spy(index, probes_df, *args):
        assert index.pages > 1 and index.blocks.select("shard").distinct().count() >= 40
        probe_counts.append(probes_df.count())
        return original_search(index, probes_df, *args)

    monkeypatch.setattr(ShardedIndex, "search", search_spy)
    query_rows = rows[::10]
    size_options = {"block_rows": 4, "shard_rows": 8, "batch_rows": 10}
    result_df = top_k(
        make_vectors_df(spark, query_rows),
        make_vectors_df(spark, rows),
        3,
        skip_own_id=True,
        **size_options,
    )
    assert collect_sorted_tuples(result_df) == sort_null_safe(
        brute_force_top_k(query_rows, rows, 3)
    )
    assert probe_counts[0] == len(query_rows) and probe_counts[1] <= len(query_rows)


def test_ties_at_kth_score_prefer_smaller_ids_across_shards(spark, many_partitions):
    rows = [(vec_id, [3, -1]) for vec_id in range(60)]
    vectors_df = make_vectors_df(spark, rows)
    size_options = {"block_rows": 2, "shard_rows": 6, "batch_rows": 7}
    result_df = top_k(vectors_df, vectors_df, 2, skip_own_id=True, **size_options)
    assert collect_sorted_tuples(result_df) == sort_null_safe(
        brute_force_top_k(rows, rows, 2)
    )


def test_returns_available_candidates_when_fewer_than_k(spark):
    two_row_df = make_vectors_df(spark, [(1, [-3]), (2, [4])])
    empty_df = make_vectors_df(spark, [])
    expected = [(1, 1, 1, 9), (1, 2, 2, -12), (2, 1, 2, 16), (2, 2, 1, -12)]
    assert collect_sorted_tuples(top_k(two_row_df, two_row_df, 5)) == expected
    assert (
        top_k(two_row_df, empty_df, 5).collect()
        == top_k(empty_df, two_row_df, 5).collect()
        == []
    )
    with pytest.raises(OverflowError):
        top_k(two_row_df, make_vectors_df(spark, [(1, [2**62])]), 5)


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    invalid_vectors = [None, [None], [float("nan")], [0.0, float("-inf")]]
    rows = [(1, [0.5, -0.001, 0.999]), *enumerate(invalid_vectors, 2)]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert collect_sorted_tuples(quantize(embeddings_df)) == [(1, [128, -1, 255])]


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    assert_same_rows(queries.nearest_embeddings(spark, sample_dir), expected)
