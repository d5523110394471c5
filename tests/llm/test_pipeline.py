"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_prose

BENCHMARK_ITEM = " ".join(f"q{index}" for index in range(25))
CLEAN_DOCS = [(n, generate_prose(n, 80)) for n in range(100, 300)]
# "zug" and "vex" are placeholders for toxic words.
TOXIC_DOCS = [(n, f"{generate_prose(n, 80)} zug vex") for n in range(300, 340)]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[0][1]),
    (401, CLEAN_DOCS[1][1].replace(" ", "  ").replace("a", "A")),
]
CONTAMINATED_DOCS = [
    (500, f"{generate_prose(500, 80)} {BENCHMARK_ITEM}"),
    (501, BENCHMARK_ITEM.replace("q9", "edited")),
]


def write_data_folder(spark, data_dir, rows):
    source = F.when(F.col("doc_id") % 10 == 0, "small").when(
        F.col("doc_id") > 1, "large"
    )
    labels = [(n, int(n >= 300)) for n, _ in rows if n in range(100, 330)]
    docs_df = documents(spark, rows, "score", "copy", "document")
    tables = {
        "documents": docs_df.withColumn("source", source),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output rows in the order they were written."""
    tmp_dir = tmp_path_factory.mktemp("corpus")
    data_dir = write_data_folder(
        spark,
        tmp_dir,
        CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + EDGE_CASE_DOCUMENTS,
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    for name, run_stage in corpus_pipeline.STAGES:
        run_stage(spark, docs_df, data_dir).write.parquet(f"{tmp_dir}/{name}")
        docs_df = spark.read.parquet(f"{tmp_dir}/{name}")
        stage_outputs.append(
            docs_df.sort("_metadata.file_name", "_metadata.row_index").collect()
        )
    return stage_outputs


def ids(rows):
    return Counter(row[0] for row in rows)


def test_each_filter_removes_only_targeted_documents(outputs):
    non_toxic_ids, deduplicated_ids, decontaminated_ids, _, _ = map(ids, outputs)
    assert non_toxic_ids == ids(
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + EDGE_CASE_DOCUMENTS
    )
    assert non_toxic_ids - deduplicated_ids == ids(DUPLICATE_DOCS) + Counter(
        [2, 3, None, 5, 6]
    )
    assert deduplicated_ids - decontaminated_ids == ids(CONTAMINATED_DOCS)


def test_stages_before_tokenization_return_unmodified_input_rows(outputs):
    assert outputs[0][0].__fields__ == [
        "doc_id",
        "text",
        "score",
        "copy",
        "document",
        "source",
    ]
    for before, after in zip(outputs[:3], outputs[1:4], strict=True):
        assert set(after) <= set(before)


def test_mixing_upsamples_small_source(outputs):
    before, after = (Counter(row.source for row in rows) for rows in outputs[2:4])
    assert (
        after["small"] > 3 * before["small"] and after["large"] < 1.2 * before["large"]
    )


def test_token_stream_contains_every_copy_in_mix_order(outputs):
    mixed_rows = outputs[3]
    stream_rows = sorted(outputs[4], key=lambda row: row.start)
    assert [row.doc_id for row in stream_rows] == [row.doc_id for row in mixed_rows]
    assert [row.start for row in stream_rows[1:]] == list(
        accumulate(r.n_tokens for r in stream_rows[:-1])
    )


def test_empty_corpus_produces_empty_token_stream(spark, tmp_path):
    token_stream_df = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, []))
    assert (
        token_stream_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and token_stream_df.isEmpty()
    )
