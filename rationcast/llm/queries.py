"""Corpus operators with production settings, each exposed as a function of ``(spark, data_dir)``.

The data directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``
as ``<name>.parquet``. Queries write any files to scratch space in the shared checkpoint directory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.llm.decontamination import contamination_report
from rationcast.llm.learning import is_held_out
from rationcast.llm.main_text import extract_main_text
from rationcast.llm.mixing import mix_sources
from rationcast.llm.quality import fit_quality, score_quality
from rationcast.llm.secret_examples import generate_weak_examples
from rationcast.llm.secret_rules import RULES
from rationcast.llm.secret_scan import TAGGED, find_secrets, fit_secret_tagger
from rationcast.llm.simhash import near_duplicate_groups
from rationcast.llm.token_counts import count_tokens
from rationcast.llm.token_store import read_token_store, write_token_store
from rationcast.llm.tokenizer import resolve_tokenizer_path
from rationcast.llm.toxicity import fit_toxicity, score_toxicity
from rationcast.llm.vector_search import quantize, top_k
from rationcast.sources.inputs import table_path
from rationcast.sources.workspace import scratch_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
CONTEXT_TOKENS = 1024
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
QUERY_ID_STEP = 50
NEIGHBOURS = 5

# Brute-force equivalent of ``nearest_embeddings`` in DuckDB SQL.
NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % {QUERY_ID_STEP} = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= {NEIGHBOURS}
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def store_and_check_tokens(
    documents: DataFrame, order_by: Sequence[str] | None, path: str | None = None
) -> DataFrame:
    """Write a token store, read it back, and return each document's position and checksum."""
    spark = documents.sparkSession
    path = path or scratch_path(spark, "tokens")
    write_token_store(
        documents,
        path,
        resolve_tokenizer_path(TOKENIZER),
        end_id=END_ID,
        order_by=order_by,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", checksum)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position and checksum in a Simple-8b token stream ordered by id."""
    return store_and_check_tokens(
        read_corpus_table(spark, data_dir, "documents"), ["doc_id"]
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark item, if any, each document contains (verbatim or edited) and where."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return contamination_report(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled, corpus-sized mix, weighting each source by the square root of its size."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality(documents, training_labels(spark, data_dir))
    return score_quality(documents, model).select(
        _prediction_columns(QUALITY_THRESHOLD)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    documents = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(
        documents, resolve_tokenizer_path(TOKENIZER), scratch_path(spark, "counts")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, with similar labelled examples as evidence."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        documents, fit_toxicity(documents, training_labels(spark, data_dir))
    )
    evidence = F.to_json("evidence").alias("evidence")
    return scored.select(*_prediction_columns(TOXICITY_THRESHOLD), evidence)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by quantised inner product for every fiftieth id."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return top_k(query_vectors, vectors, NEIGHBOURS, skip_own_id=True)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(
        documents, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the rule matches."""

    def count_spans(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    documents = read_corpus_table(spark, data_dir, "documents")
    rule_spans = F.filter("secrets", lambda span: span["kind"] != TAGGED)
    return find_secrets(
        documents, fit_secret_tagger(generate_weak_examples(documents))
    ).select(
        "doc_id",
        *map(count_spans, RULES),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
