"""Token counting, cached per distinct text and tokenizer version.

The cache is an append-only Parquet table of ``content_digest`` and ``n_tokens``, partitioned by
``tokenizer_digest``. That digest covers the tokenizer file and its library version, so changing
either creates a new partition instead of returning stale counts.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.llm.frames import map_texts, share, text_or_empty
from rationcast.llm.tokenizer import ENCODER_CHUNK_BYTES, Encoder
from rationcast.operators.joins import skew_join
from rationcast.sources import files
from rationcast.sources.outputs import empty_table
from rationcast.sources.workspace import stage, stage_with_metrics

CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_digest string"

_CACHE_KEY = ["tokenizer_digest", "content_digest"]


def content_digest() -> Column:
    """Return the SHA-256 of the text, normalized to valid UTF-8 with null treated as empty.

    No other normalization is applied, because case, whitespace and Unicode form affect the count.
    """
    return F.unhex(F.sha2(text_or_empty(), 256))


def count_tokens(
    documents: DataFrame, tokenizer_path: str, cache_path: str
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (no special tokens added).

    Cache misses are deduplicated and tokenized in full, and their counts are appended to the cache.
    Null or empty texts count as 0. Duplicate rows and rows with a null id are counted as usual,
    other columns are ignored, and empty input leaves the cache unchanged. The cache does not
    support concurrent writers.
    """
    spark = documents.sparkSession
    encoder = Encoder(tokenizer_path)
    version = F.lit(encoder.version).alias("tokenizer_digest")
    digest = content_digest().alias("content_digest")
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    doc_keys = stage(documents.select("doc_id", n_bytes, version, digest))

    cache_misses, metrics = stage_with_metrics(
        doc_keys.select(_CACHE_KEY)
        .distinct()
        .join(_entries(spark, cache_path, encoder), _CACHE_KEY, "left_anti"),
        count=F.count("*"),
    )
    if metrics["count"]:
        broadcast_encoder = share(spark, encoder)
        n_tokens = map_texts(
            lambda texts: pa.array(broadcast_encoder.value.encode(texts)[1]),
            "long",
            chunk_bytes=ENCODER_CHUNK_BYTES,
        )
        # Duplicates are reduced map-side before the only text shuffle. If the cache misses are
        # small enough to broadcast, Spark also pushes the semi join below that shuffle.
        (
            documents.select(digest, "text")
            .dropDuplicates(["content_digest"])
            .join(cache_misses, "content_digest", "left_semi")
            .select("content_digest", n_tokens.alias("n_tokens"))
            .write.parquet(_cache_partition_path(cache_path, encoder), mode="append")
        )

    # Deduplicate so that a cache entry appended twice does not fan out the join.
    counts = _entries(spark, cache_path, encoder).distinct()
    return skew_join(doc_keys, counts, _CACHE_KEY, "left").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _cache_partition_path(cache_path: str, encoder: Encoder) -> str:
    return f"{cache_path.rstrip('/')}/tokenizer_digest={encoder.version}"


def _entries(spark: SparkSession, cache_path: str, encoder: Encoder) -> DataFrame:
    """Read the current contents of the cache partition for this tokenizer version."""
    partition_path = _cache_partition_path(cache_path, encoder)
    if not files.exists(spark, partition_path):
        return empty_table(spark, CACHE_SCHEMA)
    return (
        spark.read.schema(CACHE_SCHEMA)
        .option("basePath", cache_path)
        .parquet(partition_path)
    )
