"""Detect exact and edited copies of benchmark items in training documents using seed-and-extend.

1. A first pass over the corpus measures how common each benchmark word n-gram is. The rare ones
   become *seeds*.
2. A second pass extracts the passages around seeds, which are then joined to items on the seeds.
3. Smith-Waterman alignment scores each pair, allowing word substitutions, insertions and deletions.

Matching ignores case, whitespace and punctuation. Only passages of bounded length are shuffled, and
the benchmark is only used in joins, so neither it nor its items have a size limit.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rationcast.llm.alignment import MATCH, align
from rationcast.llm.arrays import (
    chunk_ranges,
    lengths_to_offsets,
    concat_ranges,
    to_lists,
)
from rationcast.llm.bloom import BloomFilter, build_bloom_filter
from rationcast.llm.frames import (
    map_texts,
    row_key,
    share,
    text_or_empty,
    unique_column_name,
)
from rationcast.llm.words import combine_hashes, split_words
from rationcast.operators.joins import skew_join
from rationcast.sources.workspace import stage, stage_with_metrics

_PASSAGE_SCHEMA = (
    "doc_id long, row_key string, first_word long, words array<int>, "
    "hits array<struct<gram: long, place: long>>"
)
_MATCH_COLUMNS = ["item_id", "score", "similarity", "start_word", "end_word"]


@dataclass(frozen=True)
class LeakSettings:
    """Seed selection and alignment thresholds for leak detection.

    An n-gram of ``seed_words`` is rare if it occurs in at most ``max_contexts`` distinct contexts
    (previous word, next word) in the corpus. Duplicate passages therefore count once, so frequently
    copied leaks are still detected. The ``rarest_share`` of each item's n-grams are always seeds.

    An alignment is a leak if it reaches both ``min_similarity`` of an exact copy's score and the
    score of ``fewest_words`` matching words, or if it reaches the score of ``enough_words``
    matching words. Items shorter than ``fewest_words`` must match in full, and items shorter than
    ``seed_words`` never match.

    Items longer than ``piece_words`` are aligned in pieces of that length, which cover the whole
    item with 50% overlap, and the best piece is reported. This bounds the work per pair.
    """

    seed_words: int = 3
    max_contexts: int = 50
    rarest_share: float = 0.25
    min_similarity: float = 0.5
    fewest_words: int = 8
    enough_words: int = 13
    piece_words: int = 512

    def __post_init__(self) -> None:
        if self.piece_words < 2 * max(self.seed_words, self.enough_words):
            raise ValueError(
                "Pieces must overlap by at least seed_words and enough_words"
            )


DEFAULT_LEAK_SETTINGS = LeakSettings()


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = DEFAULT_LEAK_SETTINGS,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that leaked into it.

    Output columns are ``doc_id``, ``row_key``, ``item_id`` and the best alignment's ``score``,
    ``similarity`` (1 for an exact copy), ``start_word`` and exclusive ``end_word`` in the document.
    Null and empty texts on either side never match. Duplicate rows and items count once.
    """
    n = settings.seed_words
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    text = text_or_empty().alias("text")
    corpus = documents.select(doc_id, row_key().alias("row_key"), text)
    items, max_item_length = _hash_benchmark_items(benchmark, n, settings.piece_words)
    seeds = _find_rare_seeds(corpus, items, settings)
    passages = _find_candidate_passages(corpus, seeds, n, reach=2 * max_item_length)

    hits = passages.select("passage", F.inline("hits"))
    pairs = (
        skew_join(hits, seeds, ["gram"])
        .groupBy("passage", "item", "item_length")
        .agg(F.min("place").alias("first_hit"), F.max("place").alias("last_hit"))
        .join(passages.drop("hits"), "passage")
    )
    aligned = stage(
        _align_pairs(skew_join(_trim_to_hits(pairs), items.drop("grams"), ["item"]))
    )

    length = F.col("item_length")
    min_words = F.greatest(
        length * settings.min_similarity, F.lit(settings.fewest_words)
    )
    min_score = MATCH * F.least(length, min_words, F.lit(settings.enough_words))
    best = F.max_by(
        F.struct(*_MATCH_COLUMNS), F.struct("score", "similarity", -F.col("end_word"))
    )
    return (
        aligned.filter(F.col("score") >= min_score)
        .withColumn("similarity", F.col("score") / (MATCH * length))
        .groupBy("doc_id", "row_key", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "row_key", "best.*")
    )


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = DEFAULT_LEAK_SETTINGS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items`` and best ``find_leaks`` match.

    The match columns are null for clean documents. Ties are broken by the smallest item id. Texts
    are searched in full, and duplicate rows and rows with a null id are all reported. Other columns
    are ignored. An empty corpus returns no rows, and an empty benchmark marks every document clean.
    """
    best = F.min_by(F.struct(*_MATCH_COLUMNS), F.struct(-F.col("score"), "item_id"))
    leaks = find_leaks(documents, benchmark, settings)
    leak_summary = leaks.groupBy("row_key").agg(
        F.count("*").alias("n_items"), best.alias("best")
    )
    doc_keys = documents.select("doc_id", row_key().alias("row_key"))
    return skew_join(doc_keys, leak_summary, ["row_key"], "left").select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = DEFAULT_LEAK_SETTINGS,
) -> DataFrame:
    """Return the uncontaminated rows unchanged. Rows that share an id are checked independently."""
    join_key = unique_column_name(documents, "leaked_key")
    leaks = find_leaks(documents, benchmark, settings)
    contaminated_keys = stage(leaks.select(F.col("row_key").alias(join_key)).distinct())
    return documents.join(contaminated_keys, row_key() == F.col(join_key), "left_anti")


def _hash_benchmark_items(
    benchmark: DataFrame, n: int, piece_words: int
) -> tuple[DataFrame, int]:
    """Return word and n-gram hashes per piece of each distinct item, and the max piece length."""

    def slice_piece(offset: Column) -> Column:
        sizes = {"item_words": piece_words, "grams": piece_words - n + 1}
        return F.struct(
            *(F.slice(name, offset + 1, sizes[name]).alias(name) for name in sizes)
        )

    def hash_texts(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        ngrams = to_lists(
            words.ngrams(n)[1].view(np.int64), np.maximum(words.counts - n + 1, 0)
        )
        item_words = to_lists(words.hashes.astype(np.int32), words.counts)
        return pa.StructArray.from_arrays([item_words, ngrams], ["item_words", "grams"])

    hashes = map_texts(hash_texts, "item_words array<int>, grams array<long>").alias(
        "hashes"
    )
    hashed_items = (
        benchmark.select("item_id", "text").distinct().select("item_id", hashes)
    )
    max_start = F.greatest(F.size("item_words") - piece_words, F.lit(0))
    starts = F.array_union(
        F.sequence(F.lit(0), max_start, F.lit(piece_words // 2)), F.array(max_start)
    )
    items, metrics = stage_with_metrics(
        hashed_items.select("item_id", "hashes.*")
        .select("item_id", F.inline(F.transform(starts, slice_piece)))
        .withColumn("item", F.monotonically_increasing_id()),
        longest=F.max(F.size("item_words")),
    )
    return items, metrics["longest"] or n


def _find_rare_seeds(
    corpus: DataFrame, items: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return the (``item``, ``gram``) pairs whose n-gram is rare across the corpus."""
    length = F.size("item_words").alias("item_length")
    ngrams = items.select(
        "item", length, F.explode(F.array_distinct("grams")).alias("gram")
    )
    bloom_bc = share(corpus.sparkSession, build_bloom_filter(ngrams, "gram"))
    n = settings.seed_words

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_ranges(batch["text"]):
                yield _hash_ngram_contexts(batch["text"][chunk], bloom_bc.value, n)

    context_counts = (
        corpus.select("text")
        .mapInArrow(extract_contexts, "gram long, context long")
        .groupBy("gram")
        .agg(F.approx_count_distinct("context", 0.1).alias("contexts"))
    )
    rank = F.percent_rank().over(Window.partitionBy("item").orderBy("contexts", "gram"))
    ranked = (
        skew_join(ngrams, context_counts, ["gram"], "left")
        .fillna(0)
        .withColumn("rarity", rank)
    )
    is_rare = F.col("contexts") <= settings.max_contexts
    seeds = ranked.filter(is_rare | (F.col("rarity") <= settings.rarest_share))
    return stage(seeds.select("item", "item_length", "gram"))


def _hash_ngram_contexts(texts: pa.Array, bloom: BloomFilter, n: int) -> pa.RecordBatch:
    """Return each n-gram that passes the Bloom filter with a hash of its two adjacent words."""
    words = split_words(texts)
    ngram_starts, ngrams = words.ngrams(n)
    matches = bloom.select(ngrams)
    ngram_starts = ngram_starts[matches]
    offsets = lengths_to_offsets(words.counts)
    text_idx = words.text_of[ngram_starts]
    prev_idx = np.maximum(ngram_starts - 1, offsets[text_idx])
    next_idx = np.minimum(ngram_starts + n, offsets[text_idx + 1] - 1)
    context = combine_hashes(words.hashes[prev_idx], words.hashes[next_idx]).view(
        np.int64
    )
    return pa.record_batch({"gram": ngrams[matches].view(np.int64), "context": context})


def _find_candidate_passages(
    corpus: DataFrame, seeds: DataFrame, n: int, reach: int
) -> DataFrame:
    bloom_bc = share(corpus.sparkSession, build_bloom_filter(seeds, "gram"))

    def extract_batch_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_ranges(batch["text"]):
                yield _extract_passages(batch[chunk], bloom_bc.value, n, reach)

    passages = corpus.mapInArrow(extract_batch_passages, _PASSAGE_SCHEMA)
    return stage(passages.withColumn("passage", F.monotonically_increasing_id()))


def _extract_passages(
    batch: pa.RecordBatch, bloom: BloomFilter, n: int, reach: int
) -> pa.RecordBatch:
    """Group nearby seed hits into passages with ``reach`` words of context on each side."""
    words = split_words(batch["text"])
    ngram_starts, ngrams = words.ngrams(n)
    matches = bloom.select(ngrams)
    text_idx = words.text_of[ngram_starts[matches]]
    offsets = lengths_to_offsets(words.counts)
    positions = ngram_starts[matches] - offsets[text_idx]

    bucket_keys = (text_idx << 32) + positions // reach
    _, first_hit, n_hits = np.unique(bucket_keys, return_index=True, return_counts=True)
    row_idx = text_idx[first_hit]
    starts = np.maximum(positions[first_hit] - reach, 0)
    lengths = (
        np.minimum(positions[first_hit + n_hits - 1] + reach, words.counts[row_idx])
        - starts
    )
    word_hashes = words.hashes[
        concat_ranges(offsets[row_idx] + starts, lengths)
    ].astype(np.int32)
    hits = [ngrams[matches].view(np.int64), positions - np.repeat(starts, n_hits)]
    columns = {
        "doc_id": batch["doc_id"].take(row_idx),
        "row_key": batch["row_key"].take(row_idx),
        "first_word": starts,
        "words": to_lists(word_hashes, lengths),
        "hits": to_lists(pa.StructArray.from_arrays(hits, ["gram", "place"]), n_hits),
    }
    return pa.record_batch(columns)


def _trim_to_hits(pairs: DataFrame) -> DataFrame:
    """Trim each pair's ``words`` to the span of its hits plus twice the item length per side."""
    length = F.col("item_length")
    offset = F.greatest(F.col("first_hit") - 2 * length, F.lit(0)).cast("int")
    slice_length = (F.col("last_hit") + 2 * length - offset).cast("int")
    words = F.slice("words", offset + 1, slice_length)
    return pairs.withColumns(
        {"first_word": F.col("first_word") + offset, "words": words}
    )


def _align_pairs(pairs: DataFrame) -> DataFrame:
    """Compute the best local alignment between each pair's ``item_words`` and ``words``."""
    alignment = F.arrow_udf(align, "score int, start int, end int")(
        "item_words", "words"
    )
    return pairs.withColumn("found", alignment).selectExpr(
        "doc_id",
        "row_key",
        "item_id",
        "item_length",
        "found.score",
        "first_word + found.start AS start_word",
        "first_word + found.end AS end_word",
    )
