"""Exact top-k search by integer inner product, with block-at-a-time pruning.

Follows Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning"
(2024). A *block* is a range of ids with a forward index that stores its vectors together. The terms
are the dimensions, and since they are signed a block records each term's minimum as well as its
maximum. Summing a query's weights times those extrema gives an upper bound on the block's scores.
Blocks are scored in descending order of bound until a bound falls below the k-th best score.

Adjacent blocks form *shards* of bounded size, which are searched in two passes. The first searches
the shard with the query's highest bound, and the k-th score there becomes the query's pruning
threshold (``floor``). The second searches only the shards with a bound that reaches the threshold,
and skips blocks below it. Routing uses only the block extrema, so a forward index is shuffled only
to where a query needs it. Pruning is effective when vectors are sparse or adjacent ids have similar
vectors; on dense unrelated vectors nearly every block has to be scored.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rationcast.llm.arrays import padded, to_lists
from rationcast.llm.block_search import Ranking, best_first_search
from rationcast.operators.joins import skew_join
from rationcast.sources.workspace import stage, stage_with_metrics

_BLOCK_SCHEMA = (
    "ids array<long>, forward array<long>, maxima array<long>, minima array<long>"
)
_NO_CANDIDATE = -np.iinfo(np.int64).max
_QUERY_BATCH_SIZE = 256


def quantize(
    embeddings: DataFrame, scale: int = 256, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component ``x`` to ``floor(scale * x)``.

    Embeddings that are null, or that contain a null or non-finite component, are dropped.
    """

    def is_finite(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))

    vector = F.transform(column, lambda x: F.floor(scale * x.cast("double")))
    return embeddings.filter(F.forall(column, is_finite)).select(
        "vec_id", vector.alias("vector")
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    block_rows: int = 64,
    shard_rows: int = 8192,
    batch_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the
    smaller id, and a query with fewer than ``k`` candidates gets them all. ``skip_own_id`` excludes
    rows with the query's id. Duplicate candidates are ranked separately, and duplicate queries each
    get their own results. Shorter vectors are zero-padded. Rows with a null id, vector or component
    are ignored. Raises ``OverflowError`` if a score could exceed 64 bits. If either input is empty,
    so is the result.
    """
    if min(k, block_rows, shard_rows, batch_rows) < 1:
        raise ValueError("k and all sizes must be positive")
    (queries, query_stats), (vectors, vector_stats) = _stage_valid_vectors(
        queries
    ), _stage_valid_vectors(vectors)
    width = max(query_stats["width"] or 1, vector_stats["width"] or 1)
    if width * (query_stats["largest"] or 0) * (vector_stats["largest"] or 0) >= 2**62:
        raise OverflowError(
            "Scores of these vectors may not fit into 64 bits; scale them down"
        )

    index = ShardedIndex.build(vectors, width, block_rows, shard_rows)
    n_batches = math.ceil(max(query_stats["count"], 1) / batch_rows)
    routed = stage(index.with_best_shard(queries, n_batches))
    unbounded = routed.withColumn("floor", F.lit(_NO_CANDIDATE))
    first_pass = stage(index.search(unbounded, k, batch_rows, skip_own_id))

    thresholds = first_pass.groupBy("row").agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    bounded = routed.withColumnRenamed("shard", "visited").join(
        thresholds, "row", "left"
    )
    bounded = stage(
        bounded.withColumn("floor", F.coalesce("floor", F.lit(_NO_CANDIDATE)))
    )
    second_pass = index.search(
        index.further_visits(bounded, n_batches), k, batch_rows, skip_own_id
    )

    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    ranked = first_pass.union(second_pass).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


@dataclass(frozen=True)
class ShardedIndex:
    """Staged ``blocks``, each with its ``shard``. Their extrema span ``pages`` size-limited pages.

    Queries must have a ``vec_id``, a ``vector``, and a unique ``row`` id.
    """

    blocks: DataFrame
    width: int
    pages: int

    @classmethod
    def build(
        cls, vectors: DataFrame, width: int, block_rows: int, shard_rows: int
    ) -> Self:
        """Sort the vectors by id, split them into blocks and group the blocks into shards."""

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                build_blocks(batch, block_rows, width)
                for batch in batches
                if len(batch)
            )

        sorted_vectors = vectors.repartitionByRange(
            "vec_id", "row"
        ).sortWithinPartitions("vec_id", "row")
        shard = F.expr(
            f"monotonically_increasing_id() DIV {math.ceil(shard_rows / block_rows)}"
        )
        sharded = sorted_vectors.mapInArrow(to_blocks, _BLOCK_SCHEMA).withColumn(
            "shard", shard
        )
        blocks, metrics = stage_with_metrics(sharded, count=F.count("*"))
        return cls(blocks, width, math.ceil(max(metrics["count"], 1) / shard_rows))

    def with_best_shard(self, queries: DataFrame, n_batches: int) -> DataFrame:
        """Add the ``shard`` that contains the block with the query's highest upper bound."""

        def select_best_shard(
            query_batch: pa.Table, shards: np.ndarray, bounds: np.ndarray
        ) -> pa.Table:
            best = {"shard": shards[bounds.argmax(axis=1)], "bound": bounds.max(axis=1)}
            return pa.table({"row": query_batch["row"], **best})

        per_page = self._from_bounds(
            queries, n_batches, select_best_shard, "row long, shard long, bound long"
        )
        shard = F.max_by("shard", F.struct("bound", "shard")).alias("shard")
        return queries.join(per_page.groupBy("row").agg(shard), "row")

    def further_visits(self, queries: DataFrame, n_batches: int) -> DataFrame:
        """Pair each query with every ``shard`` that may reach its ``floor``, except ``visited``."""

        def select_candidate_shards(
            query_batch: pa.Table, shards: np.ndarray, bounds: np.ndarray
        ) -> pa.Table:
            thresholds, visited = (
                query_batch[name].to_numpy()[:, None] for name in ("floor", "visited")
            )
            is_candidate = (bounds >= thresholds) & (shards != visited)
            shard_lists = to_lists(
                shards[np.nonzero(is_candidate)[1]], is_candidate.sum(axis=1)
            )
            return query_batch.select(
                ["row", "vec_id", "vector", "floor"]
            ).append_column("to", shard_lists)

        schema = "row long, vec_id long, vector array<long>, floor long, to array<long>"
        routes = self._from_bounds(
            queries, n_batches, select_candidate_shards, schema
        ).filter(F.size("to") > 0)
        return stage(routes).withColumn("shard", F.explode("to")).drop("to")

    def search(
        self, queries: DataFrame, k: int, batch_rows: int, skip_own_id: bool
    ) -> DataFrame:
        """Return the top ``k`` vectors per query and ``shard`` that score at least ``floor``."""
        width = self.width

        def search_tile(blocks: pa.Table, batch: pa.Table) -> pa.Table:
            thresholds = batch["floor"].to_numpy()[:, None]
            ranking = search_blocks(blocks, batch, k, width, skip_own_id, thresholds)
            matched = (ranking.scores > _NO_CANDIDATE) & (ranking.scores >= thresholds)
            query_keys = batch.select(["row", "vec_id"]).take(np.nonzero(matched)[0])
            matches = {"vec_id": ranking.ids[matched], "score": ranking.scores[matched]}
            return pa.table(
                {"row": query_keys["row"], "query_id": query_keys["vec_id"], **matches}
            )

        # Split each shard's queries into batches of bounded size and replicate the shard per batch.
        n_batches = F.ceil(F.count("*") / batch_rows).cast("int").alias("batches")
        batch_counts = stage(queries.groupBy("shard").agg(n_batches))
        blocks, queries = (
            skew_join(side, batch_counts, ["shard"]) for side in (self.blocks, queries)
        )
        blocks = blocks.withColumn("batch", _explode_buckets(F.col("batches"))).drop(
            "batches"
        )
        queries = queries.withColumn(
            "batch", _hash_bucket(F.col("batches"), "row")
        ).drop("batches")
        tiles = blocks.groupBy("shard", "batch").cogroup(
            queries.groupBy("shard", "batch")
        )
        return tiles.applyInArrow(
            search_tile, "row long, query_id long, vec_id long, score long"
        )

    def _from_bounds(
        self,
        queries: DataFrame,
        n_batches: int,
        select_shards: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``select_shards`` to each query batch, a page's shards and their upper bounds."""
        width = self.width

        def route_tile(page: pa.Table, batch: pa.Table) -> pa.Table:
            if not len(page) or not len(batch):
                return pa.table({})
            page = page.sort_by("shard")
            shards, shard_starts = np.unique(
                page["shard"].to_numpy(), return_index=True
            )
            extrema, results = _block_extrema(page, width), []
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                query_batch = batch.slice(start, _QUERY_BATCH_SIZE)
                bounds = _block_bounds(
                    _build_query_matrix(query_batch, *extrema), *extrema
                )
                results.append(
                    select_shards(
                        query_batch,
                        shards,
                        np.maximum.reduceat(bounds, shard_starts, axis=1),
                    )
                )
            return pa.concat_tables(results)

        # Cross join batches and pages: hash-bucket each side and replicate it across the other.
        pages = self.blocks.select(
            "shard", "maxima", "minima", _explode_buckets(n_batches).alias("batch")
        )
        pages = pages.withColumn("page", _hash_bucket(self.pages, "shard"))
        queries = queries.withColumn("batch", _hash_bucket(n_batches, "row"))
        queries = queries.withColumn("page", _explode_buckets(self.pages))
        tiles = pages.groupBy("page", "batch").cogroup(queries.groupBy("page", "batch"))
        return tiles.applyInArrow(route_tile, schema)


def build_blocks(batch: pa.RecordBatch, block_rows: int, width: int) -> pa.RecordBatch:
    """Split a batch sorted by id into blocks, each with its forward index and per-term extrema."""
    matrix = padded(batch["vector"], 0, width)
    starts = np.arange(0, len(batch), block_rows)
    sizes = np.diff(starts, append=len(batch))
    widths = np.full(len(starts), width)
    columns = {
        "ids": to_lists(batch["vec_id"], sizes),
        "forward": to_lists(matrix.ravel(), sizes * width),
        "maxima": to_lists(np.maximum.reduceat(matrix, starts).ravel(), widths),
        "minima": to_lists(np.minimum.reduceat(matrix, starts).ravel(), widths),
    }
    return pa.record_batch(columns)


def search_blocks(
    blocks: pa.Table,
    queries: pa.Table,
    k: int,
    width: int,
    skip_own_id: bool,
    thresholds: np.ndarray | int = _NO_CANDIDATE,
) -> Ranking:
    """Search one shard for a query batch, pruning blocks whose bound is below ``thresholds``."""
    extrema = _block_extrema(blocks, width)
    query_ids = queries["vec_id"].to_numpy()
    weights = _build_query_matrix(queries, *extrema)
    ids = padded(blocks["ids"], 0)
    bounds = _block_bounds(weights, *extrema)
    dtype = weights.dtype
    bounds[bounds < thresholds] = _NO_CANDIDATE
    forward_index = [
        block.values.to_numpy().reshape(-1, width).astype(dtype)
        for block in blocks["forward"]
    ]

    def score_blocks(
        query_indices: np.ndarray, block_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = np.full((len(query_indices), ids.shape[1]), _NO_CANDIDATE)
        order = np.argsort(block_indices)
        for group in np.split(order, np.flatnonzero(np.diff(block_indices[order])) + 1):
            vectors = forward_index[block_indices[group[0]]]
            scores[group, : len(vectors)] = weights[query_indices[group]] @ vectors.T
        if skip_own_id:
            scores[ids[block_indices] == query_ids[query_indices, None]] = _NO_CANDIDATE
        return scores, ids[block_indices]

    return best_first_search(bounds, score_blocks, k, _NO_CANDIDATE)


def _block_extrema(blocks: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    return padded(blocks["maxima"], 0, width), padded(blocks["minima"], 0, width)


def _build_query_matrix(
    queries: pa.Table, maxima: np.ndarray, minima: np.ndarray
) -> np.ndarray:
    """Build the query matrix, using float64 for speed if all sums stay below 2^53, else int64."""
    weights = padded(queries["vector"], 0, maxima.shape[1])
    max_abs_scores = np.abs(weights) @ np.maximum(maxima, -minima).max(
        axis=0, initial=0
    )
    return weights.astype(
        np.float64 if max_abs_scores.max(initial=0) < 2**53 else np.int64
    )


def _block_bounds(
    weights: np.ndarray, maxima: np.ndarray, minima: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on the score for each query and block."""
    return (
        np.maximum(weights, 0) @ maxima.T + np.minimum(weights, 0) @ minima.T
    ).astype(np.int64)


def _stage_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, dict]:
    """Stage the valid rows with a unique ``row`` id to distinguish duplicates, and collect stats."""
    valid = vectors.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    typed = valid.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    abs_extrema = (
        F.abs(fn("vector").cast("double")) for fn in (F.array_min, F.array_max)
    )
    return stage_with_metrics(
        typed.withColumn("row", F.monotonically_increasing_id()),
        count=F.count("*"),
        width=F.max(F.size("vector")),
        largest=F.max(F.greatest(*abs_extrema)),
    )


def _hash_bucket(n_buckets: Column | int, key: str) -> Column:
    return F.pmod(F.hash(key), n_buckets)


def _explode_buckets(n_buckets: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
