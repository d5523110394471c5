"""Near-duplicate detection with SimHash and pivot-based candidate filtering.

A *pivot* is a reference fingerprint. By the triangle inequality, if two fingerprints are within
Hamming distance ``r``, their distances to any pivot differ by at most ``r``. Each distinct
fingerprint therefore gets a vector of pivot distances. Pairs whose vectors differ by more than
``r`` in any position are pruned, and the exact distance is checked for the remaining candidates.

The pivots also allow the data to be bucketed without false negatives. They form ``r + 1``
families, each of which differs from a base pivot only within its own block of bits. Two close
fingerprints match on at least one block, so their distances to that family, relative to the base
pivot, are equal. Rows with equal relative distances share a bucket, called a *cell*, and only rows
in the same cell are compared. Oversized cells are split recursively using pivots over their
remaining free bits, so the work per fingerprint stays bounded regardless of corpus size or skew.
"""

import random
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rationcast.llm.frames import map_texts, row_key, unique_column_name
from rationcast.operators.graph import find_connected_components
from rationcast.operators.joins import skew_join
from rationcast.sources.workspace import stage, stage_with_metrics

HASH_SEED = 42
PIVOTS_PER_FAMILY = 12

# The base pivot, and the XOR patterns used to derive each family's pivots from it.
_BASE, *_PATTERNS = (
    random.Random(seed).getrandbits(64) - 2**63 for seed in range(PIVOTS_PER_FAMILY + 1)
)
_ALL_BITS = -1


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash: a bit is 1 if set in over half of the shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Each shingle's words are joined by
    spaces and hashed with XXH64. Repeated shingles count once per occurrence. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def fingerprint(shingle_words: int = 3) -> Column:
    """Return a column expression that computes the ``simhash`` of the ``text`` column."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array([simhash(text, shingle_words) for text in encoded], pa.int64())

    return map_texts(hash_batch, "long").alias("fingerprint")


def near_duplicate_groups(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are connected components of fingerprints linked by a Hamming distance of at most
    ``max_distance``. Null texts and texts with no words get fingerprint 0 and are matched as usual.
    Rows with a null id still connect other rows; a group of only such rows has a null id. Texts are
    not truncated and duplicate rows are preserved. Other columns are ignored, and empty input
    returns no groups.
    """
    fingerprints = stage(documents.select("doc_id", fingerprint(shingle_words)))
    groups = _min_per_component(fingerprints, F.col("doc_id"), max_distance)
    members = skew_join(fingerprints, groups, ["fingerprint"])
    return members.select("doc_id", "fingerprint", F.col("least").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unmodified row per group, preferring the smallest non-null id."""
    fingerprints = stage(
        documents.select("doc_id", row_key().alias("key"), fingerprint(shingle_words))
    )
    groups = _min_per_component(
        fingerprints, F.struct(F.isnull("doc_id"), "doc_id", "key"), max_distance
    )
    key_col = unique_column_name(documents, "kept_key")
    retained_keys = stage(groups.select(F.col("least.key").alias(key_col)))
    # Exact duplicates are reduced map-side before the only text shuffle, which the join reuses.
    deduplicated = documents.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return deduplicated.join(retained_keys, key_col, "left_semi").drop(key_col)


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, *, cell_rows: int = 256
) -> DataFrame:
    """Return all fingerprint pairs ``a < b`` within Hamming distance ``max_distance``.

    The input must be a materialized table of distinct fingerprints. Cells with more than
    ``cell_rows`` rows are split further; this threshold does not affect the result.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(f"max_distance must be from 0 to 31, not {max_distance}")
    bucketed = reduce(
        DataFrame.union,
        _iter_candidate_cells(fingerprints, max_distance + 1, cell_rows),
    )
    pivots = range(1 + (max_distance + 1) * PIVOTS_PER_FAMILY)
    diffs_sql = ", ".join(f"abs(of_a[{pivot}] - of_b[{pivot}])" for pivot in pivots)
    candidates = (
        bucketed.toDF("cell", "a", "of_a")
        .join(bucketed.toDF("cell", "b", "of_b"), "cell")
        .filter(f"a < b AND greatest({diffs_sql}) <= {max_distance}")
    )
    return (
        candidates.filter(f"bit_count(a ^ b) <= {max_distance}")
        .select("a", "b")
        .distinct()
    )


def _min_per_component(
    fingerprints: DataFrame, value: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its component's minimum ``value`` as ``least``."""
    nodes = stage(fingerprints.groupBy("fingerprint").agg(F.min(value).alias("least")))
    edges = find_close_pairs(nodes, max_distance)
    components = stage(
        find_connected_components(edges, nodes.withColumnRenamed("fingerprint", "node"))
    )
    component_mins = components.groupBy("root").agg(F.min("least").alias("least"))
    members = skew_join(components.drop("least"), component_mins, ["root"])
    return members.select(F.col("node").alias("fingerprint"), "least")


def _iter_candidate_cells(
    fingerprints: DataFrame, n_families: int, cell_rows: int
) -> Iterator[DataFrame]:
    """Yield candidate rows level by level, dropping singleton cells and splitting oversized ones."""
    pending = fingerprints.selectExpr(
        "fingerprint", "0L AS cell", f"{_ALL_BITS}L AS free"
    )
    free_masks = [_ALL_BITS]
    # A cell with too few free bits to split cannot contain many distinct fingerprints anyway.
    is_oversized = (F.col("count") > cell_rows) & (
        F.bit_count("free") >= 2 * n_families
    )
    while free_masks:
        bucketed = _assign_cells(
            _compute_pivot_distances(pending, free_masks, n_families), n_families
        )
        cell_sizes = bucketed.groupBy("cell").count().filter("count > 1")
        candidates, metrics = stage_with_metrics(
            skew_join(bucketed, cell_sizes, ["cell"]),
            masks=F.collect_set(F.when(is_oversized, F.col("free"))),
        )
        yield candidates.filter(~is_oversized).select(
            "cell", "fingerprint", "distances"
        )
        pending = candidates.filter(is_oversized)
        free_masks = metrics["masks"]


def _compute_pivot_distances(
    df: DataFrame, free_masks: list[int], n_families: int
) -> DataFrame:
    """Compute and stage each row's ``distances``: the base pivot first, then one family per block."""
    block_lists = (
        ", ".join(f"{block}L" for block in _split_mask(mask, n_families))
        for mask in free_masks
    )
    map_entries = ", ".join(
        f"{mask}L, array({blocks})" for mask, blocks in zip(free_masks, block_lists)
    )
    pivots = [f"{_BASE}L"] + [
        f"{_BASE}L ^ ({pattern}L & blocks[{family}])"
        for family in range(n_families)
        for pattern in _PATTERNS
    ]
    distances_sql = ", ".join(
        f"tinyint(bit_count(fingerprint ^ {pivot}))" for pivot in pivots
    )
    with_blocks = df.withColumn("blocks", F.expr(f"map({map_entries})[free]"))
    passthrough_cols = ["fingerprint", "cell", "free", "blocks"]
    return stage(
        with_blocks.selectExpr(
            *passthrough_cols, f"array({distances_sql}) AS distances"
        )
    )


def _assign_cells(df: DataFrame, n_families: int) -> DataFrame:
    """Explode each row into one row per family, with its ``cell`` and remaining ``free`` bits."""
    cell_structs = []
    for family in range(n_families):
        pivots = range(
            1 + family * PIVOTS_PER_FAMILY, 1 + (family + 1) * PIVOTS_PER_FAMILY
        )
        relative_distances = ", ".join(
            f"distances[{pivot}] - distances[0]" for pivot in pivots
        )
        cell_key = f"xxhash64(cell, {family}, {relative_distances})"
        cell_structs.append(
            f"struct({cell_key} AS cell, free ^ blocks[{family}] AS free)"
        )
    return df.selectExpr(
        "fingerprint", "distances", f"inline(array({', '.join(cell_structs)}))"
    )


def _split_mask(mask: int, n_blocks: int) -> list[int]:
    """Split the set bits of a signed 64-bit mask into ``n_blocks`` masks of roughly equal size."""
    bits = [1 << position for position in range(63) if mask >> position & 1] + [
        -(2**63)
    ] * (mask < 0)
    bounds = (len(bits) * i // n_blocks for i in range(n_blocks + 1))
    return [sum(bits[start:stop]) for start, stop in pairwise(bounds)]
