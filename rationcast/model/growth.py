"""Map-side and reduce-side tasks of the shuffle that grows the forest's large nodes one level."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rationcast.model.node_statistics import (
    ENTRY,
    BinGrid,
    Histogram,
    Splits,
    HistogramAccumulator,
    bin_inputs,
    find_best_split,
    to_sparse_histogram,
    compress_records,
    build_root_histograms,
    grow_subtree,
    decompress_records,
)

# CDF of the Poisson(1) distribution from which bootstrap weights are sampled.
POISSON_STEPS = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))

# The CDF as thresholds on a hash whose upper 53 bits are read as a fraction. Few hashes exceed the
# first four thresholds.
_HASH_STEPS = np.array(
    [math.ceil(prob * 2**53) << 11 for prob in POISSON_STEPS], np.uint64
)
_COMMON_STEPS = 4

# XXH64 prime constants.
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5

# A batch of examples serialized as one binary value, so Spark stores it without converting each
# number. Includes the batch's shape, each feature's minimum, second-smallest and maximum value, and
# the target range.
BUNDLE = pa.schema(
    {
        "examples": pa.binary(),
        "count": pa.int64(),
        "width": pa.int32(),
        "least": pa.list_(pa.float64()),
        "second": pa.list_(pa.float64()),
        "most": pa.list_(pa.float64()),
        "least_target": pa.int64(),
        "most_target": pa.int64(),
    }
)

# One binned example as a compact record, with its partitioning keys.
BINNED = pa.schema({"last_bin": pa.int32(), "hash": pa.int64(), "row": pa.binary()})

# A block of compact records and their bootstrap weights, concatenated tree by tree.
BLOCK = pa.schema({"rows": pa.binary(), "draws": pa.binary()})

# Shuffle record used to split the children of ``parent``. Holds either rows or a partial histogram
# of ``node``.
PIECE = pa.schema(
    {
        "tree": pa.int32(),
        "parent": pa.int64(),
        "node": pa.int64(),
        "rows": pa.binary(),
        "sums": pa.binary(),
    }
)

# Reduce-side output: a split, or a chunk of a node's histogram in ``sums``. Only splits with
# unfinished children have a ``route``: the split cell relative to the feature's first cell, then
# each child's row count, or 0 if that child's rows are no longer needed.
FOUND = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int64(),
        "input": pa.int32(),
        "cut": pa.int32(),
        "gain": pa.float64(),
        "first_mean": pa.float64(),
        "second_mean": pa.float64(),
        "route": pa.list_(pa.int64()),
        "sums": pa.binary(),
    }
)

# Maximum records per binary value, capped because Spark reads thousands of values at once.
_PART_RECORDS = 2000

# Maps each (tree, node) with unfinished children to its split feature followed by its route.
Routes = Mapping[tuple[int, int], Sequence[int]]


@dataclass(frozen=True)
class GrowthPlan:
    """Training plan for a set of trees. A *small* node has at most ``node_rows`` sampled rows."""

    grid: BinGrid
    origins: Sequence[float]
    target_ends: Sequence[int]
    trees: Sequence[int]
    max_depth: int
    min_leaf_rows: int
    row_count: int
    node_rows: int
    shard_rows: int

    def binned(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deserialize bundles and bin their features, producing one row per example."""
        for batch in unbundle_batches(batches):
            bins = bin_inputs(batch["inputs"], self.origins)
            rows = self.grid.rows(bins, batch["target"].to_numpy())
            buffers = [None, pa.py_buffer(rows.view(np.uint8))]
            records = pa.Array.from_buffers(
                pa.binary(rows.itemsize), len(rows), buffers
            )
            yield pa.record_batch(
                [bins[:, -1], batch["hash"], records.cast(pa.binary())], BINNED
            )

    def blocks(
        self, batches: Iterator[pa.RecordBatch], seed: int
    ) -> Iterator[pa.RecordBatch]:
        """Pack binned examples and their bootstrap weights into the blocks read at every level."""
        for batch in filter(len, batches):
            hashes = batch["hash"].to_numpy().view(np.uint64)
            draws = b"".join(
                compute_bootstrap_weights(hashes, tree, seed) for tree in self.trees
            )
            records = pa.ListArray.from_arrays(
                [0, len(batch)], batch["row"].cast(pa.binary())
            )
            yield pa.record_batch([pc.binary_join(records, b""), [draws]], BLOCK)

    def pieces(
        self, batches: Iterator[pa.RecordBatch], routes: Routes, depth: int
    ) -> Iterator[pa.RecordBatch]:
        """Map a task's blocks to shuffle records for the unfinished nodes at ``depth``."""
        rows, draws, buffered_count = [], [], 0
        for records, weights in (
            block for batch in batches for block in zip(*batch.columns)
        ):
            rows.append(records.as_buffer())
            draws.append(
                np.frombuffer(weights.as_py(), np.uint8).reshape(len(self.trees), -1)
            )
            buffered_count += draws[-1].shape[1]
            if buffered_count >= self.shard_rows:
                yield from self._of_shard(rows, draws, routes, depth)
                rows, draws, buffered_count = [], [], 0
        if buffered_count:
            yield from self._of_shard(rows, draws, routes, depth)

    def split_children(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Reduce all shuffle records for one parent.

        Small children are grown into full subtrees; large children are split once.
        """
        rows = defaultdict(bytearray)
        sums = defaultdict(lambda: np.zeros((3, self.grid.size)))
        for record in (record for batch in batches for record in batch.to_pylist()):
            tree, parent, node = record["tree"], record["parent"], record["node"]
            if record["rows"]:
                rows[node] += (
                    decompress_records(record["rows"], self.grid.row)
                    .view(np.uint8)
                    .data
                )
            else:
                partial_hist = from_part(record["sums"])
                for dense, partial_sums in zip(sums[node], partial_hist.sums):
                    np.add.at(dense, partial_hist.cells, partial_sums)

        parent_sums = sums.pop(parent, None)
        histograms = {node: to_sparse_histogram(dense) for node, dense in sums.items()}
        for node, data in rows.items():
            samples = np.frombuffer(data, self.grid.row)
            histograms[node] = HistogramAccumulator(self.grid).histogram(samples)
            limits = self.max_depth, self.min_leaf_rows
            if splits := list(
                grow_subtree(self.grid, node, samples, histograms[node], *limits)
            ):
                yield self._described(tree, Splits(*map(np.concatenate, zip(*splits))))
        if parent_sums is not None:
            ((node, child_hist),) = histograms.items()
            parent_sums[:, child_hist.cells] -= child_hist.sums
            histograms[node ^ 1] = to_sparse_histogram(parent_sums)
        for node in histograms.keys() - rows.keys():
            yield from self._split_large(tree, node, histograms[node])
        if parent == 0:
            cells, root_sums = histograms[1]
            in_last_feature = cells >= self.grid.firsts[-1]
            _, weight, total = root_sums[:, in_last_feature].sum(axis=1)
            yield _build_result_batch(
                tree, [0], input=[-1], cut=[0], gain=[0.0], second_mean=[total / weight]
            )

    def rows_read(self, routes: Routes, depth: int) -> int:
        """Return an upper bound on the rows that feed ``pieces`` at ``depth``, across all trees."""
        if depth == 0:
            return self.row_count * len(self.trees)
        pairs = (
            route[-2:]
            for (_, node), route in routes.items()
            if node.bit_length() == depth
        )
        return sum(
            min(sizes) if self.subtracts(sizes) else sum(sizes) for sizes in pairs
        )

    def only_sums(self, depth: int) -> bool:
        """Return whether this is the root level and the roots are too large to shuffle as rows."""
        return depth == 0 and self.row_count > self.node_rows

    def subtracts(self, child_sizes: Sequence[int]) -> bool:
        """Return whether the larger child's histogram is derived by histogram subtraction."""
        return min(child_sizes) > 0 and max(child_sizes) > self.node_rows

    def _of_shard(
        self,
        blocks: list[pa.Buffer],
        draws: list[np.ndarray],
        routes: Routes,
        depth: int,
    ) -> Iterator[pa.RecordBatch]:
        rows = np.frombuffer(b"".join(blocks), self.grid.row)
        acc = HistogramAccumulator(self.grid)
        blocks.clear()
        if self.only_sums(depth):
            for tree, root_hist in zip(
                self.trees, build_root_histograms(self.grid, rows, np.hstack(draws))
            ):
                if len(root_hist.cells):
                    yield _build_piece_batch(
                        tree, 1, "sums", serialize_histogram(root_hist)
                    )
            return
        columns = self.grid.columns(rows) if routes else []
        for tree_idx, tree in enumerate(self.trees):
            weights = np.concatenate([block[tree_idx] for block in draws])
            pending = [(1, self.row_count, weights > 0)]
            while pending:
                node, size, in_node = pending.pop()
                if node.bit_length() > depth:
                    row_ids = np.flatnonzero(in_node)
                    samples = rows.take(row_ids)
                    samples["weight"] = weights[row_ids]
                    if size <= self.node_rows:
                        yield _build_piece_batch(
                            tree, node, "rows", _serialize_records(samples)
                        )
                    else:
                        yield _build_piece_batch(
                            tree,
                            node,
                            "sums",
                            serialize_histogram(acc.histogram(samples)),
                        )
                elif route := routes.get((tree, node)):
                    feature, cut, *sizes = route
                    compare = (
                        np.less_equal if feature < self.grid.numeric_count else np.equal
                    )
                    left = in_node & compare(columns[feature], cut)
                    children = list(
                        zip((2 * node, 2 * node + 1), sizes, (left, in_node ^ left))
                    )
                    if node.bit_length() == depth and self.subtracts(sizes):
                        del children[np.argmax(sizes)]
                    pending += [
                        child for child in children if child[1] and child[2].any()
                    ]

    def _split_large(
        self, tree: int, node: int, histogram: Histogram
    ) -> Iterator[pa.RecordBatch]:
        """Yield the node's best split, plus its histogram if needed for histogram subtraction."""
        if not (
            split := find_best_split(self.grid, node, histogram, self.min_leaf_rows)
        ):
            return
        sizes = self._needed_rows(split)
        if node.bit_length() == self.max_depth or not any(sizes):
            yield self._described(tree, split)
            return
        cut = (split.cell - self.grid.firsts[split.input]).item()
        yield self._described(tree, split, route=[[cut, *sizes]])
        if self.subtracts(sizes):
            chunks = serialize_histogram(histogram)
            yield _build_result_batch(tree, [node] * len(chunks), sums=chunks)

    def _needed_rows(self, split: Splits) -> list[int]:
        """Return each child's row count, or 0 for a leaf not needed for histogram subtraction.

        A child whose mean equals the minimum or maximum target is pure, and therefore a leaf.
        """
        sizes, weights, totals = np.vstack([split.apart, split.whole - split.apart]).T
        is_needed = (totals != np.outer(self.target_ends, weights)).all(axis=0)
        is_needed |= is_needed[sizes.argmax()] and self.subtracts(sizes)
        return (sizes * is_needed).astype(int).tolist()

    def _described(
        self, tree: int, splits: Splits, **columns: Sequence
    ) -> pa.RecordBatch:
        left = splits.apart.T
        right = (splits.whole - splits.apart).T
        columns |= {"first_mean": left[2] / left[1], "second_mean": right[2] / right[1]}
        cuts = self.grid.cuts(splits)
        return _build_result_batch(
            tree, splits.node, input=splits.input, cut=cuts, gain=splits.gain, **columns
        )


def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch of ``hash``, ``inputs`` and ``target`` into one ``BUNDLE`` row."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in filter(len, batches):
        sink, values = pa.BufferOutputStream(), batch["inputs"].flatten().cast(
            pa.float64()
        )
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        features, is_null = (
            column.to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            for column in (values, values.is_null())
        )
        minimums = np.fmin.reduce(features)
        bundle = {
            "examples": sink.getvalue().to_pybytes(),
            "count": len(batch),
            "width": len(values) // len(batch),
            "least": np.where(is_null.all(axis=0), None, minimums).tolist(),
            "second": np.fmin.reduce(
                np.where(features > minimums, features, np.nan)
            ).tolist(),
            "most": np.where(is_null, -np.inf, features).max(axis=0).tolist(),
            "least_target": batch["target"].to_numpy().min(),
            "most_target": batch["target"].to_numpy().max(),
        }
        yield pa.RecordBatch.from_pylist([bundle], BUNDLE)


def unbundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the example batches written by ``bundles``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for bundle in (bundle for batch in batches for bundle in batch["examples"]):
        yield from pa.ipc.open_stream(bundle.as_py(), options=options)


def serialize_histogram(histogram: Histogram) -> list[bytes]:
    """Serialize a histogram into zstd chunks, each prefixed with its uncompressed length."""
    codec = pa.Codec("zstd")
    chunks = _serialize_records(histogram.entries())
    return [
        len(chunk).to_bytes(4) + codec.compress(chunk, asbytes=True) for chunk in chunks
    ]


def from_part(chunk: bytes) -> Histogram:
    """Deserialize one chunk from ``serialize_histogram`` into a partial histogram."""
    entries = decompress_records(
        pa.decompress(chunk[4:], int.from_bytes(chunk[:4]), "zstd"), ENTRY
    )
    return Histogram(entries["cell"].astype(np.intp), entries["sums"].T.copy())


def compute_bootstrap_weights(hashes: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """Return a tree's Poisson bootstrap weights as uint8, given unsigned hashes of example IDs."""
    hashes = _xxhash64(seed, _xxhash64(tree, hashes))
    weights = sum(
        (hashes >= threshold).view(np.uint8)
        for threshold in _HASH_STEPS[:_COMMON_STEPS]
    )
    tail_ids = np.flatnonzero(weights == _COMMON_STEPS)
    weights[tail_ids] = _HASH_STEPS.searchsorted(hashes[tail_ids], "right")
    return weights


def extend_routes(routes: Routes, new_routes: Routes) -> Routes:
    """Merge a level's routes with those of their ancestors, dropping finished branches."""
    ancestors = {
        (tree, node >> i)
        for tree, node in new_routes
        for i in range(1, node.bit_length())
    }
    return {key: routes[key] for key in ancestors} | new_routes


def _xxhash64(number: int, seeds: np.ndarray) -> np.ndarray:
    """Compute XXH64 of an integer for each seed, hashing it as int32 if it fits, else as int64."""
    if -(2**31) <= number < 2**31:
        acc = (seeds + (_PRIME_5 + 4)) ^ (number % 2**32 * _PRIME_1 % 2**64)
        acc = _rotate_left(acc, 23) * _PRIME_2 + _PRIME_3
    else:
        lane = (
            _rotate_left(np.array([number % 2**64], np.uint64) * _PRIME_2, 31)
            * _PRIME_1
        )
        acc = _rotate_left((seeds + (_PRIME_5 + 8)) ^ lane, 27) * _PRIME_1 + _PRIME_4
    for shift, prime in ((33, _PRIME_2), (29, _PRIME_3)):
        acc ^= acc >> shift
        acc *= prime
    return acc ^ (acc >> 32)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)


def _serialize_records(records: np.ndarray) -> list[bytes]:
    starts = range(0, len(records), _PART_RECORDS)
    return [
        compress_records(records[start : start + _PART_RECORDS]) for start in starts
    ]


def _build_piece_batch(
    tree: int, node: int, kind: str, parts: Sequence[bytes]
) -> pa.RecordBatch:
    keys = {"tree": tree, "parent": node // 2, "node": node}
    return pa.RecordBatch.from_pylist([keys | {kind: part} for part in parts], PIECE)


def _build_result_batch(
    tree: int, nodes: Sequence[int], **columns: Sequence
) -> pa.RecordBatch:
    null_columns = {field.name: pa.nulls(len(nodes), field.type) for field in FOUND}
    keys = {"tree": np.full(len(nodes), tree), "node": nodes}
    return pa.RecordBatch.from_pydict(null_columns | keys | columns, FOUND)
