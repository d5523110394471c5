"""Task-local forest routines for routing rows, building histograms and finding splits."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Rows are processed in blocks of about this size to fit in the CPU cache. The larger batch size
# works when only a few features are accessed.
_BLOCK_ROWS = 800
_BATCH_ROWS = 8000

# Below this node size, sorting the rows is cheaper than using a histogram.
_SORTED_ROWS = 400

# The bootstrap weights of this many rows sum to less than 256, so the sum fits in a uint8.
_BYTE_ROWS = 16

# Limits on rows * trees and cells * trees when building root histograms for several trees at once.
_ROOT_DRAWS = 1 << 25
_ROOT_CELLS = 1 << 22

# During scoring, a node with more than this fraction of the rows is evaluated on the whole column.
_TRUNK_SHARE = 0.2

# Numeric features use logarithmic bins under 1 percent wide, offset by the minimum training value.
# Unlike quantile bins, these resolve the long tail, where the demand is concentrated.
_BINS_PER_E_FOLD = 128
_BIN_OF_ONE = 100_000

# Histogram entry: a cell with the count, weight and weighted target sum of its sampled rows.
ENTRY = np.dtype([("cell", "<i4"), ("sums", "<f8", 3)])

# Array representation of a tree, with splits in node order. Split p has child indices 2p and 2p + 1.
# Per child index: the mean, and the index of the child's own split, or -1 for a leaf.
# Per split index: the feature, the lowest bin that goes left, and how many further bins go left.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def bin_inputs(features: pa.ListArray, origins: Sequence[float]) -> np.ndarray:
    """Convert feature vectors to rows of bin indices.

    Bin 0 holds missing categories and numeric values at or below their origin; all other bins are
    positive. As in Spark's ordering, null sorts below all numbers and NaN above them.
    """
    values = features.flatten().cast(pa.float64()).fill_null(-np.inf).to_numpy()
    numeric, categorical = np.hsplit(values.reshape(len(features), -1), [len(origins)])
    is_above = ~(numeric <= origins) & ~np.isnan(origins)
    with np.errstate(invalid="ignore", over="ignore"):
        scaled = np.where(is_above, numeric - origins, 1)
    np.fmin(np.log(scaled, out=scaled), 750, out=scaled)
    scaled *= _BINS_PER_E_FOLD
    bins = np.floor(scaled, out=scaled).astype(np.int32)
    bins += _BIN_OF_ONE
    bins *= is_above
    return np.hstack([bins, (categorical + 1).astype(np.int32)])


def leaf_means(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """Return the leaf mean for each row of the column-major ``bins`` array."""
    means, child_splits, features, lows, spans = tree
    flat_bins = bins.ravel("F").view(np.uint32)
    offsets = features.astype(np.intp) * len(bins)
    rows = np.arange(len(bins))
    children = find_majority_path_exits(tree, bins)
    leaves = np.ones(len(bins), np.intp)
    while len(rows):
        splits = child_splits.take(children).astype(np.intp)
        if splits.min() < 0:
            at_leaf = np.flatnonzero(splits < 0)
            active = np.flatnonzero(splits >= 0)
            leaves[rows.take(at_leaf)] = children.take(at_leaf)
            rows = rows.take(active)
            splits = splits.take(active)
        # With unsigned arithmetic, a bin below the lower bound wraps around and exceeds any span.
        relative_bins = flat_bins.take(offsets.take(splits) + rows) - lows.take(splits)
        children = 2 * splits + (relative_bins > spans.take(splits))
    return means.take(leaves)


def find_majority_path_exits(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """Return the child index at which each row exits the path taken by most rows.

    While one node holds a large fraction of the rows, comparing a whole column is cheaper than
    looking up each row's split.
    """
    _, child_splits, features, lows, spans = tree
    on_path = np.ones(len(bins), bool)
    steps = np.zeros(len(bins), np.uint8)
    child, count, exits = 1, len(bins), []
    while (split := int(child_splits[child])) >= 0 and count > _TRUNK_SHARE * len(bins):
        right = on_path & (
            bins[:, features[split]].view(np.uint32) - lows[split] > spans[split]
        )
        if 2 * (right_count := np.count_nonzero(right)) > count:
            child = 2 * split + 1
            count = right_count
            on_path = right
        else:
            child = 2 * split
            count = count - right_count
            on_path = on_path ^ right
        exits.append(child ^ 1)
        steps += on_path.view(np.uint8)
    return np.take([*exits, child], steps)


def compress_records(records: np.ndarray) -> bytes:
    """Byte-shuffle records, grouping bytes by position so that they compress well downstream."""
    return records.view(np.uint8).reshape(-1, records.itemsize).T.copy().tobytes()


def decompress_records(data: bytes, kind: np.dtype) -> np.ndarray:
    """Reverse the byte shuffle of ``compress_records``, returning records of dtype ``kind``."""
    return (
        np.frombuffer(data, np.uint8)
        .reshape(kind.itemsize, -1)
        .T.copy()
        .ravel()
        .view(kind)
    )


class BinGrid:
    """Maps each (feature, bin) pair to a flat index, called a *cell*.

    A feature's cells cover bin 0, followed by its bins from ``lows`` to ``highs``.
    """

    def __init__(
        self, lows: Sequence[int], highs: Sequence[int], numeric_count: int
    ) -> None:
        self.numeric_count = numeric_count
        self._skipped = np.maximum(np.array(lows) - 1, 0)
        widths = np.array(highs) - self._skipped + 1
        self.firsts = widths.cumsum() - widths
        self.size = int(widths.sum())
        self.bounds = np.append(self.firsts, self.size)
        self.number_bits = int(widths[:numeric_count].max(initial=0)).bit_length()
        numeric, categorical = (
            (np.min_scalar_type(group.max(initial=0)).newbyteorder("<"), (len(group),))
            for group in np.split(widths, [numeric_count])
        )
        fields = [
            ("numbers", *numeric),
            ("slots", *categorical),
            ("target", "<f8"),
            ("weight", "<u2"),
        ]
        self.row = np.dtype(fields)

    def rows(self, bins: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Build compact records, encoding each bin as an offset from its feature's first cell."""
        rows = np.zeros(len(bins), self.row)
        codes = np.maximum(bins - self._skipped, 0)
        rows["numbers"], rows["slots"] = np.hsplit(codes, [self.numeric_count])
        rows["target"] = targets
        return rows

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return the cell index for each row and feature."""
        cells = np.concatenate([rows["numbers"], rows["slots"]], axis=1, dtype=np.intp)
        cells += self.firsts
        return cells

    def column(self, rows: np.ndarray, number: int) -> np.ndarray:
        """Return a view of one feature's bin codes (offsets from its first cell)."""
        cat_idx = number - self.numeric_count
        return rows["numbers"][:, number] if cat_idx < 0 else rows["slots"][:, cat_idx]

    def columns(self, rows: np.ndarray) -> list[np.ndarray]:
        """Copy every ``column`` into a contiguous array in one pass over the rows."""
        numeric = np.empty(rows["numbers"].shape, rows["numbers"].dtype, order="F")
        for start in range(0, len(rows), _BLOCK_ROWS):
            numeric[start : start + _BLOCK_ROWS] = rows["numbers"][
                start : start + _BLOCK_ROWS
            ]
        return [*numeric.T, *rows["slots"].T.copy()]

    def cuts(self, splits: "Splits") -> np.ndarray:
        """Return the midpoint bin for numeric splits and the category's bin for categorical ones."""
        offset = self.firsts[splits.input]
        skipped = self._skipped[splits.input]
        low, high = (
            np.where(cell > offset, cell - offset + skipped, 0)
            for cell in (splits.cell, splits.next_cell)
        )
        return np.where(splits.input < self.numeric_count, (low + high) // 2, low)


class Histogram(NamedTuple):
    """A node's sorted non-empty cells, with the row count, weight and weighted target of each."""

    cells: np.ndarray
    sums: np.ndarray

    def entries(self) -> np.ndarray:
        """Convert the histogram to ``ENTRY`` records."""
        entries = np.empty(len(self.cells), ENTRY)
        entries["cell"], entries["sums"] = self.cells, self.sums.T
        return entries


def to_sparse_histogram(sums: np.ndarray) -> Histogram:
    """Convert dense per-cell sums to a sparse histogram."""
    cells = np.flatnonzero(sums[0] > 0)
    return Histogram(cells, sums.take(cells, axis=1))


class HistogramAccumulator:
    """Aggregates rows by cell.

    Requires fewer than 2 ** 24 rows so that all three sums fit in one complex number.
    """

    def __init__(self, grid: BinGrid) -> None:
        self._grid = grid
        self._sums = np.zeros(grid.size, complex)

    def histogram(self, rows: np.ndarray) -> Histogram:
        """Build a sparse histogram of the rows."""
        self._add(rows)
        cells = np.flatnonzero(self._sums.real > 0)
        return Histogram(cells, np.array(_unpack_sums(self._take(cells))))

    def sums(self, rows: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return packed sums for ``cells``, which must include every cell the rows occupy."""
        self._add(rows)
        return self._take(cells)

    def _add(self, rows: np.ndarray) -> None:
        packed = _pack_sums(1, rows["weight"], rows["weight"] * rows["target"])
        for start in range(0, len(rows), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            cells = self._grid.cells(rows[block])
            np.add.at(self._sums, cells.ravel(), packed[block].repeat(cells.shape[1]))

    def _take(self, cells: np.ndarray) -> np.ndarray:
        sums = self._sums.take(cells)
        self._sums[cells] = 0
        return sums


def build_root_histograms(
    grid: BinGrid, rows: np.ndarray, draws: np.ndarray
) -> Iterator[Histogram]:
    """Yield each tree's root histogram, given bootstrap weights ``draws`` of shape (trees, rows).

    All roots share the same rows, so rows are sorted by cell once per batch of trees. The batch
    size depends on the cells these rows occupy, a small subset of all cells for a large table.
    """
    columns = grid.columns(rows)
    cell_count = sum(np.count_nonzero(np.bincount(column)) for column in columns)
    trees_per_batch = max(1, min(_ROOT_DRAWS // len(rows), _ROOT_CELLS // cell_count))
    nonzero_ids = np.flatnonzero(rows["target"])
    targets = rows["target"][nonzero_ids]
    for batch_draws in np.array_split(draws, -(-len(draws) // trees_per_batch)):
        weights = np.zeros((len(rows) + 1, len(batch_draws)), np.uint8)
        weights[:-1] = batch_draws.T
        cells, sums, target_weights = [], [], batch_draws.take(nonzero_ids, axis=1)
        for column, offset in zip(columns, grid.firsts):
            codes, *sample_sums = _drawn_by_code(column, weights)
            positions = codes.searchsorted(column[nonzero_ids])
            totals = [
                np.bincount(positions, w * targets, len(codes)) for w in target_weights
            ]
            cells.append(offset + codes)
            sums.append((*sample_sums, totals))
        cells = np.concatenate(cells)
        for tree in range(len(batch_draws)):
            occupied, tree_sums = to_sparse_histogram(
                np.block([[part[tree] for part in stat] for stat in zip(*sums)])
            )
            yield Histogram(cells.take(occupied), tree_sums)


def _drawn_by_code(column: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return a column's distinct codes, and the sampled row count and weight per tree and code.

    ``weights`` is indexed by row and tree. Its last row is all zeros and is used to pad each code's
    rows to a multiple of ``_BYTE_ROWS``.
    """
    order = column.argsort(kind="stable")
    offsets, sizes = _find_runs(column.take(order))
    group_counts = -(-sizes // _BYTE_ROWS)
    starts = group_counts.cumsum() - group_counts
    row_ids = np.full((group_counts.sum(), _BYTE_ROWS), len(column))
    row_ids.ravel()[
        np.arange(len(column)) + (starts * _BYTE_ROWS - offsets).repeat(sizes)
    ] = order
    sums = np.empty((2, weights.shape[1], len(row_ids)), np.uint8)
    for start in range(0, len(row_ids), _BATCH_ROWS // _BYTE_ROWS):
        batch = slice(start, start + _BATCH_ROWS // _BYTE_ROWS)
        batch_weights = weights.take(row_ids[batch].T, axis=0)
        sums[0, :, batch] = (
            (batch_weights > 0).view(np.uint8).sum(axis=0, dtype=np.uint8).T
        )
        sums[1, :, batch] = batch_weights.sum(axis=0, dtype=np.uint8).T
    return column.take(order[offsets]), *np.add.reduceat(
        sums, starts, axis=2, dtype=np.uint32
    )


def _pack_sums(
    count: np.ndarray | int, weight: np.ndarray, total: np.ndarray
) -> np.ndarray:
    sums = np.empty(len(total), complex)
    sums.real, sums.imag = count + weight * 2.0**24, total
    return sums


def _unpack_sums(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    count_and_weight = sums.real.copy()
    weight = np.floor(count_and_weight * 2.0**-24)
    return count_and_weight - weight * 2.0**24, weight, sums.imag


class Splits(NamedTuple):
    """Best split per node.

    ``cell`` and ``next_cell`` lie on either side of the cut. ``apart`` holds the left child's sums
    and ``whole`` holds the node's.
    """

    node: np.ndarray
    input: np.ndarray
    cell: np.ndarray
    next_cell: np.ndarray
    gain: np.ndarray
    apart: np.ndarray
    whole: np.ndarray


def find_best_split(
    grid: BinGrid, node: int, histogram: Histogram, min_leaf_rows: int
) -> Splits | None:
    """Return the split with the highest gain, or None if no split has positive gain.

    Ties go to the lowest feature and bin. A numeric split sends all bins up to and including the
    cut to the left child; a categorical split sends a single category.
    """
    cells, sums = histogram
    return _select_best_split(
        grid, node, cells, _left_child_sums(grid, cells, sums), min_leaf_rows
    )


def _left_child_sums(grid: BinGrid, cells: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Compute the left child's sums for a split at each cell, from packed or unpacked sums."""
    bounds = cells.searchsorted(grid.bounds)
    left_sums = sums.copy()
    node_sums = left_sums[..., : bounds[1]].sum(axis=-1, keepdims=True)
    numeric_sums = left_sums[..., : bounds[grid.numeric_count]]
    # Each feature covers all rows, so subtracting the node's sums resets the cumulative sum.
    numeric_sums[..., bounds[1 : grid.numeric_count]] -= node_sums
    numeric_sums.cumsum(axis=-1, out=numeric_sums)
    return left_sums


def _select_best_split(
    grid: BinGrid,
    node: int,
    cells: np.ndarray,
    left_sums: Sequence[np.ndarray],
    min_leaf_rows: int,
) -> Splits | None:
    bounds = cells.searchsorted(grid.bounds)
    node_sums = np.array([sums[bounds[1] - 1] for sums in left_sums])
    gain = _split_gain(*left_sums[1:], *node_sums[1:])
    gain[
        (left_sums[0] < min_leaf_rows) | (left_sums[0] > node_sums[0] - min_leaf_rows)
    ] = 0
    cat_starts = bounds[grid.numeric_count : -1]
    gain[cat_starts[cells[cat_starts] == grid.firsts[grid.numeric_count :]]] = 0
    best = gain.argmax(keepdims=True)
    if gain[best[0]] <= 0:
        return None
    location = (
        bounds.searchsorted(best, "right") - 1,
        cells[best],
        cells.take(best + 1, mode="clip"),
    )
    best_left_sums = np.array([sums[best] for sums in left_sums]).T
    return Splits(
        np.array([node]), *location, gain[best], best_left_sums, node_sums[None]
    )


def grow_subtree(
    grid: BinGrid,
    root: int,
    rows: np.ndarray,
    histogram: Histogram,
    max_depth: int,
    min_leaf: int,
) -> Iterator[Splits]:
    """Yield all splits in the subtree at ``root``, given its sampled rows and their histogram."""
    acc = HistogramAccumulator(grid)
    targets = rows["target"].copy()
    large, small = [
        (root, np.arange(len(rows)), histogram.cells, _pack_sums(*histogram.sums))
    ], []
    while large:
        node, row_ids, cells, sums = large.pop()
        left_sums = _unpack_sums(_left_child_sums(grid, cells, sums))
        if not (split := _select_best_split(grid, node, cells, left_sums, min_leaf)):
            continue
        yield split
        if node.bit_length() == max_depth:
            continue
        feature = split.input.item()
        cut = (split.cell - grid.firsts[split.input]).item()
        values = grid.column(rows, feature)[row_ids]
        is_right = values > cut if feature < grid.numeric_count else values != cut
        children = enumerate(
            (row_ids.compress(~is_right), row_ids.compress(is_right)), 2 * node
        )
        smaller, larger = sorted(children, key=lambda item: len(item[1]))
        if len(larger[1]) < _SORTED_ROWS:
            small += [smaller, larger]
            continue
        smaller_sums = acc.sums(rows.take(smaller[1]), cells)
        for (child, ids), child_sums in (
            (larger, sums - smaller_sums),
            (smaller, smaller_sums),
        ):
            if len(ids) < _SORTED_ROWS:
                small.append((child, ids))
            else:
                occupied = np.flatnonzero(child_sums.real > 0)
                large.append(
                    (child, ids, cells.take(occupied), child_sums.take(occupied))
                )

    small = [(np.full(len(ids), child), ids) for child, ids in small]
    while small:
        nodes, row_ids = map(np.concatenate, zip(*small))
        offsets, sizes = _find_runs(nodes)
        target_differs = targets[row_ids] != targets[row_ids[offsets]].repeat(sizes)
        can_split = np.logical_or.reduceat(target_differs, offsets) & (
            sizes >= 2 * min_leaf
        )
        can_split &= nodes[offsets] < 1 << max_depth
        nodes, row_ids, small = (
            nodes[can_split.repeat(sizes)],
            row_ids[can_split.repeat(sizes)],
            [],
        )
        for _, batch in _iter_node_batches(sizes[can_split], _BATCH_ROWS):
            ids = row_ids[batch]
            splits, child_nodes = _find_splits_by_sorting(
                grid, nodes[batch], rows.take(ids), min_leaf
            )
            yield splits
            order = child_nodes.argsort(kind="stable")[
                np.count_nonzero(child_nodes == 0) :
            ]
            if len(order):
                small.append((child_nodes[order], ids[order]))


def find_candidate_features(
    grid: BinGrid, sizes: np.ndarray, rows: np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    """Return a (nodes, features) mask of the features that could give each node's best split.

    Rows must be grouped by node. Numeric gains are estimated in single precision, which is much
    cheaper. A numeric feature is pruned only if it trails the best by more than the rounding error;
    categorical features are never pruned.
    """
    offsets = sizes.cumsum() - sizes
    weights = rows["weight"].astype(np.int64)

    def sum_over_node(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets).repeat(sizes)

    # Pack each row into one integer: its weight in the low bits and, in the high bits, its share of
    # the node's residuals from the mean, rounded to units of 2 ** -30.
    totals = weights * rows["target"]
    node_weight = sum_over_node(weights)
    residuals = totals * node_weight - sum_over_node(totals) * weights
    quantized = np.rint(
        residuals / np.maximum(sum_over_node(np.abs(residuals)), 1) * 2.0**30
    )
    packed = quantized.astype(np.int64) << 32 | weights
    node_sums = np.add.reduceat(packed, offsets)
    node_weight = node_weight.astype(np.float32)
    left_counts = np.arange(1, len(rows) + 1) - offsets.repeat(sizes)
    is_allowed = (
        np.minimum(left_counts, sizes.repeat(sizes) - left_counts) >= min_leaf_rows
    )

    estimates = np.empty((grid.numeric_count, len(sizes)))
    for nodes, block in _iter_node_batches(sizes, _BLOCK_ROWS):
        starts = offsets[nodes] - block.start
        order, is_last = _sort_numeric_features(
            grid, sizes[nodes], rows["numbers"][block]
        )
        left_sums = packed[block].take(order, mode="wrap")
        left_sums[:, starts[1:]] -= node_sums[nodes][:-1]
        left_sums.cumsum(axis=1, out=left_sums)
        gain = left_sums.astype(np.float32)
        weight = left_sums.astype(np.int32).astype(np.float32)
        # Avoid dividing by zero: the right child can be empty only where no split is allowed.
        weight *= node_weight[block] + ~is_allowed[block] - weight
        gain *= gain
        gain /= weight
        gain *= is_last & is_allowed[block]
        estimates[:, nodes] = np.maximum.reduceat(gain, starts, axis=1)

    # Quantization changes the square root of a gain by less than one unit per row.
    sqrt_gains = np.sqrt(estimates) * 2.0**-32
    mask = np.ones((len(sizes), len(grid.firsts)), bool)
    mask[:, : grid.numeric_count] = (
        sqrt_gains >= sqrt_gains.max(axis=0) * (1 - 1e-5) - 2 * sizes
    ).T
    return mask


def _sort_numeric_features(
    grid: BinGrid, sizes: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each numeric feature's row order by (node, bin) and a mask of each bin's last row."""
    row_bits = (len(codes) - 1).bit_length()
    node_shift = row_bits + grid.number_bits
    key_dtype = np.uint32 if len(sizes) << node_shift <= 1 << 32 else np.int64
    # Pack the node, bin and row index into a single sort key.
    node_row_keys = np.arange(len(sizes)).repeat(sizes) << node_shift | np.arange(
        len(codes)
    )
    keys = codes.T.astype(key_dtype, order="C")
    keys <<= row_bits
    keys |= node_row_keys.astype(key_dtype)
    keys.sort()
    order = (keys & ((1 << row_bits) - 1)).astype(np.intp)
    keys >>= row_bits
    is_last = np.empty(keys.shape, bool)
    np.not_equal(keys.ravel()[:-1], keys.ravel()[1:], out=is_last.ravel()[:-1])
    is_last[:, -1] = True
    return order, is_last


def _find_splits_by_sorting(
    grid: BinGrid, nodes: np.ndarray, rows: np.ndarray, min_leaf_rows: int
) -> tuple[Splits, np.ndarray]:
    """Find the best splits for a batch of small nodes, like ``find_best_split`` but by sorting.

    Also return each row's child node, or 0 if its node is not split.
    """
    (offsets, sizes), codes = _find_runs(nodes), np.hstack(
        [rows["numbers"], rows["slots"]]
    )
    packed = _pack_sums(1, rows["weight"], rows["weight"] * rows["target"])
    packed_node_sums = np.add.reduceat(packed, offsets)

    # A candidate is a (node, feature) pair. Pack the candidate, bin and row into a single sort key.
    node_idx, features = np.nonzero(
        find_candidate_features(grid, sizes, rows, min_leaf_rows)
    )
    lengths = sizes[node_idx]
    starts = lengths.cumsum() - lengths
    row_bits = len(rows).bit_length()
    code_bits = int(codes.max()).bit_length()
    row_ids = np.arange(lengths.sum()) + (offsets[node_idx] - starts).repeat(lengths)
    keys = (np.arange(len(node_idx)) << code_bits).repeat(lengths)
    keys |= codes.take(row_ids * codes.shape[1] + features.repeat(lengths))
    keys <<= row_bits
    keys |= row_ids
    keys.sort()
    left_sums = packed.take(keys & ((1 << row_bits) - 1))
    left_sums[starts[1:]] -= packed_node_sums[node_idx[:-1]]
    keys >>= row_bits

    ends = np.flatnonzero(np.append(keys[:-1] != keys[1:], True))
    left_sums = left_sums.cumsum().take(ends)
    keys = keys.take(ends)
    candidates = keys >> code_bits
    code = keys & ((1 << code_bits) - 1)
    is_cat = (features >= grid.numeric_count).take(candidates)
    left_sums[1:] -= np.where(
        is_cat[1:] & (candidates[1:] == candidates[:-1]), left_sums[:-1], 0
    )
    (cut_starts, cut_counts), node_sums = _find_runs(
        node_idx.take(candidates)
    ), np.array(_unpack_sums(packed_node_sums))
    (count, *left), (size, *parent) = _unpack_sums(left_sums), node_sums.repeat(
        cut_counts, axis=1
    )
    gain = _split_gain(*left, *parent)
    gain *= (np.minimum(count, size - count) >= min_leaf_rows) & (~is_cat | (code > 0))

    max_gain = np.maximum.reduceat(gain, cut_starts)
    tied = np.flatnonzero(gain == max_gain.repeat(cut_counts))
    best = tied[tied.searchsorted(cut_starts)]
    best_features = features[candidates[best]]
    cell, next_cell = (
        code.take([best, best + 1], mode="clip") + grid.firsts[best_features]
    )
    row_features = best_features.repeat(sizes)
    values = codes[np.arange(len(rows)), row_features]
    is_right = _goes_right(grid, values, row_features, code[best].repeat(sizes))
    sums = np.array(_unpack_sums(left_sums[best])).T, node_sums.T
    fields = nodes[offsets], best_features, cell, next_cell, max_gain, *sums
    has_gain = max_gain > 0
    return Splits(*(field[has_gain] for field in fields)), (
        2 * nodes + is_right
    ) * has_gain.repeat(sizes)


def _iter_node_batches(
    sizes: np.ndarray, batch_rows: int
) -> Iterator[tuple[slice, slice]]:
    """Yield (node slice, row slice) for batches of whole nodes with about ``batch_rows`` rows."""
    bounds = np.append(0, sizes.cumsum())
    for start, count in zip(*_find_runs(bounds[:-1] // batch_rows)):
        yield slice(start, start + count), slice(bounds[start], bounds[start + count])


def _split_gain(
    weight: np.ndarray,
    total: np.ndarray,
    node_weight: np.ndarray,
    node_total: np.ndarray,
) -> np.ndarray:
    """Return the reduction in squared error from splitting off a child with the given sums."""
    gain = total * node_weight
    gain -= node_total * weight
    gain *= gain
    denominator = node_weight - weight
    denominator *= weight
    denominator *= node_weight
    gain /= np.maximum(denominator, 1, out=denominator)
    return gain


def _goes_right(
    grid: BinGrid, codes: np.ndarray, features: np.ndarray, cut: np.ndarray
) -> np.ndarray:
    return (codes > cut) | (codes < cut) & (features >= grid.numeric_count)


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:] - bounds[:-1]
