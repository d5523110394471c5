"""A size-bounded Bloom filter for pruning non-matching rows before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_HASHES = 6
_BITS_PER_KEY = 64

# 512 KiB to 64 MiB. Excess keys raise the false positive rate but never cause false negatives.
_FEWEST_BITS, _MOST_BITS = 1 << 22, 1 << 29


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes that allows false positives but no false negatives."""

    cells: np.ndarray

    def select(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        signed = hashes.view(np.int64)
        indices = np.arange(len(hashes))
        for probe in range(_NUM_HASHES):
            bits = (signed + probe * (signed >> 32)) & (64 * len(self.cells) - 1)
            hits = np.flatnonzero((self.cells[bits >> 6] >> (bits & 63)) & 1)
            signed, indices = signed[hits], indices[hits]
        return indices


def build_bloom_filter(df: DataFrame, hash_col: str) -> BloomFilter:
    """Build a Bloom filter from the hash column of a materialized DataFrame.

    Only the filter's bitset is collected to the driver.
    """
    target_bits = 1 << (df.count() * _BITS_PER_KEY).bit_length()
    num_bits = min(max(target_bits, _FEWEST_BITS), _MOST_BITS)
    low = F.pmod(hash_col, num_bits)
    high = F.shiftright(hash_col, 32)
    probes = F.array(
        *(F.pmod(low + probe * high, num_bits) for probe in range(_NUM_HASHES))
    )
    nonzero_cells = (
        df.select(F.explode(probes.cast("array<int>")).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, bit & 63)) AS bits"))
        .toArrow()
    )
    cells = np.zeros(num_bits // 64, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return BloomFilter(cells)
