"""Simple-8b encoding: pack a variable number of ids into each 64-bit word (Anh and Moffat, 2010).

The top four bits of a word are its *selector*, which determines how many equal-width slots the
other 60 bits contain. Slots are filled from the least significant bit. A slot stores its id plus
one, or 0 as an *escape*: the id is then read from a separate list, so a rare large id doesn't widen
the adjacent slots. Selectors 0 and 1 use zero-width slots and encode runs of ones.

Words never span *blocks* of ``BLOCK_IDS`` ids, and each block's word and escape offsets are stored.
Blocks can therefore be encoded in parallel and decoded independently.
"""

from dataclasses import dataclass

import numpy as np

from rationcast.llm.arrays import lengths_to_offsets

# Slots per word and bits per slot, indexed by selector.
SLOTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

BLOCK_IDS = 512


@dataclass(frozen=True)
class PackedIds:
    """Simple-8b encoded ids. Both offset arrays have one entry per block plus an end offset."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def pack(ids: np.ndarray, slot_bits: int = 15) -> PackedIds:
    """Encode unsigned ids of up to 64 bits, escaping any that need a slot wider than ``slot_bits``."""
    if not 1 <= slot_bits <= 30:
        raise ValueError(f"slot_bits must be from 1 to 30, not {slot_bits}")
    escape_idx = np.flatnonzero(ids >= (1 << slot_bits) - 1)
    slots = ids.astype(np.uint32) + 1
    slots[escape_idx] = 0
    block_bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))

    best_selectors = _densest_selectors(slots)
    word_starts = _word_starts(best_selectors, block_bounds)
    selectors = best_selectors[word_starts]
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        if BITS[selector]:
            word_idx, (slot_idx, shifts) = np.flatnonzero(
                selectors == selector
            ), _slot_layout(selector)
            words[word_idx] |= np.bitwise_or.reduce(
                slots[word_starts[word_idx] + slot_idx] << shifts
            )

    escapes = ids[escape_idx].astype(np.min_scalar_type(ids.max(initial=0)))
    return PackedIds(
        words,
        escapes,
        *(np.searchsorted(idx, block_bounds) for idx in (word_starts, escape_idx)),
    )


def unpack(packed: PackedIds, first_block: int = 0, stop_block: int = -1) -> np.ndarray:
    """Decode the ids in blocks ``[first_block, stop_block)``, or in all blocks by default."""
    words = packed.words[
        packed.word_offsets[first_block] : packed.word_offsets[stop_block]
    ]
    selectors = (words >> 60).astype(np.uint8)
    word_starts = lengths_to_offsets(np.take(SLOTS, selectors))
    slots = np.ones(word_starts[-1], np.promote_types(np.uint32, packed.escapes.dtype))
    for selector in np.flatnonzero(np.bincount(selectors)):
        if BITS[selector]:
            word_idx, (slot_idx, shifts) = np.flatnonzero(
                selectors == selector
            ), _slot_layout(selector)
            slots[word_starts[word_idx] + slot_idx] = (words[word_idx] >> shifts) & (
                (1 << BITS[selector]) - 1
            )
    ids, (first_escape, stop_escape) = (
        slots - 1,
        packed.escape_offsets[[first_block, stop_block]],
    )
    ids[slots == 0] = packed.escapes[first_escape:stop_escape]
    return ids


def _slot_layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot indices and bit offsets for a selector, as column vectors."""
    slot_idx = np.arange(SLOTS[selector])[:, None]
    return slot_idx, (slot_idx * BITS[selector]).astype(np.uint64)


def _densest_selectors(slots: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most slots from each position, staying within its block."""
    # XOR with 1 lets a 1 fit in zero bits and preserves the bit length of all values above 1.
    padding = np.full(-len(slots) % BLOCK_IDS, np.iinfo(np.uint32).max, np.uint32)
    window_max = np.concatenate([slots ^ 1, padding]).reshape(-1, BLOCK_IDS)
    selectors = np.full(window_max.shape, len(SLOTS) - 1, np.uint8)
    for selector in reversed(range(len(SLOTS) - 1)):
        # Two overlapping or adjacent windows of the previous size cover one of the next size.
        extra_slots = SLOTS[selector] - SLOTS[selector + 1]
        window_max = np.maximum(
            window_max[:, :-extra_slots], window_max[:, extra_slots:]
        )
        fits = window_max < (1 << BITS[selector])
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()


def _word_starts(best_selectors: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the start position of each word, using a scan vectorized across blocks."""
    is_start = np.zeros(len(best_selectors), bool)
    slot_counts = np.array(SLOTS)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + slot_counts[best_selectors[positions]]
        is_active = positions < ends
        positions = positions[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_start)
