"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for token ids.

Each id is split into as few chunks as it needs, least significant bits first. Level k stores the
k-th chunk of every id that has one, plus a continuation bitmap. The rank of a set bit is the id's
position on the next level, and a directory of cumulative counts answers rank queries in a few word
reads. This gives constant-time random access to any token without decoding a block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Bits per chunk on each level. Frequent tokens have small ids, so most fit in 8 or 12 bits.
WIDTHS = (8, 4, 4, 8, 8)

# The rank directory counts the set bits before each block of this many 64-bit words.
BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS


class Level(NamedTuple):
    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the ids before each position that continue to the next level."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        bits = np.clip(bit_offset[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64).astype(
            np.uint64
        )
        masks = np.where(
            bits == 64, ~np.uint64(0), (np.uint64(1) << bits % 64) - np.uint64(1)
        )
        popcounts = np.bitwise_count(
            self.bitmap.reshape(-1, BLOCK_WORDS)[block] & masks
        )
        return self.directory[block] + popcounts.sum(axis=1, dtype=np.int64)


def encode(ids: np.ndarray, widths: Sequence[int] = WIDTHS) -> list[Level]:
    """Encode unsigned ids into levels. Each width must divide 8, and every id must fit in the total width."""
    if any(width not in (1, 2, 4, 8) for width in widths) or int(
        ids.max(initial=0)
    ) >> sum(widths):
        raise ValueError(f"chunks of {tuple(widths)} bits cannot hold these ids")
    levels = []
    for width in widths:
        chunks_per_byte = 8 // width
        low_bits = np.zeros(-(-len(ids) // chunks_per_byte) * chunks_per_byte, np.uint8)
        low_bits[: len(ids)] = ids & ((1 << width) - 1)
        chunks = np.zeros(len(low_bits) // chunks_per_byte, np.uint8)
        for slot in range(chunks_per_byte):
            chunks |= low_bits[slot::chunks_per_byte] << slot * width

        high_bits = ids >> width
        has_next = np.zeros((len(ids) // BLOCK_BITS + 1) * BLOCK_BITS, bool)
        has_next[: len(ids)] = high_bits
        bitmap = np.packbits(has_next, bitorder="little").view("<u8")
        counts = np.bitwise_count(bitmap).reshape(-1, BLOCK_WORDS).sum(axis=1)
        levels.append(
            Level(width, chunks, bitmap, np.append(0, counts.cumsum()).astype("<u4"))
        )
        ids = high_bits[np.flatnonzero(has_next)]
    return levels


def read_levels(
    read_array: Callable[[str, int], np.ndarray], widths: Sequence[int], size: int
) -> list[Level]:
    """Deserialize the levels of ``size`` ids. ``read_array(dtype, count)`` must return their arrays in order."""
    levels = []
    for width in widths:
        num_blocks = size // BLOCK_BITS + 1
        chunks = read_array("u1", -(-size * width // 8))
        bitmap = read_array("<u8", num_blocks * BLOCK_WORDS)
        levels.append(Level(width, chunks, bitmap, read_array("<u4", num_blocks + 1)))
        size = int(levels[-1].directory[-1])
    return levels


def decode_ids_at(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Decode the ids at arbitrary positions, reading only their chunks, bitmap blocks and directory entries."""
    if not len(positions):
        return np.empty(0, np.uint32)
    level = levels[0]
    bit_offset = positions * levels[0].width
    ids = (
        level.chunks[bit_offset >> 3] >> (bit_offset & 7) & ((1 << level.width) - 1)
    ).astype(np.uint32)
    has_next = (
        level.bitmap.view(np.uint8)[positions >> 3] >> (positions & 7) & 1
    ).astype(bool)
    ids[has_next] |= (
        decode_ids_at(levels[1:], level.rank(positions[has_next])) << level.width
    )
    return ids


def decode_id_range(levels: Sequence[Level], start: int, stop: int) -> np.ndarray:
    """Decode the ids in ``[start, stop)``. The range is contiguous on every level, so each needs one rank query."""
    if start == stop:
        return np.empty(0, np.uint32)
    level = levels[0]
    chunks_per_byte = 8 // levels[0].width
    packed = level.chunks[start // chunks_per_byte : -(-stop // chunks_per_byte)]
    low_bits = np.empty(len(packed) * chunks_per_byte, np.uint8)
    for slot in range(chunks_per_byte):
        low_bits[slot::chunks_per_byte] = packed >> slot * level.width & (
            (1 << level.width) - 1
        )

    bits = np.unpackbits(
        level.bitmap.view(np.uint8)[start // 8 : -(-stop // 8)], bitorder="little"
    )
    continued_indices = np.flatnonzero(bits[start % 8 :][: stop - start].view(bool))
    next_start = int(level.rank(np.array([start]))[0])
    ids = np.zeros(stop - start, np.uint32)
    ids[continued_indices] = (
        decode_id_range(levels[1:], next_start, next_start + len(continued_indices))
        << level.width
    )
    ids |= low_bits[start % chunks_per_byte :][: stop - start]
    return ids
