"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit ids.

Each id is split into chunks, least significant bits first. Level 0 holds the first chunk of every
id, level 1 the second chunk of the ids that need one, and so on. A continuation bitmap per level
marks the ids that have another chunk, and the rank of an id's bit is its position on the next
level. This allows random access to any id without decoding the others.

Binary layout (little-endian, with every section padded to 8 bytes)::

    "DAC1", uint32 level count
    per level: uint64 chunk width, uint64 chunk count
    per level: the packed chunks and 8 padding bytes; then, except on the last level, the bitmap
               and a rank directory with the uint64 count of set bits before each 512-bit block
"""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, sliding_word_view

_MAGIC = b"DAC1"
_HEADER = struct.Struct("<4sI")
_WORDS_PER_RANK_BLOCK = 8
_CONTINUATION_BITS = 1 + 1 / _WORDS_PER_RANK_BLOCK


def encode(ids: np.ndarray) -> bytes:
    """Encode ids in the layout above, using the chunk widths that minimize the encoded size."""
    remaining = ids.astype(np.uint32)
    widths = optimal_chunk_widths(remaining)
    level_headers, sections = [], []
    for level, width in enumerate(widths, 1):
        level_headers.append((width, len(remaining)))
        sections.append(_pack(remaining & np.uint32((1 << width) - 1), width))
        if level < len(widths):
            remaining >>= width
            has_next = remaining != 0
            sections += _build_rank_bitmap(has_next)
            remaining = remaining[has_next]
    return b"".join(
        [_HEADER.pack(_MAGIC, len(widths)), np.array(level_headers, "<u8"), *sections]
    )


def optimal_chunk_widths(ids: np.ndarray) -> list[int]:
    """Choose each level's chunk width by dynamic programming over the ids' bit lengths."""
    max_bits = int(ids.max(initial=1)).bit_length()
    num_longer_than = [
        len(ids),
        *(np.count_nonzero(ids >= 1 << bits) for bits in range(1, max_bits)),
    ]
    best = {}
    for start_bit in reversed(range(max_bits)):
        candidates = [
            (
                num_longer_than[start_bit] * (max_bits - start_bit),
                [max_bits - start_bit],
            )
        ]
        for split_bit in range(start_bit + 1, max_bits):
            bits, widths = best[split_bit]
            level_bits = num_longer_than[start_bit] * (
                split_bit - start_bit + _CONTINUATION_BITS
            )
            candidates.append((bits + level_bits, [split_bit - start_bit, *widths]))
        best[start_bit] = min(candidates)
    return best[0][1]


class _Level(NamedTuple):
    width: int
    packed: np.ndarray
    bitmap: np.ndarray | None
    ranks: np.ndarray | None

    def chunks(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        words = self.packed[bit_offsets >> 3] >> (bit_offsets & 7).astype(np.uint8)
        return words.astype(np.uint32) & np.uint32((1 << self.width) - 1)

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        bitmap_bytes = self.bitmap.view(np.uint8)[indices >> 3]
        return (bitmap_bytes >> (indices & 7).astype(np.uint8) & 1).view(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each index."""
        block, bit = np.divmod(indices, 64 * _WORDS_PER_RANK_BLOCK)
        words = self.bitmap.reshape(-1, _WORDS_PER_RANK_BLOCK)[block]
        prefix_bits = np.clip(
            bit[:, None] - 64 * np.arange(_WORDS_PER_RANK_BLOCK), 0, 64
        )
        rank_in_block = np.bitwise_count(
            words << (64 - prefix_bits).astype(np.uint64)
        ).sum(axis=1)
        return (self.ranks[block] + rank_in_block).astype(np.int64)


class DacReader:
    """Zero-copy reader for encoded ids. With a memory-mapped file, only needed pages are read."""

    def __init__(self, content):
        magic, num_levels = _HEADER.unpack_from(content)
        if magic != _MAGIC:
            raise ValueError("not a file of directly addressable codes")
        words = np.frombuffer(content, "<u8")
        level_headers = words[1 : 1 + 2 * num_levels].reshape(num_levels, 2).tolist()
        self._length = level_headers[0][1]
        self._levels = list(_read_levels(words[1 + 2 * num_levels :], level_headers))

    def __len__(self) -> int:
        return self._length

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions, in constant time per id."""
        indices = np.asarray(positions, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < len(self):
            raise IndexError("position out of range")
        ids = np.zeros(len(indices), np.uint32)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            ids[pending] |= level.chunks(indices) << shift
            if level.bitmap is not None:
                has_next = level.goes_on(indices)
                pending = pending[has_next]
                indices = level.rank(indices[has_next])
            shift += level.width
        return ids

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read a range of ids. Their chunks are contiguous, so each level needs one rank query."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError("range out of bounds")
        return self._read_from(0, start, stop - start)

    def _read_from(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        indices = np.arange(start, start + count)
        ids = level.chunks(indices)
        if level.bitmap is not None and count:
            continued = np.flatnonzero(level.goes_on(indices))
            high_bits = self._read_from(
                depth + 1, level.rank(indices[:1])[0], len(continued)
            )
            ids[continued] |= high_bits << level.width
        return ids


def _read_levels(words: np.ndarray, level_headers: list[list[int]]) -> Iterator[_Level]:
    for level, (width, count) in enumerate(level_headers, 1):
        packed, words = np.split(words, [_packed_word_count(count, width)])
        bitmap = ranks = None
        if level < len(level_headers):
            num_blocks = _rank_block_count(count)
            bitmap, ranks, words = np.split(
                words, np.cumsum([num_blocks * _WORDS_PER_RANK_BLOCK, num_blocks])
            )
        if len(packed) < _packed_word_count(count, width):
            raise ValueError("the codes are cut off")
        yield _Level(width, sliding_word_view(packed.view(np.uint8)), bitmap, ranks)


def _packed_word_count(count: int, width: int) -> int:
    return -(-count // 64) * width + 1


def _rank_block_count(count: int) -> int:
    return -(-count // (64 * _WORDS_PER_RANK_BLOCK))


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks into 64-bit words.

    Each group of 64 chunks fills exactly ``width`` words, so the n-th chunk of every group is
    written in one vectorized step.
    """
    lanes = np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 64).T
    words = np.zeros((width, lanes.shape[1]), "<u8")
    for lane_index, lane in enumerate(lanes):
        word, bit = divmod(lane_index * width, 64)
        lane_u64 = lane.astype(np.uint64)
        words[word] |= lane_u64 << bit
        if bit + width > 64:
            words[word + 1] |= lane_u64 >> (64 - bit)
    return np.pad(words.T.ravel(), (0, 1))


def _build_rank_bitmap(flags: np.ndarray) -> list[np.ndarray]:
    bitmap_bytes = np.packbits(flags, bitorder="little")
    bitmap = np.pad(
        bitmap_bytes, (0, -len(bitmap_bytes) % (8 * _WORDS_PER_RANK_BLOCK))
    ).view("<u8")
    block_popcounts = (
        np.bitwise_count(bitmap)
        .reshape(-1, _WORDS_PER_RANK_BLOCK)
        .sum(axis=1, dtype=np.int64)
    )
    return [bitmap, lengths_to_offsets(block_popcounts)[:-1].astype("<u8")]
