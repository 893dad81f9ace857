"""Text chunking and caching, so that expensive work runs once per distinct word.

A chunk is a run of whitespace plus the run of non-whitespace characters that follows it.
Concatenating a text's chunks reproduces the text. In prose, all but a few percent are repeats.
"""

import functools
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import build_binary_array, flatten_binary_array

_MAX_WHITESPACE_CODE_POINT = 0x3000


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into chunks, returning the chunks and each text's bounds within them."""
    data, bounds = flatten_binary_array(texts)
    return split_at_offsets(data, bounds, find_chunk_starts(data))


def find_chunk_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which chunks start in UTF-8 data, excluding offset 0."""
    whitespace_offsets = (
        np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    )
    follows_whitespace = _build_whitespace_suffix_table()[
        data[whitespace_offsets - 2], data[whitespace_offsets - 1]
    ]
    return whitespace_offsets[~follows_whitespace]


def split_at_offsets(
    data: np.ndarray, bounds: np.ndarray, split_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split ``data`` at the given offsets and at text boundaries.

    Return the non-empty strings and each text's bounds within them.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_offsets] = is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return build_binary_array(data, offsets).view(pa.string()), np.searchsorted(
        offsets, bounds
    )


class ChunkCache:
    """Memoizes a function of strings in a size-bounded, least-frequently-used (LFU) cache."""

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable],
        value_type: pa.DataType,
        max_bytes: int = 24 << 20,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._chunks = pa.array([], pa.string())
        self._values = pa.array([], value_type)
        self._uses = np.zeros(0, np.int32)

    def __call__(self, chunks: pa.Array) -> pa.Array:
        """Return the value for each chunk, computing it on a cache miss."""
        encoded = chunks.dictionary_encode()
        dictionary_indices = (
            pc.index_in(self._chunks, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hit_slots = np.flatnonzero(dictionary_indices >= 0)
        slots = np.full(len(encoded.dictionary), -1)
        slots[dictionary_indices[hit_slots]] = hit_slots
        miss_indices = np.flatnonzero(slots < 0)
        slots[miss_indices] = self._add(encoded.dictionary.take(miss_indices))
        self._uses[slots] += 1
        values = self._values.take(slots[encoded.indices.to_numpy()])
        while (
            len(self._uses)
            and self._chunks.nbytes + self._values.nbytes > self._max_bytes
        ):
            self._forget_half()
        return values

    def _add(self, chunks: pa.Array) -> np.ndarray:
        values = pa.array(
            self._compute(chunks.to_numpy(False).tolist()), self._values.type
        )
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._values = pa.concat_arrays([self._values, values])
        self._uses = np.pad(self._uses, (0, len(chunks)))
        return np.arange(len(self._uses) - len(chunks), len(self._uses))

    def _forget_half(self) -> None:
        slots_by_frequency = np.argsort(self._uses, kind="stable")
        retained_slots = np.sort(
            slots_by_frequency[(len(slots_by_frequency) + 1) // 2 :]
        )
        self._chunks, self._values = self._chunks.take(
            retained_slots
        ), self._values.take(retained_slots)
        self._uses = (self._uses[retained_slots] + 1) // 2


@functools.cache
def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that may end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for code_point in range(_MAX_WHITESPACE_CODE_POINT + 1):
        if chr(code_point).isspace():
            *prefix, last_byte = chr(code_point).encode()
            table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table
