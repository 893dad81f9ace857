"""Split texts into sequences of hashed words, ignoring case, punctuation and whitespace."""

import functools
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    flatten_binary_array,
    mix64,
    find_true_runs,
)

# Kana and Han are written without spaces, so each character is treated as a word.
_IDEOGRAPHS = range(0x3040, 0xA000)


class Words(NamedTuple):
    """The words (alphanumeric runs) of a batch of concatenated texts."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    """Per-text offsets into the word arrays."""
    characters: np.ndarray
    """The original code points, indexed by ``starts`` and ``ends``."""
    character_bounds: np.ndarray


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened Unicode code points of non-null texts, and per-text offsets."""
    data, _ = flatten_binary_array(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts into words and hash each case-folded word."""
    code_points, char_offsets = to_code_points(texts)
    folded = _build_case_fold_table().take(code_points)
    ideograph_idx = np.flatnonzero(
        (folded >= _IDEOGRAPHS.start) & (folded < _IDEOGRAPHS.stop)
    )
    split_points = np.concatenate([char_offsets, ideograph_idx, ideograph_idx + 1])
    starts, ends = find_true_runs(folded != 0, split_points)
    word_offsets = np.searchsorted(starts, char_offsets)
    hashes = polynomial_range_hashes(folded, starts, ends)
    return Words(hashes, starts, ends, word_offsets, code_points, char_offsets)


def polynomial_range_hashes(
    values: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    base: np.uint64 = GOLDEN_GAMMA,
) -> np.ndarray:
    """Compute a polynomial hash of each ``values[start:end]`` range. ``base`` must be odd."""
    powers = np.multiply.accumulate(np.broadcast_to(base, len(values) + 1))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, powers[:-1], out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    # Shift every range to the end of the array, so one modular inverse shifts them all back to 0.
    inverse = np.uint64(pow(int(base), -(len(values) + 1), 1 << 64))
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(values) - starts]
        * inverse
    )


@functools.cache
def _build_case_fold_table() -> np.ndarray:
    """Build a table mapping alphanumeric code points to their case-folded form, and others to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table = np.where(np.char.isalnum(code_points.view("U1")), code_points, 0).astype(
        np.uint32
    )
    cased = np.flatnonzero(
        np.char.isupper(code_points.view("U1"))
        | np.char.islower(code_points.view("U1"))
    )
    table[cased] = [ord(_fold_case(chr(code_point))) for code_point in cased]
    return table


def _fold_case(letter: str) -> str:
    folded = letter.casefold()
    return folded if len(folded) == 1 else letter.lower()[0]
