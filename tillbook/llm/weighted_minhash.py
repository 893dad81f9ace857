"""Weighted MinHash, LSH banding and exact overlap for weighted sets of word shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from tillbook.llm.tasks import iter_row_slices
from tillbook.llm.words import polynomial_range_hashes, split_words

GAP_WORDS = 8

_SHINGLE_BATCH_SIZE = 128
_UNIFORM_BITS = 23


class Shingles(NamedTuple):
    """The distinct shingles of each text, sorted by hash."""

    distinct: np.ndarray
    """Unique shingle hashes across all texts, in ascending order."""
    codes: np.ndarray
    """Indices into ``distinct``."""
    frequencies: np.ndarray
    bounds: np.ndarray


class Overlap(NamedTuple):
    """The weighted intersection of two sets. Each shared key contributes its smaller weight."""

    weight: float
    least: float
    """Minimum weight among the shared keys."""
    gaps: list[int]
    """Bitmap of ``GAP_WORDS`` 64-bit words, with a bit set for each key only the other set has."""


def extract_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Extract shingles of ``shingle_size`` words. A shorter text yields one, if it has any words."""
    hashes = [np.zeros(0, np.uint64)]
    counts = [np.zeros(0, np.int64)]
    for words in (
        split_words(texts[row_slice]) for row_slice in iter_row_slices(texts)
    ):
        word_counts = np.diff(words.bounds)
        shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        starts = concat_ranges(words.bounds[:-1], shingle_counts)
        ends = starts + np.repeat(np.minimum(word_counts, shingle_size), shingle_counts)
        hashes.append(polynomial_range_hashes(words.hashes, starts, ends))
        counts.append(shingle_counts)
    unique_hashes, codes = np.unique(np.concatenate(hashes), return_inverse=True)
    text_idx = offsets_to_row_indices(
        lengths_to_offsets(np.concatenate(counts))
    ).astype(np.int64)
    pairs = np.sort(text_idx << 32 | codes)
    pair_offsets = run_offsets(pairs)
    pairs = pairs[pair_offsets[:-1]]
    text_offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return Shingles(
        unique_hashes, pairs & 0xFFFFFFFF, np.diff(pair_offsets), text_offsets
    )


def compute_idf_weights(
    doc_freqs: np.ndarray, offsets: np.ndarray, text_count: int
) -> np.ndarray:
    """Compute the IDF of each text's shingles, counting each near-duplicate cluster once.

    With raw document frequencies, the shingles a cluster shares would lose weight as it grows, and
    its members' edits would dominate their similarity. A text's cluster size is estimated as the
    interquartile geometric mean of its shingles' ``doc_freqs``, which excludes both its rare edits
    and its common boilerplate.
    """
    text_idx = offsets_to_row_indices(offsets)
    lengths = np.diff(offsets)
    sorted_freqs = np.sort(text_idx.astype(np.int64) << 32 | doc_freqs) & 0xFFFFFFFF
    trimmed_lengths = lengths - 2 * (lengths // 4)
    trimmed_idx = concat_ranges(offsets[:-1] + lengths // 4, trimmed_lengths)
    log_sums = np.bincount(
        text_idx[trimmed_idx], np.log(sorted_freqs[trimmed_idx]), len(lengths)
    )
    cluster_sizes = np.exp(log_sums / np.maximum(trimmed_lengths, 1))
    return 1 + np.log(
        (1 + text_count) / (1 + np.maximum(doc_freqs / cluster_sizes[text_idx], 1))
    )


def weighted_minhash_signature(
    keys: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute ``num_samples`` hashes using improved consistent weighted sampling (Ioffe, 2010).

    Two sets collide on a sample with probability equal to their weighted Jaccard similarity. Random
    values are derived by hashing the key and sample index, so they need no lookup table and are
    identical on every executor.
    """
    seeds = mix64(
        np.arange(1, 5 * -(-num_samples // 2) + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    sample_idx = np.arange(num_samples)
    min_log_a = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        bits = mix64(keys[batch, None] ^ seeds.reshape(5, 1, -1)).view(np.uint32)[
            ..., :num_samples
        ]
        uniform = ((bits >> (32 - _UNIFORM_BITS)).astype(np.float32) + 0.5) / (
            1 << _UNIFORM_BITS
        )
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        t = np.floor(np.log(weights[batch, None], dtype=np.float32) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=0)
        candidates = keys[batch][min_idx] + t[min_idx, sample_idx].astype(
            np.int64
        ).view(np.uint64)
        signature = np.where(
            log_a[min_idx, sample_idx] < min_log_a, candidates, signature
        )
        min_log_a = np.minimum(min_log_a, log_a[min_idx, sample_idx])
    return mix64(signature)


def lsh_band_hashes(
    keys: np.ndarray, weights: np.ndarray, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return one hash per LSH band, salted by position so that different bands don't collide."""
    signature = weighted_minhash_signature(keys, weights, num_bands * rows_per_band)
    starts = np.arange(num_bands) * rows_per_band
    return (
        polynomial_range_hashes(signature, starts, starts + rows_per_band)
        + starts.astype(np.uint64)
    ).view(np.int64)


def compute_overlap(
    keys: np.ndarray,
    weights: np.ndarray,
    other_keys: np.ndarray,
    other_weights: np.ndarray,
) -> Overlap:
    """Compute the overlap of two weighted sets. Both key arrays must be sorted and non-empty."""
    indices = np.minimum(np.searchsorted(other_keys, keys), len(other_keys) - 1)
    is_shared = other_keys[indices] == keys
    shared_weights = np.minimum(
        weights[is_shared], other_weights[indices[is_shared]]
    ).astype(np.float64)
    missing_bitmap = np.zeros(64 * GAP_WORDS, bool)
    missing_bitmap[np.delete(other_keys, indices[is_shared]) % len(missing_bitmap)] = (
        True
    )
    min_weight = shared_weights.min() if len(shared_weights) else 0.0
    return Overlap(
        shared_weights.sum(),
        min_weight,
        np.packbits(missing_bitmap).view(np.int64).tolist(),
    )
