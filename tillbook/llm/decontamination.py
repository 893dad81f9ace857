"""Benchmark decontamination by approximate string matching with a pigeonhole filter.

If an item occurs with at most k edits, at least one of its k + 1 pieces occurs unchanged. Each task
therefore searches for exact piece matches and runs Myers' bit-parallel edit distance only around
them. No match within the edit budget is missed, and the search never shuffles documents.

An edit inserts, deletes or substitutes one word. Case, punctuation and whitespace are ignored.
"""

import functools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.arrays import GOLDEN_GAMMA, concat_ranges
from tillbook.llm.bloom import bloom_anti_join
from tillbook.llm.corpus import select_id_and_text, valid_utf8_text
from tillbook.llm.tasks import map_slices, iter_row_slices
from tillbook.llm.words import Words, split_words
from tillbook.session import materialize

ERROR_RATE = 0.2
BLOCK_BYTES = 32 << 20

# Pieces are keyed by at most this many leading words, which bounds the passes over each text.
_KEY_WORDS = 8
_PREFILTER_BITS = 24
_LEAK_SCHEMA = (
    "doc_id long, text_hash long, item_id long, edits int, start int, end int"
)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the best match for each pair of document row and benchmark item found in it.

    ``items`` has ``item_id`` and ``text`` columns. An item of n words may match with up to
    ``floor(error_rate * n)`` edits. The result has ``doc_id``, ``text_hash``, ``item_id``,
    ``edits``, and the match's zero-based ``start`` and ``end`` character offsets. Ties go to the
    first match.

    Null items and items without words never match, and duplicate item rows are dropped. Items are
    broadcast in blocks of about ``block_bytes``, with one pass over the corpus per block.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and less than 1")
    hashed_df = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    leak_dfs = []
    for block in _iter_item_blocks(items, block_bytes):
        index = docs.sparkSession.sparkContext.broadcast(PieceIndex(block, error_rate))
        leak_dfs.append(
            materialize(
                map_slices(
                    hashed_df,
                    functools.partial(_find_leaks_in_batch, index),
                    _LEAK_SCHEMA,
                )
            )
        )
        index.destroy()
    return functools.reduce(DataFrame.union, leak_dfs)


def flag_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and matched item count (``n_items``).

    The result also has the ``item_id``, ``edits``, ``start`` and ``end`` of the best match, which
    are null if there is none. Ties go to the smallest item id.
    """
    best_match = F.min(struct("edits", "item_id", "start", "end")).alias("closest")
    leaks_df = (
        find_leaks(docs, items, error_rate)
        .distinct()
        .groupBy(struct("doc_id", "text_hash").alias("key"))
        .agg(count("*").alias("n_items"), best_match)
    )
    return (
        docs.select(_row_key().alias("key"))
        .join(leaks_df, "key", "left")
        .select(
            "key.doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            *(f"closest.{name}" for name in ("item_id", "edits", "start", "end")),
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Drop the rows that contain a benchmark item, preserving all columns."""
    leaks_df = find_leaks(docs, items, error_rate)
    return bloom_anti_join(
        docs, _row_key(), leaks_df.select(struct("doc_id", "text_hash"))
    )


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Uses Myers' algorithm (1999): a column of the edit distance matrix is stored as two bit vectors
    of positive and negative vertical deltas, and a few bitwise operations advance it by one symbol.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class Leak(NamedTuple):
    """A match of a benchmark item in a text, each identified by its row index."""

    row: int
    item: int
    edits: int
    start: int
    end: int


class PieceIndex:
    """An index of benchmark item pieces, sorted by the hash of their leading words."""

    def __init__(self, items: pa.RecordBatch, error_rate: float):
        self.item_ids = items["item_id"]
        texts = items["text"]
        hashes = [np.zeros(0, np.uint64)]
        lengths = [np.zeros(0, np.int64)]
        for words in (
            split_words(texts[row_slice]) for row_slice in iter_row_slices(texts)
        ):
            hashes.append(words.hashes)
            lengths.append(np.diff(words.bounds))
        self._words = np.concatenate(hashes)
        self._lengths = np.concatenate(lengths)
        self._firsts = np.cumsum(self._lengths) - self._lengths
        self._budgets = np.floor(self._lengths * error_rate + 1e-9).astype(np.int64)

        piece_counts = np.where(self._lengths > 0, self._budgets + 1, 0)
        item = np.repeat(np.arange(len(piece_counts), dtype=np.int32), piece_counts)
        piece_number = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        offset, end = (
            (piece_number + step) * self._lengths[item] // piece_counts[item]
            for step in (0, 1)
        )
        key_lengths = np.minimum(end - offset, _KEY_WORDS)
        self._key_sizes = np.unique(key_lengths).tolist()
        keys = np.zeros(len(item), np.uint64)
        for size, ngrams in _ngram_hashes(self._words, self._key_sizes):
            keys[key_lengths == size] = ngrams[
                (self._firsts[item] + offset)[key_lengths == size]
            ]

        order = np.argsort(keys)
        self._keys, self._items = keys[order], item[order]
        self._offsets = offset[order].astype(np.int32)

    def search(self, texts: pa.Array) -> list[Leak]:
        """Return the best match of each item in each text, if it is within the edit budget."""
        words, best_matches = split_words(texts), {}
        for row, item, start, stop in self._regions(words):
            pattern = self._words[self._firsts[item] :][: self._lengths[item]].tolist()
            region = words.hashes[start:stop].tolist()
            # Most hits are common phrases, so skip regions containing too few of the item's words.
            if (
                sum(map(set(region).__contains__, pattern))
                < len(pattern) - self._budgets[item]
            ):
                continue
            edits, end = find_best_match_end(pattern, region)
            current_best = best_matches.get((row, item))
            if edits <= self._budgets[item] and (
                current_best is None or edits < current_best.edits
            ):
                _, length = find_best_match_end(pattern[::-1], region[:end][::-1])
                span = words.starts[start + end - length], words.ends[start + end - 1]
                best_matches[row, item] = Leak(
                    row, item, edits, *(span - words.character_bounds[row])
                )
        return list(best_matches.values())

    @functools.cached_property
    def _sieve(self) -> np.ndarray:
        """A prefilter on the keys' leading bits, which avoids the binary search for most words."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self._keys >> (64 - _PREFILTER_BITS)] = True
        return prefilter

    def _hits(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text row, item and candidate word range for each piece found."""
        for _, ngrams in _ngram_hashes(words.hashes, self._key_sizes):
            candidates = np.flatnonzero(self._sieve[ngrams >> (64 - _PREFILTER_BITS)])
            low, high = (
                self._keys.searchsorted(ngrams[candidates], side)
                for side in ("left", "right")
            )
            piece = concat_ranges(low, high - low)
            position = np.repeat(candidates, high - low)
            row = words.bounds.searchsorted(position, "right") - 1
            item = self._items[piece]
            aligned_start = position - self._offsets[piece]
            budget = self._budgets[item]
            start = np.maximum(aligned_start - budget, words.bounds[row])
            stop = np.minimum(
                aligned_start + self._lengths[item] + budget, words.bounds[row + 1]
            )
            yield from zip(row.tolist(), item.tolist(), start.tolist(), stop.tolist())

    def _regions(self, words: Words) -> list[list[int]]:
        """Merge overlapping hits for the same text and item, so that no word is scanned twice."""
        regions = []
        for row, item, start, stop in sorted(set(self._hits(words))):
            if regions and regions[-1][:2] == [row, item] and start <= regions[-1][3]:
                regions[-1][3] = max(regions[-1][3], stop)
            else:
                regions.append([row, item, start, stop])
        return regions


def _ngram_hashes(
    word_hashes: np.ndarray, sizes: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram size with the hashes of the word n-grams starting at every position."""
    ngrams = word_hashes
    for size in range(1, max(sizes, default=0) + 1):
        if size in sizes:
            yield size, ngrams
        ngrams = ngrams[:-1] * GOLDEN_GAMMA + word_hashes[size:]


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield the distinct items, hash-partitioned into one or more blocks of about ``block_bytes``."""
    distinct_items_df = materialize(
        items.select(
            col("item_id").cast("long"), valid_utf8_text().alias("text")
        ).distinct()
    )
    total_bytes = distinct_items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    num_blocks = -(-total_bytes // block_bytes)
    for block in range(num_blocks):
        table = distinct_items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).toArrow()
        yield pa.record_batch(
            {name: table[name].combine_chunks() for name in table.column_names}
        )


def _find_leaks_in_batch(index: Broadcast, rows: pa.RecordBatch) -> dict:
    leaks = np.array(index.value.search(rows["text"]), np.int32).reshape(
        -1, len(Leak._fields)
    )
    row, item, edits, start, end = np.ascontiguousarray(leaks.T)
    return {
        "doc_id": rows["doc_id"].take(row),
        "text_hash": rows["text_hash"].take(row),
        "item_id": index.value.item_ids.take(item),
        "edits": edits,
        "start": start,
        "end": end,
    }


def _row_key() -> Column:
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(valid_utf8_text()).alias("text_hash"),
    )
