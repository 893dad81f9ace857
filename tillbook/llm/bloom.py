"""Blocked Bloom filters, built and probed using only DataFrame functions.

A 64-bit hash selects one word of the filter and three bits within it, so a probe is a single
lookup. The filter is stored as a table of its non-zero words. The table is capped at ``MAX_WORDS``
rows, which bounds the broadcast size: adding keys only raises the false positive rate.
"""

import functools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from tillbook.session import materialize

MAX_WORDS = 1 << 21

_BITS_PER_KEY = 3
_BIT_INDEX_WIDTH = 6


class BloomFilter(NamedTuple):
    """A Bloom filter of ``size`` words, with the non-zero ones stored as (``word``, ``bits``)."""

    words: DataFrame
    size: int

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose key may be in the filter and those whose key is not."""
        hashed_df = df.select(struct("*").alias("row"), xxhash64(key).alias("hash"))
        probed_df = hashed_df.join(
            broadcast(self.words), _word_index(self.size) == col("word"), "left"
        )
        might_contain = zeroifnull("bits").bitwiseAND(_key_mask()) == _key_mask()
        return probed_df.filter(might_contain).select("row.*"), probed_df.filter(
            ~might_contain
        ).select("row.*")


def build_key_filter(df: DataFrame, key: Column) -> BloomFilter:
    """Build a Bloom filter containing every key in ``df``."""
    hashed_df = df.select(xxhash64(key).alias("hash"))
    return _build_filter(
        hashed_df.select(_word_index(MAX_WORDS), _key_mask()), MAX_WORDS
    )


def build_duplicate_filter(
    df: DataFrame, key: Column, max_words: int = MAX_WORDS
) -> BloomFilter:
    """Build a Bloom filter containing every duplicate key, with few false positives.

    All keys are inserted into a distributed counting filter with at least 64 cells per row. Cells
    with a count above one are then folded into at most ``max_words`` words.
    """
    row_count = max(df.count(), 1)
    size = min(row_count, max_words)
    counting_words = size * -(-row_count // size)
    base_cell = shiftleft(_word_index(counting_words), _BIT_INDEX_WIDTH)
    duplicate_cells_df = (
        df.select(xxhash64(key).alias("hash"))
        .select(
            explode(array(*(base_cell + bit for bit in _bit_indices()))).alias("cell")
        )
        .groupBy("cell")
        .count()
        .filter("count > 1")
    )
    word_index = shiftright("cell", _BIT_INDEX_WIDTH) % size
    return _build_filter(
        duplicate_cells_df.select(word_index, _single_bit_mask(col("cell") % 64)), size
    )


def bloom_anti_join(
    df: DataFrame, key: Column, excluded_keys_df: DataFrame
) -> DataFrame:
    """Return the rows whose key is not in ``excluded_keys_df``, a one-column table of any size.

    Only rows that match a Bloom filter of the excluded keys are shuffled.
    """
    excluded_keys_df = materialize(excluded_keys_df.toDF("key").distinct())
    candidates_df, unmatched_df = build_key_filter(excluded_keys_df, col("key")).split(
        df, key
    )
    keyed_df = candidates_df.select(struct("*").alias("row"), key.alias("key"))
    return unmatched_df.union(
        keyed_df.join(excluded_keys_df, "key", "anti").select("row.*")
    )


def _build_filter(masks_df: DataFrame, size: int) -> BloomFilter:
    words_df = (
        masks_df.toDF("word", "bits").groupBy("word").agg(bit_or("bits").alias("bits"))
    )
    return BloomFilter(materialize(words_df), size)


def _word_index(size: int) -> Column:
    return shiftrightunsigned("hash", _BITS_PER_KEY * _BIT_INDEX_WIDTH) % size


def _bit_indices() -> list[Column]:
    shifts = (i * _BIT_INDEX_WIDTH for i in range(_BITS_PER_KEY))
    return [shiftright("hash", shift).bitwiseAND(63) for shift in shifts]


def _single_bit_mask(number: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), number.cast("int"))


def _key_mask() -> Column:
    return functools.reduce(
        lambda a, b: a.bitwiseOR(b), map(_single_bit_mask, _bit_indices())
    )
