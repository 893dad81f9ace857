"""Exact nearest-name search within Levenshtein distance 2, using blocking to avoid a cross join.

When a name is split into six segments, two edits affect at most two of them. Names are therefore
blocked on the text left after masking two segments, and only compared within a block. Oversized
blocks, such as a product range that differs only by model number, are split again in the same way
on the masked text.
"""

import itertools
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    floor,
    length,
    levenshtein,
    lit,
    struct,
    substring,
    when,
    xxhash64,
)

from tillbook.operators.lookup import LookupTable
from tillbook.session import materialize_as_table

MAX_DISTANCE = 2

_NUM_SEGMENTS = 6
# Splitting a block costs about a hundred rows per query, so smaller blocks are cheaper to compare.
_BLOCK_SPLIT_THRESHOLD = 500


class _SegmentMask(NamedTuple):
    """The indexes of two masked segments, and the change in each one's length due to edits."""

    hole_1: int
    hole_2: int
    growth_1: int = 0
    growth_2: int = 0


def _expand_mask_for_edits(mask: _SegmentMask) -> list[_SegmentMask]:
    # Adjacent masked segments act as one, which also covers two edits within a single segment.
    if mask.hole_2 == mask.hole_1 + 1:
        return [mask._replace(growth_2=delta) for delta in range(-2, 3)]
    length_deltas = itertools.product((-1, 0, 1), repeat=2)
    return [
        mask._replace(growth_1=delta_1, growth_2=delta_2)
        for delta_1, delta_2 in length_deltas
    ]


_KNOWN_MASKS = [
    _SegmentMask(*segments)
    for segments in itertools.combinations(range(_NUM_SEGMENTS), 2)
]
_QUERY_MASKS = [
    variant for mask in _KNOWN_MASKS for variant in _expand_mask_for_edits(mask)
]


def find_nearest_names(
    queries: DataFrame,
    known: DataFrame,
    block_split_threshold: int = _BLOCK_SPLIT_THRESHOLD,
) -> DataFrame:
    """Return the ``nearest`` known name within two edits of each ``query``, and its ``distance``.

    Both inputs must be a single column of distinct names. Queries without a match are omitted, and
    ties are broken by code point order.
    """
    queries = _assign_initial_block(queries, "query")
    known = _assign_initial_block(known, "nearest")
    candidates = []
    while True:
        queries = _split_blocks(queries, _QUERY_MASKS)
        known = _split_blocks(known, _KNOWN_MASKS)
        block_sizes = known.filter(length("rest") > 2).groupBy("block").count()
        oversized_blocks = LookupTable(
            block_sizes.filter(col("count") > block_split_threshold).select("block"),
            "block",
        )
        candidates.append(
            _match_within_blocks(queries, oversized_blocks.exclude(known))
        )
        if oversized_blocks.is_empty:
            break
        queries = materialize_as_table(oversized_blocks.match(queries).distinct())
        query_blocks = LookupTable(queries.select("block").distinct(), "block")
        known = materialize_as_table(query_blocks.match(known))

    return (
        reduce(DataFrame.union, candidates)
        .withColumn("distance", levenshtein("query", "nearest", MAX_DISTANCE))
        .filter(col("distance") >= 0)
        .groupBy("query")
        .agg(F.min(struct("distance", "nearest")).alias("best"))
        .select("query", "best.nearest", "best.distance")
    )


def _assign_initial_block(names: DataFrame, column: str) -> DataFrame:
    return names.toDF(column).withColumns({"block": lit(0), "rest": col(column)})


def _match_within_blocks(queries: DataFrame, known: DataFrame) -> DataFrame:
    pairs = queries.join(
        known.withColumnRenamed("rest", "known_rest").hint("merge"), "block"
    )
    is_within_distance = levenshtein("rest", "known_rest", MAX_DISTANCE) >= 0
    return pairs.filter(is_within_distance).select("query", "nearest")


def _split_blocks(names: DataFrame, masks: Sequence[_SegmentMask]) -> DataFrame:
    """Emit a row per mask: unmasked text refines ``block``, and masked text becomes ``rest``."""
    # Each row is exploded into many, so repartition across all cores first, even for small inputs.
    repartitioned = names.repartition(
        names.sparkSession.sparkContext.defaultParallelism, *names.columns
    )
    mask_literals = ", ".join(f"struct{tuple(mask)}" for mask in masks)
    exploded = repartitioned.select(
        "*", expr(f"inline(array({mask_literals}))").alias(*_SegmentMask._fields)
    )
    segment_1 = col("hole_1")
    segment_2 = col("hole_2")
    shift_1 = col("growth_1")
    shift_2 = shift_1 + col("growth_2")
    original_length = length("rest") - shift_2

    def segment_start(segment: Column) -> Column:
        return floor(segment * original_length / _NUM_SEGMENTS).cast("int")

    def slice_text(start: Column, end: Column) -> Column:
        return substring("rest", start + 1, end - start)

    start_1 = segment_start(segment_1)
    end_1 = segment_start(segment_1 + 1) + shift_1
    start_2 = segment_start(segment_2) + shift_1
    end_2 = segment_start(segment_2 + 1) + shift_2
    unmasked_parts = (
        slice_text(lit(0), start_1),
        slice_text(end_1, start_2),
        slice_text(end_2, length("rest")),
    )
    masked_text = when(end_1 == start_2, slice_text(start_1, end_2)).otherwise(
        concat(slice_text(start_1, end_1), slice_text(start_2, end_2))
    )
    block_key = xxhash64(
        "block", original_length, segment_1, segment_2, *unmasked_parts
    )
    return exploded.withColumns({"block": block_key, "rest": masked_text}).select(
        *names.columns
    )
