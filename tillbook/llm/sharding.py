"""Partition an ordered corpus into contiguous shards, minimizing the size of the largest shard.

Spark computes each group's end offset as a running sum of byte sizes. The minimum feasible capacity
is then found by binary search with a greedy feasibility check. The search runs on a ``_Histogram``
of the group ends rather than collecting them all. Spark refines the histogram around the greedy
split points until each one is an actual group end.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, get, greatest, lit, struct

from tillbook.llm.corpus import id_rank
from tillbook.llm.tasks import ship_package
from tillbook.operators.ordering import (
    apply_analytics,
    lead_value,
    range_partition,
    running_count,
    running_sum,
)
from tillbook.session import materialize

# Refinement shifts later split points slightly, so neighbouring buckets are refined too.
_NEIGHBOURS = 4


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    size: Column,
    group: Column,
    *extra_cols: Column,
    detail: int = 8192
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``shard``, ``slot`` and ``extra_cols``.

    Rows with the same ``group`` go to the same shard, and groups are ordered by that value; null
    forms its own group and sorts first. ``slot`` is the zero-based position within a shard, ordered
    by group and id. A null or negative size counts as 0. Duplicate rows each get their own slot.

    The largest shard is as small as any contiguous partitioning allows. Within that capacity, split
    points are chosen to balance the other shards. With fewer groups than shards, the trailing shards
    are empty. Each refinement collects about ``detail`` more offsets to the driver.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    ship_package(docs.sparkSession)
    row = struct(
        col("doc_id").cast("long").alias("doc_id"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        *extra_cols,
    )
    keyed_rows = materialize(
        docs.select(struct(group), id_rank(), row).toDF("group", "rank", "row")
    )
    with_offsets = apply_analytics(
        range_partition(keyed_rows, "group", "rank"),
        end=running_sum("row.size"),
        number=running_count(),
        next_group=lead_value("group"),
    )
    is_last_in_group = ~col("group").eqNullSafe(col("next_group"))
    with_offsets = materialize(
        with_offsets.select("row", "end", "number", is_last_in_group.alias("closes"))
    )
    shard_row_offsets = _find_shard_row_offsets(
        with_offsets.filter("closes"), num_shards, detail
    )
    shard = _count_below(shard_row_offsets[1:])("number")
    first_row_number = get(lit(shard_row_offsets + 1), col("shard"))
    return with_offsets.withColumn("shard", shard).select(
        "row.*", "shard", (col("number") - first_row_number).alias("slot")
    )


class _Histogram(NamedTuple):
    """Group end offsets in buckets: each bucket's min and max, and whether others lie in between."""

    first: np.ndarray
    last: np.ndarray
    vague: np.ndarray
    rows_up_to: dict[int, int]
    """Cumulative row count at each known end offset."""

    def bucket_of(self, offset: int | np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, offset, "right") - 1

    def greedy_cuts(self, capacity: int, num_shards: int) -> list[int]:
        """Return greedy split points, assuming that a ``vague`` bucket can be split anywhere."""
        splits = [0]
        for _ in range(num_shards):
            limit = splits[-1] + capacity
            bucket = self.bucket_of(limit)
            if limit >= self.last[bucket]:
                splits.append(int(self.last[bucket]))
            else:
                splits.append(limit if self.vague[bucket] else int(self.first[bucket]))
        return splits[1:]

    def least_capacity(self, num_shards: int) -> int:
        """Return a lower bound on capacity, exact if all its greedy split points are known ends."""
        total = int(self.last[-1])
        low, high = -(-total // num_shards), total
        while low < high:
            mid = (low + high) // 2
            if self.greedy_cuts(mid, num_shards)[-1] == total:
                high = mid
            else:
                low = mid + 1
        return low


def _find_shard_row_offsets(
    group_ends: DataFrame, num_shards: int, detail: int
) -> np.ndarray:
    total = group_ends.agg(F.max("end")).first()[0] or 0
    edges = np.unique(
        np.linspace(0, total, max(detail, 4 * num_shards)).astype(np.int64)
    )
    while True:
        histogram = _build_histogram(group_ends, edges)
        capacity = histogram.least_capacity(num_shards)
        approx_splits = [
            split
            for split in histogram.greedy_cuts(capacity, num_shards)
            if split not in histogram.rows_up_to
        ]
        if not approx_splits:
            splits = _balanced_cuts(
                np.array(sorted(histogram.rows_up_to)), capacity, num_shards
            )
            return np.array(
                [0, *(histogram.rows_up_to[split] for split in splits)], np.int64
            )
        edges = np.union1d(
            edges, _refine_bucket_edges(histogram, np.array(approx_splits), detail)
        )


def _build_histogram(group_ends: DataFrame, edges: np.ndarray) -> _Histogram:
    aggregations = (
        F.min("end"),
        F.min("number"),
        F.max("end"),
        F.max("number"),
        count("*"),
    )
    buckets = group_ends.groupBy(_count_below(edges)("end").alias("bucket")).agg(
        *aggregations
    )
    table = buckets.toArrow().sort_by("bucket").drop_columns("bucket")
    min_ends, min_rows, max_ends, max_rows, counts = (
        np.append(0, c.to_numpy()) for c in table.columns
    )
    cumulative_rows = zip(
        np.append(min_ends, max_ends).tolist(), np.append(min_rows, max_rows).tolist()
    )
    return _Histogram(min_ends, max_ends, counts > 2, dict(cumulative_rows))


def _refine_bucket_edges(
    histogram: _Histogram, splits: np.ndarray, detail: int
) -> np.ndarray:
    nearby_buckets = histogram.bucket_of(splits)[:, None] + np.arange(
        -_NEIGHBOURS, _NEIGHBOURS + 1
    )
    buckets = np.intersect1d(nearby_buckets, np.flatnonzero(histogram.vague))
    edges_per_bucket = max(detail // len(buckets), 8)
    return np.linspace(
        histogram.first[buckets], histogram.last[buckets], edges_per_bucket
    ).astype(np.int64)


def _balanced_cuts(ends: np.ndarray, capacity: int, num_shards: int) -> list[int]:
    """Choose split points from ``ends`` that balance shard sizes without exceeding ``capacity``."""
    last_idx = len(ends) - 1
    lower_bounds = [last_idx]
    for _ in range(num_shards - 1):
        lower_bounds.append(np.searchsorted(ends, ends[lower_bounds[-1]] - capacity))
    splits, idx = [], 0
    for remaining_shards in range(num_shards - 1, 0, -1):
        target = ends[idx] + (ends[last_idx] - ends[idx]) // (remaining_shards + 1)
        upper_idx = np.searchsorted(ends, target)
        nearest_idx = upper_idx - (
            upper_idx > 0 and target - ends[upper_idx - 1] < ends[upper_idx] - target
        )
        candidate_idx = max(
            min(nearest_idx, last_idx - remaining_shards),
            idx + 1,
            lower_bounds[remaining_shards],
        )
        idx = min(
            candidate_idx, np.searchsorted(ends, ends[idx] + capacity, "right") - 1
        )
        splits.append(int(ends[idx]))
    return splits


def _count_below(boundaries: np.ndarray) -> Callable[[str], Column]:
    @arrow_udf("int")
    def count_below(values: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(boundaries, values.to_numpy()), pa.int32())

    return count_below
