"""Count hashed keys across a corpus and return each total to the shards that contain the key.

There is about one key per word, far too many to represent as Spark rows. Documents are therefore
hash-partitioned into shards of a few megabytes. Each shard sends one packed array to each key range
and receives an array of counts in the same order. Keys are pre-aggregated per shard, so there are
no hot keys.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tillbook.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    flatten_list_array,
    build_list_array,
    run_offsets,
)
from tillbook.llm.tasks import ship_package

SHARD_BYTES = 4 << 20

# Truncated to this many low bytes, about one key in a million collides in a range of a million keys.
_KEY_BYTES = 5
_MAX_COUNT = np.iinfo(np.int32).max
_RESPONSE_SCHEMA = "range int, shard int, counts array<int>"

ShardKeyExtractor = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


class Shards(NamedTuple):
    """Hash-partitioned rows with a ``text`` column and a ``shard`` index."""

    rows: DataFrame
    count: int
    row_count: int

    def key_counts(self, extract_keys: ShardKeyExtractor) -> DataFrame:
        """Sum key counts across shards. Pass the result to ``with_rows_of`` and ``read_counts``.

        ``extract_keys`` returns a shard's distinct, uniformly hashed 64-bit keys in ascending order,
        and a count for each. Totals never undercount, but overcount when keys collide.
        """
        num_ranges = self.count
        requests = self.rows.groupBy("shard").applyInArrow(
            lambda shard: _build_count_requests(extract_keys, num_ranges, shard),
            f"{_RESPONSE_SCHEMA}, keys binary",
        )
        return requests.groupBy("range").applyInArrow(
            _build_count_responses, _RESPONSE_SCHEMA
        )

    def with_rows_of(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the rows with ``other`` on ``shard`` and apply ``func`` to each pair of groups."""
        return (
            self.rows.groupBy("shard")
            .cogroup(other.groupBy("shard"))
            .applyInArrow(func, schema)
        )


def hash_partition_rows(df: DataFrame, shard_bytes: int = SHARD_BYTES) -> Shards:
    """Assign rows to shards by a hash of all columns, scaling the shard count with the data size."""
    spark = df.sparkSession
    ship_package(spark)
    row_count, total_bytes = df.agg(
        F.count("*"), F.sum(octet_length("text") + 64)
    ).first()
    num_shards = max(
        -(-(total_bytes or 0) // shard_bytes), spark.sparkContext.defaultParallelism
    )
    shard = pmod(xxhash64(*df.columns), lit(num_shards)).cast("int")
    return Shards(df.withColumn("shard", shard), num_shards, row_count)


def read_counts(responses: pa.Table) -> np.ndarray:
    """Return the corpus-wide counts for one shard's keys, in key order."""
    return flatten_list_array(responses.sort_by("range")["counts"].combine_chunks())[0]


def assign_key_ranges(keys: np.ndarray, num_ranges: int) -> np.ndarray:
    """Map each 64-bit key to one of ``num_ranges`` equal-width ranges."""
    return ((keys >> 32) * np.uint64(num_ranges) >> 32).astype(np.int32)


def _build_count_requests(
    extract_keys: ShardKeyExtractor, num_ranges: int, shard: pa.Table
) -> pa.Table:
    keys, counts = extract_keys(shard)
    range_ids = assign_key_ranges(keys, num_ranges)
    offsets = run_offsets(range_ids)
    low_bytes = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].ravel()
    return pa.table(
        {
            "range": range_ids[offsets[:-1]],
            "shard": pa.repeat(shard["shard"][0], len(offsets) - 1),
            "counts": build_list_array(counts.astype(np.int32), offsets),
            "keys": build_binary_array(low_bytes, offsets * _KEY_BYTES),
        }
    )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    counts, offsets = flatten_list_array(questions["counts"].combine_chunks())
    keys = np.zeros((len(counts), 8), np.uint8)
    keys[:, :_KEY_BYTES] = flatten_binary_array(questions["keys"].combine_chunks())[
        0
    ].reshape(-1, _KEY_BYTES)
    _, key_indices = np.unique(keys.view("<u8").ravel(), return_inverse=True)
    totals = np.minimum(np.bincount(key_indices, counts), _MAX_COUNT).astype(np.int32)
    response_counts = build_list_array(totals[key_indices], offsets)
    return questions.select(["range", "shard"]).append_column("counts", response_counts)
