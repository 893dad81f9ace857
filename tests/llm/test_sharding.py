import functools
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, length

from tests.comparison import rows
from tests.llm.corpora import documents
from tillbook.llm.sharding import assign_shards


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    @functools.cache
    def solve(start: int, num_parts: int) -> int:
        if num_parts == 1:
            return sum(sizes[start:])
        split_points = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:split]), solve(split, num_parts - 1))
            for split in split_points
        )

    return solve(0, num_shards)


@pytest.mark.parametrize("shards, giant", [(1, 0), (5, 0), (9, 2_500), (7, 20_000)])
def test_max_shard_size_matches_optimal_contiguous_partition(
    spark, as_if_large, shards, giant
):
    rng = random.Random(shards)
    records = [(n, rng.randrange(150), rng.choice([0, 3, 40, 300])) for n in range(400)]
    records += [(400 + n, 60, giant // 200) for n in range(200)]
    docs_df = spark.createDataFrame(records, "doc_id long, family int, bytes int")

    sharded_df = assign_shards(
        docs_df, shards, col("bytes"), col("family"), col("family"), detail=8
    )

    actual = rows(sharded_df, "shard", "slot", "family", "doc_id", "size")
    by_shard = [
        list(shard_rows) for _, shard_rows in groupby(actual, lambda row: row[0])
    ]
    group_sizes = [
        sum(row[4] for row in group) for _, group in groupby(actual, lambda row: row[2])
    ]
    assert [row[2:] for row in actual] == sorted(
        (group_key, n, size) for n, group_key, size in records
    )
    assert [shard[0][0] for shard in by_shard] == list(range(shards))
    assert all(
        [row[1] for row in shard] == list(range(len(shard))) for shard in by_shard
    )
    assert len({(row[0], row[2]) for row in actual}) == len(group_sizes)
    max_shard_size = max(sum(row[4] for row in shard) for shard in by_shard)
    assert max_shard_size == optimal_max_shard_size(group_sizes, shards)


def test_handles_nulls_duplicate_rows_and_fewer_groups_than_shards(spark):
    long_text = "z" * 1_000_000
    docs_df = documents(
        spark, [(1, None), (2, "b"), (2, "b"), (None, "b"), (3, long_text), (4, "a")]
    )

    sharded_df = assign_shards(docs_df, 8, length("text"), col("text"))

    assert rows(sharded_df, "shard", "slot", "doc_id", "size") == [
        (0, 0, 1, 0),
        (0, 1, 4, 1),
        (1, 0, 2, 1),
        (1, 1, 2, 1),
        (1, 2, None, 1),
        (2, 0, 3, len(long_text)),
    ]


def test_empty_input_produces_no_shards(spark):
    assert (
        assign_shards(documents(spark, []), 3, length("text"), col("text")).count() == 0
    )
