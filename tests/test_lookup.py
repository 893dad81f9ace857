import pytest
from pyspark.sql.functions import lit, repeat, spark_partition_id

from tests.comparison import get_physical_plan, rows
from tillbook.operators.lookup import LookupTable
from tillbook.sources.tables import read_table


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are identical, a tenth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 1000 END AS key"
    return spark.range(30_000, numPartitions=32).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS fact"
    )


@pytest.fixture
def table(spark):
    return spark.range(-1, 900).selectExpr("nullif(id, -1) AS key", "id * 2 AS value")


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_lookup_matches_left_inner_and_anti_joins(settings, facts, table, limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    lookup = LookupTable(table, "key")

    assert rows(lookup.attach(facts)) == rows(facts.join(table, "key", "left"))
    assert rows(lookup.match(facts)) == rows(facts.join(table, "key"))
    assert rows(lookup.exclude(facts)) == rows(facts.join(table, "key", "anti"))


def test_hot_key_is_distributed_across_partitions(as_if_large, facts, table):
    joined_df = (
        LookupTable(table, "key").attach(facts).withColumn("task", spark_partition_id())
    )

    hot_key_counts = [
        count
        for _, count in joined_df.filter("key = 0").groupBy("task").count().collect()
    ]
    assert sum(hot_key_counts) >= 10_000
    assert max(hot_key_counts) < 5_000


def test_broadcast_depends_on_byte_size_not_row_count(settings, facts, table):
    settings({"spark.sql.autoBroadcastJoinThreshold": "100kb"})
    wide_df = table.withColumn("value", repeat(lit("x"), 200))

    assert "SortMergeJoin" not in get_physical_plan(
        LookupTable(table, "key").match(facts)
    )
    assert "SortMergeJoin" in get_physical_plan(
        LookupTable(wide_df, "key").match(facts)
    )


def test_key_range_filter_is_pushed_down_to_scan(spark, small_shop):
    lookup = LookupTable(spark.range(3_000, 3_010), "id")

    plan = get_physical_plan(
        lookup.match(read_table(spark, small_shop, "sales_history"))
    )

    assert "GreaterThanOrEqual(id,3000), LessThanOrEqual(id,3009)" in plan
