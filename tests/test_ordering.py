import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, lead, rank, row_number

from tests.comparison import rows
from tillbook.operators import ordering


@pytest.fixture
def scores(spark):
    """Skewed data: one group holds half of the rows, and another has a null key."""
    team_expr = "if(id % 2 = 0, 20, nullif(id % 41, 3)) AS team"
    return spark.range(2_000).selectExpr("id", team_expr, "pmod(hash(id), 50) AS score")


@pytest.mark.parametrize("within", [[], ["team"]], ids=["whole table", "groups"])
def test_range_partitioned_analytics_match_native_windows(as_if_large, scores, within):
    group_window = Window.partitionBy(*within)
    ordered_window = group_window.orderBy(desc("score"), "id")
    expected = {
        "number": row_number().over(ordered_window),
        "so_far": F.sum("score").over(ordered_window),
        "before": lag("id").over(ordered_window),
        "after": lead("id").over(ordered_window),
        "total": F.sum("score").over(group_window),
        "lowest": F.min("score").over(group_window),
    }

    result_df = ordering.apply_analytics(
        ordering.range_partition(scores, *within, desc("score"), "id"),
        within,
        number=ordering.running_count(),
        so_far=ordering.running_sum("score"),
        before=ordering.lag_value("id"),
        after=ordering.lead_value("id"),
        total=ordering.group_aggregate(F.sum, "score"),
        lowest=ordering.group_aggregate(F.min, "score"),
    )

    assert rows(result_df, "id", *expected) == rows(
        scores.withColumns(expected), "id", *expected
    )


def test_ties_share_a_rank(as_if_large, scores):
    partitioned_df = ordering.range_partition(scores, "team", "score")
    expected = rank().over(Window.partitionBy("team").orderBy("score"))

    result_df = ordering.apply_analytics(
        partitioned_df, ["team"], rank=ordering.rank("score")
    )

    assert rows(result_df, "id", "rank") == rows(scores.select("id", expected))


def test_skewed_group_is_split_across_partitions(as_if_large, scores):
    partitioned_df = ordering.range_partition(scores, "team", "id")

    assert partitioned_df.filter("team = 20").select("_slice").distinct().count() >= 4


def test_lower_median_returns_lower_middle_value(spark, as_if_large):
    groups = {"even": [1, 2, 3, 4], "odd": [9, 1, 5], "tied": [1, 7, 7, 7]}
    values = [(name, value) for name in groups for value in groups[name]]
    counts_df = ordering.compute_distribution(
        spark.createDataFrame(values, ["name", "cost"]), "name", "cost"
    )

    medians_df = counts_df.groupBy("name").agg(ordering.lower_median("cost"))

    assert rows(medians_df) == [("even", 2), ("odd", 5), ("tied", 7)]
