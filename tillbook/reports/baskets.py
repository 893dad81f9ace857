"""Market basket analysis. A basket is the set of product names on one invoice."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, size

from tillbook.operators.itemsets import Baskets
from tillbook.operators.rows import filter_not_null


def find_frequent_pairs(sales: DataFrame, min_baskets: int) -> DataFrame:
    """Return product pairs in at least ``min_baskets`` baskets, with confidence and lift of a -> b."""
    baskets = _build_baskets(sales, min_baskets)
    pairs = baskets.frequent_sets(2).selectExpr(
        "items[0].item AS product_a",
        "items[1].item AS product_b",
        "support AS baskets",
        "items[0].support AS baskets_a",
        "items[1].support AS baskets_b",
    )
    confidence = col("baskets") / col("baskets_a")
    lift = confidence * baskets.count() / col("baskets_b")
    return pairs.withColumns({"confidence": confidence, "lift": lift})


def find_frequent_itemsets(
    sales: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return all itemsets of 2 to ``max_size`` products found in at least ``min_baskets`` baskets."""
    product_cols = [
        get("items.item", i).alias(f"product_{i + 1}") for i in range(max_size)
    ]
    return (
        _build_baskets(sales, min_baskets)
        .frequent_sets(max_size)
        .select(
            *product_cols,
            size("items").alias("set_size"),
            col("support").alias("baskets"),
        )
    )


def _build_baskets(sales: DataFrame, min_baskets: int) -> Baskets:
    return Baskets(filter_not_null(sales, "nombre").select("id", "nombre"), min_baskets)
