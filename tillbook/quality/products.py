"""Data quality checks for product names.

The exact name is the join key for costs, so naming errors split or merge product costs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
)

from tillbook.functions.amounts import sum_or_zero, truncated_quotient
from tillbook.functions.documents import SUPPLIER_FIELD_ID, custom_field_by_id
from tillbook.functions.names import normalize_name
from tillbook.operators.catalog import extract_item_attributes
from tillbook.operators.components import connected_components
from tillbook.operators.costing import (
    compute_average_costs,
    build_cost_state,
    compute_product_costs,
)
from tillbook.operators.edit_distance import find_nearest_names
from tillbook.operators.lookup import LookupTable
from tillbook.operators.rows import filter_not_null
from tillbook.schemas import SUMMED_AMOUNT
from tillbook.session import materialize


def compare_declared_suppliers(items: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compare each item's declared supplier with its usual supplier in the purchase history."""
    usual_suppliers = compute_product_costs(build_cost_state(purchases)).select(
        "nombre", "proveedor"
    )
    declared = items.select(
        "id",
        col("name").alias("nombre"),
        custom_field_by_id(SUPPLIER_FIELD_ID).alias("declared_supplier"),
    )
    is_match = (col("declared_supplier") == col("proveedor")).alias("agrees")
    return declared.join(usual_suppliers, "nombre", "left").select(
        *declared.columns, "proveedor", is_match
    )


def find_unmatched_products(
    items: DataFrame, purchases: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return names missing from the catalog, purchases or sales, with per-source counts and totals."""
    occurrences = (
        items.selectExpr("name AS nombre", "'catalog' AS origin", "NULL AS total")
        .union(purchases.selectExpr("nombre", "'purchase'", "total"))
        .union(sales.selectExpr("nombre", "'sales'", "total"))
    )
    origin = col("origin")
    counts = [
        count_if(origin == o).alias(f"{o}_rows")
        for o in ("catalog", "purchase", "sales")
    ]
    totals = [
        sum_or_zero(when(origin == o, col("total"))).alias(f"{o}_total")
        for o in ("purchase", "sales")
    ]
    products = (
        filter_not_null(occurrences, "nombre").groupBy("nombre").agg(*counts, *totals)
    )
    return products.filter("least(catalog_rows, purchase_rows, sales_rows) = 0")


def find_name_variants(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Map names that differ only in case, whitespace or Unicode form to the most frequent variant."""
    names = filter_not_null(
        purchases.select("nombre").union(sales.select("nombre")), "nombre"
    )
    name_counts = materialize(
        names.groupBy("nombre")
        .agg(count("*").alias("line_count"))
        .select("nombre", normalize_name("nombre").alias("normal_form"), "line_count")
    )
    preferred_name = F.min(struct(-col("line_count"), "nombre"))["nombre"].alias(
        "preferred_name"
    )
    name_groups = name_counts.groupBy("normal_form").agg(
        preferred_name, count("*").alias("spellings")
    )
    variants = name_counts.join(name_groups.filter("spellings > 1"), "normal_form")
    return variants.select(*name_counts.columns, "preferred_name")


def match_mistyped_names(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Fuzzy-match unmatched purchase names to the nearest catalog name within edit distance 2."""
    catalog = materialize(
        filter_not_null(items, "name").select(col("name").alias("nombre")).distinct()
    )
    purchased = (
        filter_not_null(purchases, "nombre")
        .groupBy("nombre")
        .agg(count("*").alias("line_count"))
    )
    unmatched = materialize(purchased.join(catalog, "nombre", "anti"))
    matches = find_nearest_names(unmatched.select("nombre"), catalog)
    return matches.toDF("nombre", "catalog_name", "distance").join(unmatched, "nombre")


def find_miscosted_items(items: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return items whose average cost by name differs from their average cost by item id.

    ``stock_misvalued_by`` is the amount by which costing by name overvalues the item's stock.
    """
    costs_by_id = purchases.groupBy("id").agg(
        truncated_quotient(sum_or_zero("total"), sum_or_zero("cantidad")).alias(
            "cost_by_id"
        )
    )
    costs_by_name = compute_average_costs(purchases).toDF("nombre", "cost_by_name")
    cost_difference = col("cost_by_name") - col("cost_by_id")
    return (
        extract_item_attributes(items)
        .select("id", "nombre", "cantidad_x")
        .join(costs_by_name, "nombre", "left")
        .join(filter_not_null(costs_by_id, "cost_by_id"), "id")
        .filter(~cost_difference.eqNullSafe(0))
        .withColumn(
            "stock_misvalued_by",
            col("cantidad_x").cast(SUMMED_AMOUNT) * cost_difference,
        )
    )


def resolve_product_identities(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Map each name to its connected component of names and item ids, linked by renames and reuse.

    Each name is represented by its lowest id, so the graph only contains ids that share a name.
    """
    occurrences = purchases.select("id", "nombre").union(items.select("id", "name"))
    id_name_pairs = materialize(filter_not_null(occurrences, "id", "nombre").distinct())
    lowest_ids = LookupTable(
        id_name_pairs.groupBy("nombre").agg(F.min("id").alias("lowest_id")), "nombre"
    )
    edges = (
        lowest_ids.match(id_name_pairs)
        .filter("id != lowest_id")
        .selectExpr("lowest_id AS a", "id AS b")
    )
    components = LookupTable(
        connected_components(edges.distinct()).toDF("id", "component"), "id"
    )

    labeled_pairs = components.attach(id_name_pairs).withColumn(
        "component", coalesce("component", "id")
    )
    component_stats = labeled_pairs.groupBy("component").agg(
        F.min("id").alias("group_id"),
        count_distinct("id").alias("item_count"),
        count_distinct("nombre").alias("name_count"),
    )
    names = labeled_pairs.select("nombre", "component").distinct()
    return LookupTable(component_stats, "component").match(names).drop("component")
