"""Queries for the product catalog and product costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.jobs import catalog, costs
from tillbook.jobs.purchases import purchase_table
from tillbook.operators import costing
from tillbook.operators.catalog import extract_item_attributes
from tillbook.session import new_scratch_path
from tillbook.sources.tables import read_table, read_tables


def item_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the costed catalog: stock, family, primary supplier, average cost and last price."""
    items_df, purchases_df = read_tables(
        spark, data_dir, "catalog_items", "purchase_history"
    )
    target = target or new_scratch_path(spark)
    return catalog.rebuild_catalog(
        items_df, costing.build_cost_state(purchases_df), target
    ).read()


def item_catalog_with_services(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the costed catalog, including the manually maintained services."""
    items_df, purchases_df = read_tables(
        spark, data_dir, "catalog_items", "purchase_history"
    )
    services_df = read_table(spark, data_dir, "service_products")
    target = target or new_scratch_path(spark)
    return catalog.rebuild_catalog(
        items_df, costing.build_cost_state(purchases_df), target, services_df
    ).read()


def purchases_takeover(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Migrate the legacy purchase CSV, add newer lines and return the catalog costed from both."""
    table_names = "purchase_csv", "purchase_history", "bills", "catalog_items"
    source_dfs = read_tables(spark, data_dir, *table_names)
    return costs.take_over_purchases(*source_dfs, target or new_scratch_path(spark))


def catalog_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the catalog CSV from landed item pages and the purchase CSV; return its rows."""
    responses_df, csv_df = read_tables(spark, data_dir, "api_pages", "purchase_csv")
    return catalog.refresh_catalog_csv(
        responses_df, csv_df, target or new_scratch_path(spark)
    )


def catalog_extend(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add newly listed items to the previous catalog snapshot, then write and return the result."""
    items_df, responses_df = read_tables(spark, data_dir, "catalog_items", "api_pages")
    target = target or new_scratch_path(spark)
    return catalog.extend_snapshot(
        extract_item_attributes(items_df), responses_df, target
    ).read()


def catalog_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert landed item pages into the item table and return how each item changed."""
    items_df, responses_df = read_tables(spark, data_dir, "catalog_items", "api_pages")
    target = target or new_scratch_path(spark)
    return catalog.merge_listing(
        catalog.item_table(spark, target, items_df), responses_df, target
    )


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantity, spend, primary supplier, last purchase date and average cost per product."""
    cost_state_df = costing.build_cost_state(
        read_table(spark, data_dir, "purchase_history")
    )
    return costing.compute_product_costs(cost_state_df).drop("precio_ult_compra")


def last_purchase_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest unit cost paid on each product's latest purchase date."""
    return costing.get_last_purchase_prices(
        read_table(spark, data_dir, "purchase_history")
    )


def latest_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchase lines from each product's latest purchase date."""
    return costing.get_latest_purchases(read_table(spark, data_dir, "purchase_history"))


def product_purchase_history(
    spark: SparkSession, data_dir: str, name: str = 'MONITOR DRUMVEL 23.8" FHD'
) -> DataFrame:
    """Return all purchase lines whose product name exactly matches ``name``."""
    return read_table(spark, data_dir, "purchase_history").filter(col("nombre") == name)


def sale_cost_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sales line to the last purchase price as of its date and compute its margin."""
    sales_df, purchases_df = read_tables(
        spark, data_dir, "sales_history", "purchase_history"
    )
    return costing.join_last_price_as_of(sales_df, purchases_df)


def cost_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the history of each product's costs as of each purchase date."""
    purchases_df = read_table(spark, data_dir, "purchase_history")
    return costs.store_cost_history(
        purchases_df, target or new_scratch_path(spark)
    ).read()


def product_costs_incremental(
    spark: SparkSession, data_dir: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Initialize product costs from the history, apply bills in batches and return the costs."""
    history_df, bills_df = read_tables(spark, data_dir, "purchase_history", "bills")
    target = target or new_scratch_path(spark)
    return costs.catch_up(
        purchase_table(spark, target, history_df), bills_df, target, batches
    )
