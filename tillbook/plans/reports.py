"""Reporting queries for inventory, suppliers, sales and clients."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.increments import (
    extract_new_purchase_lines,
    extract_new_sales_lines,
)
from tillbook.reports import baskets, clients, estimates, inventory, sales, suppliers
from tillbook.sources.tables import read_table, read_tables


def inventory_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value stock on hand at average cost, by product family."""
    source_dfs = read_tables(spark, data_dir, "catalog_items", "purchase_history")
    return inventory.compute_inventory_valuation(*source_dfs)


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 12, 31), days: int = 90
) -> DataFrame:
    """Compute each product's days of stock cover at its recent sales rate."""
    source_dfs = read_tables(spark, data_dir, "catalog_items", "sales_history")
    return inventory.compute_stock_cover(*source_dfs, as_of, days)


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily quantities purchased and sold per product, with the running balance."""
    source_dfs = read_tables(spark, data_dir, "purchase_history", "sales_history")
    return inventory.build_stock_ledger(*source_dfs)


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stock on hand against opening stock plus all movements, valued at average cost."""
    table_names = (
        "catalog_items",
        "purchase_history",
        "bills",
        "sales_history",
        "invoices",
    )
    items_df, purchases_df, bills_df, sales_df, invoices_df = read_tables(
        spark, data_dir, *table_names
    )
    return inventory.reconcile_stock(
        items_df,
        purchases_df.unionByName(extract_new_purchase_lines(purchases_df, bills_df)),
        sales_df.unionByName(extract_new_sales_lines(sales_df, invoices_df)),
    )


def fifo_cost_of_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly FIFO cost of goods sold per product."""
    source_dfs = read_tables(spark, data_dir, "purchase_history", "sales_history")
    return inventory.compute_fifo_cost_of_sales(*source_dfs)


def moving_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily stock level and moving average cost."""
    source_dfs = read_tables(spark, data_dir, "purchase_history", "sales_history")
    return inventory.compute_moving_average_cost(*source_dfs)


def supplier_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each product's suppliers by effective unit cost."""
    return suppliers.compare_supplier_prices(
        read_table(spark, data_dir, "purchase_history")
    )


def supplier_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend per supplier, with previous-month and year-to-date totals."""
    return suppliers.compute_monthly_spend(read_table(spark, data_dir, "bills"))


def reorder_plan(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 12, 31),
    cover_days: int = 30,
) -> DataFrame:
    """Suggest order quantities and suppliers to cover ``cover_days`` at the recent sales rate."""
    source_dfs = read_tables(
        spark, data_dir, "catalog_items", "sales_history", "purchase_history"
    )
    return suppliers.build_reorder_plan(*source_dfs, as_of, cover_days)


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin per product and month, at average cost."""
    return sales.compute_product_margin(
        *read_tables(spark, data_dir, "sales_history", "purchase_history")
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by family and month, with family subtotals and a grand total."""
    return sales.rollup_sales_by_family(
        *read_tables(spark, data_dir, "sales_history", "catalog_items")
    )


def daily_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per day and payment method."""
    return sales.compute_daily_takings(read_table(spark, data_dir, "sales_history"))


def seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by revenue within each month."""
    return sales.rank_sellers(read_table(spark, data_dir, "invoices"))


def top_products_by_month(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each month's best-selling products, with their previous-month revenue."""
    return sales.rank_products_by_month(
        read_table(spark, data_dir, "sales_history"), count
    )


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to products by cumulative revenue share."""
    return sales.assign_abc_classes(read_table(spark, data_dir, "sales_history"))


def client_rfm(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 12, 31)
) -> DataFrame:
    """Score each client from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return clients.compute_rfm_scores(
        read_table(spark, data_dir, "sales_history"), as_of
    )


def client_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly client retention by first-purchase cohort."""
    return clients.compute_cohort_retention(
        read_table(spark, data_dir, "sales_history")
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 9, 30)
) -> DataFrame:
    """Compute each client's outstanding balance by aging bucket."""
    return clients.compute_receivables_aging(
        read_table(spark, data_dir, "invoices"), as_of
    )


def basket_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 3) -> DataFrame:
    """Find pairs of products frequently bought together, with confidence and lift."""
    return baskets.find_frequent_pairs(
        read_table(spark, data_dir, "sales_history"), min_baskets
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 8, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets across invoices, as candidates for product bundles."""
    return baskets.find_frequent_itemsets(
        read_table(spark, data_dir, "sales_history"), min_baskets, max_size
    )


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's distinct client count, per year and overall."""
    return estimates.estimate_distinct_clients(
        read_table(spark, data_dir, "sales_history")
    )


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of invoice value per month."""
    return estimates.estimate_ticket_quantiles(
        read_table(spark, data_dir, "sales_history")
    )


def approx_frequent_products(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the most frequent products (heavy hitters) in the sales lines, with estimated counts."""
    return estimates.estimate_frequent_products(
        read_table(spark, data_dir, "sales_history"), share
    )
