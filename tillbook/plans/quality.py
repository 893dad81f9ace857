"""Data quality queries for documents, stored lines and product names."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from tillbook.jobs.invoices import store_invoice_versions, validate_invoices
from tillbook.quality import bills, fetching, invoices, products
from tillbook.session import new_scratch_path
from tillbook.sources.tables import read_table, read_tables


def document_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices and bills by their number of lines."""
    return fetching.count_documents_by_line_count(
        *read_tables(spark, data_dir, "invoices", "bills")
    )


def late_documents(
    spark: SparkSession, data_dir: str, lookback_days: int = 3
) -> DataFrame:
    """Summarize document arrival delays and how many documents a lookback window would miss."""
    source_dfs = read_tables(spark, data_dir, "invoices", "bills")
    return fetching.summarize_late_documents(*source_dfs, lookback_days)


def invoice_validation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write valid invoices, quarantine invalid ones and return one row per validation error."""
    invoices_df = read_table(spark, data_dir, "invoices")
    _, quarantine_table = validate_invoices(
        invoices_df, target or new_scratch_path(spark)
    )
    return quarantine_table.read().select("id", explode("problems").alias("problem"))


def invoice_versions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the version history of every invoice."""
    invoices_df = read_table(spark, data_dir, "invoices")
    return store_invoice_versions(invoices_df, target or new_scratch_path(spark)).read()


def invoice_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice id ranges skipped by earlier loads and count the recoverable invoices."""
    return invoices.find_id_gaps(
        *read_tables(spark, data_dir, "sales_history", "invoices")
    )


def stored_sales_reconciliation(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 12, 20),
    last_day: date = date(2025, 1, 5),
) -> DataFrame:
    """Reconcile the stored invoice lines for a date range against the source's current state."""
    source_dfs = read_tables(spark, data_dir, "sales_history", "invoices")
    return invoices.reconcile_sales(*source_dfs, first_day, last_day)


def bill_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills whose total does not match the sum of their item lines."""
    return bills.find_unbalanced_bills(read_table(spark, data_dir, "bills"))


def duplicate_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills that were entered more than once under different ids."""
    return bills.find_duplicate_bills(read_table(spark, data_dir, "bills"))


def purchase_cost_outliers(
    spark: SparkSession, data_dir: str, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Find purchase lines whose unit cost is an outlier relative to the product's median."""
    return bills.find_cost_outliers(
        read_table(spark, data_dir, "purchase_history"), factor, min_lines
    )


def declared_supplier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's declared supplier with its primary supplier in the purchase history."""
    source_dfs = read_tables(spark, data_dir, "catalog_items", "purchase_history")
    return products.compare_declared_suppliers(*source_dfs)


def unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are missing from the catalog, never purchased or never sold."""
    source_dfs = read_tables(
        spark, data_dir, "catalog_items", "purchase_history", "sales_history"
    )
    return products.find_unmatched_products(*source_dfs)


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map names that differ only in case, whitespace or Unicode form to a canonical spelling."""
    source_dfs = read_tables(spark, data_dir, "purchase_history", "sales_history")
    return products.find_name_variants(*source_dfs)


def fuzzy_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match misspelled product names on purchases to catalog names."""
    source_dfs = read_tables(spark, data_dir, "purchase_history", "catalog_items")
    return products.match_mistyped_names(*source_dfs)


def miscosted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose name-based cost disagrees with the cost by item id on the purchase lines."""
    source_dfs = read_tables(spark, data_dir, "catalog_items", "purchase_history")
    return products.find_miscosted_items(*source_dfs)


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the product names and item ids that are connected by renames or shared names."""
    source_dfs = read_tables(spark, data_dir, "purchase_history", "catalog_items")
    return products.resolve_product_identities(*source_dfs)
