"""Streaming queries that process all available files of a source table and then stop.

When rerun with the same ``target``, a stream processes only files that landed since the last run.
``batch_files`` limits the files per micro-batch; by default, one batch processes all new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import new_scratch_path
from tillbook.sources.tables import read_table, stream_table
from tillbook.streaming import purchases, sales, stock


def sales_stream_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Stream landed invoice pages into the sales table and return it."""
    responses_df = stream_table(spark, data_dir, "api_pages", batch_files)
    return sales.stream_sales(responses_df, target or new_scratch_path(spark)).read()


def purchases_stream_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Stream new, backdated and updated bills into the purchase table and return it."""
    bills_df = stream_table(spark, data_dir, "bills", batch_files)
    return purchases.stream_purchases(
        bills_df, target or new_scratch_path(spark)
    ).read()


def item_catalog_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Update the costed catalog from the bill stream and return it."""
    bills_df = stream_table(spark, data_dir, "bills", batch_files)
    items_df = read_table(spark, data_dir, "catalog_items")
    return purchases.stream_catalog(
        bills_df, items_df, target or new_scratch_path(spark)
    ).read()


def hourly_sales_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Aggregate invoice counts and revenue by hour of sale and return the hourly table."""
    invoices_df = stream_table(spark, data_dir, "invoices", batch_files)
    return sales.stream_hourly_sales(
        invoices_df, target or new_scratch_path(spark)
    ).read()


def invoice_state_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Track each invoice's payment state and return the state table."""
    invoices_df = stream_table(spark, data_dir, "invoices", batch_files)
    return sales.stream_invoice_states(
        invoices_df, target or new_scratch_path(spark)
    ).read()


def below_cost_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Emit an alert for each invoice line sold below average cost and return all alerts."""
    invoices_df = stream_table(spark, data_dir, "invoices", batch_files)
    history_df = read_table(spark, data_dir, "purchase_history")
    return sales.stream_below_cost_alerts(
        invoices_df, history_df, target or new_scratch_path(spark)
    ).read()


def stock_flow_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Update and return each product's net stock movement from the bill and invoice streams."""
    bills_df = stream_table(spark, data_dir, "bills", batch_files)
    invoices_df = stream_table(spark, data_dir, "invoices", batch_files)
    flow_table = stock.stream_stock_flow(
        bills_df, invoices_df, target or new_scratch_path(spark)
    )
    return flow_table.read().drop("line_count")
