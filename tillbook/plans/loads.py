"""Queries that build and maintain the sales and purchase line tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit

from tillbook.functions.documents import seller_name
from tillbook.jobs import daily, invoices, purchases, sales
from tillbook.jobs.catalog import CSV_HEADERS
from tillbook.jobs.database import publish_bills
from tillbook.operators import lines
from tillbook.operators.rows import get_first_rows
from tillbook.reports import cursors
from tillbook.schemas import SALES_CSV
from tillbook.session import new_scratch_path
from tillbook.sources.api_client import ApiClient
from tillbook.sources.database import Database, embedded_database
from tillbook.sources.paged_api import PagedSource
from tillbook.sources.tables import read_table, read_tables
from tillbook.storage.formats import CSV
from tillbook.storage.table import StoredTable


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten invoices into one row per line item, without deduplicating them."""
    return lines.flatten_invoices(read_table(spark, data_dir, "invoices"))


def purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten bills into one row per item line, without deduplicating them."""
    return lines.flatten_bills(read_table(spark, data_dir, "bills"))


def line_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all stored sales and purchase lines into one table."""
    return lines.build_line_journal(
        *read_tables(spark, data_dir, "sales_history", "purchase_history")
    )


def sales_preview(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` stored sales lines in a deterministic order."""
    return get_first_rows(
        read_table(spark, data_dir, "sales_history"), ["id", "line_no"], count
    )


def load_cursors(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 3, 1),
    as_of: date = date(2025, 9, 30),
    lookback_days: int = 3,
) -> DataFrame:
    """Return the start and end ids for the next load."""
    source_dfs = read_tables(
        spark, data_dir, "invoices", "sales_history", "purchase_history"
    )
    return cursors.compute_load_cursors(*source_dfs, start_date, as_of, lookback_days)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    history: bool = True,
    service: ApiClient | None = None,
    overlap: int | None = None,
    csv: bool = False,
    database: Database | None = None,
) -> DataFrame:
    """Update sales, purchases and the costed catalog, and return each table's control totals.

    Optionally syncs from the API first, and publishes CSV files or loads a database afterwards.
    """
    source = service and PagedSource(spark, service)
    target = target or new_scratch_path(spark)
    return daily.run_daily(
        spark, data_dir, target, history, source, overlap, csv, database
    )


def daily_csv_publish(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_night: date = date(2025, 7, 1),
) -> DataFrame:
    """Run two nightly loads that each publish the three CSV outputs, and return their union."""
    target = target or new_scratch_path(spark)
    for fetched_before in (first_night, None):
        daily.run_daily(
            spark, data_dir, target, csv=True, fetched_before=fetched_before
        )
    header_to_column = {header: name for name, header in CSV_HEADERS.items()}
    sales_df, purchases_df, items_df = (
        output.read()
        .withColumnsRenamed(header_to_column)
        .select(lit(name).alias("file"), "*")
        for name, output in daily.publish_csv(spark, target).items()
    )
    combined_df = sales_df.unionByName(items_df, allowMissingColumns=True)
    return combined_df.unionByName(purchases_df, allowMissingColumns=True)


def sales_takeover(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Migrate the legacy sales CSV, append missing invoices and return the sales table."""
    csv_df, invoices_df = read_tables(spark, data_dir, "sales_csv", "invoices")
    target = target or new_scratch_path(spark)
    table = sales.import_sales_csv(csv_df, target)
    sales.append_new_invoices(sales.sales_table(spark, target), invoices_df)
    return table.read()


def sales_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start_date: date = date(2025, 10, 8),
) -> DataFrame:
    """Load landed invoice pages from ``start_date`` onward and return the sales table."""
    responses_df = read_table(spark, data_dir, "api_pages")
    return sales.load_sales(
        responses_df, start_date, target or new_scratch_path(spark)
    ).read()


def purchases_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load landed bill pages and return the purchase table."""
    responses_df = read_table(spark, data_dir, "api_pages")
    return purchases.load_purchases(
        responses_df, target or new_scratch_path(spark)
    ).read()


def sales_incremental_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append invoices missing from the sales history and return the sales table."""
    table = _open_sales_table(spark, data_dir, target)
    sales.append_new_invoices(table, read_table(spark, data_dir, "invoices"))
    return table.read()


def purchases_incremental_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append bills missing from the purchase history and return the purchase table."""
    table = _open_purchase_table(spark, data_dir, target)
    purchases.append_new_bills(table, read_table(spark, data_dir, "bills"))
    return table.read()


def sales_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert new and updated invoices into the sales history and return the sales table."""
    table = _open_sales_table(spark, data_dir, target)
    sales.merge_invoices(table, read_table(spark, data_dir, "invoices"))
    return table.read()


def purchases_period_reload(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_day: date = date(2024, 12, 24),
    last_day: date = date(2025, 3, 31),
) -> DataFrame:
    """Reload a date range of the purchase history from the bills and return the purchase table."""
    table = _open_purchase_table(spark, data_dir, target)
    purchases.reload_period(
        table, read_table(spark, data_dir, "bills"), first_day, last_day
    )
    return table.read()


def sales_history_compact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the sales history and return its rows with duplicate and conflict details."""
    return sales.compact_sales(_open_sales_table(spark, data_dir, target))


def sales_csv_append(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    appended_from: date = date(2024, 7, 1),
) -> DataFrame:
    """Write older sales to a new CSV table, append the rest and read the table back."""
    history_df = read_table(spark, data_dir, "sales_history")
    table = StoredTable(
        spark, f"{target or new_scratch_path(spark)}/history_csv", SALES_CSV, CSV
    )
    is_older = (col("fecha") < appended_from).eqNullSafe(True)
    table.replace(history_df.filter(is_older))
    table.append(history_df.filter(~is_older))
    return table.read()


def purchase_csv_import(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse the legacy purchase CSV, quarantine invalid records and return the valid ones."""
    csv_df = read_table(spark, data_dir, "purchase_csv")
    return purchases.import_purchase_csv(
        csv_df, target or new_scratch_path(spark)
    ).read()


def invoices_since(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    since: date = date(2025, 4, 1),
) -> DataFrame:
    """Write invoices from ``since`` onward with a reduced schema and return their headers."""
    invoices_df = read_table(spark, data_dir, "invoices")
    extract_table = invoices.extract_invoices(
        invoices_df, since, target or new_scratch_path(spark)
    )
    flattened_columns = {
        "client": col("client.name"),
        "seller": seller_name(),
        "line_count": array_size("items.quantity"),
    }
    return extract_table.read().withColumns(flattened_columns).drop("items")


def database_load(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    table: str = "purchase_lines",
) -> DataFrame:
    """Load bill lines into a database (embedded by default) and return the loaded table."""
    database = database or embedded_database(spark, new_scratch_path(spark))
    publish_bills(read_table(spark, data_dir, "bills"), database, table)
    return database.read(table, "bill_id", "line_no")


def _open_sales_table(
    spark: SparkSession, data_dir: str, target: str | None
) -> StoredTable:
    history_df = read_table(spark, data_dir, "sales_history")
    return sales.sales_table(spark, target or new_scratch_path(spark), history_df)


def _open_purchase_table(
    spark: SparkSession, data_dir: str, target: str | None
) -> StoredTable:
    history_df = read_table(spark, data_dir, "purchase_history")
    return purchases.purchase_table(
        spark, target or new_scratch_path(spark), history_df
    )
