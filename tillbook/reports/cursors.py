"""Incremental load cursors, and pagination of collections in the source API's sort order."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillbook.operators.copies import get_current_bills
from tillbook.operators.ordering import apply_analytics, range_partition, running_count

_MAX_KEYS_PER_TASK = 100_000


def compute_load_cursors(
    invoices: DataFrame,
    sales: DataFrame,
    purchases: DataFrame,
    start_date: date,
    as_of: date,
    lookback_days: int,
) -> DataFrame:
    """Return a single row with the id bounds for an incremental load.

    The row holds the first invoice id since ``start_date``, the highest invoice id since the
    lookback date, and the highest stored invoice and bill ids. An id is null if no document
    qualifies.
    """
    lookback_date = as_of - timedelta(days=lookback_days)
    invoice_date = col("date")
    bounds = invoices.filter(invoice_date >= min(start_date, lookback_date)).agg(
        F.min(when(invoice_date >= start_date, struct("date", "id")))["id"].alias(
            "first_id"
        ),
        lit(lookback_date).alias("lookback_date"),
        F.max(when(invoice_date >= lookback_date, col("id"))).alias("latest_id"),
    )
    return bounds.select(
        "*",
        sales.agg(F.max("id")).scalar().alias("sales_cursor"),
        purchases.agg(F.max("bill_id")).scalar().alias("bills_cursor"),
    )


def get_page_ids(
    invoices: DataFrame, bills: DataFrame, items: DataFrame, start: int, page_size: int
) -> DataFrame:
    """Return one page of ids per collection, sorting invoices and items by id and bills by date."""

    def get_page(
        resource: str, documents: DataFrame, *order_by: Column | str
    ) -> DataFrame:
        keys = documents.select(struct(*order_by, "id").alias("key"))
        return _paginate_keys(keys, start, page_size).select(
            lit(resource).alias("resource"), "*"
        )

    current_bills = get_current_bills(bills).withColumnRenamed("bill_id", "id")
    return (
        get_page("invoices", invoices.select("id").distinct())
        .union(get_page("bills", current_bills, isnull("fecha"), "fecha"))
        .union(get_page("items", items))
    )


def _paginate_keys(keys: DataFrame, start: int, page_size: int) -> DataFrame:
    """Return the ``position`` and ``id`` of each key on the requested page.

    ``offset`` pulls all preceding keys into a single task, so deep pages use row numbers computed
    over range partitions instead.
    """
    stop = start + page_size
    row_index = col("place").cast("long")
    if stop > _MAX_KEYS_PER_TASK:
        numbered = apply_analytics(range_partition(keys, "key"), place=running_count())
        page_keys = numbered.filter(row_index.between(start + 1, stop))
        return page_keys.select((row_index - 1).alias("position"), "key.id")
    page_keys = keys.orderBy("key").offset(start).limit(page_size)
    ids = page_keys.agg(sort_array(collect_list("key"))["id"].alias("ids"))
    numbered = ids.select(posexplode("ids").alias("place", "id"))
    return numbered.select((row_index + start).alias("position"), "id")
