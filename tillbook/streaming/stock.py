"""Streaming aggregation of stock movements from bills and invoices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit, when

from tillbook.functions.amounts import sum_or_zero
from tillbook.functions.documents import is_bill
from tillbook.jobs.arrivals import newer_copies
from tillbook.operators.rows import filter_not_null
from tillbook.storage.table import StoredTable
from tillbook.streaming.batches import run_available_now


def stream_stock_flow(
    bills: DataFrame, invoices: DataFrame, target: str
) -> StoredTable:
    """Aggregate quantities bought and sold per product, using the latest version of each document.

    When a version is superseded, its lines are subtracted from the totals. A product's row is
    deleted once its ``line_count`` reaches zero.
    """
    table = StoredTable(bills.sparkSession, f"{target}/stock_flow")
    state_path = f"{target}/streams/stock_flow"
    incoming = bills.select(
        lit(True).alias("incoming"),
        "id",
        "fetched_at",
        when(is_bill(), _zip_line_quantities("purchases.items")).alias("lines"),
    )
    outgoing = invoices.select(
        lit(False), "id", "fetched_at", _zip_line_quantities("items")
    )

    def apply_stock_deltas(batch: DataFrame, batch_id: int) -> None:
        with newer_copies(batch, state_path, ["incoming", "id"], ["lines"]) as (
            updates,
            superseded,
        ):
            deltas = _compute_stock_deltas(updates, sign=1).union(
                _compute_stock_deltas(superseded, sign=-1)
            )
            by_product = table.together_with(deltas).groupBy("nombre")
            stock_totals = by_product.agg(
                sum_or_zero("bought").alias("bought"),
                sum_or_zero("sold").alias("sold"),
                (sum_or_zero("bought") - sum_or_zero("sold")).alias("net"),
                F.sum("line_count").alias("line_count"),
            )
            table.replace(stock_totals.filter("line_count > 0"), progress=batch_id)

    run_available_now(incoming.union(outgoing), apply_stock_deltas, state_path)
    return table


def _zip_line_quantities(items_col: str) -> Column:
    return arrays_zip(f"{items_col}.name", f"{items_col}.quantity")


def _compute_stock_deltas(documents: DataFrame, sign: int) -> DataFrame:
    signed_quantity = col("quantity") * sign
    return filter_not_null(
        documents.select("incoming", inline("lines")), "name"
    ).select(
        col("name").alias("nombre"),
        when(col("incoming"), signed_quantity).alias("bought"),
        when(~col("incoming"), signed_quantity).alias("sold"),
        lit(sign).alias("line_count"),
    )
