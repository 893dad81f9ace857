"""Flatten documents into line tables. All functions are shuffle-free and support streaming."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode

from tillbook.functions.documents import is_bill, seller_name, project_line_items
from tillbook.functions.parsing import parse_as_type
from tillbook.schemas import INVOICE, LONG, SALES_CSV


def prune_invoice_fields(invoices: DataFrame) -> DataFrame:
    """Drop the invoice header and line fields that the sales table doesn't use."""
    return invoices.select(*INVOICE.names, "fetched_at").withColumn(
        "items", project_line_items()
    )


def flatten_invoices(invoices: DataFrame) -> DataFrame:
    """Return one row per invoice line. Totals are copied, never recomputed.

    ``totalFact`` is the amount paid on the whole invoice. It repeats on each line, so don't sum it.
    """
    return invoices.select(
        "*", posexplode(project_line_items()).alias("line_no", "line")
    ).select(
        "id",
        col("date").alias("fecha"),
        col("datetime").alias("hora"),
        col("line.name").alias("nombre"),
        col("line.price").alias("precio"),
        col("line.quantity").alias("cantidad"),
        "line.total",
        col("client.name").alias("cliente"),
        col("totalPaid").alias("totalFact"),
        col("paymentMethod").alias("metodo"),
        seller_name().alias("vendedor"),
        "line_no",
    )


def flatten_bills(bills: DataFrame) -> DataFrame:
    """Return one row per item line, ignoring supplier documents that are not bills.

    ``id`` is the item id and ``bill_id`` is the bill id. Expense bills have no item lines.
    """
    purchases = bills.filter(is_bill())
    return purchases.select(
        "*", posexplode("purchases.items").alias("line_no", "line")
    ).select(
        parse_as_type(col("line.id"), LONG).alias("id"),
        col("date").alias("fecha"),
        col("line.name").alias("nombre"),
        col("line.quantity").alias("cantidad"),
        col("line.price").alias("precio"),
        "line.total",
        col("total").alias("totalFact"),
        col("provider.name").alias("proveedor"),
        col("id").alias("bill_id"),
        "line_no",
    )


def build_line_journal(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union sales and purchase lines by column name, tagging each with its ``origin``."""
    journal = sales.withColumn("origin", lit("sale")).unionByName(
        purchases.withColumn("origin", lit("purchase")), allowMissingColumns=True
    )
    return journal.select("origin", *SALES_CSV.names, "proveedor", "bill_id", "line_no")
