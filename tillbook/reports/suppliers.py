"""Supplier reports: price comparison, monthly spend and reorder planning."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct, try_multiply, year

from tillbook.functions.amounts import coalesce_zero, sum_or_zero, truncated_quotient
from tillbook.functions.dates import previous_month_value, truncate_to_month
from tillbook.operators.copies import get_current_bills
from tillbook.operators.ordering import (
    apply_analytics,
    range_partition,
    group_aggregate,
    rank,
)
from tillbook.operators.rows import filter_not_null
from tillbook.reports.inventory import compute_stock_cover


def compare_supplier_prices(purchases: DataFrame) -> DataFrame:
    """Rank each product's suppliers by average cost, with their ``premium`` over the cheapest."""
    supplier_costs = _compute_supplier_unit_costs(purchases)
    ranked = apply_analytics(
        range_partition(supplier_costs, "nombre", "promedio"),
        ["nombre"],
        price_rank=rank("promedio"),
        lowest=group_aggregate(F.min, "promedio"),
    )
    premium = (col("promedio") - col("lowest")).alias("premium")
    return ranked.select(
        *supplier_costs.columns, col("price_rank").cast("int"), premium
    )


def compute_monthly_spend(bills: DataFrame) -> DataFrame:
    """Sum bill totals per supplier and month, with previous-month and year-to-date spend."""
    monthly_spend = (
        filter_not_null(get_current_bills(bills), "fecha")
        .groupBy("proveedor", truncate_to_month("fecha"))
        .agg(count("*").alias("bill_count"), sum_or_zero("totalFact").alias("spend"))
    )
    supplier_window = Window.partitionBy("proveedor").orderBy("month")
    ytd_window = Window.partitionBy("proveedor", year("month")).orderBy("month")
    return monthly_spend.select(
        "*",
        coalesce_zero(previous_month_value("spend", supplier_window)).alias(
            "previous_spend"
        ),
        F.sum("spend").over(ytd_window).alias("year_to_date"),
    )


def build_reorder_plan(
    items: DataFrame,
    sales: DataFrame,
    purchases: DataFrame,
    as_of: date,
    cover_days: int,
) -> DataFrame:
    """Compute the order quantities needed to cover ``cover_days`` at the trailing 90-day sales rate.

    Quantities are rounded up to whole units, and negative stock is treated as zero. The supplier is
    the cheapest over the year ending on ``as_of``, or null if the product wasn't purchased then.
    """
    shortage_times_90 = col("sold_90d") * cover_days - greatest("stock", lit(0)) * 90
    whole_units = truncated_quotient(shortage_times_90, lit(90))
    quantity = whole_units + (whole_units * 90 < shortage_times_90).cast("int")
    orders = (
        compute_stock_cover(items, sales, as_of, days=90)
        .filter(shortage_times_90 > 0)
        .select("nombre", "stock", "sold_90d", quantity.alias("order_quantity"))
    )
    recent_purchases = purchases.filter(
        col("fecha").between(as_of - timedelta(days=364), as_of)
    )
    cheapest = (
        _compute_supplier_unit_costs(recent_purchases)
        .groupBy("nombre")
        .agg(F.min(struct("promedio", "proveedor")))
    )
    return orders.join(cheapest.toDF("nombre", "offer"), "nombre", "left").select(
        *orders.columns,
        "offer.proveedor",
        try_multiply("order_quantity", "offer.promedio").alias("expected_cost"),
    )


def _compute_supplier_unit_costs(purchases: DataFrame) -> DataFrame:
    """Compute the average unit cost per product and supplier, excluding returns and free goods."""
    return (
        filter_not_null(purchases, "nombre", "proveedor")
        .filter("cantidad > 0 AND total > 0")
        .groupBy("nombre", "proveedor")
        .agg(
            count("*").alias("line_count"),
            sum_or_zero("cantidad").alias("cantidad"),
            truncated_quotient(F.sum("total"), F.sum("cantidad")).alias("promedio"),
        )
    )
