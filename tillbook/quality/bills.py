"""Data quality checks for supplier bills and their line items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit, try_multiply

from tillbook.functions.amounts import array_sum, unit_cost
from tillbook.operators.copies import get_current_bills
from tillbook.operators.lookup import LookupTable
from tillbook.operators.ordering import compute_distribution, lower_median
from tillbook.operators.rows import filter_not_null


def find_unbalanced_bills(bills: DataFrame) -> DataFrame:
    """Return bills whose total differs from their line item sum, which product costs are based on."""
    line_totals = "purchases.items.total"
    headers = get_current_bills(
        bills, line_count=array_size(line_totals), lines_total=array_sum(line_totals)
    )
    return headers.withColumn(
        "difference", col("totalFact") - col("lines_total")
    ).filter((col("line_count") > 0) & ~col("difference").eqNullSafe(0))


def find_duplicate_bills(bills: DataFrame) -> DataFrame:
    """Return bills that have the same supplier, date and total as a bill with a different id."""
    match_keys = ["proveedor", "fecha", "totalFact"]
    headers = filter_not_null(get_current_bills(bills), *match_keys)
    groups = headers.groupBy(*match_keys).agg(
        F.min("bill_id").alias("first_bill_id"), count("*").alias("group_size")
    )
    return (
        LookupTable(groups.filter("group_size > 1"), *match_keys)
        .match(headers)
        .select("bill_id", *match_keys, "first_bill_id", "group_size")
    )


def find_cost_outliers(purchases: DataFrame, factor: int, min_lines: int) -> DataFrame:
    """Return lines whose unit cost is over ``factor`` times above or below the product's median.

    Returns, free goods and products with fewer than ``min_lines`` lines are excluded.
    """
    lines = (
        filter_not_null(purchases, "nombre")
        .filter("cantidad > 0 AND total > 0")
        .withColumn("unit_cost", unit_cost())
        .select("bill_id", "line_no", "fecha", "nombre", "proveedor", "unit_cost")
    )
    medians = (
        compute_distribution(lines, "nombre", "unit_cost")
        .filter(col("group_rows") >= min_lines)
        .groupBy("nombre")
        .agg(lower_median("unit_cost").alias("median_cost"))
    )

    def exceeds_by_factor(cost_col: str, baseline_col: str) -> Column:
        return col(cost_col) > try_multiply(baseline_col, lit(factor))

    return (
        LookupTable(medians, "nombre")
        .match(lines)
        .filter(
            exceeds_by_factor("unit_cost", "median_cost")
            | exceeds_by_factor("median_cost", "unit_cost")
        )
        .select(*lines.columns, "median_cost")
    )
