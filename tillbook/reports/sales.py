"""Sales reports: revenue, payments received and margins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    grouping,
    min_by,
    when,
    zeroifnull,
)

from tillbook.functions.amounts import array_sum, sum_or_zero
from tillbook.functions.dates import previous_month_value, truncate_to_month
from tillbook.functions.documents import seller_name
from tillbook.operators.catalog import extract_item_attributes
from tillbook.operators.copies import keep_latest_by_key
from tillbook.operators.costing import compute_average_costs
from tillbook.operators.lookup import LookupTable
from tillbook.operators.ordering import (
    apply_analytics,
    range_partition,
    group_aggregate,
    rank,
    running_count,
    running_sum,
    top_n_per_group,
)
from tillbook.operators.rows import filter_not_null


def compute_product_margin(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute gross margin per product and month, using the product's all-time average cost."""
    return (
        _aggregate_monthly_product_sales(sales)
        .join(compute_average_costs(purchases), "nombre", "left")
        .withColumn("cost", col("cantidad") * col("promedio"))
        .withColumn("margin", col("revenue") - col("cost"))
    )


def rollup_sales_by_family(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Roll up sales by family and month. ``level`` is ``month``, ``family`` or ``all``.

    If several items share a name, the family of the item with the lowest id is used.
    """
    first_family = min_by("familia", "id").alias("familia")
    families = extract_item_attributes(items).groupBy("nombre").agg(first_family)
    lines = LookupTable(families, "nombre").attach(
        sales.select("id", "nombre", truncate_to_month("fecha"), "cantidad", "total")
    )
    # The rollup triples its input, so pre-aggregate as far as the distinct invoice count allows.
    invoice_totals = lines.groupBy("id", "familia", "month").agg(
        count("*").alias("lines"),
        *(F.sum(column).alias(column) for column in ("cantidad", "total")),
    )
    # A rollup of empty input has no grand total. An all-null row forces one without affecting totals.
    null_row = sales.sparkSession.range(1, numPartitions=1).select()
    level = when(grouping("familia") == 1, "all").when(grouping("month") == 1, "family")
    return (
        invoice_totals.unionByName(null_row, allowMissingColumns=True)
        .rollup("familia", "month")
        .agg(
            level.otherwise("month").alias("level"),
            zeroifnull(F.sum("lines")).alias("line_count"),
            count_distinct("id").alias("invoice_count"),
            sum_or_zero("cantidad").alias("cantidad"),
            sum_or_zero("total").alias("revenue"),
        )
        .filter("line_count > 0 OR level = 'all'")
        .select(
            "level",
            "familia",
            "month",
            "line_count",
            "invoice_count",
            "cantidad",
            "revenue",
        )
    )


def compute_daily_takings(sales: DataFrame) -> DataFrame:
    """Sum payments per day and payment method, counting each invoice's paid amount once."""
    return (
        sales.groupBy("fecha", "metodo", "id")
        .agg(F.max("totalFact").alias("paid"))
        .groupBy("fecha", "metodo")
        .agg(count("*").alias("invoice_count"), sum_or_zero("paid").alias("paid"))
    )


def rank_sellers(invoices: DataFrame) -> DataFrame:
    """Rank sellers by revenue within each month, using the latest snapshot of each invoice."""
    snapshots = invoices.select(
        "id",
        "fetched_at",
        truncate_to_month("date"),
        seller_name().alias("vendedor"),
        col("client.name").alias("cliente"),
        array_sum("items.total").alias("revenue"),
    )
    sellers = (
        filter_not_null(keep_latest_by_key(snapshots), "month")
        .groupBy("month", "vendedor")
        .agg(
            count("*").alias("invoice_count"),
            count_distinct("cliente").alias("client_count"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    ordered = range_partition(sellers, "month", desc("revenue"))
    ranked = apply_analytics(ordered, ["month"], revenue_rank=rank(desc("revenue")))
    return ranked.select(*sellers.columns, col("revenue_rank").cast("int"))


def rank_products_by_month(sales: DataFrame, top_n: int) -> DataFrame:
    """Return each month's ``top_n`` products by revenue, with their previous month's revenue."""
    previous_revenue = previous_month_value(
        "revenue", Window.partitionBy("nombre").orderBy("month")
    )
    monthly_sales = _aggregate_monthly_product_sales(sales).withColumn(
        "previous_revenue", previous_revenue
    )
    top_products = top_n_per_group(
        monthly_sales, "month", top_n, desc("revenue"), "nombre"
    )
    return top_products.select(
        "month", "place", "nombre", "revenue", "previous_revenue"
    )


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes to products in descending order of revenue.

    Products are class A until cumulative revenue reaches ``a_percent`` of the total, class B until
    it reaches ``b_percent``, and class C after that.
    """
    products = (
        filter_not_null(sales, "nombre")
        .groupBy("nombre")
        .agg(sum_or_zero("total").alias("revenue"))
        .filter("revenue > 0")
    )
    ranked = apply_analytics(
        range_partition(products, desc("revenue"), "nombre"),
        place=running_count(),
        cumulative_revenue=running_sum("revenue"),
        all_revenue=group_aggregate(F.sum, "revenue"),
    )
    preceding_revenue_times_100 = 100 * (col("cumulative_revenue") - col("revenue"))
    abc_class = (
        when(preceding_revenue_times_100 < a_percent * col("all_revenue"), "A")
        .when(preceding_revenue_times_100 < b_percent * col("all_revenue"), "B")
        .otherwise("C")
    )
    return ranked.select(
        "nombre", "revenue", "place", "cumulative_revenue", abc_class.alias("abc_class")
    )


def _aggregate_monthly_product_sales(sales: DataFrame) -> DataFrame:
    return (
        filter_not_null(sales, "nombre", "fecha")
        .groupBy("nombre", truncate_to_month("fecha"))
        .agg(
            sum_or_zero("cantidad").alias("cantidad"),
            sum_or_zero("total").alias("revenue"),
        )
    )
