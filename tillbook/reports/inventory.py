"""Inventory reports: stock levels, valuation and cost of goods sold.

Lines are aggregated per product and day before any window function runs, so the size of a window
partition is bounded by the number of days rather than the number of lines.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    element_at,
    get,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillbook.functions.amounts import coalesce_zero, sum_or_zero, truncated_quotient
from tillbook.functions.dates import truncate_to_month
from tillbook.functions.documents import opening_stock, stock_on_hand, stock_start_date
from tillbook.operators.catalog import extract_item_attributes
from tillbook.operators.costing import compute_average_costs
from tillbook.operators.rows import filter_not_null


def compute_inventory_valuation(items: DataFrame, purchases: DataFrame) -> DataFrame:
    """Value stock on hand at weighted average cost per family, for items with both stock and cost."""
    products = (
        extract_item_attributes(items)
        .groupBy("familia", "nombre")
        .agg(
            count("*").alias("items"),
            count("cantidad_x").alias("stocked_items"),
            sum_or_zero("cantidad_x").alias("stock"),
        )
    )
    has_cost = isnotnull("promedio")
    return (
        products.join(compute_average_costs(purchases), "nombre", "left")
        .groupBy("familia")
        .agg(
            F.sum("items").alias("item_count"),
            F.sum(when(has_cost, col("stocked_items")).otherwise(0)).alias(
                "valued_items"
            ),
            sum_or_zero(when(has_cost, col("stock"))).alias("stock"),
            sum_or_zero(col("stock") * col("promedio")).alias("stock_value"),
        )
    )


def compute_stock_cover(
    items: DataFrame, sales: DataFrame, as_of: date, days: int
) -> DataFrame:
    """Compute days of cover per product from its sales rate over the ``days`` ending on ``as_of``."""
    sold_col = f"sold_{days}d"
    stock = (
        filter_not_null(extract_item_attributes(items), "nombre", "cantidad_x")
        .groupBy("nombre")
        .agg(sum_or_zero("cantidad_x").alias("stock"))
    )
    recent_quantity = when(col("fecha") > as_of - timedelta(days=days), col("cantidad"))
    demand = (
        sales.filter(col("fecha") <= as_of)
        .groupBy("nombre")
        .agg(F.sum(recent_quantity).alias(sold_col), F.max("fecha").alias("last_sale"))
    )
    cover_days = when(
        col(sold_col) > 0, truncated_quotient(days * col("stock"), sold_col)
    )
    products = stock.join(demand, "nombre", "left")
    return products.withColumns(
        {sold_col: coalesce_zero(sold_col), "cover_days": cover_days}
    )


def build_stock_ledger(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Return quantities bought and sold per product and day, with the running balance."""
    running_window = Window.partitionBy("nombre").orderBy("fecha")
    balance = F.sum(col("bought") - col("sold")).over(running_window)
    return (
        _aggregate_dated_movements(purchases, sales)
        .drop("spent")
        .withColumn("balance", balance)
    )


def reconcile_stock(
    items: DataFrame, purchases: DataFrame, sales: DataFrame
) -> DataFrame:
    """Reconcile each tracked product's stock against opening stock plus purchases minus sales.

    Items with the same name are summed, and movements count from their earliest start date. The
    difference is valued at the average cost of all the product's purchases.
    """
    stock_levels = items.select(
        "name", stock_start_date(), opening_stock(), stock_on_hand()
    )
    columns = "nombre", "fecha_inicial", "opening", "stock"
    tracked_products = (
        filter_not_null(stock_levels.toDF(*columns), *columns)
        .groupBy("nombre")
        .agg(F.min("fecha_inicial"), sum_or_zero("opening"), sum_or_zero("stock"))
        .toDF(*columns)
    )

    def sum_since_start(quantity_col: str) -> Column:
        in_period = col("fecha") >= col("fecha_inicial")
        return sum_or_zero(when(in_period, col(quantity_col))).alias(quantity_col)

    average_cost = truncated_quotient(
        sum_or_zero("spent"), sum_or_zero("bought")
    ).alias("promedio")
    difference = col("stock") - (col("opening") + col("bought") - col("sold"))
    return (
        tracked_products.join(_aggregate_movements(purchases, sales), "nombre", "left")
        .groupBy(*columns)
        .agg(sum_since_start("bought"), sum_since_start("sold"), average_cost)
        .select(
            *columns[:3],
            "bought",
            "sold",
            "stock",
            difference.alias("difference"),
            "promedio",
        )
        .withColumn("difference_value", col("difference") * col("promedio"))
    )


def compute_fifo_cost_of_sales(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute monthly cost of goods sold, consuming each product's daily purchase lots FIFO.

    The cumulative quantities at the end of each lot and each sales month split a product's units
    into intervals. All units between two adjacent boundaries belong to one lot and one month,
    which avoids a range join.
    """
    monthly_sales = _filter_stock_issues(sales).withColumn(
        "fecha", truncate_to_month("fecha")
    )
    movements = _aggregate_dated_movements(
        _filter_stock_receipts(purchases), monthly_sales
    )
    running_window = Window.partitionBy("nombre").orderBy("fecha")

    def build_boundary(quantity_col: str, unit_cost: Column, month: Column) -> Column:
        cumulative_units = F.sum(quantity_col).over(running_window)
        fields = (
            cumulative_units.alias("units"),
            unit_cost.alias("unit_cost"),
            month.alias("month"),
        )
        return when(col(quantity_col) > 0, struct(*fields))

    lot_end = build_boundary(
        "bought", try_divide(col("spent").cast("double"), "bought"), lit(None)
    )
    month_end = build_boundary("sold", lit(None), col("fecha"))
    boundary_arrays = movements.select(
        "nombre", array(lot_end, month_end).alias("ends")
    )
    boundaries = filter_not_null(
        boundary_arrays.select("nombre", inline("ends")), "units"
    )

    descending_window = Window.partitionBy("nombre").orderBy(desc("units"))
    intervals = boundaries.select(
        "nombre",
        (col("units") - coalesce_zero(lead("units").over(descending_window))).alias(
            "quantity"
        ),
        last("unit_cost", ignorenulls=True).over(descending_window).alias("unit_cost"),
        last("month", ignorenulls=True).over(descending_window).alias("month"),
    )
    return (
        filter_not_null(intervals, "month")
        .groupBy("nombre", "month")
        .agg(
            sum_or_zero("quantity").alias("sold"),
            sum_or_zero(when(isnotnull("unit_cost"), col("quantity"))).alias("covered"),
            zeroifnull(F.sum(col("quantity") * col("unit_cost"))).alias("cost"),
        )
    )


def compute_moving_average_cost(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute perpetual inventory: closing stock and moving average unit cost per active day.

    Stock is floored at 0, so it equals the running balance minus the lowest negative balance so
    far. The cost is recursive, which a window function cannot express. It only changes on purchase
    days, so it is computed by folding over each product's array of receipts, and each day looks up
    its cost by receipt count.
    """
    running_window = Window.partitionBy("nombre").orderBy("fecha")
    daily_stock = (
        _aggregate_dated_movements(
            _filter_stock_receipts(purchases), _filter_stock_issues(sales)
        )
        .withColumn("balance", F.sum(col("bought") - col("sold")).over(running_window))
        .withColumn(
            "stock",
            col("balance") - least(F.min("balance").over(running_window), lit(0)),
        )
        .withColumn(
            "opening", lag("stock", default=0).over(running_window).cast("double")
        )
        .withColumn(
            "receipts", count_if(col("bought") > 0).over(running_window).cast("int")
        )
    )

    def append_next_cost(acc: Column, day: Column) -> Column:
        stock_value = day["opening"] * zeroifnull(element_at(acc, -1)) + day["spent"]
        return concat(acc, array(stock_value / (day["opening"] + day["bought"])))

    receipt = when(col("bought") > 0, struct("fecha", "opening", "bought", "spent"))
    initial_costs = array(lit(None).cast("double"))
    costs = aggregate(
        sort_array(collect_list(receipt)), initial_costs, append_next_cost
    )
    products = daily_stock.groupBy("nombre").agg(
        collect_list(struct("fecha", "stock", "receipts")).alias("days"),
        costs.alias("costs"),
    )
    return products.select("nombre", "costs", inline("days")).select(
        "nombre", "fecha", "stock", get("costs", "receipts").alias("unit_cost")
    )


def _filter_stock_receipts(purchases: DataFrame) -> DataFrame:
    return purchases.filter("cantidad > 0 AND total >= 0")


def _filter_stock_issues(sales: DataFrame) -> DataFrame:
    return sales.filter("cantidad > 0")


def _aggregate_dated_movements(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    return filter_not_null(_aggregate_movements(purchases, sales), "fecha")


def _aggregate_movements(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Sum purchases and sales per product and day, grouping undated lines under a null date."""
    inbound = purchases.selectExpr(
        "nombre", "fecha", "cantidad AS bought", "total AS spent"
    )
    outbound = sales.selectExpr("nombre", "fecha", "cantidad AS sold")
    lines = inbound.unionByName(outbound, allowMissingColumns=True)
    sums = (sum_or_zero(column).alias(column) for column in ("bought", "sold", "spent"))
    return filter_not_null(lines, "nombre").groupBy("nombre", "fecha").agg(*sums)
