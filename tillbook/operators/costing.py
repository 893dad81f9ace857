"""Compute product costs from purchase lines. Products are identified by their exact name.

``promedio`` is the weighted average cost, ``fecha_ult_compra`` the latest purchase date,
``precio_ult_compra`` the highest unit cost on that date, and ``proveedor`` the supplier with the
most lines, with ties broken by code point order. Costs are exact quotients truncated toward zero.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    isnotnull,
    isnull,
    lead,
    lit,
    nullifzero,
    pmod,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tillbook.functions.amounts import (
    coalesce_zero,
    sum_or_zero,
    truncated_quotient,
    unit_cost,
)
from tillbook.operators.lookup import (
    LookupTable,
    compute_salt_count,
    preaggregate_skewed_keys,
)
from tillbook.operators.rows import filter_not_null
from tillbook.schemas import SUMMED_AMOUNT

# Exclusive upper bound on the quotient of any two amounts.
_COST_LIMIT = 10**18


def build_cost_state(
    purchases: DataFrame,
    previous_state: DataFrame | None = None,
    partition_by_product: bool = False,
) -> DataFrame:
    """Aggregate purchase lines into a cost state with one row per product and supplier.

    The state is mergeable: adding new lines to ``previous_state`` matches a full recomputation.
    ``partition_by_product`` colocates each product's rows, so ``compute_product_costs`` shuffles
    at most one row per product.
    """
    contributions = filter_not_null(purchases, "nombre").select(
        "nombre",
        "proveedor",
        lit(1).alias("line_count"),
        "cantidad",
        "total",
        _encode_date_and_cost().alias("last_purchase"),
    )
    if previous_state is not None:
        contributions = contributions.unionByName(previous_state)
    if partition_by_product:
        salt_count = compute_salt_count(contributions, "nombre")
        contributions = preaggregate_skewed_keys(
            contributions, salt_count, _merge_cost_states
        ).repartition("nombre")
    return _merge_cost_states(contributions)


def compute_product_costs(cost_state: DataFrame) -> DataFrame:
    """Return each product's quantity, spend, top supplier, last purchase and average cost."""
    products = cost_state.groupBy("nombre").agg(
        *_sum_amounts(),
        F.min(_supplier_sort_key(col("line_count"))).alias("usual"),
        F.max("last_purchase").alias("last_purchase"),
    )
    return products.select(
        "nombre",
        "cantidad",
        "total",
        "usual.proveedor",
        _decode_last_date(),
        _average_cost(),
        _decode_last_price(),
    )


def compute_average_costs(purchases: DataFrame) -> DataFrame:
    """Compute only each product's average cost (``promedio``), in a single hash aggregate."""
    totals = filter_not_null(purchases, "nombre").groupBy("nombre").agg(*_sum_amounts())
    return totals.select("nombre", _average_cost())


def get_last_purchase_prices(purchases: DataFrame) -> DataFrame:
    """Return ``precio_ult_compra`` for each product with a dated purchase.

    If the latest date has no unit cost, the price is null; it never falls back to an earlier date.
    """
    products = filter_not_null(purchases, "nombre", "fecha").groupBy("nombre")
    return products.agg(F.max(_encode_date_and_cost()).alias("last_purchase")).select(
        "nombre", _decode_last_price()
    )


def get_latest_purchases(purchases: DataFrame) -> DataFrame:
    """Return all lines from each product's latest purchase date."""
    dated_purchases = filter_not_null(purchases, "nombre", "fecha")
    latest_dates = dated_purchases.groupBy("nombre").agg(F.max("fecha").alias("fecha"))
    return (
        LookupTable(latest_dates, "nombre", "fecha")
        .match(dated_purchases)
        .select(*purchases.columns)
    )


def build_cost_history(purchases: DataFrame) -> DataFrame:
    """Return each product's costs as of each purchase date, valid until ``valid_to``.

    The windows run over daily aggregates. A supplier's cumulative line count never decreases, so
    the top supplier on any date is given by the running minimum of the supplier sort key.
    """
    supplier_daily_totals = (
        filter_not_null(purchases, "nombre", "fecha")
        .groupBy("nombre", "proveedor", "fecha")
        .agg(
            count("*").alias("line_count"),
            *_sum_amounts(),
            F.max(unit_cost()).alias("price"),
        )
    )
    supplier_window = Window.partitionBy("nombre", "proveedor").orderBy("fecha")
    sort_key = _supplier_sort_key(F.sum("line_count").over(supplier_window))
    daily_totals = (
        supplier_daily_totals.withColumn("standing", sort_key)
        .groupBy("nombre", "fecha")
        .agg(
            *_sum_amounts(),
            F.max("price").alias("price"),
            F.min("standing").alias("standing"),
        )
    )
    product_window = Window.partitionBy("nombre").orderBy("fecha")
    running_spend, running_quantity = (
        coalesce_zero(F.sum(amount).over(product_window))
        for amount in ("total", "cantidad")
    )
    return daily_totals.select(
        "nombre",
        col("fecha").alias("fecha_ult_compra"),
        lead("fecha").over(product_window).alias("valid_to"),
        F.min("standing").over(product_window)["proveedor"].alias("proveedor"),
        truncated_quotient(running_spend, running_quantity).alias("promedio"),
        col("price").alias("precio_ult_compra"),
    )


def join_last_price_as_of(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add the last purchase price as of the sale date, and the margin over it, to each sales line.

    The as-of join is computed on one row per product and date, then joined back to the lines.
    """
    daily_prices = (
        filter_not_null(purchases, "nombre", "fecha")
        .groupBy("nombre", "fecha")
        .agg(struct("fecha", F.max(unit_cost()).alias("price")).alias("purchase"))
    )
    sale_dates = (
        filter_not_null(sales, "nombre", "fecha").select("nombre", "fecha").distinct()
    )
    product_window = Window.partitionBy("nombre").orderBy("fecha")
    as_of_prices = (
        daily_prices.unionByName(sale_dates, allowMissingColumns=True)
        .withColumn("known", F.max("purchase").over(product_window))
        .filter(isnull("purchase") & isnotnull("known"))
        .select("nombre", "fecha", "known.*")
        .toDF("nombre", "fecha", "fecha_ult_compra", "precio_ult_compra")
    )
    lines = sales.select("id", "line_no", "fecha", "nombre", "cantidad", "total")
    cost = col("cantidad").cast(SUMMED_AMOUNT) * col("precio_ult_compra")
    return (
        LookupTable(as_of_prices, "nombre", "fecha")
        .attach(lines)
        .withColumn("margin", col("total") - cost)
        .select(*lines.columns, "fecha_ult_compra", "precio_ult_compra", "margin")
    )


def _merge_cost_states(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("nombre", "proveedor").agg(
        F.sum("line_count").alias("line_count"),
        *_sum_amounts(),
        F.max("last_purchase").alias("last_purchase"),
    )


def _sum_amounts() -> list[Column]:
    return [sum_or_zero(amount).alias(amount) for amount in ("cantidad", "total")]


def _average_cost() -> Column:
    return truncated_quotient("total", "cantidad").alias("promedio")


def _encode_date_and_cost() -> Column:
    """Encode a line's date and unit cost as one number that sorts by date, then by cost.

    Taking its maximum avoids a join back to the lines. A struct would too, but would force a sort
    aggregate instead of a hash aggregate.
    """
    epoch_day = unix_date("fecha").cast("decimal(10,0)")
    return epoch_day * (2 * _COST_LIMIT) + zeroifnull(unit_cost() + _COST_LIMIT)


def _decode_last_date() -> Column:
    epoch_day = (col("last_purchase") - _decode_offset_cost()) / (2 * _COST_LIMIT)
    return date_from_unix_date(epoch_day.cast("int")).alias("fecha_ult_compra")


def _decode_last_price() -> Column:
    return (nullifzero(_decode_offset_cost()) - _COST_LIMIT).alias("precio_ult_compra")


def _decode_offset_cost() -> Column:
    return pmod("last_purchase", lit(2 * _COST_LIMIT)).cast("long")


def _supplier_sort_key(line_count: Column) -> Column:
    """Build a key that sorts suppliers by descending line count, then by name."""
    return when(
        isnotnull("proveedor"), struct((-line_count).alias("deficit"), "proveedor")
    )
