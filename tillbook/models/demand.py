"""Per-product demand forecasting and price elasticity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    expm1,
    expr,
    floor,
    lit,
    log,
    log1p,
    posexplode,
    regr_intercept,
    regr_slope,
    when,
)

from tillbook.functions.amounts import sum_or_zero, truncated_quotient
from tillbook.functions.dates import truncate_to_month
from tillbook.operators.rows import filter_not_null
from tillbook.session import materialize

_WEEKS_PER_YEAR = 52


def forecast_demand(
    sales: DataFrame, first_week: date, weeks: int, half_life_weeks: float = 26
) -> DataFrame:
    """Forecast each product's weekly quantity from ``first_week`` on, alongside actual sales.

    Uses exponential smoothing of log(1 + weekly quantity), multiplied by a shop-wide seasonal
    factor, because most products sell too rarely to estimate their own seasonality. The forecast
    uses only sales before ``first_week``.
    """
    week = floor(datediff("fecha", lit(first_week)) / 7).cast("int").alias("week")
    weekly_sales = materialize(
        filter_not_null(sales, "nombre", "fecha")
        .filter("cantidad > 0")
        .groupBy("nombre", week)
        .agg(F.sum("cantidad").alias("quantity"))
        .withColumn("demand", when(col("week") < 0, log1p("quantity")))
    )
    decay = 0.5 ** (1 / half_life_weeks)
    weekly_totals = (
        filter_not_null(weekly_sales, "demand").groupBy("week").sum("demand").collect()
    )
    scale = _forecast_scale_factor(dict(weekly_totals), weeks, decay)

    actuals = [
        sum_or_zero(when(col("week") == w, col("quantity"))) for w in range(weeks)
    ]
    product_demand = weekly_sales.groupBy("nombre").agg(
        F.sum(col("demand") * F.pow(decay, -1 - col("week"))).alias("weighted_demand"),
        array(*actuals).alias("actuals"),
    )
    return (
        filter_not_null(product_demand, "weighted_demand")
        .select("*", posexplode("actuals").alias("week", "actual"))
        .select(
            "nombre",
            date_add(lit(first_week), 7 * col("week")).alias("week_start"),
            "actual",
            F.round(expm1(col("weighted_demand") * scale), 6).alias("forecast"),
        )
    )


def price_elasticity(sales: DataFrame, min_months: int) -> DataFrame:
    """Fit a least-squares regression of log monthly quantity on log average price per product."""
    monthly_sales = (
        filter_not_null(sales, "nombre", "fecha")
        .filter("cantidad > 0 AND total > 0")
        .groupBy("nombre", truncate_to_month("fecha"))
        .agg(
            F.sum("cantidad").alias("quantity"),
            truncated_quotient(F.sum("total"), F.sum("cantidad")).alias("price"),
        )
        .filter("price > 0")
    )
    regression_cols = log("quantity"), log("price")
    fits = monthly_sales.groupBy("nombre").agg(
        count("*").alias("months"),
        regr_slope(*regression_cols).alias("elasticity"),
        regr_intercept(*regression_cols).alias("intercept"),
        expr("min(price) < max(price) AND min(quantity) < max(quantity)").alias(
            "varies"
        ),
    )
    return fits.filter(col("varies") & (col("months") >= min_months)).drop("varies")


def _forecast_scale_factor(
    shop_demand: dict[int, float], weeks: int, decay: float
) -> float:
    """Return the multiplier that converts a decay-weighted sum of past weeks into a forecast.

    This is the seasonal factor divided by the sum of the weights. The seasonal factor is the ratio
    of actual to forecast shop-wide demand for the same period a year earlier, clamped to [0.5, 2].
    """
    earliest_week = min(shop_demand, default=-1)

    def decay_weights(cutoff_week: int) -> dict[int, float]:
        return {
            week: decay ** (cutoff_week - 1 - week)
            for week in range(earliest_week, cutoff_week)
        }

    last_year_weights = decay_weights(-_WEEKS_PER_YEAR)
    weighted_sum = sum(
        weight * shop_demand.get(week, 0) for week, weight in last_year_weights.items()
    )
    seasonal_factor = 1.0
    if weighted_sum > 0:
        actual_mean = (
            sum(shop_demand.get(week - _WEEKS_PER_YEAR, 0) for week in range(weeks))
            / weeks
        )
        seasonal_factor = min(
            max(actual_mean * sum(last_year_weights.values()) / weighted_sum, 0.5), 2
        )
    return seasonal_factor / sum(decay_weights(0).values())
