"""Queries that train models and return their predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import demand
from tillbook.models.families import predict_families
from tillbook.models.payment_risk import predict_unpaid_risk
from tillbook.models.recommendations import recommend_products
from tillbook.models.segments import segment_clients
from tillbook.sources.tables import read_table


def family_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each item's family from its name, to impute missing labels and flag wrong ones."""
    return predict_families(read_table(spark, data_dir, "catalog_items"))


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_week: date = date(2024, 12, 2),
    weeks: int = 4,
) -> DataFrame:
    """Forecast weekly sales per product and return them alongside the actuals."""
    return demand.forecast_demand(
        read_table(spark, data_dir, "sales_history"), first_week, weeks
    )


def price_elasticity(
    spark: SparkSession, data_dir: str, min_months: int = 6
) -> DataFrame:
    """Estimate the price elasticity of each product's monthly demand."""
    return demand.price_elasticity(
        read_table(spark, data_dir, "sales_history"), min_months
    )


def client_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 12, 31),
    segments: int = 5,
) -> DataFrame:
    """Cluster clients by recency, frequency and monetary value (RFM)."""
    return segment_clients(
        read_table(spark, data_dir, "sales_history"), as_of, segments
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, before: date = date(2024, 10, 1), count: int = 5
) -> DataFrame:
    """Recommend products to each client, excluding those they have already purchased."""
    return recommend_products(
        read_table(spark, data_dir, "sales_history"), before, count
    )


def unpaid_invoice_risk(
    spark: SparkSession, data_dir: str, since: date = date(2025, 7, 1)
) -> DataFrame:
    """Train on older invoices and predict the probability that each newer one remains unpaid."""
    return predict_unpaid_risk(read_table(spark, data_dir, "invoices"), since)
