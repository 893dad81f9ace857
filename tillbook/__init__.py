"""Apache Spark pipelines for a retailer's sales, purchasing and product-cost data."""

__version__ = "0.1.0"
