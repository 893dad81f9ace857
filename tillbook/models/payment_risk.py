"""Predict the risk of invoice non-payment using logistic regression."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.operators.copies import keep_latest_by_key
from tillbook.operators.lookup import LookupTable
from tillbook.operators.rows import filter_not_null
from tillbook.session import materialize

_FEATURES = ["size", "credit", "terms_odds", "cliente_odds"]
_PRIOR_INVOICE_COUNT = 5


def predict_unpaid_risk(invoices: DataFrame, since: date) -> DataFrame:
    """Predict the ``risk`` of each invoice dated on or after ``since``, training on earlier ones.

    Features are limited to what is known at the time of sale: the amount, the days of credit, and
    the default rates of earlier invoices with the same terms and with the same client. ``unpaid``
    is the outcome observed so far, included for evaluation.
    """
    invoice_versions = invoices.select(
        "id",
        "fetched_at",
        "date",
        xxhash64(to_json(struct("term", "paymentForm", "priceList"))).alias("terms"),
        col("client.name").alias("cliente"),
        log1p(greatest("total", lit(0))).alias("size"),
        log1p(greatest(datediff("dueDate", "date"), lit(0))).alias("credit"),
        (col("totalPaid") < col("total")).alias("unpaid"),
    )
    label = when(col("date") < since, col("unpaid").cast("double"))
    latest_df = materialize(
        keep_latest_by_key(invoice_versions).withColumn("label", label)
    )
    is_scored = col("date") >= since

    base_rate = latest_df.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        risk = lit(0.5 if base_rate is None else base_rate)
        return latest_df.filter(is_scored).select("id", "unpaid", risk.alias("risk"))

    features_df = _add_smoothed_log_odds(
        _add_smoothed_log_odds(latest_df, "terms", base_rate), "cliente", base_rate
    )
    features = array_to_vector(array(*_FEATURES)).alias("features")
    train_df = filter_not_null(features_df, "label").select("label", features)
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
    weighted_features = (
        col(name) * float(weight) for name, weight in zip(_FEATURES, model.coefficients)
    )
    risk = F.round(1 / (1 + exp(-sum(weighted_features, model.intercept))), 6)
    return features_df.filter(is_scored).select("id", "unpaid", risk.alias("risk"))


def _add_smoothed_log_odds(
    invoices: DataFrame, key: str, base_rate: float
) -> DataFrame:
    """Target-encode ``key`` as leave-one-out log odds of default, smoothed toward ``base_rate``."""
    key_stats = (
        filter_not_null(invoices, key, "label")
        .groupBy(key)
        .agg(count("*").alias("known"), F.sum("label").alias("defaults"))
    )
    other_count = zeroifnull(col("known") - isnotnull("label").cast("int"))
    other_defaults = zeroifnull(col("defaults") - zeroifnull("label"))
    smoothed_rate = (other_defaults + _PRIOR_INVOICE_COUNT * base_rate) / (
        other_count + _PRIOR_INVOICE_COUNT
    )
    log_odds = log(smoothed_rate / (1 - smoothed_rate)).alias(f"{key}_odds")
    return (
        LookupTable(key_stats, key).attach(invoices).select(*invoices.columns, log_odds)
    )
