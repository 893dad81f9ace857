"""Client reports: activity, RFM scores, cohort retention and receivables aging."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    months_between,
    when,
)

from tillbook.functions.amounts import coalesce_zero, sum_or_zero
from tillbook.functions.dates import days_before, truncate_to_month
from tillbook.operators.copies import keep_latest_by_key
from tillbook.operators.ordering import compute_distribution
from tillbook.operators.rows import filter_not_null
from tillbook.session import materialize

_NUM_SCORE_BUCKETS = 5
_AGE_BUCKETS = {"current": 0, "1-30": 30, "31-60": 60, "61-90": 90}


def summarize_client_activity(sales: DataFrame, as_of: date) -> DataFrame:
    """Return each client's days since last purchase, invoice count and spend up to ``as_of``."""
    return (
        filter_not_null(sales, "cliente")
        .filter(col("fecha") <= as_of)
        .groupBy("cliente")
        .agg(
            days_before(as_of, F.max("fecha")).alias("recency_days"),
            count_distinct("id").alias("invoice_count"),
            sum_or_zero("total").alias("spend"),
        )
    )


def compute_rfm_scores(sales: DataFrame, as_of: date) -> DataFrame:
    """Score clients 1 to 5 by exact quintile of recency, frequency and spend. Ties score equally.

    Only the lower bound of each score is collected to the driver (at most 15 values), which avoids
    joining the ranks back to the clients.
    """
    clients = materialize(summarize_client_activity(sales, as_of))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("invoice_count"),
        "m_score": col("spend"),
    }
    metric_values = clients.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "merit"
    )
    score = expr(
        f"1 + {_NUM_SCORE_BUCKETS} * (rows_up_to - `rows`) div group_rows"
    ).alias("score")
    thresholds = (
        compute_distribution(metric_values, "measure", "merit")
        .groupBy("measure", score)
        .min("merit")
    )

    scores = dict.fromkeys(metrics, lit(1))
    for metric, quintile, lower_bound in sorted(thresholds.collect()):
        scores[metric] = when(metrics[metric] >= lower_bound, quintile).otherwise(
            scores[metric]
        )
    return clients.withColumns(scores)


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly active clients and retention for each first-purchase-month cohort."""
    client_months = (
        filter_not_null(sales, "cliente", "fecha")
        .select("cliente", truncate_to_month("fecha"))
        .distinct()
    )
    months_since = months_between("month", "cohort").cast("int").alias("months_since")
    return (
        client_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("cliente"))
        )
        .groupBy("cohort", months_since)
        .agg(count("*").alias("active_clients"))
        .withColumn(
            "cohort_size", F.max("active_clients").over(Window.partitionBy("cohort"))
        )
        .withColumn("retention", col("active_clients") / col("cohort_size"))
    )


def compute_receivables_aging(invoices: DataFrame, as_of: date) -> DataFrame:
    """Sum each client's outstanding balance on non-void invoices, bucketed by days overdue."""
    snapshots = invoices.select(
        "id",
        "fetched_at",
        "status",
        col("client.name").alias("cliente"),
        days_before(as_of, coalesce("dueDate", "date")).alias("age"),
        (col("total") - coalesce_zero("totalPaid")).alias("owed"),
    )
    bucket = when(isnull("age"), "undated")
    for label, max_age in _AGE_BUCKETS.items():
        bucket = bucket.when(col("age") <= max_age, label)
    return (
        keep_latest_by_key(snapshots)
        .filter(~col("status").eqNullSafe("void") & (col("owed") > 0))
        .groupBy("cliente", bucket.otherwise("over 90").alias("bucket"))
        .agg(count("*").alias("invoice_count"), sum_or_zero("owed").alias("owed"))
    )
