"""Client segmentation with k-means."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop, when

from tillbook.reports.clients import summarize_client_activity
from tillbook.session import materialize

_RFM_COLUMNS = ("recency_days", "invoice_count", "spend")


def segment_clients(sales: DataFrame, as_of: date, num_segments: int) -> DataFrame:
    """Assign each client a ``segment`` by recency, frequency and spend (RFM).

    Features are log-transformed and standardized so the walk-in client does not dominate the scale.
    """
    clients = materialize(summarize_client_activity(sales, as_of))
    log_features = [log1p(greatest(column, lit(0))) for column in _RFM_COLUMNS]
    stddevs = [
        when(F.min(feature) < F.max(feature), stddev_pop(feature))
        for feature in log_features
    ]
    means, stddevs = clients.agg(
        array(*map(avg, log_features)), array(*stddevs)
    ).first()
    scaled = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(log_features, means, stddevs)
        if stddev
    ]
    if not scaled:
        return clients.withColumn("segment", lit(0))

    features_df = clients.withColumn("features", array_to_vector(array(*scaled)))
    kmeans = KMeans(k=num_segments, seed=1, tol=0.01, predictionCol="segment")
    return kmeans.fit(features_df).transform(features_df).drop("features")
