"""Product recommendations based on the purchases of similar clients."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    every,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tillbook.operators.lookup import (
    LookupTable,
    compute_salt_count,
    preaggregate_skewed_keys,
)
from tillbook.operators.ordering import (
    apply_analytics,
    range_partition,
    running_count,
    top_n_per_group,
    add_ordered_id,
)
from tillbook.operators.rows import explode_range, filter_not_null
from tillbook.session import materialize, materialize_as_table

_BEST_SELLERS_LIST_ID = -1
# Decimal sums do not depend on row order, which keeps tie-breaking deterministic across runs.
_WEIGHT_TYPE = "decimal(8,7)"
_PURCHASES_PER_PIECE = 10_000
_PURCHASES_PER_TASK = 1_000_000
_RANKS_PER_PAGE = 16


def recommend_products(
    sales: DataFrame,
    before: date,
    count: int,
    passes: int = 5,
    prior_strength: float = 10,
) -> DataFrame:
    """Return each client's top ``count`` products that they had not bought ``before`` that date.

    Clients are clustered by label propagation over their purchases. A product's score is its number
    of buyers in the client's cluster plus a popularity prior worth ``prior_strength`` average
    clients, which smooths the scores of small clusters.

    Each cluster has a ranked product list, and there is one global best-seller list. A client's top
    new products are within the first ``count + owned`` entries of those two lists, so truncating
    there is exact and keeps the work proportional to the number of purchases.
    """
    training = filter_not_null(sales, "cliente", "nombre").filter(col("fecha") < before)
    clients, products, purchases, popularity = _index_purchases(training)

    prior = prior_strength * popularity
    with _cache_indexed_purchases("client", purchases) as by_client:
        with _cache_indexed_purchases(
            "product", purchases.drop("buyers")
        ) as by_product:
            client_labels = _propagate_labels(products, by_client, by_product, passes)
        scores = (
            _join_copartitioned(by_client, client_labels, "client")
            .groupBy("list", "product", "buyers")
            .count()
            .select("list", "product", (col("count") + prior).alias("score"))
            .union(products.select(lit(_BEST_SELLERS_LIST_ID), "product", prior))
        )
        ordered = range_partition(scores, "list", desc("score"), "product")
    ranked = apply_analytics(ordered, ["list"], position=running_count())
    ranked_lists = ranked.select(*scores.columns, "position")
    client_lists = clients.join(client_labels, "client").select(
        "client",
        "client_pieces",
        (col("owned") + count).alias("depth"),
        explode(array("list", lit(_BEST_SELLERS_LIST_ID))).alias("list"),
    )
    candidates = _exclude_purchased(
        _fetch_list_entries(client_lists, ranked_lists), purchases
    )
    recommendations = (
        top_n_per_group(candidates, "client", count, desc("score"), "product")
        .join(clients.hint("merge"), "client")
        .select("cliente", "place", "product")
    )
    product_names = LookupTable(products.select("product", "nombre"), "product")
    return product_names.attach(materialize(recommendations)).select(
        "cliente", "place", "nombre"
    )


def _index_purchases(
    lines: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame, Column]:
    """Return indexed clients, products and purchases, and a product popularity expression.

    Client and product ids are assigned in name order. Purchases are weighted by TF-IDF,
    L2-normalized per client.
    """
    row_count = F.count("*")
    num_partitions = _estimate_num_partitions(lines)
    salt_count = ceil(row_count / _PURCHASES_PER_PIECE)
    product_salt_count = compute_salt_count(lines, "nombre").alias("pieces")
    pairs = preaggregate_skewed_keys(
        lines.select("cliente", "nombre", lit(1).alias("times")),
        product_salt_count,
        _sum_pair_counts,
    )
    by_name = _add_salt(pairs, product_salt_count, "cliente").repartition(
        num_partitions, "nombre", "piece"
    )
    with _partition_and_cache("nombre", _sum_pair_counts(by_name)) as pair_counts:
        product_stats = pair_counts.groupBy("nombre").agg(
            row_count.alias("buyers"), salt_count.alias("product_pieces")
        )
        products = add_ordered_id(product_stats, "product", "nombre")
        indexed = _join_copartitioned(
            pair_counts, products.select("*", product_salt_count), "nombre"
        ).drop("nombre", "pieces")

        client_salt_count = compute_salt_count(pair_counts, "cliente").alias("pieces")
        by_client = _add_salt(indexed, client_salt_count, "product").repartition(
            num_partitions, "cliente", "piece"
        )
        with _partition_and_cache("cliente", by_client) as client_purchases:
            popularity = col("buyers") / (
                client_purchases.select("cliente").distinct().count() + 1
            )
            tf_idf = -col("times") * log(popularity)
            l2_norm = sqrt(F.sum((tf_idf * tf_idf).cast("decimal(38,9)"))).alias(
                "length"
            )
            weight = zeroifnull(try_divide(tf_idf, "length")).alias("weight")
            client_aggs = (
                row_count.alias("owned"),
                salt_count.alias("client_pieces"),
                l2_norm,
            )
            clients = add_ordered_id(
                client_purchases.groupBy("cliente").agg(*client_aggs),
                "client",
                "cliente",
            )
            purchases = _join_copartitioned(
                client_purchases, clients.select("*", client_salt_count), "cliente"
            ).select(
                "client", "client_pieces", "product_pieces", "product", "buyers", weight
            )
            return clients, products, materialize_as_table(purchases), popularity


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*pairs.drop("times").columns).agg(
        F.sum("times").alias("times")
    )


def _estimate_num_partitions(df: DataFrame) -> int:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, df.count() // _PURCHASES_PER_TASK)


def _add_salt(df: DataFrame, salt_count: Column | str, *hash_cols: str) -> DataFrame:
    """Add a salt column, ``piece``, to spread skewed keys such as best sellers over partitions."""
    return df.withColumn("piece", pmod(xxhash64(*hash_cols), salt_count))


def _cache_indexed_purchases(
    side: str, purchases: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Salt, repartition and cache the indexed purchases by ``side`` (client or product)."""
    salted = _add_salt(purchases, f"{side}_pieces", "client", "product")
    return _partition_and_cache(
        side, salted.repartition(_estimate_num_partitions(purchases), side, "piece")
    )


@contextmanager
def _partition_and_cache(side: str, purchases: DataFrame) -> Iterator[DataFrame]:
    """Sort and cache purchases already partitioned by ``side`` and salt, so joins skip a shuffle."""
    cached = purchases.sortWithinPartitions(side, "piece").persist()
    try:
        # Spark only uses a cache's partitioning once the cache is materialized.
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _join_copartitioned(
    purchases: DataFrame, dimension: DataFrame, side: str
) -> DataFrame:
    """Join cached, salted purchases to ``dimension`` on ``side`` and the salt.

    Each dimension row is replicated once per salt value, as given by its ``pieces`` column.
    """
    salt = explode(sequence(lit(0), col("pieces") - 1))
    return purchases.join(
        dimension.withColumn("piece", salt).hint("merge"), [side, "piece"]
    )


def _propagate_labels(
    products: DataFrame, by_client: DataFrame, by_product: DataFrame, passes: int
) -> DataFrame:
    """Assign each client a cluster label (``list``) by label propagation.

    Every product starts with its own label. Clients then take the highest-weighted label among
    their products, and products the highest-weighted label among their buyers. Ties are broken by
    the hash of the name of the product that the label came from.
    """
    initial_labels = add_ordered_id(
        products, "list", xxhash64("nombre"), "nombre"
    ).select("product", col("product_pieces").alias("pieces"), "list")
    client_labels = _select_top_label(
        _join_copartitioned(by_product, initial_labels, "product"), "client"
    )
    for _ in range(passes - 1):
        product_labels = _select_top_label(
            _join_copartitioned(by_client, client_labels, "client"), "product"
        )
        votes = _join_copartitioned(by_product, product_labels, "product")
        client_labels = _select_top_label(
            votes.withColumn("weight", expr("weight * share")), "client"
        )
    return client_labels


def _select_top_label(votes: DataFrame, key: str) -> DataFrame:
    """Return each key's highest-weighted label (``list``) and its ``share`` of the total weight.

    Keys with one salt value are aggregated in a single shuffle. Skewed keys are pre-aggregated by
    label first.
    """
    top_label = F.max(struct("weight", "list"))
    share = zeroifnull(try_divide(top_label["weight"], F.sum("weight")))
    salt_count = col(f"{key}_pieces").alias("pieces")
    label_weights = votes.select(
        salt_count, key, "list", col("weight").cast(_WEIGHT_TYPE)
    )
    unskewed, skewed = (
        subset.groupBy(key, "pieces", "list")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(key, "pieces")
        .agg(top_label["list"].alias("list"), share.alias("share"))
        for subset in (
            label_weights.filter("pieces = 1").repartition(key),
            label_weights.filter("pieces > 1"),
        )
    )
    return materialize_as_table(unskewed.union(skewed))


def _fetch_list_entries(client_lists: DataFrame, ranked_lists: DataFrame) -> DataFrame:
    """Return the top ``depth`` entries of each client's ``list``, joining on list and page."""
    offset = col("position") - 1
    entries = LookupTable(
        ranked_lists.withColumn("page", offset - offset % _RANKS_PER_PAGE),
        "list",
        "page",
    )
    lengths = LookupTable(
        entries.rows.groupBy("list").agg(F.count("*").alias("length")), "list"
    )
    depths = materialize(
        lengths.match(client_lists).withColumn("depth", least("depth", "length"))
    )
    pages = explode_range(depths, "page", lit(0), col("depth"), _RANKS_PER_PAGE)
    return entries.match(pages).filter("position <= depth")


def _exclude_purchased(candidates: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return the highest ``score`` per client for each candidate product they have not bought.

    A client's candidates land in few partitions, so the top-N step that follows only has to
    shuffle the best of them.
    """
    key_cols = ["client", "client_pieces", "product"]
    combined = candidates.select(*key_cols, "score").union(
        purchases.select(*key_cols, lit(None))
    )
    return (
        _add_salt(combined, "client_pieces", "product")
        .repartition("client", "piece")
        .groupBy("client", "piece", "product")
        .agg(F.max("score").alias("score"), every(isnotnull("score")).alias("is_new"))
        .filter("is_new")
    )
