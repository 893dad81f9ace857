"""Predict product families from product names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tillbook.functions.names import terms
from tillbook.operators.catalog import extract_item_attributes
from tillbook.operators.lookup import LookupTable
from tillbook.operators.rows import filter_not_null


def predict_families(items: DataFrame) -> DataFrame:
    """Return a leave-one-out ``predicted_familia`` for each item with a non-null name.

    Each unigram and bigram in a name votes for the families of the other items that contain it.
    Votes are weighted by the square of each family's share, so discriminative terms outweigh common
    ones. Subtracting the item's own label from the counts holds it out exactly, without retraining.
    """
    named_items = filter_not_null(extract_item_attributes(items), "nombre").select(
        "id", "nombre", "familia"
    )
    item_terms = named_items.select(
        "id", "familia", explode(terms("nombre")).alias("term")
    )

    term_stats = (
        filter_not_null(item_terms, "familia")
        .groupBy("term", col("familia").alias("candidate"))
        .count()
        .groupBy("term")
        .agg(
            F.sum("count").alias("term_items"),
            collect_list(struct("candidate", "count")).alias("families"),
        )
    )

    # Adding 1 to the denominator down-weights rare terms.
    other_count = col("term_items") - isnotnull("familia").cast("int")
    share = (col("count") - _own_family_indicator(col("candidate"))) / (other_count + 1)
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    vote = (share * share).cast("decimal(20,19)")
    top_candidates = (
        LookupTable(term_stats, "term")
        .match(item_terms)
        .select("id", "familia", "term_items", inline("families"))
        .filter(share > 0)
        .groupBy("id", "candidate")
        .agg(F.sum(vote).alias("votes"))
        .groupBy("id")
        .agg(F.min(struct(-col("votes"), "candidate"))["candidate"].alias("elected"))
    )
    prediction = coalesce("elected", _leave_one_out_mode(named_items)).alias(
        "predicted_familia"
    )
    return named_items.join(top_candidates, "id", "left").select(
        *named_items.columns, prediction
    )


def _own_family_indicator(family: Column) -> Column:
    return col("familia").eqNullSafe(family).cast("int")


def _leave_one_out_mode(named_items: DataFrame) -> Column:
    """Return the most frequent family among the other items, the fallback for names with no votes.

    Only the top two families are checked, since leaving out one item cannot promote any other.
    """
    family_counts = filter_not_null(named_items, "familia").groupBy("familia").count()
    mode, max_count = lit(None), lit(0)
    for family, count in family_counts.orderBy(desc("count"), "familia").take(2):
        other_count = count - _own_family_indicator(lit(family))
        is_better = (other_count > max_count) | (
            (other_count == max_count) & (lit(family) < mode)
        )
        mode = when(is_better, family).otherwise(mode)
        max_count = greatest(other_count, max_count)
    return mode
