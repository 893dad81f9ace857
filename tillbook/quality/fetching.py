"""Ingestion checks: missing pages, schema drift, and late-arriving or empty documents."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    is_variant_null,
    isnull,
    lit,
    posexplode_outer,
    schema_of_variant,
    to_date,
    try_variant_get,
    when,
    zeroifnull,
)
from pyspark.sql.types import MapType, VariantType

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.documents import is_bill, line_count
from tillbook.operators.copies import keep_earliest_by_key, keep_latest_by_key
from tillbook.operators.lookup import LookupTable
from tillbook.operators.ordering import lower_median
from tillbook.operators.rows import filter_not_null
from tillbook.schemas import TEXT
from tillbook.session import materialize
from tillbook.sources.listings import (
    LISTING_KEY,
    PAGE_SIZE,
    collection_sizes,
    pages_without,
    planned_pages,
)
from tillbook.sources.pages import classify_responses

_DOCUMENT_KEY = ["resource", "id"]


class FetchAudit(NamedTuple):
    """The completeness status of each listing and the page offsets to refetch."""

    listings: DataFrame
    missing_pages: DataFrame


def audit_fetch_runs(responses: DataFrame, page_size: int = PAGE_SIZE) -> FetchAudit:
    """Check that each listing returned documents for every page expected from its total count.

    ``outcome`` is ``complete``, ``incomplete``, or ``no_count`` if the collection size is unknown.
    """
    classified = materialize(classify_responses(responses).drop("body"))
    sizes = collection_sizes(classified)
    missing_pages = materialize(
        pages_without(planned_pages(sizes, page_size), classified, ["documents"])
    )

    request_stats = classified.groupBy(*LISTING_KEY).agg(
        count("*").alias("responses"),
        count_if(~col("status").eqNullSafe(200)).alias("failed_requests"),
    )
    gaps = missing_pages.groupBy(*LISTING_KEY).agg(
        count("*").alias("gaps"), F.min("start").alias("first_missing")
    )
    page_stats = sizes.join(gaps, LISTING_KEY, "left").select(
        *LISTING_KEY,
        expr(
            f"greatest(total - start + {page_size - 1}, 0) div {page_size} AS planned_pages"
        ),
        coalesce("gaps", lit(0)).alias("missing_pages"),
        "first_missing",
    )
    outcome = (
        when(isnull("planned_pages"), "no_count")
        .when(col("missing_pages") == 0, "complete")
        .otherwise("incomplete")
    )
    listings = request_stats.join(page_stats, LISTING_KEY, "left").withColumn(
        "outcome", outcome
    )
    return FetchAudit(listings, missing_pages)


def profile_fields(responses: DataFrame) -> DataFrame:
    """Count documents per resource, top-level field and JSON type, and those missing the field."""
    pages = classify_responses(
        responses.filter(col("kind") == "page"), MapType(TEXT, VariantType())
    )
    documents = filter_not_null(
        pages.select("resource", explode("elements").alias("fields")), "fields"
    )
    field_counts = materialize(
        documents.select(
            "resource", posexplode_outer("fields").alias("place", "field", "value")
        )
        .groupBy("resource", "field", _infer_json_type("value").alias("json_type"))
        .agg(
            count("*").alias("documents"),
            count_if(zeroifnull("place") == 0).alias("begun"),
        )
    )
    resource_totals = field_counts.groupBy("resource").agg(
        F.sum("begun").alias("all_documents")
    )
    present_count = F.sum("documents").over(Window.partitionBy("resource", "field"))
    absent_count = (col("all_documents") - present_count).alias("absent")
    return (
        LookupTable(resource_totals, "resource")
        .match(filter_not_null(field_counts, "field"))
        .select("resource", "field", "json_type", "documents", absent_count)
    )


def count_documents_by_line_count(invoices: DataFrame, bills: DataFrame) -> DataFrame:
    """Count current documents by number of lines. Flattening drops documents with no lines."""
    snapshots = _union_by_resource(
        invoices.withColumn("line_count", line_count("items")),
        bills.withColumn("line_count", when(is_bill(), line_count("purchases.items"))),
        "line_count",
    )
    return (
        filter_not_null(keep_latest_by_key(snapshots, key=_DOCUMENT_KEY), "line_count")
        .groupBy("resource", "line_count")
        .agg(count("*").alias("documents"))
    )


def summarize_late_documents(
    invoices: DataFrame, bills: DataFrame, lookback_days: int
) -> DataFrame:
    """Summarize the delay in days from document date to first fetch, per resource and month.

    ``late_documents`` counts those that a load with a ``lookback_days`` window would have missed.
    The median is computed from a histogram with one row per day of delay.
    """
    first_snapshots = keep_earliest_by_key(
        _union_by_resource(invoices, bills, "date"), key=_DOCUMENT_KEY
    )
    delay = datediff(to_date("fetched_at"), "date").alias("delay")
    month_window = Window.partitionBy("resource", "month")
    is_late = (col("delay") > lookback_days).cast("int")
    return (
        filter_not_null(first_snapshots, "date")
        .groupBy("resource", truncate_to_month("date"), delay)
        .count()
        .withColumn("rows_up_to", F.sum("count").over(month_window.orderBy("delay")))
        .withColumn("group_rows", F.sum("count").over(month_window))
        .groupBy("resource", "month")
        .agg(
            F.sum("count").alias("documents"),
            F.sum(is_late * col("count")).alias("late_documents"),
            lower_median("delay").alias("median_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def _union_by_resource(invoices: DataFrame, bills: DataFrame, column: str) -> DataFrame:
    def select_with_resource(resource: str, documents: DataFrame) -> DataFrame:
        return documents.select(
            lit(resource).alias("resource"), "id", "fetched_at", column
        )

    return select_with_resource("invoices", invoices).union(
        select_with_resource("bills", bills)
    )


def _infer_json_type(variant_col: str) -> Column:
    # Check for objects and arrays first, because inferring their nested schema is slow.
    scalar_type = schema_of_variant(variant_col)
    return (
        when(try_variant_get(variant_col, "$", "struct<>").isNotNull(), "object")
        .when(try_variant_get(variant_col, "$", "array<struct<>>").isNotNull(), "array")
        .when(is_variant_null(variant_col), "null")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .otherwise("number")
    )
