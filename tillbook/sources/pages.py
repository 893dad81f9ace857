"""Classify raw responses from the accounting API and extract their documents.

Bodies are parsed once, as ``VARIANT``. This keeps amounts exact, and an unparseable field becomes
null without affecting the others. The HTTP status is ignored because the API also returns errors
with status 200.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tillbook.functions.parsing import to_string_schema, parse_as_type
from tillbook.schemas import LANDED_RESPONSE, LONG

QUARANTINE_VERDICTS = ("no_body", "malformed", "error")
SUCCESS_VERDICTS = ("count", "empty", "documents")

# Spark's JSON parser stops after the first value and would accept "[1] junk". Each body is therefore
# wrapped in an array, and is well-formed only if this sentinel is parsed as the second element.
_END_MARKER = "tillbook: end of body"


def filter_page_responses(responses_df: DataFrame, resource: str) -> DataFrame:
    """Return the responses to page requests for the given resource."""
    return responses_df.filter((col("resource") == resource) & (col("kind") == "page"))


def classify_responses(
    responses_df: DataFrame, element_type: DataType | None = None
) -> DataFrame:
    """Add a ``verdict``, a ``doc_count`` and, for count responses, the reported ``total``.

    The verdict is the first match among ``no_body``, ``blank``, ``malformed`` (HTML or truncated),
    ``count``, ``empty``, ``documents`` and ``error`` (any other JSON). If ``element_type`` is given,
    each page's array is added as an ``elements`` column with that element type.

    An object with duplicate keys is malformed unless ``session.allow_duplicate_json_keys`` was called.
    """
    wrapped_json = try_parse_json(concat(lit("["), "body", lit(f',"{_END_MARKER}"]')))
    # Wrapping in explode() stops the optimizer from repeating the parse in every downstream filter.
    parsed_df = responses_df.withColumn("json", explode(array(wrapped_json)))
    is_well_formed = try_variant_get("json", "$[1]", "string").eqNullSafe(_END_MARKER)

    def extract_value(kinds: list[str], path: str, data_type: str) -> Column:
        value = try_variant_get("json", path, data_type)
        return when(is_well_formed & col("kind").isin(kinds), value)

    total = parse_as_type(
        extract_value(["count", "recount"], "$[0].metadata.total", "string"), LONG
    )
    doc_count = array_size(extract_value(["page"], "$[0]", "array<struct<>>"))
    verdict = (
        when(isnull("body"), "no_body")
        .when(col("body").rlike(r"\A[ \t\r\n]*\z"), "blank")
        .when(~is_well_formed, "malformed")
        .when(total.isNotNull(), "count")
        .when(doc_count == 0, "empty")
        .when(doc_count > 0, "documents")
        .otherwise("error")
    )
    new_cols = {
        "verdict": verdict,
        "doc_count": coalesce(doc_count, lit(0)),
        "total": total,
    }
    if element_type is not None:
        new_cols["elements"] = extract_value(
            ["page"], "$[0]", ArrayType(element_type).simpleString()
        )
    return parsed_df.withColumns(new_cols).drop("json")


def is_successful_response() -> Column:
    """Return a predicate matching count responses and pages with at least ``expected_docs``."""
    return col("verdict").isin(*SUCCESS_VERDICTS) & (
        col("doc_count") >= col("expected_docs")
    )


def drop_usable_bodies(classified_df: DataFrame) -> DataFrame:
    """Set ``body`` to null except for responses that will be quarantined."""
    unusable_body = when(col("verdict").isin(*QUARANTINE_VERDICTS), col("body"))
    return classified_df.withColumn("body", unusable_body)


def parse_pages(responses_df: DataFrame, schema: StructType) -> DataFrame:
    """Classify responses and replace usable bodies with the fields of ``schema``, as strings."""
    return drop_usable_bodies(
        classify_responses(responses_df, to_string_schema(schema))
    )


def filter_unusable_responses(classified_df: DataFrame) -> DataFrame:
    """Return the responses to quarantine, with their verdict. Empty pages are not quarantined."""
    rejected_df = classified_df.filter(col("verdict").isin(*QUARANTINE_VERDICTS))
    return rejected_df.select(*LANDED_RESPONSE.names, "verdict")


def explode_elements(
    pages_df: DataFrame, schema: StructType, *keep_cols: str
) -> DataFrame:
    """Explode ``parse_pages`` output into rows of ``keep_cols``, ``position`` and typed fields."""
    exploded_df = pages_df.select(
        *keep_cols, posexplode("elements").alias("position", "element")
    )
    typed_cols = [
        parse_as_type(col("element")[f.name], f.dataType).alias(f.name) for f in schema
    ]
    return exploded_df.select(*keep_cols, "position", *typed_cols)


def extract_documents(
    pages_df: DataFrame, schema: StructType, *keep_cols: str
) -> DataFrame:
    """Extract documents with a non-null id from ``parse_pages`` output.

    The ``arrival`` column orders records that share an id.
    """
    return (
        explode_elements(pages_df, schema, "response_id", *keep_cols)
        .filter(isnotnull("id"))
        .select(
            *schema.names,
            *keep_cols,
            struct("response_id", "position").alias("arrival"),
        )
    )
