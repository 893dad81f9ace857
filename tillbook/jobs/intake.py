"""Ingestion, the first step of every load: validate raw input and quarantine invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import StructType

from tillbook.schemas import DOCUMENT_SCHEMAS
from tillbook.session import materialize
from tillbook.sources import pages
from tillbook.sources.csv_records import parse_records
from tillbook.storage.table import StoredTable


def quarantine_responses(classified_df: DataFrame, path: str) -> None:
    """Append unusable responses to the table at ``path``, skipping those already quarantined."""
    table = StoredTable(classified_df.sparkSession, path)
    table.append(
        table.lacking(pages.filter_unusable_responses(classified_df), "response_id")
    )


def validate_responses(responses_df: DataFrame, target: str) -> DataFrame:
    """Classify each response and write the unusable ones to ``quarantine/responses``."""
    classified_df = materialize(
        pages.drop_usable_bodies(pages.classify_responses(responses_df))
    )
    quarantine_responses(classified_df, f"{target}/quarantine/responses")
    return classified_df.select(
        "response_id", "resource", "kind", "verdict", "doc_count"
    )


def ingest_documents(responses_df: DataFrame, resource: str, target: str) -> DataFrame:
    """Return a resource's fetched documents. Unusable pages go to ``quarantine/<resource>_pages``."""
    schema = DOCUMENT_SCHEMAS[resource]
    parsed_df = materialize(
        pages.parse_pages(pages.filter_page_responses(responses_df, resource), schema)
    )
    quarantine_responses(parsed_df, f"{target}/quarantine/{resource}_pages")
    return pages.extract_documents(parsed_df, schema)


def ingest_csv_records(
    records_df: DataFrame,
    schema: StructType,
    target: str,
    name: str,
    allow_rounding: bool = False,
) -> DataFrame:
    """Return the valid CSV records, typed, and overwrite ``quarantine/<name>`` with the invalid ones."""
    is_invalid = isnotnull("reason")
    typed_df = parse_records(records_df, schema, allow_rounding)
    parsed_df = materialize(
        typed_df.withColumn("record", when(is_invalid, col("record")))
    )
    quarantine_table = StoredTable(
        records_df.sparkSession, f"{target}/quarantine/{name}"
    )
    quarantine_table.replace(
        parsed_df.filter(is_invalid).select("record_no", "record", "reason")
    )
    return parsed_df.filter(~is_invalid).select("record_no", *schema.names)
