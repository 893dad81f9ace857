"""Load raw API pages into the document tables read by the daily run, streams and reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.operators.copies import keep_latest_by_key
from tillbook.schemas import SOURCE_TABLES, build_struct
from tillbook.session import materialize
from tillbook.sources import pages
from tillbook.sources.tables import open_stored_table
from tillbook.storage.table import StoredTable

_TABLE_BY_RESOURCE = {
    "invoices": "invoices",
    "bills": "bills",
    "items": "catalog_items",
}


def unpack_pages(responses_df: DataFrame, target: str) -> dict[str, StoredTable]:
    """Incrementally load documents from new responses and return the tables, keyed by resource.

    Invoices and bills are appended, one row per document per fetch; items are upserted by id. Each
    table stores the last loaded ``response_id`` as a high-water mark, so every page is parsed once.
    """
    tables = {
        resource: open_stored_table(responses_df.sparkSession, target, name)
        for resource, name in _TABLE_BY_RESOURCE.items()
    }
    (max_response_id,) = responses_df.agg(F.max("response_id")).first()
    for resource, table in tables.items():
        new_pages_df = pages.filter_page_responses(responses_df, resource)
        if table.progress is not None:
            new_pages_df = new_pages_df.filter(col("response_id") > table.progress)
        documents_df = _extract_document_copies(
            new_pages_df, _TABLE_BY_RESOURCE[resource]
        )
        if resource == "items":
            items_df = materialize(
                keep_latest_by_key(documents_df, "arrival").drop(
                    "arrival", "fetched_at"
                )
            )
            table.upsert(items_df, items_df.select("id"), progress=max_response_id)
        else:
            table.append(
                keep_latest_by_key(documents_df, "arrival", ["id", "fetched_at"]),
                progress=max_response_id,
            )
    return tables


def _extract_document_copies(responses_df: DataFrame, table_name: str) -> DataFrame:
    fields = {
        f.name: f.dataType for f in SOURCE_TABLES[table_name] if f.name != "fetched_at"
    }
    schema = build_struct(**fields)
    return pages.extract_documents(
        pages.parse_pages(responses_df, schema), schema, "fetched_at"
    )
