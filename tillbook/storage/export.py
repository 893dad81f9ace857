"""Export stored tables to CSV for spreadsheets and other tools."""

from collections.abc import Mapping

from pyspark.sql.types import StructType

from tillbook.schemas import build_struct
from tillbook.storage.formats import CSV
from tillbook.storage.table import StoredTable


def export_csv(
    table: StoredTable,
    path: str,
    schema: StructType,
    headers: Mapping[str, str] | None = None,
) -> StoredTable:
    """Sync the CSV export at ``path`` with the table, writing the columns in ``schema``.

    Only rows appended since the last export are written, unless rows have been replaced, which
    triggers a full refresh. ``headers`` maps column names to CSV header names.
    """
    headers = dict(headers or {})
    csv_schema = build_struct(
        **{headers.get(field.name, field.name): field.dataType for field in schema}
    )
    csv_table = StoredTable(table.spark, path, csv_schema, CSV)
    appended_df = table.appended_since(csv_table.progress)
    if appended_df is None:
        csv_table.replace(
            table.read().withColumnsRenamed(headers), progress=table.version
        )
    else:
        csv_table.append(
            appended_df.withColumnsRenamed(headers), progress=table.version
        )
    return csv_table
