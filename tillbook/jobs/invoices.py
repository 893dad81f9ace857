"""Jobs that store invoices as documents rather than as flattened line items."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from tillbook.operators.copies import keep_latest_by_key
from tillbook.operators.lines import prune_invoice_fields
from tillbook.quality.invoices import build_invoice_versions, add_validation_errors
from tillbook.schemas import INVOICE
from tillbook.session import materialize
from tillbook.storage.table import StoredTable


def extract_invoices(
    invoices_df: DataFrame, start_date: date, target: str
) -> StoredTable:
    """Write all records dated ``start_date`` or later to ``slim_invoices``, pruning unused fields."""
    table = StoredTable(invoices_df.sparkSession, f"{target}/slim_invoices", INVOICE)
    table.replace(prune_invoice_fields(invoices_df.filter(col("date") >= start_date)))
    return table


def validate_invoices(
    invoices_df: DataFrame, target: str
) -> tuple[StoredTable, StoredTable]:
    """Route the latest record of each invoice to ``valid_invoices`` or ``quarantine/invoices``.

    Returns both tables. Quarantined invoices keep all their columns, plus ``problems``.
    """
    validated_df = materialize(add_validation_errors(keep_latest_by_key(invoices_df)))
    is_valid = size("problems") == 0
    valid_table = StoredTable(
        invoices_df.sparkSession, f"{target}/valid_invoices", invoices_df.schema
    )
    quarantine_table = StoredTable(
        invoices_df.sparkSession, f"{target}/quarantine/invoices"
    )
    quarantine_table.replace(validated_df.filter(~is_valid))
    valid_table.replace(validated_df.filter(is_valid))
    return valid_table, quarantine_table


def store_invoice_versions(invoices_df: DataFrame, target: str) -> StoredTable:
    """Rebuild ``invoice_versions``, the change history of every invoice."""
    table = StoredTable(invoices_df.sparkSession, f"{target}/invoice_versions")
    table.replace(build_invoice_versions(invoices_df))
    return table
