"""Extract new lines from fetched documents for incremental loads.

Documents that are already stored are filtered out by id first, so only new ones are deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.functions.documents import is_bill, line_count
from tillbook.operators.copies import keep_earliest_by_key, exclude_existing_keys
from tillbook.operators.lines import (
    flatten_bills,
    flatten_invoices,
    prune_invoice_fields,
)
from tillbook.operators.lookup import compute_salt_count, preaggregate_skewed_keys


def extract_new_sales_lines(
    stored: DataFrame, invoices: DataFrame, partition_by_range: bool = False
) -> DataFrame:
    """Return the lines of the earliest non-empty copy of each invoice not in ``stored``.

    With ``partition_by_range``, the deduplication shuffle also range-partitions the output by id.
    """
    copies = prune_invoice_fields(invoices.filter(line_count("items") > 0))
    new_invoices = exclude_existing_keys(copies, stored.select("id"))
    if partition_by_range:
        new_invoices = preaggregate_skewed_keys(
            new_invoices, compute_salt_count(invoices, "id"), keep_earliest_by_key
        ).repartitionByRange("id")
    return flatten_invoices(keep_earliest_by_key(new_invoices))


def extract_new_purchase_lines(stored: DataFrame, bills: DataFrame) -> DataFrame:
    """Return the lines of each bill not in ``stored``, from its earliest non-empty bill copy."""
    copies = bills.filter(is_bill() & (line_count("purchases.items") > 0))
    stored_ids = stored.select(col("bill_id").alias("id"))
    return flatten_bills(
        keep_earliest_by_key(exclude_existing_keys(copies, stored_ids))
    )
