"""Streaming jobs for bills. Each processes the available data, stops, and resumes on the next call."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.jobs.arrivals import first_arrivals, newer_copies
from tillbook.jobs.catalog import catalog_table
from tillbook.jobs.purchases import purchase_table
from tillbook.operators.catalog import build_costed_catalog
from tillbook.operators.costing import build_cost_state
from tillbook.operators.lines import flatten_bills
from tillbook.storage.table import StoredTable
from tillbook.streaming.batches import run_available_now


def stream_purchases(bills_df: DataFrame, target_dir: str) -> StoredTable:
    """Upsert purchase lines from the latest version of each bill, regardless of arrival order."""
    table = purchase_table(bills_df.sparkSession, target_dir)
    state_dir = f"{target_dir}/streams/purchase_lines"

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with newer_copies(batch_df, state_dir) as (updates_df, _):
            table.upsert(
                flatten_bills(updates_df), updates_df.select(col("id").alias("bill_id"))
            )

    run_available_now(bills_df, upsert_batch, state_dir)
    return table


def stream_catalog(
    bills_df: DataFrame, items_df: DataFrame, target_dir: str
) -> StoredTable:
    """Update the costed catalog from the first-seen version of each bill, costing it exactly once."""
    table = catalog_table(bills_df.sparkSession, target_dir)
    state_dir = f"{target_dir}/streams/item_catalog"
    cost_table = StoredTable(bills_df.sparkSession, f"{state_dir}/cost_state")

    def update_catalog(batch_df: DataFrame, batch_id: int) -> None:
        with first_arrivals(batch_df, state_dir) as new_df:
            costs_df = build_cost_state(
                flatten_bills(new_df), cost_table.read() if cost_table.exists else None
            )
            cost_table.replace(costs_df, progress=batch_id)
            table.replace(build_costed_catalog(items_df, cost_table.read()))

    run_available_now(bills_df, update_catalog, state_dir)
    return table
