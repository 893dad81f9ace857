"""Invoice streams. Each processes the available data, stops, and resumes on the next call."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, posexplode, struct, when

from tillbook.functions.amounts import sum_or_zero
from tillbook.functions.dates import truncate_to_hour
from tillbook.functions.documents import line_count, project_line_items
from tillbook.jobs.arrivals import first_arrivals
from tillbook.jobs.intake import ingest_documents
from tillbook.jobs.sales import sales_table
from tillbook.operators.costing import compute_average_costs
from tillbook.operators.lines import flatten_invoices
from tillbook.operators.lookup import LookupTable
from tillbook.operators.rows import filter_not_null
from tillbook.schemas import SUMMED_AMOUNT
from tillbook.session import materialize
from tillbook.storage.formats import FileLayout
from tillbook.storage.table import StoredTable
from tillbook.streaming.batches import run_available_now

_ALERT_KEY = ["id", "fetched_at", "line_no"]


def stream_sales(responses: DataFrame, target: str) -> StoredTable:
    """Append sales lines from a stream of raw API pages, keeping each invoice's first version to arrive."""
    table = sales_table(responses.sparkSession, target)
    state_path = f"{target}/streams/sales_lines"

    def append_sales_lines(batch: DataFrame, batch_id: int) -> None:
        with first_arrivals(
            ingest_documents(batch, "invoices", target), state_path, "arrival"
        ) as new_invoices:
            table.append(flatten_invoices(table.lacking(new_invoices, "id")))

    run_available_now(responses, append_sales_lines, state_path)
    return table


def stream_hourly_sales(invoices: DataFrame, target: str) -> StoredTable:
    """Aggregate invoice count, line count and amount paid by hour of sale, using each invoice's first version."""
    table = StoredTable(invoices.sparkSession, f"{target}/hourly_sales")
    state_path = f"{target}/streams/hourly_sales"
    invoice_metrics = invoices.select(
        "id",
        "fetched_at",
        truncate_to_hour("datetime").alias("hour_start"),
        lit(1).alias("invoice_count"),
        line_count("items").alias("line_count"),
        col("totalPaid").alias("paid"),
    )

    def update_hourly_totals(batch: DataFrame, batch_id: int) -> None:
        with first_arrivals(batch, state_path) as new_invoices:
            combined = table.together_with(
                filter_not_null(new_invoices, "hour_start").drop("id", "fetched_at")
            )
            hourly_totals = combined.groupBy("hour_start").agg(
                F.sum("invoice_count").alias("invoice_count"),
                F.sum("line_count").alias("line_count"),
                sum_or_zero("paid").alias("paid"),
            )
            table.replace(hourly_totals, progress=batch_id)

    run_available_now(invoice_metrics, update_hourly_totals, state_path)
    return table


def stream_invoice_states(invoices: DataFrame, target: str) -> StoredTable:
    """Upsert each invoice's latest payment status and when it was first seen fully paid.

    The result is independent of arrival order. A stateful aggregation in update mode emits only
    the invoices updated by each micro-batch.
    """
    table = StoredTable(
        invoices.sparkSession, f"{target}/invoice_states", layout=FileLayout(("id",))
    )
    settled_at = when(col("totalPaid") >= col("total"), col("fetched_at"))
    invoice_states = (
        invoices.groupBy("id")
        .agg(
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
            max_by(struct("status", "total", "totalPaid"), "fetched_at").alias(
                "latest"
            ),
            F.min(settled_at).alias("settled_at"),
        )
        .select("id", "first_fetched", "last_fetched", "latest.*", "settled_at")
    )

    def upsert_states(batch: DataFrame, batch_id: int) -> None:
        updates = materialize(batch)
        table.upsert(updates, updates.select("id"))

    run_available_now(
        invoice_states, upsert_states, f"{target}/streams/invoice_states", "update"
    )
    return table


def stream_below_cost_alerts(
    invoices: DataFrame, purchases: DataFrame, target: str
) -> StoredTable:
    """Append an alert for each line sold below average cost, checking every invoice version.

    Costs are computed once per run. Alerts are deduplicated against the alerts table, which is
    small, so no state is needed for the other invoices.
    """
    table = StoredTable(invoices.sparkSession, f"{target}/below_cost_alerts")
    cost_lookup = LookupTable(compute_average_costs(purchases), "nombre")
    lines = (
        invoices.select(
            "id",
            "fetched_at",
            posexplode(project_line_items()).alias("line_no", "line"),
        )
        .selectExpr(
            *_ALERT_KEY,
            "line.name AS nombre",
            "line.quantity AS cantidad",
            "line.total",
        )
        .filter("cantidad > 0")
    )
    loss = col("cantidad").cast(SUMMED_AMOUNT) * col("promedio") - col("total")

    def append_alerts(batch: DataFrame, batch_id: int) -> None:
        costed_lines = cost_lookup.match(batch).select(
            *batch.columns, "promedio", loss.alias("loss")
        )
        table.append(
            table.lacking(costed_lines.filter("loss > 0").distinct(), *_ALERT_KEY)
        )

    run_available_now(lines, append_alerts, f"{target}/streams/below_cost_alerts")
    return table
