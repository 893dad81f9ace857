"""Data quality checks for invoices, and reconciliation of stored sales lines against them."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bool_or,
    col,
    count,
    exists,
    expr,
    greatest,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from tillbook.functions.amounts import array_sum, sum_or_zero
from tillbook.functions.documents import line_count
from tillbook.operators.copies import keep_latest_by_key
from tillbook.operators.lookup import LookupTable
from tillbook.operators.ordering import (
    apply_analytics,
    lead_value,
    range_partition,
    lag_value,
    running_count,
    running_sum,
)
from tillbook.schemas import LINE

_VERSIONED_FIELDS = ["date", "status", "total", "totalPaid", "paymentMethod"]


def add_validation_errors(invoices: DataFrame) -> DataFrame:
    """Add a ``problems`` array listing each invoice's missing data and any total mismatch."""

    def has_null_line_field(field: str) -> Column:
        return exists(f"items.{field}", isnull)

    has_lines = line_count("items") > 0
    checks = {
        "no_date": isnull("date") | isnull("datetime"),
        "no_client": isnull("client.name"),
        "no_amount": isnull("total") | isnull("totalPaid"),
        "no_lines": ~has_lines,
        "incomplete_line": greatest(*map(has_null_line_field, LINE.names)),
        "total_mismatch": (
            has_lines
            & ~has_null_line_field("total")
            & (col("total") != array_sum("items.total"))
        ),
    }
    errors = array(*(when(failed, error_code) for error_code, failed in checks.items()))
    return invoices.withColumn("problems", array_compact(errors))


def build_invoice_versions(invoices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 invoice history, with each version valid from when it was first fetched.

    Snapshots are compared by SHA-256 hash to avoid shuffling their line items.
    """
    row_hash = unhex(sha2(to_json(struct(*_VERSIONED_FIELDS, "items")), 256))
    snapshots = invoices.select(
        "id", "fetched_at", *_VERSIONED_FIELDS, row_hash.alias("state")
    )
    ordered = range_partition(snapshots.distinct(), "id", "fetched_at")
    changes = apply_analytics(ordered, ["id"], before=lag_value("state")).filter(
        "NOT state <=> before"
    )
    versions = apply_analytics(
        changes, ["id"], version=running_count(), valid_to=lead_value("fetched_at")
    )
    return versions.select(
        "id",
        col("version").cast("int"),
        col("fetched_at").alias("valid_from"),
        "valid_to",
        *_VERSIONED_FIELDS,
    )


def find_id_gaps(sales: DataFrame, invoices: DataFrame) -> DataFrame:
    """Find gaps in the stored invoice ids and count the missing ids available in the source.

    Each gap is derived from the stored ids on either side, so cost is independent of gap size.
    """
    ids = (
        sales.select("id", lit(0).alias("unstored"))
        .union(invoices.select("id", lit(1)))
        .groupBy("id")
        .agg(F.min("unstored").alias("unstored"))
    )
    running_counts = apply_analytics(
        range_partition(ids, "id"), unstored_below=running_sum("unstored")
    )
    adjacent_ids = apply_analytics(
        running_counts.filter("unstored = 0"),
        last_id=lag_value("id"),
        last_below=lag_value("unstored_below"),
    )
    return adjacent_ids.filter("last_id + 1 < id").selectExpr(
        "last_id + 1 AS first_missing",
        "id - 1 AS last_missing",
        "try_subtract(id - 1, last_id) AS missing_count",
        "unstored_below - last_below AS recoverable",
    )


def reconcile_sales(
    sales: DataFrame, invoices: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Reconcile stored sales lines against the latest source snapshot of each invoice.

    An invoice is included if its date on either side falls within the period.
    ``verdict`` is ``stored_only``, ``source_only``, ``equal`` or ``different``.
    """
    stored_in_period = col("fecha").between(start_date, end_date)
    source_in_period = col("date").between(start_date, end_date)
    stored_ids = sales.filter(stored_in_period).select("id")
    source_ids = invoices.filter(source_in_period).select("id")
    ids_in_scope = LookupTable(stored_ids.union(source_ids).distinct(), "id")

    stored_totals = (
        ids_in_scope.match(sales.select("id", "fecha", "total"))
        .groupBy("id")
        .agg(
            count("*").alias("stored_lines"),
            sum_or_zero("total").alias("stored_total"),
            bool_or(stored_in_period).alias("stored_in_period"),
        )
    )
    snapshots = ids_in_scope.match(
        invoices.select("id", "fetched_at", "date", "items.total")
    ).select(
        "id",
        "fetched_at",
        zeroifnull(array_size("total")).cast("long").alias("source_lines"),
        array_sum("total").alias("source_total"),
        source_in_period.alias("source_in_period"),
    )
    match_status = (
        when(isnull("source_lines"), "stored_only")
        .when(isnull("stored_lines"), "source_only")
        .when(
            expr("stored_lines = source_lines AND stored_total = source_total"), "equal"
        )
        .otherwise("different")
    )
    return (
        stored_totals.join(keep_latest_by_key(snapshots), "id", "full")
        .filter("stored_in_period OR source_in_period")
        .select("id", "stored_lines", "stored_total", "source_lines", "source_total")
        .withColumn("verdict", match_status)
    )
