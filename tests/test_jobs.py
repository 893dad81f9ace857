"""Tests for batch job idempotency, failure recovery and persisted output."""

from pathlib import Path

import pytest

from tests.builders import (
    bill,
    day,
    make_source_df,
    invoice,
    item,
    make_line_item,
    purchase,
    sale,
    write_table,
)
from tests.comparison import (
    assert_tables_equal,
    csv_records,
    rows,
    run_duckdb_sql,
    count_shuffled_rows,
)
from tests.stops import run_with_restarts, inject_commit_failures
from tillbook.jobs.invoices import extract_invoices, validate_invoices
from tillbook.operators.copies import exclude_existing_keys
from tillbook.operators.costing import build_cost_state, compute_product_costs
from tillbook.plans import catalog, loads
from tillbook.plans.registry import get_named_queries
from tillbook.plans.sql import get_sql_definition
from tillbook.sources.tables import read_table
from tillbook.storage.table import StoredTable


@pytest.mark.parametrize(
    "name",
    [
        "daily_run",
        "sales_load",
        "purchases_load",
        "sales_upsert",
        "purchases_period_reload",
        "product_costs_incremental",
        "sales_csv_append",
        "sales_takeover",
        "purchases_takeover",
    ],
)
def test_job_is_idempotent_across_failures_and_reruns(
    spark, awkward_shop, target, name
):
    query = get_named_queries()[name]
    expected = run_duckdb_sql(get_sql_definition(name), awkward_shop)

    assert_tables_equal(
        run_with_restarts(lambda: query(spark, awkward_shop, target)), expected
    )
    assert_tables_equal(query(spark, awkward_shop, target), expected)


def test_rerun_does_not_append_to_export_or_quarantine(spark, awkward_shop, target):
    def run_load():
        line_count = loads.sales_load(spark, awkward_shop, target).count()
        quarantined_df = StoredTable(
            spark, f"{target}/quarantine/invoices_pages"
        ).read()
        return (
            line_count,
            csv_records(Path(target, "sales_csv")),
            rows(quarantined_df, "response_id"),
        )

    line_count, exported, quarantined = run_load()

    assert run_load() == (line_count, exported, quarantined)
    assert len(exported) == 1 + line_count
    assert quarantined


def test_large_load_excludes_existing_keys_without_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    ids = [-(2**63), *range(-3_000, 3_000), 2**63 - 1]
    incoming_df = spark.createDataFrame(
        [(n, copy) for n in ids for copy in "ab"], ["id", "copy"]
    )

    new_df = exclude_existing_keys(
        incoming_df, incoming_df.filter("id % 3 = 0").select("id")
    )

    assert count_shuffled_rows(spark, new_df.collect) == 0
    assert rows(new_df) == [(n, copy) for n in ids if n % 3 for copy in "ab"]


def test_failed_refresh_preserves_previous_catalog(
    spark, awkward_shop, empty_shop, target
):
    catalog.catalog_refresh(spark, awkward_shop, target)
    previous = csv_records(Path(target, "catalog_csv"))

    with inject_commit_failures(
        lambda path, _: path.endswith("catalog_csv")
    ), pytest.raises(RuntimeError):
        catalog.catalog_refresh(spark, empty_shop, target)

    assert len(previous) > 1
    assert csv_records(Path(target, "catalog_csv")) == previous


def test_each_invoice_is_either_valid_or_fully_quarantined(spark, target):
    records = [
        invoice(1, fetched=0),
        invoice(1, make_line_item(), fetched=1, seller=None),
        invoice(2, make_line_item(total=11), client=None, observations="ring first"),
    ]

    valid_table, quarantine_table = validate_invoices(
        make_source_df(spark, "invoices", records), target
    )

    assert (
        valid_table.read().collect()
        == make_source_df(spark, "invoices", records[1:2]).collect()
    )
    assert rows(quarantine_table.read(), "id", "observations", "problems") == [
        (2, "ring first", ["no_client", "total_mismatch"])
    ]


def test_extract_invoices_preserves_line_item_order(spark, target):
    records = [
        invoice(1, make_line_item("B", unit="box"), make_line_item("A")),
        invoice(2, dated="2024-12-31"),
    ]

    extract_table = extract_invoices(
        make_source_df(spark, "invoices", records), day("2025-01-01"), target
    )

    (stored_row,) = spark.read.parquet(extract_table.path).drop("version").collect()
    header_columns = [
        "id",
        "date",
        "datetime",
        "client",
        "seller",
        "totalPaid",
        "paymentMethod",
    ]
    assert list(stored_row.asDict()) == [*header_columns, "items"]
    assert stored_row["items"] == [("B", 10, 1, 10), ("A", 10, 1, 10)]
