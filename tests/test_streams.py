"""Check that stream output is unaffected by batch boundaries, arrival order, failures and restarts."""

import pyarrow.parquet as pq
import pytest

from tests.builders import bill, invoice, make_line_item, make_response, write_table
from tests.comparison import assert_tables_equal, rows, run_duckdb_sql
from tests.stops import run_with_restarts
from tillbook.plans import streams
from tillbook.plans.sql import get_sql_definition

ORDER_DEPENDENT_STREAMS = [
    "sales_stream_load",
    "item_catalog_stream",
    "hourly_sales_stream",
]
ORDER_INDEPENDENT_STREAMS = [
    "purchases_stream_load",
    "invoice_state_stream",
    "below_cost_stream",
    "stock_flow_stream",
]


@pytest.fixture(scope="module")
def shuffled_shop(awkward_shop, tmp_path_factory):
    """Split the edge-case tables round-robin into three files so records arrive out of order."""
    data_dir = tmp_path_factory.mktemp("shuffled")
    for name in ("invoices", "bills", "purchase_history"):
        records = pq.read_table(f"{awkward_shop}/{name}.parquet").to_pylist()
        for part in range(3):
            write_table(data_dir, name, records[part::3])
    return str(data_dir)


def check_stream_with_restarts(spark, name, data_dir, target):
    stream = getattr(streams, name)
    result = run_with_restarts(lambda: stream(spark, data_dir, target, batch_files=1))
    assert_tables_equal(result, run_duckdb_sql(get_sql_definition(name), data_dir))


@pytest.mark.parametrize("name", ORDER_DEPENDENT_STREAMS)
def test_in_order_batches_with_restarts(spark, awkward_shop, target, name):
    check_stream_with_restarts(spark, name, awkward_shop, target)


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_STREAMS)
def test_out_of_order_batches_with_restarts(spark, shuffled_shop, target, name):
    check_stream_with_restarts(spark, name, shuffled_shop, target)


def test_ignores_later_lines_for_invoice_first_seen_empty(spark, tmp_path, target):
    write_table(tmp_path, "api_pages", [make_response(1, [invoice(1)])])
    assert rows(streams.sales_stream_load(spark, str(tmp_path), target)) == []

    write_table(
        tmp_path,
        "api_pages",
        [
            make_response(
                2, [invoice(1, make_line_item()), invoice(2, make_line_item())]
            )
        ],
    )
    assert rows(streams.sales_stream_load(spark, str(tmp_path), target), "id") == [(2,)]


def test_updates_retract_superseded_stock_movements(spark, tmp_path, target):
    def process_batch(bills, invoices):
        write_table(tmp_path, "bills", bills)
        write_table(tmp_path, "invoices", invoices)
        return rows(streams.stock_flow_stream(spark, str(tmp_path), target))

    cable_invoice = invoice(1, make_line_item("CABLE"))
    initial = process_batch(
        [bill(1, make_line_item("CABLE", 5), make_line_item("TYPO", 2), fetched=1)],
        [cable_invoice],
    )
    after_update = process_batch([bill(1, make_line_item("CABLE", 1), fetched=2)], [])
    after_stale = process_batch(
        [bill(1, make_line_item("OLD", 9), fetched=0)], [cable_invoice]
    )

    assert initial == [("CABLE", 5, 1, 4), ("TYPO", 2, 0, 2)]
    assert after_update == after_stale == [("CABLE", 1, 1, 0)]
