"""Tests for physical plan properties that job performance depends on at scale."""

import re

import pytest

from tests.comparison import get_physical_plan
from tillbook.operators.copies import keep_latest_by_key
from tillbook.operators.costing import build_cost_state
from tillbook.operators.increments import extract_new_sales_lines
from tillbook.plans import loads, reports
from tillbook.schemas import INVOICE, PURCHASE_CSV
from tillbook.sources import pages
from tillbook.sources.csv_records import parse_records
from tillbook.sources.tables import read_table


def get_scanned_fields(df):
    schemas = re.findall(r"ReadSchema: (.*)", get_physical_plan(df))
    return set(re.findall(r"(\w+):", " ".join(schemas)))


@pytest.mark.parametrize(
    "query", [loads.sales_lines, loads.purchase_lines, loads.line_journal]
)
def test_flattening_avoids_shuffles_and_python_udfs(spark, small_shop, query):
    assert not re.search("Exchange|Python", get_physical_plan(query(spark, small_shop)))


def test_scans_prune_unused_header_and_line_fields(spark, small_shop):
    sales_fields = get_scanned_fields(loads.sales_lines(spark, small_shop))
    aging_fields = get_scanned_fields(reports.receivables_aging(spark, small_shop))

    assert "quantity" in sales_fields and not sales_fields & {
        "observations",
        "description",
        "tax",
    }
    assert "dueDate" in aging_fields and "items" not in aging_fields


def test_json_and_csv_are_parsed_once(spark, small_shop):
    pages_df = pages.parse_pages(read_table(spark, small_shop, "api_pages"), INVOICE)
    records_df = parse_records(
        read_table(spark, small_shop, "purchase_csv"), PURCHASE_CSV
    )

    assert (
        get_physical_plan(pages.filter_unusable_responses(pages_df)).count("parseJson")
        == 1
    )
    assert (
        get_physical_plan(pages.extract_documents(pages_df, INVOICE)).count("parseJson")
        == 1
    )
    assert get_physical_plan(records_df.filter("reason IS NULL")).count("from_csv") == 1


def test_costing_uses_hash_aggregation_without_sorting(spark, small_shop):
    plan = get_physical_plan(
        build_cost_state(read_table(spark, small_shop, "purchase_history"))
    )

    assert "HashAggregate" in plan and not re.search("Sort|Join|Python", plan)


def test_partial_aggregation_and_group_limit_run_before_shuffle(spark, small_shop):
    assert "partial_max_by" in get_physical_plan(
        keep_latest_by_key(read_table(spark, small_shop, "bills"))
    )
    assert "row_number(), 10, Partial" in get_physical_plan(
        reports.top_products_by_month(spark, small_shop)
    )


def test_stored_invoices_are_anti_joined_before_deduplication(spark, small_shop):
    history_df, invoices_df = (
        read_table(spark, small_shop, name) for name in ("sales_history", "invoices")
    )

    plan_tree = get_physical_plan(
        extract_new_sales_lines(history_df, invoices_df)
    ).partition("\n\n")[0]

    assert plan_tree.rindex("SortAggregate") < plan_tree.index(
        "BroadcastHashJoin LeftAnti"
    )


def test_moving_average_avoids_python_udfs(spark, small_shop):
    assert not re.search(
        "Python|Arrow",
        get_physical_plan(reports.moving_average_cost(spark, small_shop)),
    )
