"""Tests that approximate aggregates stay within their stated error bounds."""

import math

import pytest

from tests.comparison import run_duckdb_sql
from tillbook.plans import reports
from tillbook.reports.estimates import estimate_frequent_products


@pytest.fixture(params=["large_shop", "awkward_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def get_exact_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_duckdb_sql(sql, data_dir).to_pylist()]


def test_approx_distinct_clients_within_error_bound(spark, shop):
    exact = get_exact_rows(
        """SELECT nombre, year(fecha) AS year, count(*), count(DISTINCT cliente) FROM sales_history
           WHERE nombre IS NOT NULL AND cliente IS NOT NULL AND fecha IS NOT NULL
           GROUP BY nombre, ROLLUP (year)""",
        shop,
    )

    estimates = {
        row[:2]: row[2:]
        for row in reports.approx_distinct_clients(spark, shop).collect()
    }

    assert estimates == {
        (name, year): (line_count, pytest.approx(client_count, rel=0.03))
        for name, year, line_count, client_count in exact
    }


def test_approx_ticket_quantiles_within_error_bound(spark, shop):
    exact = get_exact_rows(
        """SELECT date_trunc('month', fecha)::DATE, list(value ORDER BY value)
           FROM (SELECT fecha, sum(total) AS value FROM sales_history GROUP BY id, fecha)
           WHERE fecha IS NOT NULL AND value IS NOT NULL GROUP BY ALL""",
        shop,
    )

    estimates = {
        row.month: row for row in reports.approx_ticket_quantiles(spark, shop).collect()
    }

    assert len(estimates) == len(exact)
    for month, values in exact:
        assert estimates[month].tickets == len(values)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(values)), len(values))
            assert (
                values[min_rank - 1] <= estimates[month][name] <= values[max_rank - 1]
            )


def test_approx_frequent_products_within_error_bound(spark, shop):
    counts_sql = "SELECT nombre, count(*) FROM sales_history WHERE nombre IS NOT NULL GROUP BY nombre"
    exact = dict(get_exact_rows(counts_sql, shop))
    total_lines = sum(exact.values())

    actual = reports.approx_frequent_products(spark, shop).collect()

    assert {row.nombre for row in actual} >= {
        name for name in exact if exact[name] >= 0.002 * total_lines
    }
    for name, estimate, reported_total in actual:
        assert exact[name] >= 0.001 * total_lines
        assert abs(estimate - exact[name]) <= 0.001 * total_lines
        assert reported_total == total_lines


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = (
        "if(id % 500 = 0, 'just enough', if(id % 1050 = 1, 'too few', string(id)))"
    )
    sales_df = spark.range(1_000_000, numPartitions=40).selectExpr(
        f"{name_expr} AS nombre"
    )

    (actual,) = estimate_frequent_products(sales_df, share=0.002).collect()

    assert tuple(actual) == ("just enough", pytest.approx(2_000, abs=500), 1_000_000)
