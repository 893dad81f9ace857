"""Tests for pagination at large offsets."""

from pyspark.sql.functions import col, expr, when

from tests.builders import bill, make_source_df
from tests.comparison import rows
from tillbook.reports.cursors import get_page_ids


def test_deep_pagination_does_not_collect_preceding_keys(spark, as_if_large):
    ids_df = spark.range(0, 300_004, 2)
    date_or_null = when(col("id") > 0, col("date"))
    bill_ids = expr("explode(sequence(0L, 150000L))")
    bills_df = make_source_df(spark, "bills", [bill(0)]).withColumn("id", bill_ids)

    page_df = get_page_ids(
        ids_df.union(ids_df),
        bills_df.withColumn("date", date_or_null),
        ids_df,
        149_999,
        30,
    )

    even_id_rows = [(149_999, 299_998), (150_000, 300_000), (150_001, 300_002)]
    assert rows(page_df) == [
        ("bills", 149_999, 150_000),
        ("bills", 150_000, 0),
        *(
            (resource, *row)
            for resource in ("invoices", "items")
            for row in even_id_rows
        ),
    ]
    assert "TakeOrdered" not in page_df._jdf.queryExecution().executedPlan().toString()
