from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.builders import to_decimal, make_source_df
from tillbook.functions.amounts import array_sum, unit_cost
from tillbook.functions.documents import (
    custom_field_at,
    custom_field_by_id,
    stock_on_hand,
)
from tillbook.functions.names import normalize_name, terms
from tillbook.functions.parsing import parse_as_type
from tillbook.schemas import AMOUNT, DATE, LONG, LOCAL_TIMESTAMP


def evaluate(df, expression):
    return [value for (value,) in df.select(expression).collect()]


def make_text_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            LONG,
            {"7": 7, "-07": -7, "7.0": 7},
            ["7.5", "", " 7", "7\n", "1" * 20, "\u0663"],
        ),
        (
            AMOUNT,
            {
                "3": 3,
                "-.5": Decimal("-0.5"),
                "1e3": 1000,
                "0.30000000004": Decimal("0.3"),
            },
            ["1,5", "NaN", "n/d", "true", "1" * 15, "1e999"],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024", "2024-1-2", "01/02/2024"],
        ),
        (
            LOCAL_TIMESTAMP,
            {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)},
            ["2025-03-09", "2025-03-09 25:00:00", "10:00:00"],
        ),
    ],
    ids=["whole number", "amount", "date", "time"],
)
def test_strict_parsing_returns_null_for_invalid_values(
    spark, data_type, readable, unreadable
):
    values = evaluate(
        make_text_df(spark, [*readable, *unreadable]),
        parse_as_type(col("text"), data_type),
    )
    assert values == [*readable.values(), *[None] * len(unreadable)]


def test_unit_cost_is_exact_and_truncates_toward_zero(spark):
    cases = {
        ("0.3", "0.1"): 3,
        ("257", "20"): 12,
        ("-7", "2"): -3,
        ("7", "-2"): -3,
        ("99999999999999.9999", "0.0001"): 10**18 - 1,
        ("29999999999999.9999", "10000000000000"): 2,
        ("5", "0"): None,
        (None, "1"): None,
    }
    lines_df = spark.createDataFrame(
        [tuple(map(to_decimal, case)) for case in cases],
        "total decimal(18,4), cantidad decimal(18,4)",
    )
    assert evaluate(lines_df, unit_cost()) == list(cases.values())


def test_array_sum_skips_nulls_and_widens_precision(spark):
    max_amount = Decimal("99999999999999.9999")
    records = [([max_amount, None, max_amount],), ([],), (None,)]
    df = spark.createDataFrame(records, "amounts array<decimal(18,4)>")
    assert evaluate(df, array_sum("amounts")) == [2 * max_amount, 0, 0]


def test_stock_is_null_for_single_key_inventory(spark):
    inventories = [
        {"availableQuantity": "9"},
        {"availableQuantity": "9", "unit": None},
        {},
        None,
    ]
    items_df = make_source_df(
        spark, "catalog_items", [{"inventory": inventory} for inventory in inventories]
    )
    assert evaluate(items_df, stock_on_hand()) == [None, 9, None, None]


def test_custom_field_lookup_by_position_and_id(spark):
    field_lists = [
        [("2", "a"), ("7", "b")],
        [("7", None), ("7", "c")],
        [("7", "d")],
        None,
    ]
    items_df = spark.createDataFrame(
        [(fields,) for fields in field_lists],
        "customFields array<struct<id:string, value:string>>",
    )
    assert evaluate(items_df, custom_field_at(1)) == ["b", "c", None, None]
    assert evaluate(items_df, custom_field_by_id("7")) == ["b", None, "d", None]


def test_normalize_name_preserves_accents_and_non_breaking_spaces(spark):
    names_df = make_text_df(spark, [" cafe\u0301 \t\r\n x ", "cafe", "a\u00a0b", None])
    assert evaluate(names_df, normalize_name("text")) == [
        "CAF\u00c9 X",
        "CAFE",
        "A\u00a0B",
        None,
    ]


def test_terms_returns_unigrams_and_bigrams(spark):
    names_df = make_text_df(spark, [" cable usb,\ncable", ""])
    assert evaluate(names_df, terms("text")) == [
        ["CABLE", "USB", "CABLE USB", "USB CABLE"],
        [],
    ]
