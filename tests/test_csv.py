"""Tests for reading and writing CSV. The malformed records are synthetic."""

import itertools
from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest

from tests.builders import make_source_df, sale
from tests.comparison import rows
from tillbook.schemas import PURCHASE_CSV, SALES_CSV
from tillbook.sources.csv_records import parse_records, read_records
from tillbook.storage.formats import CSV
from tillbook.storage.table import StoredTable

HEADER = ",".join(PURCHASE_CSV.names)


def test_special_character_combinations_round_trip(spark, target):
    characters = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "ñ", "\U0001f50c"]
    names = [
        "NA",
        "null",
        *characters,
        *map("".join, itertools.product(characters, repeat=3)),
    ]
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    sales = [
        sale(sale_id, name, total="99999999999999.9999", hora=timestamp, vendedor=name)
        for sale_id, name in enumerate(names)
    ]
    history_df = make_source_df(spark, "sales_history", sales)
    table = StoredTable(spark, target, SALES_CSV, CSV)

    table.append(history_df)

    assert rows(table.read()) == rows(history_df, *SALES_CSV.names)
    files = Path(target).glob("version=*/*.csv")
    pandas_df = pd.concat(pd.read_csv(file, keep_default_na=False) for file in files)
    assert list(pandas_df.sort_values("id")["nombre"]) == names


def test_writes_amounts_and_timestamps_losslessly_without_trailing_zeros(spark, target):
    totals = [
        "0",
        "100",
        "-2000",
        "10.5",
        "-0.0001",
        "100.001",
        "99999999999999.9999",
        "",
    ]
    times = [
        "2025-03-09 02:30:00",
        "2025-03-09 00:00:10.5",
        "2025-03-09 02:30:00.000001",
        "",
    ] * 2
    sales = [
        sale(
            sale_id,
            total=total or None,
            hora=datetime.fromisoformat(time) if time else None,
        )
        for sale_id, (total, time) in enumerate(zip(totals, times))
    ]
    history_df = make_source_df(spark, "sales_history", sales)
    table = StoredTable(spark, target, SALES_CSV, CSV)

    table.append(history_df)

    assert rows(table.read()) == rows(history_df, *SALES_CSV.names)
    files = Path(target).glob("version=*/*.csv")
    raw_df = pd.concat(
        pd.read_csv(file, dtype=str, keep_default_na=False) for file in files
    )
    assert [list(raw_df.sort_values("id")[name]) for name in ("total", "hora")] == [
        totals,
        times,
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_splits_files_into_records(spark, tmp_path, line_end):
    records = [
        HEADER,
        '1,2022-01-03," a,\n""b""",3.0,1,3,3,Alfa',
        "1,2",
        "",
        "2,,NA,,,,,",
    ]
    (tmp_path / "purchases.csv").write_bytes(line_end.join([*records, ""]).encode())

    parsed_df = parse_records(
        read_records(spark, str(tmp_path), PURCHASE_CSV), PURCHASE_CSV
    )

    assert [
        row[1:] for row in rows(parsed_df, "record_no", "nombre", "proveedor", "reason")
    ] == [
        (' a,\n"b"', "Alfa", None),
        (None, None, "wrong number of fields"),
        ("NA", None, None),
    ]
