"""Test data builders for documents and line items. All names and amounts are synthetic."""

import json
import os
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.schemas import SOURCE_TABLES


def to_decimal(value):
    return None if value is None else Decimal(str(value))


def day(iso_date):
    return None if iso_date is None else date.fromisoformat(iso_date)


def nightly_fetch_time(number):
    """Return the nightly fetch timestamp ``number`` days after 2025-01-01."""
    return datetime(2025, 1, 1, 3) + timedelta(days=number)


def make_line_item(name="CABLE", quantity=1, total=10, price=10, **others):
    amounts = {
        "quantity": to_decimal(quantity),
        "total": to_decimal(total),
        "price": to_decimal(price),
    }
    return {"id": "1", "name": name, **amounts, **others}


def invoice(number, *lines, fetched=0, dated="2025-01-01", total=10, paid=10, **others):
    return {
        "id": number,
        "date": day(dated),
        "datetime": dated and datetime.fromisoformat(f"{dated} 09:30"),
        "client": {"name": "Ana"},
        "seller": {"name": "Vera"},
        "total": to_decimal(total),
        "totalPaid": to_decimal(paid),
        "items": list(lines),
        "fetched_at": nightly_fetch_time(fetched),
        **others,
    }


def bill(
    number, *lines, fetched=0, dated="2025-01-01", supplier="Alfa", total=10, **others
):
    return {
        "id": number,
        "date": day(dated),
        "type": "bill",
        "total": to_decimal(total),
        "provider": {"name": supplier},
        "purchases": {"items": list(lines)},
        "fetched_at": nightly_fetch_time(fetched),
        **others,
    }


def item(number, name, family=None, inventory=None):
    custom_fields = [{"id": "1", "value": "x"}, {"id": "2", "value": family}]
    return {
        "id": number,
        "name": name,
        "inventory": inventory,
        "customFields": custom_fields,
    }


def sale(number, name="CABLE", dated="2024-01-01", quantity=1, total=10, **others):
    amounts = {"cantidad": to_decimal(quantity), "total": to_decimal(total)}
    return {
        "id": number,
        "line_no": 0,
        "nombre": name,
        "fecha": day(dated),
        **amounts,
        **others,
    }


def purchase(number, name="CABLE", dated="2024-01-01", quantity=1, total=10, **others):
    return sale(1, name, dated, quantity, total, bill_id=number, **others)


def make_response(
    number, body, resource="invoices", kind="page", start=0, run=1, status=200
):
    return {
        "response_id": number,
        "run_id": run,
        "resource": resource,
        "kind": kind,
        "start": start,
        "fetched_at": nightly_fetch_time(0),
        "status": status,
        "body": (
            body
            if body is None or isinstance(body, str)
            else json.dumps(body, default=str)
        ),
    }


def count(number, total, **others):
    return make_response(
        number, {"metadata": {"total": total}, "data": []}, kind="count", **others
    )


def make_source_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of a source table. Missing fields are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), SOURCE_TABLES[table_name]
    )


def write_table(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append a file to a source table. Increasing mtimes make streams read the files in order."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index:03d}.parquet"
    pq.write_table(_to_arrow_table(table_name, rows), path)
    os.utime(path, (nightly_fetch_time(0).timestamp() + file_index,) * 2)


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SOURCE_TABLES[table_name]))
