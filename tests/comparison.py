"""Helpers for comparing results with each other and with their reference SQL."""

import csv
import io
import re
import uuid
from collections import Counter
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, collected), key=_nulls_first_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including node details."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle write records of the jobs triggered by ``action``."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage for job in jobs for stage in job.stageIds}
    tracked_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in tracked_ids
    )


def csv_records(table_dir: Path) -> list[str]:
    """Return the header and sorted records of a table's CSV files, parsed with the ``csv`` module.

    Fields are pipe-delimited, and trailing zeros are stripped from decimals.
    """
    headers, records = set(), []
    for path in table_dir.rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *body = ("|".join(fields) for fields in csv.reader(file))
        headers.add(header)
        records += [
            re.sub(r"(?:\.0+|(\.\d*[1-9])0+)(?=\||$)", r"\1", record) for record in body
        ]
    return [*headers, *sorted(records)]


def run_duckdb_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_tables_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats use a tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_cols = [f.name for f in actual.schema if pa.types.is_floating(f.type)]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_values, expected_values = (
        Counter(_to_tuples(table.select(exact_cols))) for table in (actual, expected)
    )
    assert (
        list(actual_values - expected_values)[:5],
        list(expected_values - actual_values)[:5],
    ) == ([], [])
    sort_keys = [(name, "ascending") for name in exact_cols]
    for name in float_cols:
        actual_values, expected_values = (
            table.sort_by(sort_keys)[name] for table in (actual, expected)
        )
        assert actual_values.null_count == expected_values.null_count
        np.testing.assert_allclose(
            actual_values.to_numpy(), expected_values.to_numpy(), rtol=1e-7, atol=1e-7
        )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*table.to_pydict().values()))


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]
