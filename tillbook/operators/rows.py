"""Helpers for filtering, limiting and exploding rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, least, lit, sequence

_VALUES_PER_CHUNK = 100_000


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, the filter is pushed down."""
    for column in columns:
        df = df.filter(isnotnull(column))
    return df


def get_first_rows(df: DataFrame, sort_keys: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows ordered by non-null sort keys.

    The remaining columns break ties, so the result is deterministic. The leading sort key is
    scanned on its own first to find an upper bound, so the full read can skip most files.
    """
    upper_bound = (
        df.select(sort_keys[0])
        .orderBy(sort_keys[0])
        .limit(n)
        .agg(F.max(sort_keys[0]))
        .scalar()
    )
    tie_breakers = (column for column in df.columns if column not in sort_keys)
    return (
        df.filter(col(sort_keys[0]) <= upper_bound)
        .orderBy(*sort_keys, *tie_breakers)
        .limit(n)
    )


def explode_range(
    df: DataFrame, output_col: str, start: Column, stop: Column, step: int = 1
) -> DataFrame:
    """Explode each row into one row per value of ``range(start, stop, step)``, in ``output_col``.

    Long ranges are first split into chunks and repartitioned, so that no single task generates the
    entire range.
    """
    chunk_stride = step * _VALUES_PER_CHUNK
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    chunks_df = (
        df.filter(start < stop)
        .withColumn("_first", explode(sequence(start, stop - 1, lit(chunk_stride))))
        .repartition(num_partitions, "_first", *df.columns)
    )
    chunk_end = least(col("_first") + chunk_stride, stop) - 1
    values = explode(sequence("_first", chunk_end, lit(step)))
    return chunks_df.withColumn(output_col, values).drop("_first")
