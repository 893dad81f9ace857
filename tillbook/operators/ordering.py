"""Distributed window functions for groups of any size, up to an entire table.

A native Spark window processes each group in a single task. This module range-partitions the rows
instead, evaluates the window within each partition, and uses a one-row summary per partition to
carry results across partition boundaries::

    sorted_df = range_partition(products_df, F.desc("revenue"), "nombre")
    apply_analytics(sorted_df, position=running_count(), running_total=running_sum("revenue"))

When group size is bounded by the calendar, such as one row per day for a product, a native window
is cheaper.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tillbook.session import materialize

_PARTITION_COL = "_slice"
_POSITION_COL = "_position"


class AnalyticFunction(NamedTuple):
    """A distributed window function, evaluated in three phases."""

    summary: Column
    """The partial aggregate of a group's rows within one partition."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes a partition's carry from the summaries and a window over the group's partitions."""
    result: Callable[[Column, WindowSpec], Column]
    """Computes a row's value from the carry (null for single-partition groups) and local window."""


def range_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition and sort the rows for ``apply_analytics``.

    Partitions are similar in size, and ties stay in the same partition. The result is materialized
    because Spark samples the range boundaries. It may be filtered, and includes two helper columns
    until the caller projects them away.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    helper_columns = {
        _PARTITION_COL: spark_partition_id(),
        _POSITION_COL: monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(helper_columns))


def add_ordered_id(df: DataFrame, id_col: str, *order_by: Column | str) -> DataFrame:
    """Add a unique id that increases in the given sort order but is not consecutive."""
    return (
        range_partition(df, *order_by)
        .drop(_PARTITION_COL)
        .withColumnRenamed(_POSITION_COL, id_col)
    )


def apply_analytics(
    sorted_df: DataFrame, group_cols: Sequence[str] = (), **analytics: AnalyticFunction
) -> DataFrame:
    """Add one column per analytic function. ``group_cols`` must be a prefix of the sort order."""
    summary_window = Window.partitionBy(*group_cols).orderBy(_PARTITION_COL)
    join_key = struct(_PARTITION_COL, *group_cols).alias("_group")
    summary_df = sorted_df.groupBy(_PARTITION_COL, *group_cols).agg(
        struct(*(func.summary.alias(name) for name, func in analytics.items())).alias(
            "_summary"
        )
    )
    summary = col("_summary")
    carry_columns = [
        func.carry(summary[name], summary_window).alias(name)
        for name, func in analytics.items()
    ]
    # Only a partition's first and last groups can cross a boundary, so at most two rows per
    # partition are broadcast.
    boundary_df = summary_df.select(
        join_key,
        struct(*carry_columns).alias("_carry"),
        count("*").over(_unbounded_frame(summary_window)).alias("_spans"),
    ).filter("_spans > 1")
    local_window = Window.partitionBy(_PARTITION_COL, *group_cols).orderBy(
        _POSITION_COL
    )
    return (
        sorted_df.select("*", join_key)
        .join(broadcast(boundary_df), "_group", "left")
        .withColumns(
            {
                name: func.result(col("_carry")[name], local_window)
                for name, func in analytics.items()
            }
        )
        .drop("_group", "_carry", "_spans")
    )


def running_sum(value_col: Column | str) -> AnalyticFunction:
    """Compute the cumulative sum of a non-null column, including the current row."""
    return AnalyticFunction(
        F.sum(value_col),
        lambda sums, window: F.sum(sums).over(_preceding_frame(window)),
        lambda carry, window: F.sum(value_col).over(_cumulative_frame(window))
        + coalesce(carry, lit(0)),
    )


def running_count() -> AnalyticFunction:
    """Compute the 1-based row number within the group."""
    return running_sum(lit(1))


def rank(*order_by: Column | str) -> AnalyticFunction:
    """Compute the 1-based rank with gaps. ``order_by`` must match the sort order within a group."""
    return AnalyticFunction(
        count("*"),
        lambda counts, window: F.sum(counts).over(_preceding_frame(window)),
        lambda carry, window: F.rank().over(window.orderBy(*order_by))
        + coalesce(carry, lit(0)),
    )


def group_aggregate(
    aggregate: Callable[[Column | str], Column], value_col: str
) -> AnalyticFunction:
    """Apply ``F.sum``, ``F.min`` or ``F.max`` to a column over the entire group."""
    return AnalyticFunction(
        aggregate(value_col),
        lambda partials, window: aggregate(partials).over(_unbounded_frame(window)),
        lambda carry, window: coalesce(
            carry, aggregate(value_col).over(_unbounded_frame(window))
        ),
    )


def lag_value(value_col: str) -> AnalyticFunction:
    """Get the previous row's value of a non-null column, or null for a group's first row."""
    return AnalyticFunction(
        max_by(value_col, _POSITION_COL),
        lambda last_values, window: lag(last_values).over(window),
        lambda carry, window: coalesce(lag(value_col).over(window), carry),
    )


def lead_value(value_col: str) -> AnalyticFunction:
    """Get the next row's value of a non-null column, or null for a group's last row."""
    return AnalyticFunction(
        min_by(value_col, _POSITION_COL),
        lambda first_values, window: lead(first_values).over(window),
        lambda carry, window: coalesce(lead(value_col).over(window), carry),
    )


def compute_distribution(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the cumulative frequency distribution of a column within each group.

    Returns one row per group and value, with its count (``rows``), the cumulative count
    (``rows_up_to``) and the group total (``group_rows``).
    """
    counts_df = df.groupBy(group_col, value_col).agg(count("*").alias("rows"))
    return apply_analytics(
        range_partition(counts_df, group_col, value_col),
        [group_col],
        rows_up_to=running_sum("rows"),
        group_rows=group_aggregate(F.sum, "rows"),
    )


def lower_median(value_col: str) -> Column:
    """Aggregate ``compute_distribution`` output to its median, using the lower of two middles."""
    return F.min(when(2 * col("rows_up_to") >= col("group_rows"), col(value_col)))


def top_n_per_group(
    df: DataFrame, group_col: str, n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
