"""Date and time column expressions."""

from datetime import date

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import (
    add_months,
    datediff,
    hour,
    lag,
    lit,
    timestamp_add,
    to_date,
    trunc,
    when,
)


def truncate_to_month(date_col: Column | str) -> Column:
    """Return the first day of the month, aliased as ``month``."""
    return trunc(date_col, "month").alias("month")


def truncate_to_hour(timestamp_col: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of the hour.

    ``date_trunc`` would convert through the session time zone and shift times in the DST gap.
    """
    return timestamp_add(
        "HOUR", hour(timestamp_col), to_date(timestamp_col).cast("timestamp_ntz")
    )


def days_before(as_of: date, date_col: Column | str) -> Column:
    """Return the calendar days from ``date_col`` to ``as_of``, negative for dates after ``as_of``."""
    return datediff(lit(as_of), date_col)


def previous_month_value(value_col: str, window: WindowSpec) -> Column:
    """Return ``value_col`` for the previous calendar month, or null if that month has no row.

    ``window`` must be ordered by the ``month`` column.
    """
    is_consecutive = lag("month").over(window) == add_months("month", -1)
    return when(is_consecutive, lag(value_col).over(window))
