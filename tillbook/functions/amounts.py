"""Exact arithmetic on money and quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    expr,
    lit,
    nullifzero,
)

from tillbook.schemas import AMOUNT, SUMMED_AMOUNT


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null with 0 and cast to ``SUMMED_AMOUNT``."""
    return coalesce(amount, lit(0)).cast(SUMMED_AMOUNT)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount))


def array_sum(amounts: Column | str) -> Column:
    """Sum the non-null elements of an array, returning 0 for an empty or null array."""
    zero = lit(0).cast(SUMMED_AMOUNT)
    return coalesce_zero(
        aggregate(amounts, zero, lambda acc, x: acc + coalesce_zero(x))
    )


def truncated_quotient(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the exact quotient truncated toward zero, or null if the divisor is 0.

    Decimal division is required: in floating point, 0.3 / 0.1 would truncate to 2.
    """
    return call_function("div", dividend, nullifzero(divisor))


def unit_cost() -> Column:
    """Return a line's ``total`` / ``cantidad``, truncated toward zero. Includes discount and tax.

    A single scaled amount fits in a 64-bit integer, and integer division is 20x faster.
    """
    scaled_operands = (
        expr(f"bigint({name} * {10**AMOUNT.scale})") for name in ("total", "cantidad")
    )
    return truncated_quotient(*scaled_operands)
