"""Deduplicate fetched documents and filter out those that are already stored.

Deduplication uses an aggregate instead of a window, so each task shuffles only one row per document
however many copies it read. Select the required columns first, as every column is shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    max_by,
    min_by,
    shiftright,
    struct,
)
from pyspark.sql.types import IntegralType

from tillbook.functions.documents import is_bill
from tillbook.operators.lookup import LookupTable


def keep_latest_by_key(
    copies: DataFrame, order: str = "fetched_at", key: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the row with the highest ``order`` value for each key."""
    return _deduplicate_by_key(copies, key, order, max_by)


def keep_earliest_by_key(
    copies: DataFrame, order: str = "fetched_at", key: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the row with the lowest ``order`` value for each key."""
    return _deduplicate_by_key(copies, key, order, min_by)


def get_current_bills(bills: DataFrame, **extra_cols: Column) -> DataFrame:
    """Return the header and ``extra_cols`` of supplier documents whose latest copy is a bill."""
    header_cols = {
        "fecha": col("date"),
        "proveedor": col("provider.name"),
        "totalFact": col("total"),
        **extra_cols,
    }
    copies = bills.withColumns(header_cols).select(
        "id", "fetched_at", "type", *header_cols
    )
    return (
        keep_latest_by_key(copies)
        .filter(is_bill())
        .select(col("id").alias("bill_id"), *header_cols)
    )


def exclude_existing_keys(incoming: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Return the incoming rows whose key is not in ``stored_keys``. Keys must not be null.

    New keys are computed from the key columns alone, so existing rows are dropped without a
    shuffle. The history is much larger than a batch, so it is pruned first: to the range of the
    incoming ids, and to the incoming keys themselves if they are small enough to broadcast.
    """
    key_cols = stored_keys.columns
    incoming_keys = LookupTable(incoming.select(*key_cols).distinct(), *key_cols)
    if incoming_keys.is_broadcast:
        return incoming.join(
            broadcast(incoming_keys.match(stored_keys).distinct()), key_cols, "anti"
        )
    new_keys = incoming_keys.rows.join(
        incoming_keys.within_range(stored_keys).distinct(), key_cols, "anti"
    )
    return _filter_by_keys(incoming, LookupTable(new_keys, *key_cols))


def _filter_by_keys(df: DataFrame, keys: LookupTable) -> DataFrame:
    """Keep rows matching ``keys``. Integer ids too large to broadcast are packed into a bitmap."""
    key, *other_keys = keys.keys
    if (
        keys.is_broadcast
        or other_keys
        or not isinstance(df.schema[key].dataType, IntegralType)
    ):
        return keys.match(df)
    word_index = shiftright(key, 6).alias("_word")
    bit_mask = expr(f"shiftleft(1L, int(`{key}` & 63))")
    bitmap = LookupTable(
        keys.rows.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits")), "_word"
    )
    if not bitmap.is_broadcast:
        return keys.match(df)
    candidates = bitmap.match(keys.within_range(df).select("*", word_index))
    return candidates.filter(col("_bits").bitwiseAND(bit_mask) != 0).select(
        key, *df.drop(key).columns
    )


def _deduplicate_by_key(
    copies: DataFrame,
    key: Sequence[str],
    order: str,
    agg_func: Callable[[Column, str], Column],
) -> DataFrame:
    payload = struct(*(column for column in copies.columns if column not in key))
    return (
        copies.groupBy(*key)
        .agg(agg_func(payload, order).alias("copy"))
        .select(*key, "copy.*")
    )
