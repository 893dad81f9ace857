"""Skew-aware joins for data where one key, such as a best-selling product, dominates the rows."""

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, IntegralType, StringType

from tillbook.session import materialize

_NUM_KEY_BUCKETS = 1 << 16
# Salted keys are hash-partitioned, so balancing the load takes many salts per partition.
_SALTS_PER_PARTITION = 16
_MIN_FACTS_PER_SALT = 100
_FIXED_BYTES_PER_FIELD = 16
_BYTE_UNITS = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}


class LookupTable:
    """A lookup table with few rows per key, for joining to fact tables that may be skewed.

    The table is materialized once and its size is estimated. If it fits within the session's
    ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast and the fact table is not shuffled.
    Otherwise a shuffle join is used and hot keys are salted in proportion to their frequency,
    which costs one extra pass over the fact table's join keys. Null keys never match.
    """

    def __init__(self, df: DataFrame, *keys: str):
        self.keys = list(keys)
        self.rows = materialize(df)
        id_keys = [
            key for key in keys if isinstance(df.schema[key].dataType, IntegralType)
        ]
        self.size_in_bytes, *ranges = self.rows.agg(
            zeroifnull(F.sum(_estimate_row_bytes(df))),
            *(array(F.min(key), F.max(key)) for key in id_keys),
        ).first()
        self._id_ranges = dict(zip(id_keys, ranges))

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.size_in_bytes == 0

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is small enough for a broadcast join."""
        return self.is_empty or self.size_in_bytes <= _get_broadcast_threshold(
            self.rows.sparkSession
        )

    def within_range(self, fact_df: DataFrame) -> DataFrame:
        """Filter fact rows to the min/max range of each integer key, enabling file skipping."""
        for key, (min_id, max_id) in self._id_ranges.items():
            fact_df = fact_df.filter(col(key).between(min_id, max_id))
        return fact_df

    def attach(self, fact_df: DataFrame) -> DataFrame:
        """Left join the lookup table to the fact rows; unmatched rows get null lookup columns."""
        return self._join(fact_df, "left")

    def match(self, fact_df: DataFrame) -> DataFrame:
        """Inner join the fact rows with the lookup table."""
        return self._join(self.within_range(fact_df), "inner")

    def exclude(self, fact_df: DataFrame) -> DataFrame:
        """Return the fact rows whose key is not in the lookup table (anti join)."""
        return self._join(fact_df, "anti")

    def _join(self, fact_df: DataFrame, how: str) -> DataFrame:
        if self.is_broadcast:
            return fact_df.join(broadcast(self.rows), self.keys, how)
        return _salted_join(fact_df, self.rows, self.keys, how)


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    salt_count = compute_salt_count(fact_df, *keys)
    # Hashing the partition id spreads out duplicate rows too. Unlike a random or position-based
    # salt, it is deterministic across task retries.
    salt = pmod(xxhash64(spark_partition_id(), *fact_df.columns), salt_count)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    ).hint("merge")
    return (
        fact_df.withColumn("_salt", salt)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def preaggregate_skewed_keys(
    fact_df: DataFrame, salt_count: Column, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate`` to rows with a ``salt_count`` above 1 and pass the rest through.

    An aggregation after a repartition needs no extra shuffle, but gets no map-side combine.
    Pre-aggregating the hot keys before the shuffle keeps them from overloading their tasks.
    """
    return fact_df.filter(salt_count == 1).unionByName(
        aggregate(fact_df.filter(salt_count > 1))
    )


def compute_salt_count(fact_df: DataFrame, *keys: str) -> Column:
    """Return the number of salts for each row's key, from row counts in fixed hash buckets.

    Each salt replicates the key's lookup rows, so keys with only a few fact rows are not salted.
    """
    bucket_expr = (
        f"pmod(xxhash64({', '.join(f'`{key}`' for key in keys)}), {_NUM_KEY_BUCKETS})"
    )
    histogram = fact_df.groupBy(expr(bucket_expr)).count().toArrow()
    bucket_ids, row_counts = (column.to_numpy() for column in histogram.columns)
    num_partitions = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_salts = min(num_partitions * _SALTS_PER_PARTITION, _NUM_KEY_BUCKETS // 2)
    rows_per_salt = max(row_counts.sum() / total_salts, _MIN_FACTS_PER_SALT)
    # Round up to powers of two to limit the number of CASE branches.
    salt_counts = (2 ** np.ceil(np.log2(row_counts / rows_per_salt))).astype(int)
    when_clauses = " ".join(
        f"WHEN {bucket_expr} IN ({', '.join(map(str, bucket_ids[salt_counts == salt_count]))}) THEN {salt_count}"
        for salt_count in sorted(set(salt_counts[salt_counts > 1]))
    )
    return expr(f"CASE {when_clauses} ELSE 1 END" if when_clauses else "1")


def _estimate_row_bytes(df: DataFrame) -> Column:
    variable_sizes = [
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in df.schema
        if isinstance(field.dataType, StringType)
        or not isinstance(field.dataType, AtomicType)
    ]
    return sum(variable_sizes, lit(_FIXED_BYTES_PER_FIELD * len(df.columns)))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)i?b?", setting).groups()
    return int(number) * _BYTE_UNITS[unit]
