"""Approximate aggregations using mergeable sketches, whose size is bounded for any row count."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
    year,
)

from tillbook.functions.amounts import sum_or_zero
from tillbook.functions.dates import truncate_to_month
from tillbook.operators.rows import filter_not_null

_HLL_PRECISION = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 2_000
_NUM_MERGE_GROUPS = 1_000


def estimate_distinct_clients(sales: DataFrame) -> DataFrame:
    """Estimate distinct clients per product and year, plus an all-years row with a null ``year``.

    Uses HyperLogLog with a standard error of 0.8%. The all-years row merges the yearly sketches.
    """
    # Hash the client name because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("cliente"), _HLL_PRECISION)
    return (
        filter_not_null(sales, "nombre", "cliente", "fecha")
        .groupBy("nombre", year("fecha").alias("year"))
        .agg(count("*").alias("line_count"), sketch.alias("sketch"))
        .groupingSets([["nombre", "year"], ["nombre"]], "nombre", "year")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("clients"),
        )
    )


def estimate_ticket_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 of invoice value, with a rank error of at most 0.05%."""
    quantiles = percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_not_null(sales, "fecha", "total")
        .groupBy("id", "fecha")
        .agg(sum_or_zero("total").alias("value"))
        .groupBy(truncate_to_month("fecha"))
        .agg(
            count("*").alias("tickets"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def estimate_frequent_products(sales: DataFrame, share: float) -> DataFrame:
    """Return every product on at least ``share`` of the lines, and none below ``share / 2``.

    A frequent-items sketch with k counters has an error of at most 3.5 / k of its row count. Each
    task builds one, and they are merged in two stages so that no single task receives them all.
    """
    num_counters = lit(math.ceil(16 / share))
    num_candidates = lit(math.ceil(2 / share))
    sketch = call_function("approx_top_k_accumulate", "nombre", num_counters)
    merged_sketch = call_function("approx_top_k_combine", "sketch", num_counters)
    top_k = call_function("approx_top_k_estimate", merged_sketch, num_candidates)
    return (
        filter_not_null(sales, "nombre")
        .select(
            "nombre", pmod(spark_partition_id(), lit(_NUM_MERGE_GROUPS)).alias("group")
        )
        .groupBy("group")
        .agg(sketch.alias("sketch"), count("*").alias("lines"))
        # Group by a constant: without a grouping key, empty partitions would emit an invalid sketch.
        .groupBy(lit("all"))
        .agg(top_k.alias("top"), F.sum("lines").alias("all_lines"))
        .select(inline("top").alias("nombre", "estimated_lines"), "all_lines")
        .filter(col("estimated_lines") >= 0.75 * share * col("all_lines"))
    )
