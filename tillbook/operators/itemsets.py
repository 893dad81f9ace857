"""Exact frequent itemset mining.

MLlib's FP-growth has no limit on itemset size, so a few repeated large baskets would make it
enumerate all of their subsets. This module mines level by level and stops at a maximum size.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from tillbook.operators.lookup import LookupTable
from tillbook.operators.ordering import top_n_per_group, add_ordered_id
from tillbook.session import materialize, materialize_as_table

_LARGE_BASKET_THRESHOLD = 256


class Baskets:
    """``(basket, item)`` rows, filtered to the items found in at least ``min_support`` baskets.

    Items are encoded as integers in ascending order of support. Itemsets list their rarest item
    first, so best sellers come last rather than forming a prefix.
    """

    def __init__(
        self,
        basket_items: DataFrame,
        min_support: int,
        large_basket_threshold: int = _LARGE_BASKET_THRESHOLD,
    ):
        self._min_support = min_support
        self._large_basket = large_basket_threshold
        self._contents = materialize(basket_items.toDF("basket", "item").distinct())
        frequent_items = self._frequent(self._contents, "item")
        self._items = add_ordered_id(frequent_items, "code", "support", "item")
        item_codes = LookupTable(self._items.select("item", "code"), "item")
        self._members = materialize(
            item_codes.match(self._contents).select("basket", "code")
        )

    def count(self) -> int:
        """Return the number of baskets, including those without a frequent item."""
        return self._contents.select("basket").distinct().count()

    def frequent_sets(self, max_size: int) -> DataFrame:
        """Return every frequent itemset of two to ``max_size`` items, with its ``support``.

        ``items`` is an array of ``(item, support)`` structs, sorted by item.
        """
        levels = [materialize(self._frequent_pairs())]
        if max_size > 2:
            levels += self._larger_levels(levels[0], max_size)
        itemsets = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), levels
        )

        item_lookup = LookupTable(
            self._items.selectExpr("code", "struct(item, support) AS item"), "code"
        )
        code_cols = _code_column_names(max_size)
        for code_col in code_cols:
            decoded = item_lookup.attach(itemsets.withColumnRenamed(code_col, "code"))
            itemsets = decoded.drop("code").withColumnRenamed("item", code_col)
        sorted_items = sort_array(array_compact(array(*code_cols)))
        return itemsets.select(sorted_items.alias("items"), "support")

    def _frequent(self, occurrences: DataFrame, *columns: str) -> DataFrame:
        support_counts = occurrences.groupBy(*columns).agg(
            F.count("*").alias("support")
        )
        return support_counts.filter(col("support") >= self._min_support)

    def _frequent_pairs(self) -> DataFrame:
        """Count frequent pairs without a full self-join of large baskets.

        Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each item skips up to
        ``min_support - 1`` of its largest baskets (``sat_out``), and a pair is not generated in a
        basket that both items skip. A frequent pair is still generated at least once, and the
        skipped baskets are added to its count afterwards. The remaining join on large baskets is
        salted into buckets of bounded size.
        """
        members = self._with_sat_out_baskets()
        in_prefix = ~array_contains("sat_out", col("basket"))
        salt_count = coalesce(ceil(col("size") / self._large_basket), lit(1))
        prefix_items = members.filter(in_prefix).select(
            "basket",
            explode(sequence(lit(0), salt_count - 1)).alias("piece"),
            col("code").alias("seeker"),
            col("sat_out").alias("seeker_sat_out"),
        )
        salted_items = members.withColumn("piece", pmod(xxhash64("code"), salt_count))
        shared_skip_count = F.size(array_intersect("seeker_sat_out", "sat_out"))
        return (
            prefix_items.join(salted_items.hint("merge"), ["basket", "piece"])
            .filter((col("seeker") < col("code")) | ~in_prefix)
            .groupBy(least("seeker", "code"), greatest("seeker", "code"))
            .agg(F.count("*") + F.max(shared_skip_count))
            .toDF(*_code_column_names(2), "support")
            .filter(col("support") >= self._min_support)
        )

    def _with_sat_out_baskets(self) -> DataFrame:
        """Add the basket ``size`` (null unless large) and each item's skipped baskets (``sat_out``)."""
        basket_sizes = self._members.groupBy("basket").agg(F.count("*").alias("size"))
        large_baskets = LookupTable(
            basket_sizes.filter(col("size") > self._large_basket), "basket"
        )
        largest_per_item = top_n_per_group(
            large_baskets.match(self._members),
            "code",
            self._min_support - 1,
            desc("size"),
            "basket",
        )
        skipped_baskets = largest_per_item.groupBy("code").agg(
            collect_list("basket").alias("sat_out")
        )
        members = LookupTable(skipped_baskets, "code").attach(
            large_baskets.attach(self._members)
        )
        return members.withColumn("sat_out", coalesce("sat_out", array()))

    def _larger_levels(self, pairs: DataFrame, max_size: int) -> list[DataFrame]:
        """Return the frequent itemsets of three to ``max_size`` items, one DataFrame per size.

        Each occurrence of a frequent itemset is extended with the later items in its basket, so the
        cost scales with the subsets that actually occur, not with every candidate that the frequent
        pairs would allow.
        """
        pair_lookup = LookupTable(pairs.drop("support").toDF("last", "code"), "last")
        pair_codes = pairs.select(explode(array(*_code_column_names(2))).alias("code"))
        paired_items = LookupTable(pair_codes.distinct(), "code")
        members = paired_items.match(self._members)
        basket_sizes = members.groupBy("basket").count()
        large_baskets = LookupTable(
            basket_sizes.filter(col("count") > self._large_basket).drop("count"),
            "basket",
        )
        large_basket_items = materialize(
            large_baskets.match(members).select("basket", "code")
        )
        small_baskets = large_baskets.exclude(members).groupBy("basket")
        small_basket_items = small_baskets.agg(
            sort_array(collect_list("code")).alias("later")
        )

        def generate_candidates(
            occurrences: DataFrame, code_cols: list[str]
        ) -> DataFrame:
            # Large baskets are never collected into one row; join on the last item's pairs instead.
            large_occurrences = occurrences.filter(isnull("later")).withColumn(
                "last", col(code_cols[-2])
            )
            matches = pair_lookup.match(large_occurrences).join(
                large_basket_items, ["basket", "code"], "semi"
            )
            large_candidates = matches.drop("last").withColumnRenamed(
                "code", code_cols[-1]
            )
            return _extend_itemsets(occurrences, code_cols[-1]).unionByName(
                large_candidates
            )

        singletons = _extend_itemsets(small_basket_items, "code_0").unionByName(
            large_basket_items.toDF("basket", "code_0"), allowMissingColumns=True
        )
        candidates = generate_candidates(materialize(singletons), _code_column_names(2))
        levels = [pairs]
        for size in range(3, max_size + 1):
            frequent_prefixes = LookupTable(
                levels[-1].drop("support"), *_code_column_names(size - 1)
            )
            candidates = generate_candidates(
                materialize_as_table(frequent_prefixes.match(candidates)),
                _code_column_names(size),
            )
            levels.append(
                materialize_as_table(
                    self._frequent(candidates, *_code_column_names(size))
                )
            )
        return levels[1:]


def _extend_itemsets(occurrences: DataFrame, code_col: str) -> DataFrame:
    """Explode ``later`` into ``code_col``, leaving only the subsequent items in ``later``."""
    exploded = occurrences.select("*", posexplode("later").alias("position", code_col))
    remaining_items = F.slice("later", col("position") + 2, F.size("later"))
    return exploded.withColumn("later", remaining_items).drop("position")


def _code_column_names(size: int) -> list[str]:
    return [f"code_{i}" for i in range(size)]
