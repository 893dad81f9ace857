import itertools
import random
from collections import Counter

import pytest

from tillbook.operators.itemsets import Baskets


def collect_frequent_itemsets(baskets, max_size):
    return {
        tuple(member.item for member in row["items"]): row.support
        for row in baskets.frequent_sets(max_size).collect()
    }


@pytest.mark.parametrize(
    ("min_support", "large_basket"), [(1, 4), (3, 1), (4, 5), (4, 256)]
)
def test_frequent_itemsets_match_brute_force(spark, min_support, large_basket):
    rng = random.Random(min_support)
    transactions = [
        rng.sample(range(20), rng.choice([1, 2, 3, 4, 6, 13])) for _ in range(40)
    ]
    subset_counts = Counter(
        subset
        for items in transactions
        for size in (2, 3, 4)
        for subset in itertools.combinations(sorted(items), size)
    )
    rows = [
        (basket, item)
        for basket, items in enumerate(transactions)
        for item in items * 2
    ]

    baskets = Baskets(spark.createDataFrame(rows), min_support, large_basket)

    assert collect_frequent_itemsets(baskets, 4) == {
        s: n for s, n in subset_counts.items() if n >= min_support
    }
    assert baskets.count() == 40


def test_counts_large_baskets_without_enumerating_pairs(spark):
    # Two baskets contain all 60,000 items, which would generate 3.6 billion pairs. Each item also
    # appears in a third basket of its own, except for items 0 and 1, which share one.
    basket_items_df = spark.range(60_000).selectExpr(
        "explode(array(-1, -2, greatest(id, 1))) AS basket", "id AS item"
    )

    assert collect_frequent_itemsets(Baskets(basket_items_df, min_support=3), 3) == {
        (0, 1): 3
    }


def test_generates_candidates_only_from_observed_itemsets(spark, monkeypatch):
    # Nearly all 11,175 pairs are frequent, which would allow half a million candidate triples.
    rng = random.Random(0)
    counts_by_size = {}
    original_frequent = Baskets._frequent
    rows = [
        (basket, item) for basket in range(30_000) for item in rng.sample(range(150), 4)
    ]

    def frequent_spy(baskets, occurrences, *columns):
        counts_by_size[len(columns)] = occurrences.count()
        return original_frequent(baskets, occurrences, *columns)

    monkeypatch.setattr(Baskets, "_frequent", frequent_spy)

    assert (
        Baskets(spark.createDataFrame(rows), min_support=8).frequent_sets(4).count()
        > 10_000
    )
    assert counts_by_size[3] <= 4 * 30_000
    assert counts_by_size[4] <= 30_000
