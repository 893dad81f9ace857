"""Tests for fuzzy name matching against a brute-force reference. The typos are synthetic."""

import random
from collections import Counter

import pytest

from tests.comparison import rows
from tillbook.operators.edit_distance import find_nearest_names
from tillbook.plans import quality
from tillbook.sources.tables import read_table


def reference_edit_distance(a, b):
    if abs(len(a) - len(b)) > 2:
        return 3
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def brute_force_matches(queries, candidates):
    best = {
        query: min((reference_edit_distance(query, name), name) for name in candidates)
        for query in queries
    }
    return sorted(
        (query, name, distance)
        for query, (distance, name) in best.items()
        if distance <= 2
    )


def add_typos(name, rng):
    for _ in range(rng.randint(1, 3)):
        pos = rng.randint(0, len(name))
        inserted = rng.choice(["", "1", "é", "\U0001f50c"])
        num_deleted = rng.randint(0, 1)
        name = name[:pos] + inserted + name[pos + num_deleted :]
    return name


@pytest.mark.parametrize("crowded_block", [2, 32])
def test_nearest_names_match_brute_force_across_block_size_thresholds(
    spark, crowded_block
):
    rng = random.Random(crowded_block)
    candidates = {
        *(
            "".join(rng.choices("aé\U0001f50c", k=length))
            for length in [*range(14), 700] * 3
        ),
        *(f"CABLE USB-C MODEL {rng.randrange(10_000):04d}" for _ in range(120)),
    }
    queries = {add_typos(name, rng) for name in sorted(candidates) * 2}

    dfs = (
        spark.createDataFrame([(name,) for name in names])
        for names in (queries, candidates)
    )

    assert rows(find_nearest_names(*dfs, crowded_block)) == brute_force_matches(
        queries, candidates
    )


def test_fuzzy_matches_all_unmatched_names_close_to_a_catalog_name(spark, small_shop):
    catalog_names = {
        name for (name,) in rows(read_table(spark, small_shop, "catalog_items"), "name")
    }
    purchases_df = read_table(spark, small_shop, "purchase_history")
    purchase_counts = Counter(name for (name,) in rows(purchases_df, "nombre"))
    expected = brute_force_matches(
        purchase_counts.keys() - catalog_names - {None}, catalog_names - {None}
    )

    matches = rows(quality.fuzzy_catalog_match(spark, small_shop))

    assert matches == [(*match, purchase_counts[match[0]]) for match in expected]
    assert matches
