import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lower

from tests.comparison import get_physical_plan, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tillbook.llm.bloom import MAX_WORDS, bloom_anti_join, build_duplicate_filter
from tillbook.llm.exact_copies import drop_exact_duplicates, mark_exact_duplicates

LONG_TEXT = generate_text("long", 100_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "a"),
    (3, "a"),
    (None, "a"),
    (None, "b"),
    (4, "A"),
    (-5, "A"),
]


@pytest.mark.parametrize("filter_words", [1, MAX_WORDS])
def test_duplicates_match_group_by_even_with_saturated_bloom_filter(
    spark, as_if_large, filter_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        LONG_TEXT,
        LONG_TEXT + ".",
        *(generate_text(n % 70, 5) for n in range(100)),
    ]
    texts += ["a third of all rows"] * 60
    counts = Counter(text or "" for text in texts)
    max_ids = {t or "": n for n, t in enumerate(texts)}

    marked_df = mark_exact_duplicates(
        documents(spark, enumerate(texts)), filter_words=filter_words
    )

    assert rows(marked_df) == [
        (
            n,
            max_ids[text],
            counts[text],
            n == max_ids[text],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for n, text in enumerate(text or "" for text in texts)
    ]


def test_marks_nulls_and_duplicate_rows(spark):
    marked_df = mark_exact_duplicates(documents(spark, EDGE_CASE_ROWS))

    assert rows(marked_df.drop("text_sha256")) == [
        (None, None, 1, True),
        (None, 3, 3, False),
        (-5, 4, 2, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 3, True),
        (3, 3, 3, True),
        (4, 4, 2, True),
    ]


def test_keeps_one_row_per_text_with_all_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)

    largest_id_df = drop_exact_duplicates(docs)
    smallest_id_df = drop_exact_duplicates(docs, keep="smallest", normalize=lower)

    assert largest_id_df.dtypes == docs.dtypes
    assert rows(largest_id_df, "doc_id", "text") == [
        (None, "b"),
        (2, ""),
        (3, "a"),
        (4, "A"),
    ]
    assert rows(smallest_id_df, "doc_id", "text") == [(None, "b"), (-5, "A"), (1, None)]
    assert set(rows(largest_id_df, "row", "hash")) == {("row", None)}


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).count() == 0
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_bloom_filter_has_low_false_positive_rate(spark):
    keys_df = spark.range(20_000).union(spark.range(500))

    candidates_df, unique_df = build_duplicate_filter(keys_df, col("id")).split(
        keys_df, col("id")
    )

    assert candidates_df.filter("id < 500").count() == 1_000
    assert candidates_df.filter("id >= 500").count() < 200
    assert "hashpartitioning" not in get_physical_plan(unique_df)


def test_bloom_anti_join_is_exact(spark, as_if_large):
    unmatched_df = bloom_anti_join(
        spark.range(3_000), col("id"), spark.range(0, 9_000, 3)
    )

    assert rows(unmatched_df) == [(n,) for n in range(3_000) if n % 3]
