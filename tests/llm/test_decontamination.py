import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    lowercase_words,
    generate_text,
)
from tillbook.llm.decontamination import (
    PieceIndex,
    find_best_match_end,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)

BENCHMARK_ITEM = " ".join(lowercase_words(generate_text("item", 20)))
OTHER_BENCHMARK_ITEM = generate_text("other item", 90)


def reference_best_match(pattern, text) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


def items(spark, data):
    return spark.createDataFrame(data, "item_id long, text string")


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_best_match_end(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize("error_rate", [0, 0.1, 0.25, 0.5])
def test_finds_all_matches_within_error_rate(error_rate):
    rng = random.Random(error_rate)

    def random_text(max_words: int) -> str:
        return " ".join(rng.choices(["la", "le", "lo"], k=rng.randint(0, max_words)))

    item_texts = [random_text(16) for _ in range(25)]
    texts = [random_text(60) for _ in range(40)]
    index = PieceIndex(
        pa.record_batch({"item_id": range(25), "text": item_texts}), error_rate
    )

    leaks = index.search(pa.array(texts))

    assert {leak[:3] for leak in leaks} == {
        (row, item, edits)
        for row, text in enumerate(texts)
        for item, words in enumerate(map(str.split, item_texts))
        if words
        and (edits := reference_best_match(words, text.split())[0])
        <= error_rate * len(words)
    }
    for row, item, edits, start, end in leaks:
        assert (
            reference_best_match(
                item_texts[item].split(), texts[row][start:end].split()
            )[0]
            == edits
        )


def test_detects_edited_and_reformatted_items_at_any_position(spark, as_if_large):
    long_text = generate_text("long", 200_000)
    data = [
        (None, BENCHMARK_ITEM),
        (1, f"Voilà: {BENCHMARK_ITEM.upper().replace(' ', ',  ')}!"),
        (2, f"{long_text} {BENCHMARK_ITEM}"),
        (3, f"{replace_random_words(OTHER_BENCHMARK_ITEM, 3, 0)} {BENCHMARK_ITEM}"),
        (4, replace_random_words(BENCHMARK_ITEM, 4, 1)),
        (4, replace_random_words(BENCHMARK_ITEM, 4, 1)),
        (4, "the same id with a clean text"),
        (5, replace_random_words(BENCHMARK_ITEM, 5, 2)),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs = documents(spark, data)
    benchmark_df = items(
        spark,
        [
            (7, BENCHMARK_ITEM),
            (7, BENCHMARK_ITEM),
            (None, OTHER_BENCHMARK_ITEM),
            (8, None),
            (9, " ?! "),
        ],
    )

    flagged_df = flag_contaminated(docs, benchmark_df)
    clean_df = drop_contaminated(docs, benchmark_df)

    assert rows(
        flagged_df.filter("contaminated"), "doc_id", "n_items", "item_id", "edits"
    ) == [
        (None, 1, 7, 0),
        (1, 1, 7, 0),
        (2, 1, 7, 0),
        (3, 2, 7, 0),
        (4, 1, 7, 4),
        (4, 1, 7, 4),
    ]
    assert rows(flagged_df.filter("doc_id = 2"), "start", "end") == [
        (len(long_text) + 1, len(data[2][1]))
    ]
    assert flagged_df.count() == len(data)
    assert clean_df.dtypes == docs.dtypes
    assert rows(clean_df, "doc_id", "text") == data[6:]


def test_searches_large_benchmark_in_blocks(spark):
    data = [(n, generate_text(n, 25)) for n in range(12)]

    leaks_df = find_leaks(documents(spark, data), items(spark, data), block_bytes=700)

    assert rows(leaks_df, "doc_id", "item_id") == [(n, n) for n in range(12)]


def test_handles_empty_input(spark):
    assert (
        flag_contaminated(
            documents(spark, []), items(spark, [(1, BENCHMARK_ITEM)])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEM)]), items(spark, [])
        ).count()
        == 1
    )
