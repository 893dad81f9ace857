import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    id_sort_key,
    documents,
    replace_random_words,
    generate_text,
)
from tillbook.llm.repeated_spans import remove_repeated_spans
from tillbook.llm.suffix_arrays import build_lcp_array, build_suffix_array


def brute_force_span_dedup(records, width):
    first_doc_ids = {}
    for doc_id, text in sorted(
        ((n, (text or "").encode()) for n, text in records), key=id_sort_key
    ):
        removed_mask = bytearray(len(text))
        for pos in range(len(text) - width + 1):
            if first_doc_ids.setdefault(text[pos : pos + width], doc_id) != doc_id:
                removed_mask[pos : pos + width] = b"\x01" * width
        spans = [match.span() for match in re.finditer(b"\x01+", removed_mask)]
        remaining = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield doc_id, len(text), sum(removed_mask), len(spans), remaining, spans


def assert_matches_brute_force(spark, records, width, **options):
    actual = rows(remove_repeated_spans(documents(spark, records), width, **options))
    expected = sorted(
        brute_force_span_dedup(records, width),
        key=lambda row: (row[0] is not None, row),
    )
    assert actual == expected


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=60),
    st.integers(1, 6),
    st.integers(1, 70),
)
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repeats, max_lcp):
    content = bytes(pattern * repeats)
    text = np.frombuffer(content, np.uint8)
    suffixes = sorted(content[pos:] for pos in range(len(content)))

    suffix_array, rank = build_suffix_array(text)

    assert [content[pos:] for pos in suffix_array] == suffixes
    assert build_lcp_array(text, suffix_array, rank, max_lcp).tolist() == [
        min(len(os.path.commonprefix(pair)), max_lcp)
        for pair in zip([b"", *suffixes], suffixes)
    ]


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 3000}, {"shard_bytes": 3000, "crowd": 3}]
)
def test_injected_duplicate_spans_match_brute_force(spark, as_if_large, options):
    rng = random.Random(1)
    passage = generate_text("passage", 80)
    texts = [generate_text(n % 50, 60) for n in range(60)] + [
        replace_random_words(passage, 3, n) for n in range(20)
    ]
    for n in range(60):
        start = rng.randrange(40)
        texts.append(
            generate_text(-n, 9)
            + passage[start : start + rng.randint(45, 70)]
            + generate_text(n, 3)
        )
    rng.shuffle(texts)

    assert_matches_brute_force(spark, list(enumerate(texts, -20)), 50, **options)


@pytest.mark.parametrize("width", [1, 7, 18])
def test_binary_alphabet_matches_brute_force_across_widths(spark, width):
    rng = random.Random(width)
    texts = [
        "".join(rng.choices("a\x00", [4, 1], k=rng.randrange(90))) for _ in range(80)
    ]

    assert_matches_brute_force(
        spark, list(enumerate(texts)), width, shard_bytes=600, crowd=20
    )


def test_edge_case_rows_match_brute_force(spark):
    long_text = generate_text("long", 30_000)
    shared_text = generate_text("shared", 30)
    records = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, shared_text),
        (None, "-" * 60),
        (None, "-" * 70),
    ]
    records += [
        (40, shared_text),
        (40, shared_text),
        (40, shared_text + "!"),
        (41, shared_text * 3),
    ]
    records += [
        (50, long_text),
        (51, f"new {long_text[100:]}"),
        (52, "=" * 70_000),
        (53, "=" * 50),
    ]

    assert_matches_brute_force(spark, records, 50)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0
