import random

import pytest

from tests.comparison import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, lowercase_words, generate_text
from tillbook.llm import queries
from tillbook.llm.repeated_lines import remove_repeated_units

# All texts in this module are synthetic.
FOOTER = "This notice stands at the foot of évery page."
MENU_LINES = [f"Dish {n} comes with rice." for n in range(12)]


def run_unit_dedup(spark, records, *options):
    return rows(
        remove_repeated_units(documents(spark, records), *options), "doc_id", "text"
    )


def test_line_dedup_matches_sequential_reference(spark, as_if_large):
    rng = random.Random(1)
    lines = [*generate_text("lines", 3_000).split("\n"), "", "--", *[FOOTER] * 30]
    formatters = str, str.upper, lambda line: line.replace(" ", " ; ")
    texts = [
        "\n".join(map(rng.choice(formatters), rng.sample(lines, 5))) for _ in range(60)
    ]
    texts.append(f"{generate_text('long', 100_000)}\n{FOOTER}")

    actual = rows(
        remove_repeated_units(documents(spark, enumerate(texts)), min_chars=0)
    )

    seen = set()
    for text, (_, remaining, n_chars, n_removed, n_spans, spans) in zip(
        texts, actual, strict=True
    ):
        expected = ""
        for line in text.splitlines(keepends=True):
            words = tuple(lowercase_words(line))
            expected += "" if words and words in seen else line
            seen.add(words)
        removed = {pos for start, end in spans for pos in range(start, end)}
        assert (
            remaining
            == expected
            == "".join(c for pos, c in enumerate(text) if pos not in removed)
        )
        assert (n_chars, n_removed, n_spans) == (len(text), len(removed), len(spans))


def test_sentence_dedup_removes_passage_within_line(spark):
    records = [
        (1, f"Well. {FOOTER} Yes. So it goes."),
        (
            2,
            f"Own words. {FOOTER} Yes. More of them.\nWell.\nMine.\n{FOOTER}\nEnd. {FOOTER}\nBye",
        ),
    ]

    assert run_unit_dedup(spark, records, ("line", "sentence")) == [
        records[0],
        (2, "Own words. More of them.\nWell.\nMine.\nEnd. \nBye"),
    ]


def test_query_removes_sixty_word_passage_of_short_lines(spark, tmp_path):
    menu = "\n".join(MENU_LINES)
    records = [
        (1, menu),
        (2, f"Lunch\n{menu}\nEnjoy"),
        (3, f"Dinner\n{MENU_LINES[0]}\nBye"),
    ]
    documents(spark, records).write.parquet(f"{tmp_path}/documents.parquet")

    actual = rows(
        queries.repeated_lines(spark, str(tmp_path)), "doc_id", "text", "n_spans"
    )

    assert actual == [(1, menu, 0), (2, "Lunch\nEnjoy", 1), (3, "Dinner\nBye", 1)]


@pytest.mark.parametrize("unit, end", [("line", "\n"), ("paragraph", "\n\n")])
def test_removes_duplicate_lines_and_paragraphs_of_any_length(spark, unit, end):
    records = [(1, f"Home{end}a{end}Home"), (2, f"b{end}HOME!{end}c")]

    assert run_unit_dedup(spark, records, (unit,)) == [
        (1, f"Home{end}a{end}"),
        (2, f"b{end}c"),
    ]


def test_removes_short_sentences_only_in_runs_of_at_least_forty_chars(spark):
    passage = "One is here. Two is here. Six is there."
    records = [(1, f"A. {passage} B."), (2, f"C. {passage} D."), (3, f"E. {passage}")]

    assert len(passage) == 39
    assert run_unit_dedup(spark, records, ("line", "sentence")) == [
        records[0],
        (2, "C. D."),
        records[2],
    ]


@pytest.mark.parametrize("gap", ["\n", "\n\n--\n"])
def test_sentence_run_spans_line_breaks(spark, gap):
    passage = gap.join(MENU_LINES[:2])
    records = [(1, passage), (2, f"Own words. {passage} More of them.")]

    assert run_unit_dedup(spark, records, ("line", "sentence")) == [
        records[0],
        (2, f"Own words. {gap}More of them."),
    ]


def test_removes_short_line_only_if_previously_seen_as_full_line(spark, as_if_large):
    records = [
        (1, "Well. Yes. So it goes."),
        (2, "Well.\nMine."),
        (3, "Well.\nYes. Ours."),
    ]

    assert run_unit_dedup(spark, records, ("line", "sentence")) == [
        *records[:2],
        (3, "Yes. Ours."),
    ]


def test_paragraph_dedup_removes_only_whole_paragraphs(spark):
    records = [(1, "a\nb\n\nc"), (2, "x\r\n\r\nA B\r\n\r\na\nc")]

    assert run_unit_dedup(spark, records, ("paragraph",), 0) == [
        records[0],
        (2, "x\r\n\r\na\nc"),
    ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    records = [
        (None, FOOTER),
        (1, FOOTER),
        (1, FOOTER),
        (2, FOOTER * 2),
        (2, FOOTER.upper() * 2),
    ]

    actual = run_unit_dedup(spark, [*records, *enumerate(EDGE_CASE_TEXTS, 10)])

    assert actual[:4] == [(None, ""), (1, FOOTER), (1, FOOTER), (2, "")]
    assert actual[4] in records[3:]
    assert actual[5:] == [(n, text or "") for n, text in enumerate(EDGE_CASE_TEXTS, 10)]


def test_handles_empty_input_and_rejects_unknown_unit(spark):
    assert run_unit_dedup(spark, []) == []
    with pytest.raises(ValueError):
        run_unit_dedup(spark, [], ("page",))
