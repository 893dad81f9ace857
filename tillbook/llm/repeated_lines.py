"""Hash-based deduplication of paragraphs, lines or sentences.

Each unit is normalized to its lowercase words and hashed, and the digests are grouped across the
whole corpus. The first occurrence, ordered by document id and then by offset, is kept.
"""

import functools
from collections.abc import Sequence
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, struct, when, xxhash64

from tillbook.llm.arrays import GOLDEN_GAMMA, run_start_mask
from tillbook.llm.bloom import build_key_filter
from tillbook.llm.corpus import (
    id_rank,
    select_id_and_text,
    checkpoint_and_clean_shuffles,
)
from tillbook.llm.tasks import map_slices
from tillbook.llm.words import Words, polynomial_range_hashes, split_words
from tillbook.operators.lookup import LookupTable
from tillbook.session import materialize

Unit = Literal["paragraph", "line", "sentence"]

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_DIGEST_BASES = GOLDEN_GAMMA, GOLDEN_GAMMA + np.uint64(0x5851F42D4C957F2E)
_ROW_KEY_COLUMNS = ["rank", "text_hash"]
_UNIT_SCHEMA = (
    "rank long, text_hash long, start int, end int, whole boolean,"
    " digest_high long, digest_low long"
)
_RESULT_SCHEMA = (
    "doc_id long, text string, n_chars long, n_removed long, n_spans long,"
    " spans array<struct<start: int, end: int>>"
)


def remove_repeated_units(
    docs: DataFrame, units: Sequence[Unit] = ("line",), min_chars: int = 40
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text`` and removal statistics.

    ``spans`` are the maximal removed ranges, as zero-based character offsets into the original
    text. ``n_chars`` is the original length, and ``n_removed`` and ``n_spans`` are the total length
    and number of the spans.

    A paragraph includes its terminating empty line, and a line includes its line break. Sentences
    split a line after ``.``, ``!`` or ``?`` followed by a space, which detects text pasted into the
    middle of a line. Several unit types can be hashed at once.

    Duplicates of a whole line or paragraph are removed regardless of length. Short sentences repeat
    by chance, so a sentence, or a line previously seen only as a sentence, is removed only as part
    of a run of duplicates totaling at least ``min_chars`` characters. Runs continue across line
    breaks and other units that contain no words.

    Units with no words are always kept, and null text is returned as an empty string. Duplicates
    within a document are removed too. Rows with a null id rank last, rows with the same id are
    ordered by text hash, and rows with the same id and text count as one and get the same result.
    """
    if not units or not set(units) <= _BOUNDARY_FINDERS.keys():
        raise ValueError(f"units must be among {', '.join(_BOUNDARY_FINDERS)}")
    keyed_docs = select_id_and_text(docs).withColumns(
        {"rank": id_rank(), "text_hash": xxhash64("text")}
    )
    occurrences = map_slices(
        keyed_docs,
        functools.partial(_extract_unit_occurrences, tuple(units)),
        _UNIT_SCHEMA,
    )
    position = struct(*_ROW_KEY_COLUMNS, "start")
    first_whole = F.min(when(col("whole"), position)).alias("first_whole")
    duplicate_digests = checkpoint_and_clean_shuffles(
        occurrences.groupBy(_DIGEST_COLUMNS)
        .agg(
            F.min(position).alias("first"), first_whole, count("*").alias("occurrences")
        )
        .filter("occurrences > 1")
        .drop("occurrences")
    )
    digest = col(_DIGEST_COLUMNS[0])
    candidates, _ = build_key_filter(duplicate_digests, digest).split(
        occurrences, digest
    )
    duplicates = (
        LookupTable(duplicate_digests, *_DIGEST_COLUMNS)
        .match(materialize(candidates))
        .filter(position > col("first"))
    )
    is_whole_duplicate = col("whole") & (position > col("first_whole"))
    duplicate_span = struct("start", "end", is_whole_duplicate.alias("certain"))
    removals = duplicates.groupBy(_ROW_KEY_COLUMNS).agg(
        collect_set(duplicate_span).alias("units")
    )
    docs_with_removals = keyed_docs.join(
        checkpoint_and_clean_shuffles(removals), _ROW_KEY_COLUMNS, "left"
    )
    return map_slices(
        docs_with_removals,
        functools.partial(_remove_units_in_batch, min_chars),
        _RESULT_SCHEMA,
    )


def _find_line_ends(characters: np.ndarray, first_of_text: np.ndarray) -> np.ndarray:
    return np.flatnonzero(characters == ord("\n")) + 1


def _find_paragraph_ends(
    characters: np.ndarray, first_of_text: np.ndarray
) -> np.ndarray:
    newlines = np.flatnonzero(characters == ord("\n"))
    prev_newline = newlines[:-1]
    next_newline = newlines[1:]
    is_empty_line = next_newline - prev_newline == 1 + (
        characters[next_newline - 1] == ord("\r")
    )
    return (
        next_newline[
            is_empty_line
            & ~first_of_text[prev_newline + 1]
            & ~first_of_text[next_newline]
        ]
        + 1
    )


def _find_sentence_ends(
    characters: np.ndarray, first_of_text: np.ndarray
) -> np.ndarray:
    spaces = np.flatnonzero((characters == ord(" ")) & ~first_of_text[:-1])
    sentence_ends = spaces[np.isin(characters[spaces - 1], list(b".!?"))] + 1
    # Treat a line break as its own unit so it is kept when the preceding sentence is removed.
    line_ends = _find_line_ends(characters, first_of_text)
    return np.concatenate([sentence_ends, line_ends - 1, line_ends])


_BOUNDARY_FINDERS = {
    "paragraph": _find_paragraph_ends,
    "line": _find_line_ends,
    "sentence": _find_sentence_ends,
}


def _find_unit_spans(words: Words, unit: Unit) -> np.ndarray:
    """Return the units containing words as four rows: start, end, first word, exclusive end word."""
    is_boundary = np.zeros(len(words.characters) + 1, bool)
    is_boundary[words.character_bounds] = True
    is_boundary[_BOUNDARY_FINDERS[unit](words.characters, is_boundary)] = True
    char_offsets = np.flatnonzero(is_boundary)
    word_offsets = np.searchsorted(words.starts, char_offsets)
    return np.stack(
        [char_offsets[:-1], char_offsets[1:], word_offsets[:-1], word_offsets[1:]]
    )[:, np.diff(word_offsets) > 0]


def _extract_unit_occurrences(units: tuple[Unit, ...], rows: pa.RecordBatch) -> dict:
    words = split_words(rows["text"])
    spans_by_unit = {
        unit: _find_unit_spans(words, unit)
        for unit in _BOUNDARY_FINDERS
        if unit in units
    }
    spans = np.hstack(list(spans_by_unit.values()))
    is_whole = np.hstack(
        [
            np.full(unit_spans.shape[1], unit != "sentence")
            for unit, unit_spans in spans_by_unit.items()
        ]
    )
    # Units covering the same words (e.g. a one-sentence line) count once; keep the larger unit.
    order = np.lexsort(spans[2:])
    distinct_idx = order[run_start_mask(*spans[2:, order])]
    start, end, first_word, end_word = spans[:, distinct_idx]
    row_idx = np.searchsorted(words.character_bounds, start, "right") - 1
    digests = (
        polynomial_range_hashes(words.hashes, first_word, end_word, base)
        for base in _DIGEST_BASES
    )
    return {
        **{name: rows[name].take(row_idx) for name in _ROW_KEY_COLUMNS},
        "start": (start - words.character_bounds[row_idx]).astype(np.int32),
        "end": (end - words.character_bounds[row_idx]).astype(np.int32),
        "whole": is_whole[distinct_idx],
        **{
            name: digest.view(np.int64)
            for name, digest in zip(_DIGEST_COLUMNS, digests)
        },
    }


def _remove_units_in_batch(min_chars: int, rows: pa.RecordBatch) -> dict:
    texts = rows["text"].to_pylist()
    duplicate_units = rows["units"].to_pylist()
    spans = [
        _select_spans_to_remove(text, units or [], min_chars)
        for text, units in zip(texts, duplicate_units)
    ]
    deduped_texts = list(map(_remove_spans, texts, spans))
    n_chars = np.array(list(map(len, texts)), np.int64)
    return {
        "doc_id": rows["doc_id"],
        "text": pa.array(deduped_texts, pa.string()),
        "n_chars": n_chars,
        "n_removed": n_chars - list(map(len, deduped_texts)),
        "n_spans": np.array(list(map(len, spans)), np.int64),
        "spans": pa.array(
            spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        ),
    }


def _select_spans_to_remove(
    text: str, units: list[dict], min_chars: int
) -> list[tuple[int, int]]:
    """Return the spans of all ``certain`` duplicates and of all runs of at least ``min_chars``."""
    spans = [(unit["start"], unit["end"]) for unit in units if unit["certain"]]
    for run in _runs(
        text, _merge_spans([(unit["start"], unit["end"]) for unit in units])
    ):
        if sum(end - start for start, end in run) >= min_chars:
            spans += run
    return _merge_spans(spans)


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort the spans and merge those that are adjacent or overlapping."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end))
    return merged


def _runs(text: str, spans: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Group consecutive spans that have no words between them."""
    runs, prev_end = [], 0
    for start, end in spans:
        if not runs or any(map(str.isalnum, text[prev_end:start])):
            runs.append([])
        runs[-1].append((start, end))
        prev_end = end
    return runs


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    padded_spans = [(0, 0), *spans, (len(text), len(text))]
    return "".join(text[start:end] for (_, start), (end, _) in pairwise(padded_spans))
