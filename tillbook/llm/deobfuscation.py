"""Normalize leetspeak, inserted separators and repeated characters with a noisy-channel model.

The observed text is modelled as a likely word that was obfuscated at some cost. Each input
character becomes a lattice column, where it can be kept, replaced by a letter that it resembles, or
deleted. Viterbi decoding finds the path that minimizes the sum of these channel costs and the costs
under a character 4-gram language model trained on the whole corpus. All costs are in nats.
"""

import functools
import math
import re
import string
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import flatten_binary_array, build_list_array
from tillbook.llm.chunks import ChunkCache, split_at_offsets, split_chunks
from tillbook.llm.corpus import valid_utf8_text
from tillbook.llm.tasks import iter_row_slices, ship_package
from tillbook.llm.words import to_code_points

# Maps leetspeak digits and symbols to the letters they can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "£": "l",
}
SEPARATORS = " .-_*"

_HOMOGLYPH_COST = 3.0
# Deleting a character is cheap within a pattern such as "uuu" or "i d i", and costly in isolation.
_PATTERN_COST, _STRAY_COST = 0.5, 7.0

# Language model symbol ids. The letters a to z are 1 to 26.
_BOUNDARY = 0
_OTHER_LETTER = 27
_DIGIT = 28
_PUNCTUATION = 29
_OTHER = 30
_SYMBOLS, _ORDER = 32, 4
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)
# Symbols for character classes add the cost of identifying the character within the class.
_CHAR_CLASS_COSTS = {
    _DIGIT: math.log(10),
    _PUNCTUATION: math.log(3),
    _OTHER: math.log(20),
}

_LETTER_PATTERN = rf"(?:[^\W_]|[{re.escape(''.join(HOMOGLYPHS))}])"
_SEPARATOR_PATTERN = f"[{re.escape(SEPARATORS)}]"
_SPELLED_OUT_RE = re.compile(
    rf"(?<![^\W_]){_LETTER_PATTERN}(?:{_SEPARATOR_PATTERN}{{1,3}}{_LETTER_PATTERN}){{2,}}(?![^\W_])"
)
_INNER_SEPARATOR_RE = re.compile(
    rf"(?<={_LETTER_PATTERN})(?! ){_SEPARATOR_PATTERN}(?={_LETTER_PATTERN})"
)
_REPEATED_LETTER_RE = re.compile(rf"({_LETTER_PATTERN})\1+")
_MAYBE_OBFUSCATED_RE = re.compile(
    rf"(\S)\1|[{re.escape(''.join(HOMOGLYPHS))}]|\S{_SEPARATOR_PATTERN}+\w"
)
_SINGLE_CHARACTER_PATTERN = r"""^\s*["'(]?\S[.,;:!?"')]*$"""

_Edge = tuple[str, int | None, float]


def train_character_model(docs: DataFrame) -> np.ndarray:
    """Train a character 4-gram language model on the whole corpus.

    Return the negative log probability of each symbol given the previous three within a word.
    """
    ship_package(docs.sparkSession)
    partial_counts_df = docs.select(valid_utf8_text()).mapInArrow(
        _count_ngrams, "gram long, count long"
    )
    # Safe to collect: there are at most 32 ** 4 distinct n-grams, regardless of corpus size.
    totals = (
        partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_SYMBOLS**_ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return (
        -np.log(_witten_bell_smooth(counts.reshape((_SYMBOLS,) * _ORDER)))
        .astype(np.float32)
        .ravel()
    )


class Deobfuscator:
    """Decodes the most likely lowercase plain text under a model from ``train_character_model``."""

    def __init__(self, character_model: np.ndarray):
        self._costs = character_model

    def restore_all(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate an array of non-null texts, decoding each distinct span once."""
        spans, bounds = _split_spans(texts)
        return pc.binary_join(build_list_array(self._cache(spans), bounds), "")

    def restore(self, span: str) -> str:
        """Deobfuscate a word or a run of single characters."""
        span = span.lower()
        if not _MAYBE_OBFUSCATED_RE.search(span) or not any(map(str.isalpha, span)):
            return span
        return self.viterbi(build_lattice(span))

    def viterbi(self, lattice: Iterator[list[_Edge]]) -> str:
        """Return the lowest-cost decoding. A state is the last three symbols of the current word."""
        ngram_costs = self._costs.data
        paths = {_BOUNDARY: (0.0, None)}
        for edges in lattice:
            next_paths = {}
            for context, (path_cost, backpointer) in paths.items():
                for output, symbol, channel_cost in edges:
                    cost, state = path_cost + channel_cost, context
                    if symbol is not None:
                        ngram = context * _SYMBOLS + symbol
                        cost += ngram_costs[ngram]
                        state = (
                            _BOUNDARY if symbol == _BOUNDARY else ngram % _NUM_CONTEXTS
                        )
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = cost, (backpointer, output)
            paths = next_paths
        backpointer, outputs = paths[_BOUNDARY][1], []
        while backpointer:
            backpointer, output = backpointer
            outputs.append(output)
        return "".join(reversed(outputs))

    @functools.cached_property
    def _cache(self) -> ChunkCache:
        return ChunkCache(functools.partial(map, self.restore), pa.string())


def build_lattice(span: str) -> Iterator[list[_Edge]]:
    """Yield each character's (output, symbol, channel cost) edges, then an end-of-word edge."""
    deletion_costs = {
        match.start(): _STRAY_COST for match in _INNER_SEPARATOR_RE.finditer(span)
    }
    for match in _SPELLED_OUT_RE.finditer(span):
        deletion_costs |= {
            i: _PATTERN_COST for i in range(*match.span()) if span[i] in SEPARATORS
        }
    for match in _REPEATED_LETTER_RE.finditer(span):
        cost = _PATTERN_COST if len(match[0]) > 2 else _STRAY_COST
        deletion_costs |= dict.fromkeys(range(match.start() + 1, match.end()), cost)
    for i, character in enumerate(span):
        edges = _candidate_edges(character)
        yield [*edges, ("", None, deletion_costs[i])] if i in deletion_costs else edges
    yield [("", _BOUNDARY, 0.0)]


@functools.lru_cache(maxsize=1 << 12)
def _candidate_edges(character: str) -> list[_Edge]:
    symbol, *letter_ids = _build_symbol_table()[
        list(map(ord, character + HOMOGLYPHS.get(character, "")))
    ]
    return [
        (character, int(symbol), _CHAR_CLASS_COSTS.get(symbol, 0.0)),
        *(
            (string.ascii_lowercase[letter_id - 1], int(letter_id), _HOMOGLYPH_COST)
            for letter_id in letter_ids
        ),
    ]


def _split_spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, merging consecutive single-character chunks into one span."""
    chunks, chunk_bounds = split_chunks(texts)
    encoded = chunks.dictionary_encode()
    is_single_char = pc.match_substring_regex(
        encoded.dictionary, _SINGLE_CHARACTER_PATTERN
    ).take(encoded.indices)
    is_single_char = is_single_char.to_numpy(zero_copy_only=False)
    data, offsets = flatten_binary_array(chunks)
    return split_at_offsets(
        data,
        offsets[chunk_bounds],
        offsets[1:-1][~(is_single_char[:-1] & is_single_char[1:])],
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SYMBOLS**_ORDER, np.int64)
    for texts in (
        batch[0][row_slice]
        for batch in batches
        for row_slice in iter_row_slices(batch[0])
    ):
        code_points, bounds = to_code_points(texts)
        symbols = np.insert(_build_symbol_table().take(code_points), bounds, _BOUNDARY)
        context_multiplier = np.where(symbols[:-1] == _BOUNDARY, 0, _SYMBOLS).astype(
            np.int32
        )
        ngrams = symbols.astype(np.int32)
        for _ in range(_ORDER - 1):
            ngrams[1:] = ngrams[:-1] * context_multiplier + symbols[1:]
        counts += np.bincount(ngrams[1:], minlength=len(counts))
    observed_ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed_ngrams, "count": counts[observed_ngrams]})


def _witten_bell_smooth(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell smoothed probabilities along the last axis.

    Contexts followed by more distinct symbols give more weight to the lower-order model.
    """
    backoff_probs = (
        _witten_bell_smooth(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _SYMBOLS
    )
    num_distinct = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + num_distinct * backoff_probs) / (
        counts.sum(axis=-1, keepdims=True) + num_distinct
    )


@functools.cache
def _build_symbol_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    class_masks = (
        np.char.isspace(characters),
        np.char.isalpha(characters),
        np.char.isdigit(characters),
    )
    table = np.select(class_masks, [_BOUNDARY, _OTHER_LETTER, _DIGIT], _OTHER).astype(
        np.uint8
    )
    table[list(b".,;:!?")] = _PUNCTUATION
    for alphabet in (string.ascii_lowercase, string.ascii_uppercase):
        table[list(alphabet.encode())] = np.arange(1, 27)
    return table
