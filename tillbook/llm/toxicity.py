"""Score documents for toxicity after deobfuscating their text.

A few words can make a document of any length toxic, so the model is a lexicon of markers (words or
word stems) learned from document-level labels. A document's score comes from its highest-weighted
marker, calibrated by the number of other words that match the lexicon.
"""

import functools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, zeroifnull

from tillbook.llm.arrays import run_start_mask, mix64, offsets_to_row_indices
from tillbook.llm.corpus import select_id_and_text, sample_labelled_docs
from tillbook.llm.deobfuscation import Deobfuscator, train_character_model
from tillbook.llm.tasks import map_slices
from tillbook.llm.words import Words, polynomial_range_hashes, split_words
from tillbook.session import materialize

_STEM_LENGTHS = 4, 5, 6, 7, 8
# Priors: the fraction of terms that are markers, and the fraction of documents containing a
# marker that are toxic.
_MARKER_SHARE, _MARKER_PRECISION = 0.001, 0.95
_MAX_OTHER_CHARS = 2
_SLICE_BYTES = 2 << 20


class LexiconMatches(NamedTuple):
    """The best match for each text that contains at least one lexicon term."""

    text: np.ndarray
    entry: np.ndarray
    """Lexicon index of the highest-weighted matching term."""
    word: np.ndarray
    """Index of the first word that matches that term."""
    others: np.ndarray
    """Number of other matching words, capped at ``_MAX_OTHER_CHARS``."""


class Lexicon(NamedTuple):
    """Term hashes in ascending order, with a weight for each."""

    terms: np.ndarray
    weights: np.ndarray

    def search(self, words: Words) -> LexiconMatches:
        """Look up every word and stem, and return the best match per text."""
        terms, word_idx = _extract_term_hashes(words)
        hits = np.flatnonzero(np.isin(terms >> 44, self.terms >> 44, kind="table"))
        hits = hits[np.isin(terms[hits], self.terms)]
        entry_idx = np.searchsorted(self.terms, terms[hits])
        word_idx = word_idx[hits]
        text_idx = np.searchsorted(words.bounds, word_idx, "right") - 1
        order = np.lexsort((word_idx, -self.weights[entry_idx], text_idx))
        best = order[run_start_mask(text_idx[order])]
        hit_counts = np.diff(np.searchsorted(np.unique(word_idx), words.bounds))[
            text_idx[best]
        ]
        return LexiconMatches(
            text_idx[best],
            entry_idx[best],
            word_idx[best],
            np.minimum(hit_counts - 1, _MAX_OTHER_CHARS),
        )


class ToxicityModel(NamedTuple):
    """A character model for deobfuscation, plus the marker lexicon and calibration for scoring."""

    character_model: np.ndarray
    markers: Lexicon
    """Each weight is the log odds that a document containing the marker is toxic."""
    corrections: np.ndarray
    """Additive log-odds corrections, indexed by the number of other matching words."""
    unmarked_score: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_markers: int = 100_000,
) -> ToxicityModel:
    """Train a model from ``labels`` (``doc_id``, ``label``), where 1 means toxic.

    The character model is trained on all documents. Up to ``max_markers`` markers are learned from
    a deduplicated sample of at most ``max_rows`` labelled documents. A term is a candidate if its
    counts make it more likely than not to be a marker, and is retained only if it is the strongest
    evidence in at least one toxic document. This prunes harmless words from toxic texts that have
    many near-duplicates.

    Null and conflicting labels are ignored. With no toxic examples, every document scores 0.
    """
    character_model = train_character_model(docs)
    deobfuscator_bc = docs.sparkSession.sparkContext.broadcast(
        Deobfuscator(character_model)
    )

    def deobfuscate_batch(rows: pa.RecordBatch) -> dict:
        return {
            "label": rows["label"],
            "text": deobfuscator_bc.value.restore_all(rows["text"]),
        }

    raw_sample = (
        sample_labelled_docs(docs, labels, max_rows).select("label", "text").distinct()
    )
    sample = materialize(
        map_slices(raw_sample, deobfuscate_batch, "label int, text string")
    )
    deobfuscator_bc.destroy()
    num_rows, num_toxic = sample.agg(count("*"), zeroifnull(F.sum("label"))).first()
    terms, toxic_counts, clean_counts, log_odds = _find_candidate_markers(
        sample, (num_toxic + 1) / (num_rows + 2), max_markers
    )
    selected = _select_strongest_evidence(
        sample.filter("label = 1"), Lexicon(terms, log_odds)
    )
    precision = (toxic_counts + _MARKER_PRECISION) / (toxic_counts + clean_counts + 1)
    markers = Lexicon(terms[selected], _logit(precision * _sigmoid(log_odds))[selected])
    return ToxicityModel(character_model, markers, *_fit_calibration(sample, markers))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, with_text: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and top-weighted deobfuscated ``word``.

    Ties go to the first word. Texts with no marker, including empty and null texts, get the model's
    ``unmarked_score`` and a null word. ``with_text`` adds the deobfuscated text as ``restored``.
    """
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast((Deobfuscator(model.character_model), model))
    schema = "doc_id long, score double, word string" + ", restored string" * with_text
    score_fn = functools.partial(_score_batch, shared, with_text)
    return map_slices(select_id_and_text(docs), score_fn, schema, limit=_SLICE_BYTES)


def _extract_term_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words, then of their stems (longest first), with word indices."""
    stem_lengths = sorted(_STEM_LENGTHS, reverse=True)
    eligible_words = [
        np.flatnonzero(words.ends - words.starts >= length) for length in stem_lengths
    ]
    starts = words.starts[np.concatenate(eligible_words)]
    ends = starts + np.repeat(stem_lengths, list(map(len, eligible_words)))
    terms = np.concatenate(
        [mix64(words.hashes), polynomial_range_hashes(words.characters, starts, ends)]
    )
    return terms, np.concatenate([np.arange(len(words.hashes)), *eligible_words])


def _find_candidate_markers(
    sample: DataFrame, toxic_rate: float, limit: int
) -> list[np.ndarray]:
    """Return candidate term hashes, their toxic and clean document counts, and marker log odds."""
    toxic_log_ratio = math.log(max(_MARKER_PRECISION / toxic_rate, 1))
    clean_log_ratio = math.log(min((1 - _MARKER_PRECISION) / (1 - toxic_rate), 1))
    log_odds = (
        math.log(_MARKER_SHARE)
        + col("toxic") * toxic_log_ratio
        + col("clean") * clean_log_ratio
    )
    candidates = (
        map_slices(sample, _count_terms, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("log_odds", log_odds)
        .filter("log_odds > 0")
        .orderBy(desc("log_odds"), "term")
        .limit(limit)
        .toArrow()
    )
    terms, *statistics = (column.to_numpy() for column in candidates.columns)
    order = np.argsort(terms.view(np.uint64))
    return [column[order] for column in (terms.view(np.uint64), *statistics)]


def _count_terms(rows: pa.RecordBatch) -> dict:
    words = split_words(rows["text"])
    terms, word_idx = _extract_term_hashes(words)
    unique_terms, term_idx = np.unique(terms, return_inverse=True)
    pairs = np.sort(
        term_idx * len(rows) + offsets_to_row_indices(words.bounds)[word_idx]
    )
    term_idx, text_idx = np.divmod(pairs[run_start_mask(pairs)], len(rows))
    labels = rows["label"].to_numpy()[text_idx]
    toxic_counts, clean_counts = (
        np.bincount(term_idx[labels == label], minlength=len(unique_terms))
        for label in (1, 0)
    )
    return {
        "term": unique_terms.view(np.int64),
        "toxic": toxic_counts,
        "clean": clean_counts,
    }


def _select_strongest_evidence(
    toxic_docs: DataFrame, candidates: Lexicon
) -> np.ndarray:
    """Return the indices of candidates that are the best match in at least one document."""

    def find_best_entries(rows: pa.RecordBatch) -> dict:
        return {"entry": candidates.search(split_words(rows["text"])).entry}

    entries = (
        map_slices(toxic_docs, find_best_entries, "entry long").distinct().toArrow()
    )
    return np.sort(entries["entry"].to_numpy())


def _fit_calibration(sample: DataFrame, markers: Lexicon) -> tuple[np.ndarray, float]:
    """Fit the corrections that align mean scores with the labels, and the no-marker score."""

    def compute_raw_scores(rows: pa.RecordBatch) -> dict:
        matches = markers.search(split_words(rows["text"]))
        other_counts = np.full(len(rows), -1)
        scores = np.zeros(len(rows))
        other_counts[matches.text], scores[matches.text] = matches.others, _sigmoid(
            markers.weights[matches.entry]
        )
        return {"others": other_counts, "score": scores, "label": rows["label"]}

    scored_df = map_slices(
        sample, compute_raw_scores, "others long, score double, label int"
    )
    smoothed_rate = (F.sum("label") + avg("score")) / (count("*") + 1)
    corrections = np.zeros(_MAX_OTHER_CHARS + 1)
    unmarked_score = 0.0
    for other_count, expected, observed in (
        scored_df.groupBy("others").agg(avg("score"), smoothed_rate).collect()
    ):
        if other_count < 0:
            unmarked_score = observed
        else:
            corrections[other_count] = round(_logit(observed) - _logit(expected), 4)
    return corrections, unmarked_score


def _logit(probability: np.ndarray | float) -> np.ndarray | float:
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _score_batch(shared: Broadcast, with_text: bool, rows: pa.RecordBatch) -> dict:
    deobfuscator, model = shared.value
    deobfuscated = deobfuscator.restore_all(rows["text"])
    words = split_words(deobfuscated)
    text_idx, entry_idx, word_idx, other_counts = model.markers.search(words)
    scores = np.full(len(rows), model.unmarked_score)
    matched_words = np.full(len(rows), None)
    scores[text_idx] = _sigmoid(
        model.markers.weights[entry_idx] + model.corrections[other_counts]
    )
    matched_words[text_idx] = [
        str(words.characters[start:end], "utf-32-le")
        for start, end in zip(words.starts[word_idx], words.ends[word_idx])
    ]
    columns = {
        "doc_id": rows["doc_id"],
        "score": scores,
        "word": pa.array(matched_words, pa.string()),
    }
    return columns | {"restored": deobfuscated} if with_text else columns
