"""A quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

A document is a bag of passages, and only the bag has a label. A small network encodes each passage,
gated attention assigns the passages weights, and a logistic layer scores their weighted mean. The
model can therefore learn that a short low-quality passage determines a long document's score.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    build_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    run_start_mask,
    mix64,
    concat_ranges,
    offsets_to_row_indices,
)
from tillbook.llm.corpus import sample_labelled_docs, valid_utf8_text
from tillbook.llm.tasks import map_slices, iter_row_slices, ship_package
from tillbook.llm.words import Words, split_words
from tillbook.session import materialize

PASSAGE_CHARACTERS = 512

# A passage's features are four histograms: characters, word hashes, word lengths, and the distance
# in words from each bigram to its previous occurrence in the document.
_ASCII = 128
_CHARACTER_BINS = 160
_WORD_BINS = 64
_LENGTH_BINS = 20
_REPEAT_BINS = 12
_NUM_FEATURES = _CHARACTER_BINS + _WORD_BINS + _LENGTH_BINS + _REPEAT_BINS
_ENCODING_UNITS, _ATTENTION_UNITS = 32, 16
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.02
_PREDICTION_SCHEMA = "score double, focus_start int, focus_end int"


class Bags(NamedTuple):
    """Passage features for a batch of documents, with the offsets of each document's passages."""

    features: np.ndarray
    bounds: np.ndarray

    def take(self, doc_indices: np.ndarray) -> "Bags":
        """Return the bags of the documents at the given indices."""
        sizes = np.diff(self.bounds)[doc_indices]
        return Bags(
            self.features[concat_ranges(self.bounds[doc_indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-passage values by document."""
        return np.add.reduceat(values, self.bounds[:-1])


class _ForwardPass(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class QualityModel(NamedTuple):
    """The weights of the network."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "QualityModel":
        """Initialize a model that scores every document 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        return cls(
            encoder=init_weights(_NUM_FEATURES, _ENCODING_UNITS),
            encoder_bias=np.zeros(_ENCODING_UNITS),
            content=init_weights(_ENCODING_UNITS, _ATTENTION_UNITS),
            gate=init_weights(_ENCODING_UNITS, _ATTENTION_UNITS),
            attention=init_weights(_ATTENTION_UNITS),
            output=np.zeros(_ENCODING_UNITS),
            output_bias=np.zeros(1),
        )

    def forward(self, bags: Bags) -> _ForwardPass:
        """Run the forward pass, returning each layer's activations and a score per document."""
        bag_indices = offsets_to_row_indices(bags.bounds)
        encoded = np.tanh(bags.features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        attention_logits = (content * gate) @ self.attention
        weights = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bags.bounds[:-1])[bag_indices]
        )
        attention = weights / bags.total(weights)[bag_indices]
        pooled = bags.total(attention[:, None] * encoded)
        scores = _sigmoid(pooled @ self.output + self.output_bias)
        return _ForwardPass(encoded, content, gate, attention, pooled, scores)

    def gradient(self, bags: Bags, labels: np.ndarray) -> "QualityModel":
        """Compute the gradient of the mean log loss with respect to every weight."""
        encoded, content, gate, attention, pooled, scores = self.forward(bags)
        bag_indices = offsets_to_row_indices(bags.bounds)
        error = (scores - labels) / len(labels)
        passage_error = error[bag_indices] * attention
        grad_attention_logits = passage_error * (
            (encoded - pooled[bag_indices]) @ self.output
        )
        grad_product = np.outer(grad_attention_logits, self.attention)
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_via_attention = grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_encoder = (np.outer(passage_error, self.output) + grad_via_attention) * (
            1 - encoded**2
        )
        return QualityModel(
            encoder=bags.features.T @ grad_encoder,
            encoder_bias=grad_encoder.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            attention=(content * gate).T @ grad_attention_logits,
            output=pooled.T @ error,
            output_bias=error.sum(keepdims=True),
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 32 << 20,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train a model on ``labels`` (``doc_id``, ``label``), where 1 marks a high-quality document.

    The model is fitted on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of
    text in total; sampled documents are never truncated. Null and conflicting labels are ignored.
    With no labels, the model scores every document 0.5.
    """
    sample = materialize(sample_labelled_docs(docs, labels, max_rows))
    size = F.sum(octet_length("text") + PASSAGE_CHARACTERS)
    sizes = (
        sample.groupBy("draw").agg(size.alias("size")).filter(col("size") <= max_bytes)
    )
    # The unpartitioned window and the broadcast are safe: both hold at most max_rows rows.
    cumulative_sizes = sizes.select(
        "draw", F.sum("size").over(Window.orderBy("draw")).alias("so_far")
    )
    training_docs = sample.join(
        broadcast(cumulative_sizes.filter(col("so_far") <= max_bytes)), "draw", "semi"
    )
    model = fit(
        *_collect_training_bags(training_docs), steps, np.random.default_rng(seed)
    )
    pa.default_memory_pool().release_unused()
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1, based only on its full text.

    ``focus_start`` and ``focus_end`` are the character offsets of the passage with the highest
    attention weight; ties go to the first. An empty or null text is scored as one empty passage.
    """
    predictions = docs.select(
        col("doc_id").cast("long"), _prediction_column(docs, model).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns. Requires no shuffle."""
    return docs.filter(_prediction_column(docs, model)["score"] >= min_score)


def fit(
    bags: Bags, labels: np.ndarray, steps: int, rng: np.random.Generator
) -> QualityModel:
    """Minimize the log loss using Adam with decoupled weight decay and linear learning rate decay."""
    model = QualityModel.untrained(rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, steps + 1 if len(labels) else 0):
        batch = rng.integers(len(labels), size=_BAGS_PER_STEP)
        learning_rate = _LEARNING_RATE * (1 - step / (steps + 1))
        grads = model.gradient(bags.take(batch), labels[batch])
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return model


def build_passage_bags(words: Words) -> tuple[Bags, np.ndarray]:
    """Split each text into equal-length passages; return their features and character offsets."""
    lengths = np.diff(words.character_bounds)
    passage_counts = np.maximum(-(-lengths // PASSAGE_CHARACTERS), 1)
    bag_offsets = lengths_to_offsets(passage_counts)
    text_indices = offsets_to_row_indices(bag_offsets)
    local_offsets = (
        (np.arange(bag_offsets[-1]) - bag_offsets[text_indices])
        * lengths[text_indices]
        // passage_counts[text_indices]
    )
    char_offsets = np.append(
        words.character_bounds[text_indices] + local_offsets, len(words.characters)
    )
    word_offsets = np.searchsorted(words.starts, char_offsets)

    non_ascii_bins = _ASCII + words.characters % (_CHARACTER_BINS - _ASCII)
    char_bins = np.where(words.characters < _ASCII, words.characters, non_ascii_bins)
    histograms = [
        _normalized_histograms(char_bins, char_offsets, _CHARACTER_BINS),
        _normalized_histograms(
            (words.hashes % _WORD_BINS).astype(np.int64), word_offsets, _WORD_BINS
        ),
        _normalized_histograms(
            np.minimum(words.ends - words.starts, _LENGTH_BINS) - 1,
            word_offsets,
            _LENGTH_BINS,
        ),
        _normalized_histograms(
            _repeat_distance_bins(words), word_offsets, _REPEAT_BINS
        ),
    ]
    return (
        Bags(np.sqrt(np.hstack(histograms)).astype(np.float16), bag_offsets),
        char_offsets,
    )


def _normalized_histograms(
    values: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    sizes = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(sizes)) * num_bins, sizes) + values
    counts = np.bincount(flat_indices, minlength=len(sizes) * num_bins).reshape(
        -1, num_bins
    )
    return np.divide(counts, np.maximum(sizes, 1)[:, None], dtype=np.float32)


def _repeat_distance_bins(words: Words) -> np.ndarray:
    """Bin bigrams by the bit length of the distance to their previous occurrence in the text, or 0."""
    previous_hashes = np.roll(words.hashes, 1)
    previous_hashes[words.bounds[:-1][np.diff(words.bounds) > 0]] = 0
    bigrams = (
        previous_hashes * GOLDEN_GAMMA
        + words.hashes
        + offsets_to_row_indices(words.bounds).astype(np.uint64)
    )
    # Pack the position into the low bits so that a plain sort is stable for equal bigrams.
    position_bits = len(bigrams).bit_length()
    sorted_keys = np.sort(
        mix64(bigrams) << position_bits | np.arange(len(bigrams), dtype=np.uint64)
    )
    position = (sorted_keys & ((1 << position_bits) - 1)).astype(np.int64)
    distance = np.zeros(len(bigrams), np.int64)
    distance[position] = np.where(
        run_start_mask(sorted_keys >> position_bits), 0, position - np.roll(position, 1)
    )
    return np.minimum(np.frexp(distance)[1], _REPEAT_BINS - 1)


def _collect_training_bags(sample: DataFrame) -> tuple[Bags, np.ndarray]:
    """Collect the sample's bags and labels to the driver, in an order independent of partitioning."""
    table = map_slices(
        sample, _featurize_training_batch, "draw long, label int, features binary"
    ).toArrow()
    table = table.sort_by([("draw", "ascending"), ("features", "ascending")])
    feature_bytes, byte_offsets = flatten_binary_array(
        table["features"].combine_chunks()
    )
    features = feature_bytes.view(np.float16).reshape(-1, _NUM_FEATURES)
    return (
        Bags(features, byte_offsets // (2 * _NUM_FEATURES)),
        table["label"].to_numpy(),
    )


def _featurize_training_batch(rows: pa.RecordBatch) -> dict:
    bags, _ = build_passage_bags(split_words(rows["text"]))
    features = build_binary_array(
        bags.features.view(np.uint8).ravel(), bags.bounds * 2 * _NUM_FEATURES
    )
    return {"draw": rows["draw"], "label": rows["label"], "features": features}


def _prediction_column(docs: DataFrame, model: QualityModel) -> Column:
    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                _predict_batch(model, texts[row_slice])
                for row_slice in iter_row_slices(texts)
            )

    ship_package(docs.sparkSession)
    return predict(valid_utf8_text())


def _predict_batch(model: QualityModel, texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    bags, char_offsets = build_passage_bags(words)
    result = model.forward(bags)
    # Round off floating-point noise, which depends on the other rows in the matrix products.
    attention_order = np.lexsort(
        (-result.attention.round(9), offsets_to_row_indices(bags.bounds))
    )
    top_passages = attention_order[bags.bounds[:-1]]
    span = (
        (char_offsets[indices] - words.character_bounds[:-1]).astype(np.int32)
        for indices in (top_passages, top_passages + 1)
    )
    fields = [result.scores.round(9), *span]
    return pa.StructArray.from_arrays(fields, ["score", "focus_start", "focus_end"])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
