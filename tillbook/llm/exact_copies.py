"""Exact deduplication by two-pass Bloom filtering, using only DataFrame functions.

The first pass builds a filter of potentially duplicated hashes. The second probes it: rows that
miss the filter are unique and skip the shuffle, and only the remaining candidates are shuffled and
compared by SHA-256. False positives cost time but never change the result.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, lit, max_by, sha2, struct

from tillbook.llm.bloom import MAX_WORDS, build_duplicate_filter
from tillbook.llm.corpus import text_or_empty
from tillbook.operators.lookup import LookupTable
from tillbook.session import materialize

KeepPolicy = Literal["largest", "smallest"]
Normalizer = Callable[[Column], Column]


def mark_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "largest",
    normalize: Normalizer | None = None,
    filter_words: int = MAX_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they are identical after ``normalize``; null is treated as empty. Each
    group keeps the row with the largest or smallest id, according to ``keep``. A row with a null id
    is kept only if all ids in its group are null. Rows with the same id and text all count toward
    ``group_size`` and get the same ``kept`` flag.
    """
    digests = materialize(
        docs.select(
            col("doc_id").cast("long"), _text_sha256(normalize).alias("text_sha256")
        )
    )
    digest = col("text_sha256")
    candidates, unique = build_duplicate_filter(digests, digest, filter_words).split(
        digests, digest
    )
    groups = candidates.groupBy(digest).agg(
        {"largest": F.max, "smallest": F.min}[keep]("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
    )
    singletons = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    marked = (
        LookupTable(groups, "text_sha256").attach(candidates).unionByName(singletons)
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return marked.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "largest",
    normalize: Normalizer | None = None,
    filter_words: int = MAX_WORDS,
) -> DataFrame:
    """Return exactly one row per text, with all columns, chosen as in ``mark_exact_duplicates``.

    Ties on both id and text are broken arbitrarily. Partial aggregation reduces a large group of
    duplicates to one row per task before the shuffle.
    """
    text = _normalized_text(normalize)
    candidates, unique = build_duplicate_filter(docs, text, filter_words).split(
        docs, text
    )
    doc_id = col("doc_id").cast("long")
    priority = struct({"largest": doc_id, "smallest": bitwise_not(doc_id)}[keep])
    keyed_candidates = candidates.select(
        _text_sha256(normalize).alias("digest"),
        priority.alias("merit"),
        struct("*").alias("row"),
    )
    deduplicated = keyed_candidates.groupBy("digest").agg(
        max_by("row", "merit").alias("row")
    )
    return unique.union(deduplicated.select("row.*"))


def _normalized_text(normalize: Normalizer | None) -> Column:
    return text_or_empty() if normalize is None else normalize(text_or_empty())


def _text_sha256(normalize: Normalizer | None) -> Column:
    return sha2(_normalized_text(normalize), 256)
