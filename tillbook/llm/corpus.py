"""Column expressions and checkpointing helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from tillbook.session import materialize

NULL_ID_RANK = (1 << 63) - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return the non-null text with invalid UTF-8 bytes replaced."""
    return make_valid_utf8(text_or_empty())


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and valid UTF-8 ``text``, to avoid conflicts with other columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), valid_utf8_text().alias("text")
    )


def id_rank() -> Column:
    """Return ``doc_id`` as a sort key, with nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID_RANK))


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, truncated to 128 bits."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and delete its shuffle files to free disk space."""
    checkpointed_df = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled ids, returning ``draw``, ``label`` and ``text``.

    ``labels`` has ``doc_id`` and ``label`` columns. Ids are sampled in order of their hash
    (``draw``), so the sample doesn't depend on partitioning. Labels other than 0 and 1 are ignored,
    as are ids with conflicting labels.
    """
    sampled_labels_df = (
        labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .select("doc_id", col("label").cast("int"), xxhash64("doc_id").alias("draw"))
        .orderBy("draw")
        .limit(max_rows)
    )
    return (
        select_id_and_text(docs)
        .join(broadcast(sampled_labels_df), "doc_id")
        .select("draw", "label", "text")
    )
