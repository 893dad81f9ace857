"""Named queries that run the corpus operators on a data directory.

The directory contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Tokenizer
files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, octet_length, sha2

from tillbook.llm import bpe
from tillbook.llm.corpus import text_digest, text_or_empty
from tillbook.llm.decontamination import flag_contaminated
from tillbook.llm.exact_copies import mark_exact_duplicates
from tillbook.llm.near_copies import mark_near_duplicates
from tillbook.llm.quality import score_quality, train_quality_model
from tillbook.llm.repeated_lines import remove_repeated_units
from tillbook.llm.repeated_spans import remove_repeated_spans
from tillbook.llm.sharding import assign_shards
from tillbook.llm.token_files import TokenEncoder, TokenFiles
from tillbook.llm.toxicity import score_toxicity, train_toxicity_model
from tillbook.session import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

_ID_BYTES = 8

EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one column of the labels table, returning ``doc_id`` and ``label``."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing up to 20% of the item to be edited."""
    docs, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark_items)


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and summarize the remaining text."""
    deduplicated = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", "n_spans", digest)


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, balancing by bytes and colocating identical texts."""
    size = octet_length(text_or_empty()) + _ID_BYTES
    checksum = crc32(text_or_empty()).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents")
    return assign_shards(docs, shards, size, text_digest(), checksum).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, folds=3)
    model = train_quality_model(
        docs, read_labels(spark, data_dir, "quality").filter(~is_held_out)
    )
    return _add_predictions(score_quality(docs, model), is_held_out)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the cluster's smallest id."""
    return mark_near_duplicates(read_table(spark, data_dir, "documents"))


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    encoder = TokenEncoder(
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), by_word=True
    )
    files = TokenFiles(spark, target or new_scratch_path(spark))
    files.write(read_table(spark, data_dir, "documents"), encoder, end_id)
    return files.read(packed=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, folds=5)
    model = train_toxicity_model(
        docs, read_labels(spark, data_dir, "toxic").filter(~is_held_out)
    )
    return _add_predictions(score_toxicity(docs, model), is_held_out)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, flagging the row with the largest id in each group as kept."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's BPE token ids and of the text they decode to."""
    tokenizer = bpe.ByteBpe(get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    encoded = bpe.encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer)
    return encoded.select("doc_id", *round_trip_digests())


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and sentences within lines, keeping the first occurrence of each."""
    return remove_repeated_units(
        read_table(spark, data_dir, "documents"), ("line", "sentence")
    )


def round_trip_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``ids`` and ``decoded``."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _add_predictions(scores: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    extra_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, *extra_cols
    )
