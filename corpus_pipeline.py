"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Every stage takes the session, the previous stage's output, and the data directory, which contains
``documents``, ``labels`` and ``benchmark``. Null text is treated as empty throughout. All stages
but the last filter rows and preserve the input schema. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from tillbook.llm import bpe
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.exact_copies import drop_exact_duplicates
from tillbook.llm.near_copies import drop_near_duplicates
from tillbook.llm.quality import drop_low_quality, train_quality_model
from tillbook.llm.queries import (
    BYTE_TOKENIZER,
    read_labels,
    read_table,
    round_trip_digests,
    get_tokenizer_path,
)
from tillbook.session import new_scratch_path
from tillbook.storage.folder import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the quality labels and drop the documents it rejects.

    All rows are kept if there are no usable labels. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(
        docs, train_quality_model(docs, read_labels(spark, sf_dir, "quality"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id (only one if there is a tie)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Duplicate rows are kept or dropped together."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, BPE token ``ids``, token count and round-trip digests for each row."""
    encoded_df = bpe.encode_and_decode(
        docs, bpe.ByteBpe(get_tokenizer_path(BYTE_TOKENIZER))
    )
    return encoded_df.select("doc_id", *round_trip_digests(), "ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the output of the final stage.

    Each stage is checkpointed as Parquet in its own directory under ``target`` and read back.
    Passing the target of an interrupted run resumes it after the last completed stage.
    """
    output_dir = Folder(spark, target or new_scratch_path(spark))
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        if stage_name not in output_dir:
            with output_dir.staging() as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(output_dir / staging_dir)
                output_dir.move(staging_dir, output_dir / stage_name)
        docs = spark.read.parquet(output_dir / stage_name)
    return docs
