"""Tests for the named LLM queries and the corpus pipeline on the sample corpus."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import assert_tables_equal, rows, run_duckdb_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tillbook.llm import queries


@pytest.fixture(scope="module")
def texts(small_shop):
    table = pq.read_table(Path(small_shop, "documents.parquet")).sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_token_ids(tokenizer_file: str, texts: dict) -> dict:
    encoded = Tokenizer.from_file(tokenizer_file).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encoded)}


def test_exact_duplicates_match_reference_sql(spark, small_shop):
    expected = run_duckdb_sql(queries.EXACT_COPIES_SQL, small_shop)

    assert_tables_equal(queries.exact_copies(spark, small_shop), expected)


def test_bpe_digests_match_reference_tokenizer(
    spark, small_shop, texts, byte_tokenizer_file
):
    assert rows(queries.bpe_round_trip(spark, small_shop)) == [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in reference_token_ids(byte_tokenizer_file, texts).items()
    ]


def test_token_file_checksums_match_reference_tokenizer(
    spark, small_shop, texts, word_tokenizer_file
):
    expected, start = [], 0
    for doc_id, ids in reference_token_ids(word_tokenizer_file, texts).items():
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        start += len(ids) + 1

    assert rows(queries.token_file_checksums(spark, small_shop)) == expected


def test_shards_are_balanced_and_colocate_duplicates(spark, small_shop, texts):
    assignments = (
        queries.balanced_shards(spark, small_shop).toPandas().sort_values("doc_id")
    )

    encoded = [text.encode() for text in texts.values()]
    assert assignments["size"].tolist() == [len(text) + 8 for text in encoded]
    assert assignments["text_crc32"].tolist() == list(map(zlib.crc32, encoded))
    groups = assignments.groupby("text_crc32")
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert groups["shard"].nunique().max() == 1
    assert shard_sizes.index.tolist() == list(range(24))
    assert shard_sizes.max() - shard_sizes.min() <= groups["size"].sum().max()


def test_flags_only_documents_containing_benchmark_items(spark, small_shop, texts):
    items = pd.read_parquet(Path(small_shop, "benchmark.parquet"))["text"]

    flagged = rows(
        queries.benchmark_leaks(spark, small_shop).where("contaminated"), "doc_id"
    )

    assert flagged == [
        (n,) for n, text in texts.items() if any(item in text for item in items)
    ]


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_recall_and_false_positive_rate_on_held_out_set(
    spark, large_shop, query, label
):
    labels_df = queries.read_labels(spark, large_shop, label)

    held_out_df = query(spark, large_shop).where("held_out").join(labels_df, "doc_id")

    (_, false_positive_rate), (_, recall) = rows(
        held_out_df.groupBy("label").agg(avg("predicted"))
    )
    assert false_positive_rate < 0.02
    assert recall > 0.9


def write_corpus(
    spark, data_dir: Path, records, quality_labels, benchmark_items
) -> str:
    tables = {
        "labels": spark.createDataFrame(quality_labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
        "documents": documents(spark, records),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(
    spark, tmp_path, target, monkeypatch
):
    # The spam documents are synthetic.
    clean = [
        (None, generate_text("no id")),
        *enumerate([*EDGE_CASE_TEXTS[1:], generate_text("long", 50_000)], 1),
    ]
    clean += [(n, generate_text(n, 300)) for n in range(100, 140)]
    removed_by_stage = {
        "quality_classifier": [(n, "BUY NOW $$$ " * n) for n in range(200, 220)],
        "exact_dedup": [
            (0, None),
            (99, generate_text(100, 300)),
            (101, generate_text(101, 300)),
        ],
        "minhash_near_dedup": [
            (300, replace_random_words(generate_text(102, 300), 2, 0))
        ],
        "benchmark_decontamination": [
            (400, f"{generate_text(400)} {generate_text('item', 30)}")
        ],
    }
    records = clean + [row for removed in removed_by_stage.values() for row in removed]
    quality_labels = [(n, 1) for n, _ in clean] + [(n, 0) for n in range(200, 215)]
    data_dir = write_corpus(
        spark, tmp_path, records, quality_labels, [(1, generate_text("item", 30))]
    )

    tokens_df = corpus_pipeline.run(spark, data_dir, target)

    expected_count = len(records)
    for name, removed in removed_by_stage.items():
        stage_df = spark.read.parquet(f"{target}/{name}")
        expected_count = expected_count - len(removed)
        assert (name, stage_df.count(), stage_df.dtypes) == (
            name,
            expected_count,
            documents(spark, []).dtypes,
        )
    assert rows(tokens_df, "doc_id", "decoded_sha256") == [
        (n, sha256(text)) for n, text in clean
    ]

    uncallable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", uncallable_stages)
    assert corpus_pipeline.run(spark, data_dir, target).count() == len(clean)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).count()
        == 0
    )
