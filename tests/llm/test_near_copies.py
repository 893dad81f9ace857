import math
import re
from collections import Counter
from itertools import combinations
from statistics import geometric_mean

import numpy as np
import pytest

from tests.comparison import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    lowercase_words,
    generate_text,
)
from tillbook.llm import near_copies
from tillbook.llm.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tillbook.llm.weighted_minhash import weighted_minhash_signature


def brute_force_clusters(texts: list[str], threshold: float) -> list[int]:
    shingles = {}
    for text in texts:
        words = lowercase_words(text)
        shingles[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    doc_freq = Counter(shingle for counts in shingles.values() for shingle in counts)

    def compute_tf_idf(counts: Counter) -> Counter:
        freqs = sorted(doc_freq[s] for s in counts)
        trim_count = len(counts) // 4
        est_cluster_size = geometric_mean(freqs[trim_count : len(freqs) - trim_count])
        adjusted_freq = {s: max(doc_freq[s] / est_cluster_size, 1) for s in counts}
        idf = {
            s: 1 + math.log((1 + len(shingles)) / (1 + n))
            for s, n in adjusted_freq.items()
        }
        return Counter({s: n * idf[s] for s, n in counts.items()})

    weighted_sets = [compute_tf_idf(shingles[text]) for text in texts]
    cluster_ids = list(range(len(texts)))
    for (a, set_a), (b, set_b) in combinations(enumerate(weighted_sets), 2):
        if (set_a & set_b).total() >= threshold * (set_a | set_b).total():
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if label == max_id else label for label in cluster_ids
            ]
    return cluster_ids


def test_signature_match_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    keys = rng.integers(1 << 63, size=300).astype(np.uint64)
    weights_a, weights_b = rng.gamma(2, size=(2, 300)).astype(np.float32)

    signature = weighted_minhash_signature(keys, weights_a, 4_001)
    matches = signature == weighted_minhash_signature(
        keys[::-1], weights_b[::-1], len(signature)
    )

    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert matches.mean() == pytest.approx(similarity, abs=0.03)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(bands=10, rows_per_band=1)]
)
def test_clusters_match_brute_force(spark, as_if_large, similarity):
    texts = [
        replace_random_words(generate_text(n % 6, 200), n % 7, n) for n in range(50)
    ]
    source_words = lowercase_words(generate_text("drift", 500))
    texts += [
        " ".join(source_words[start : start + 200]) for start in range(0, 300, 14)
    ]
    texts += [generate_text(n, 40) for n in range(100, 120)] + [texts[3]] * 40

    marked_df = mark_near_duplicates(
        documents(spark, enumerate(texts)), similarity, shard_bytes=9_000
    )

    expected = brute_force_clusters(texts, similarity.threshold)
    assert rows(marked_df) == [
        (n, c, expected.count(c), n == c) for n, c in enumerate(expected)
    ]


def test_large_cluster_needs_about_one_comparison_per_document(spark, monkeypatch):
    comparison_dfs = []
    original_compare = near_copies._compare

    def compare_and_record(pairs, sets):
        comparison_dfs.append(original_compare(pairs, sets))
        return comparison_dfs[-1]

    monkeypatch.setattr(near_copies, "_compare", compare_and_record)
    texts = [
        replace_random_words(generate_text("family", 300), n % 9, n) for n in range(900)
    ]

    marked_df = mark_near_duplicates(documents(spark, enumerate(texts)))

    assert rows(marked_df.filter("doc_id % 9 < 2"), "class_id") == [(0,)] * 200
    assert sum(pairs.count() for pairs in comparison_dfs) < 2 * len(texts)


def test_candidate_pair_codegen_stays_within_jit_limit(
    spark, as_if_large, monkeypatch, capsys
):
    original_compare = near_copies._compare

    def explain_and_compare(pairs, sets):
        pairs.collect()
        pairs.explain("codegen")
        return original_compare(pairs, sets)

    monkeypatch.setattr(near_copies, "_compare", explain_and_compare)
    texts = [
        replace_random_words(generate_text("family", 300), n % 12, n) for n in range(60)
    ]

    mark_near_duplicates(documents(spark, enumerate(texts)))

    # The JVM does not JIT-compile methods larger than 8,000 bytes, no matter how often they run.
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8_000


@pytest.mark.parametrize("copies", [1, 30, 1_000])
def test_detects_near_duplicates_regardless_of_cluster_size(spark, copies):
    original = generate_text("original", 300)
    texts = [original] + [replace_random_words(original, 6, n) for n in range(copies)]
    distinct_texts = [replace_random_words(original, 15, "rewritten")] + [
        generate_text(n, 60) for n in range(50)
    ]

    marked_df = mark_near_duplicates(
        documents(spark, enumerate(texts + distinct_texts))
    )

    singleton_ids = range(len(texts), len(texts) + len(distinct_texts))
    assert rows(marked_df, "class_id") == [(0,)] * len(texts) + [
        (n,) for n in singleton_ids
    ]


def test_boilerplate_is_downweighted(spark):
    footers = [generate_text("footer", 30), generate_text("other footer", 30)]
    texts = [f"{generate_text(n // 2, 180)} {footers[n % 2]}" for n in range(200)]

    marked_df = mark_near_duplicates(documents(spark, enumerate(texts)))

    assert rows(marked_df, "doc_id", "class_id") == [(n, n - n % 2) for n in range(200)]


def test_clusters_edge_case_rows_and_keeps_one_per_cluster(spark):
    long_text = generate_text("long", 40_000)
    data = [(None, "Short, text"), (None, "only one"), *enumerate(EDGE_CASE_TEXTS)]
    data += [
        (20, "short TEXT"),
        (20, "short TEXT"),
        (21, replace_random_words(long_text, 50, 0)),
        (22, long_text),
    ]
    data += [(23, "Tie!"), (23, "tie")]
    docs = documents(spark, data)

    marked_df = mark_near_duplicates(docs)
    deduped_df = drop_near_duplicates(docs)

    singleton_ids = list(range(2, len(EDGE_CASE_TEXTS)))
    assert rows(marked_df.filter("class_size = 1"), "class_id") == [
        (n,) for n in [None, *singleton_ids]
    ]
    assert rows(marked_df.filter("class_size > 1")) == [
        (None, 20, 3, False),
        (0, 0, 2, True),
        (1, 0, 2, False),
        (20, 20, 3, True),
        (20, 20, 3, True),
        (21, 21, 2, True),
        (22, 21, 2, False),
        (23, 23, 2, True),
        (23, 23, 2, True),
    ]
    assert deduped_df.dtypes == docs.dtypes
    assert rows(deduped_df, "doc_id") == [
        (n,) for n in [None, 0, *singleton_ids, 20, 21, 23]
    ]


def test_handles_empty_input(spark):
    assert mark_near_duplicates(documents(spark, [])).count() == 0
