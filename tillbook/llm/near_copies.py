"""Near-duplicate detection by weighted MinHash over TF-IDF shingles.

Two texts are joined by an edge if they share an LSH band and their exact weighted Jaccard
similarity meets the threshold. A cluster (``class`` in column names) is a connected component of
that graph.

LSH buckets are not expanded into all pairs. Each text is first compared with the pivot of its
largest bucket, which connects a group of duplicates in one comparison per member, and then with the
pivots of any unresolved buckets. Members are compared pairwise only if they are still in different
clusters and cannot be pruned by similarity bounds. The resulting clusters match those of an
all-pairs comparison within every bucket.
"""

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    struct,
)

from tillbook.llm.arrays import (
    lengths_to_offsets,
    flatten_list_array,
    build_list_array,
    offsets_to_row_indices,
)
from tillbook.llm.bloom import bloom_anti_join
from tillbook.llm.corpus import (
    id_rank,
    valid_utf8_text,
    checkpoint_and_clean_shuffles,
    text_digest,
)
from tillbook.llm.exact_copies import drop_exact_duplicates
from tillbook.llm.key_counts import SHARD_BYTES, hash_partition_rows, read_counts
from tillbook.llm.tasks import map_slices
from tillbook.llm.weighted_minhash import (
    GAP_WORDS,
    Overlap,
    lsh_band_hashes,
    compute_overlap,
    compute_idf_weights,
    extract_shingles,
)
from tillbook.operators.components import connected_components
from tillbook.operators.lookup import LookupTable
from tillbook.session import materialize

_SKETCH_SCHEMA = (
    "node binary, total double, shared double, keys array<long>, weights array<float>,"
    " buckets array<long>"
)
_OVERLAP_SCHEMA = "struct<weight: double, least: double, gaps: array<long>>"
_GAP_COLUMNS = [f"gaps_{word}" for word in range(GAP_WORDS)]
_FLOAT_TOLERANCE = 1e-9


class SimilarityConfig(NamedTuple):
    """Near-duplicate settings. The default bands miss 3 in a million pairs at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 5


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag for each row.

    ``class_id`` is the smallest id in the cluster, and that row is kept. A shingle's weight is its
    term frequency times ``1 + ln((1 + n) / (1 + df))``. Here ``df`` is its document frequency among
    the corpus's ``n`` distinct texts, divided by that of the text's typical shingle and floored at
    1. This makes a duplicate as easy to detect in a cluster of thousands as in a single pair. Case
    and punctuation are ignored.

    A text shorter than one shingle is treated as a single shingle. A text with no words, such as an
    empty or null one, clusters only with its exact duplicates. A row with a null id is kept only if
    all ids in its cluster are null. Rows with the same id and text all count toward ``class_size``
    and get the same ``kept`` flag.
    """
    clusters = _cluster_texts(_distinct_texts(docs), similarity, shard_bytes)
    doc_nodes = docs.select(col("doc_id").cast("long"), text_digest().alias("node"))
    with_components = LookupTable(clusters, "node").attach(materialize(doc_nodes))
    members = materialize(with_components.select("doc_id", _cluster_id()))
    cluster_stats = members.groupBy("class").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("class_size")
    )
    is_kept = col("doc_id").eqNullSafe(col("class_id")).alias("kept")
    marked = LookupTable(cluster_stats, "class").attach(members)
    return marked.select("doc_id", "class_id", "class_size", is_kept)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return exactly one row per ``mark_near_duplicates`` cluster, with all columns.

    The row with the smallest id is kept. Ties between different texts are broken by text digest.
    """
    distinct_docs = drop_exact_duplicates(docs, keep="smallest")
    clusters = _cluster_texts(distinct_docs, similarity, shard_bytes)
    ranks = distinct_docs.select(id_rank().alias("rank"), text_digest().alias("node"))
    members = materialize(ranks.join(clusters, "node"))
    first_node = F.min(struct("rank", "node"))["node"].alias("node")
    representatives = members.groupBy("component").agg(first_node)
    return bloom_anti_join(
        distinct_docs,
        text_digest(),
        members.join(representatives, "node", "anti").select("node"),
    )


def _distinct_texts(docs: DataFrame) -> DataFrame:
    return drop_exact_duplicates(docs.select("doc_id", "text"))


def _cluster_texts(
    distinct_docs: DataFrame, similarity: SimilarityConfig, shard_bytes: int
) -> DataFrame:
    """Return the ``component`` of each text that has an edge, keyed by its digest as ``node``."""
    if not 0 < similarity.threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    similarity = similarity._replace(threshold=similarity.threshold - _FLOAT_TOLERANCE)
    threshold = similarity.threshold
    texts = distinct_docs.select(
        text_digest().alias("node"), valid_utf8_text().alias("text")
    )
    sketches = _build_sketches(texts, similarity, shard_bytes)
    weighted_set = struct("total", "keys", "weights").alias("set")
    sets = LookupTable(sketches.select("node", weighted_set), "node")

    is_edge = col("similarity") >= threshold
    members = _members_with_pivots(sketches, threshold)
    largest_bucket_pivot = F.max(struct("size", "pivot"))["pivot"].alias("a")
    non_pivots = members.filter("node != pivot").groupBy(col("node").alias("b"))
    first_pass = _compare(non_pivots.agg(largest_bucket_pivot), sets)
    members = _unresolved_members(
        members.drop("size"), first_pass.filter(is_edge).select("a", "b"), threshold
    )
    pending_pairs = (
        members.select("pivot", "node")
        .toDF("a", "b")
        .join(first_pass, ["a", "b"], "anti")
    )
    pivot_scores = first_pass.union(_compare(pending_pairs, sets))
    edges = pivot_scores.filter(is_edge).select("a", "b")
    clusters = materialize(connected_components(edges))

    # Each text is in a fixed number of buckets, so neither of these joins has a hot key.
    node_scores = pivot_scores.toDF("pivot", "node", "to_pivot", "in_pivot").join(
        clusters, "node", "left"
    )
    clustered = members.join(node_scores, ["pivot", "node"]).withColumn(
        "class", _cluster_id()
    )
    pair_scores = _compare(
        _candidate_pairs(
            checkpoint_and_clean_shuffles(clustered.drop("pivot", "component")),
            threshold,
        ),
        sets,
    )
    extra_edges = pair_scores.filter(is_edge).select("a", "b")
    return (
        clusters
        if extra_edges.isEmpty()
        else connected_components(edges.union(extra_edges))
    )


def _cluster_id() -> Column:
    return coalesce("component", "node").alias("class")


def _build_sketches(
    texts: DataFrame, similarity: SimilarityConfig, shard_bytes: int
) -> DataFrame:
    shards = hash_partition_rows(texts, shard_bytes)
    text_count = shards.row_count

    def count_doc_freqs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles = extract_shingles(
            rows["text"].combine_chunks(), similarity.shingle_words
        )
        return shingles.distinct, np.bincount(shingles.codes)

    def sketch(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _sketch_shard(rows, read_counts(responses), text_count, similarity)

    return checkpoint_and_clean_shuffles(
        shards.with_rows_of(shards.key_counts(count_doc_freqs), sketch, _SKETCH_SCHEMA)
    )


def _sketch_shard(
    rows: pa.Table, doc_freqs: np.ndarray, text_count: int, similarity: SimilarityConfig
) -> pa.Table:
    """Build the weighted sets and LSH band hashes of the texts that could have a near duplicate.

    A shingle with document frequency 1 occurs in no other text. A text's similarity to any other is
    therefore at most ``shared / total``, and only its shared shingles need to be stored.
    """
    shingles = extract_shingles(rows["text"].combine_chunks(), similarity.shingle_words)
    keys = shingles.distinct[shingles.codes]
    doc_freqs = doc_freqs[shingles.codes]
    text_indices = offsets_to_row_indices(shingles.bounds)
    offsets = shingles.bounds
    weights = (
        shingles.frequencies * compute_idf_weights(doc_freqs, offsets, text_count)
    ).astype(np.float32)
    total_weight = np.bincount(text_indices, weights, len(rows)).astype(np.float64)
    shared_weight = np.bincount(
        text_indices, weights * (doc_freqs > 1), len(rows)
    ).astype(np.float64)
    is_candidate = (total_weight > 0) & (
        shared_weight >= similarity.threshold * total_weight
    )
    buckets = [
        lsh_band_hashes(
            keys[text_slice],
            weights[text_slice],
            similarity.bands,
            similarity.rows_per_band,
        )
        for text_slice in map(
            slice, offsets[:-1][is_candidate], offsets[1:][is_candidate]
        )
    ]
    is_stored = is_candidate[text_indices] & (doc_freqs > 1)
    stored_offsets = lengths_to_offsets(
        np.bincount(text_indices[is_stored], minlength=len(rows))[is_candidate]
    )
    return pa.table(
        {
            "node": rows["node"].filter(is_candidate),
            "total": total_weight[is_candidate],
            "shared": shared_weight[is_candidate],
            "keys": build_list_array(keys[is_stored].view(np.int64), stored_offsets),
            "weights": build_list_array(weights[is_stored], stored_offsets),
            "buckets": pa.array(buckets, pa.list_(pa.int64())),
        }
    )


def _overlap_slack(threshold: float) -> Column:
    """Return a text's slack against the threshold. Two texts overlap by at most the mean of their
    shared weights, so an edge requires their slacks to sum to at least 0."""
    return col("shared") * ((1 + threshold) / 2) - col("total") * threshold


def _members_with_pivots(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return each bucket's members with its ``size`` and ``pivot``, the member with the most slack.

    Members with too little shared weight to match even the bucket's lowest-weight text are pruned.
    """
    members = materialize(
        sketches.select("node", "total", "shared", explode("buckets").alias("bucket"))
    )
    pivot = F.max(struct(_overlap_slack(threshold), "node"))["node"].alias("pivot")
    bucket_aggs = count("*").alias("size"), F.min("total").alias("lightest")
    pivots = LookupTable(
        members.groupBy("bucket").agg(pivot, *bucket_aggs).filter("size > 1"), "bucket"
    )
    is_candidate = _meets_threshold(
        col("shared"), col("total") + col("lightest"), threshold
    )
    return checkpoint_and_clean_shuffles(
        pivots.match(members).filter(is_candidate).drop("lightest")
    )


def _meets_threshold(
    intersection: Column, combined_weight: Column, threshold: float
) -> Column:
    return intersection * (1 + threshold) >= threshold * combined_weight


def _unresolved_members(
    members: DataFrame, edges: DataFrame, threshold: float
) -> DataFrame:
    """Return members that may match another cluster in their bucket, given ``edges`` (one per text)."""
    with_components = members.join(edges.toDF("component", "node"), "node", "left")
    clustered = checkpoint_and_clean_shuffles(
        with_components.select(*members.columns, _cluster_id())
    )
    largest_cluster = F.max(struct("count", "class"))["class"].alias("largest")
    cluster_sizes = clustered.groupBy("bucket", "class").count()
    mixed_buckets = (
        cluster_sizes.groupBy("bucket")
        .agg(largest_cluster, count("*").alias("classes"))
        .filter("classes > 1")
    )
    minority_stats = (
        LookupTable(mixed_buckets, "bucket")
        .match(clustered)
        .filter("class != largest")
        .groupBy("bucket", "largest")
        .agg(F.max("shared").alias("most_shared"), F.min("total").alias("lightest"))
    )
    can_match = _meets_threshold(
        least("shared", "most_shared"), expr("total + lightest"), threshold
    )
    candidates = (
        LookupTable(minority_stats, "bucket")
        .match(clustered)
        .filter(expr("class != largest") | can_match)
    )
    return checkpoint_and_clean_shuffles(
        candidates.filter("node != pivot").select(*members.columns)
    )


def _candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return the cross-cluster pairs in each bucket that could still meet the threshold."""
    buckets = (
        members.groupBy("bucket", "class")
        .agg(count("*").alias("size"), F.max(_overlap_slack(threshold)).alias("slack"))
        .groupBy("bucket")
        .agg(
            count("*").alias("classes"),
            F.max(struct("size", "class"))["class"].alias("largest"),
            F.max("slack").alias("most_slack"),
        )
        .filter("classes > 1 AND most_slack >= 0")
    )
    in_largest = (col("class") == col("largest")).alias("in_largest")
    residual_weight = expr("shared - in_pivot.weight").alias("beside")
    # Flatten the struct: with nested fields, the per-pair code is too large for the JVM to compile.
    gaps = [
        col("in_pivot.gaps")[word].alias(name) for word, name in enumerate(_GAP_COLUMNS)
    ]
    pivot_overlap_cols = "in_pivot.weight", "in_pivot.least", *gaps
    candidates = materialize(
        LookupTable(buckets, "bucket")
        .match(members)
        .filter(_overlap_slack(threshold) + col("most_slack") >= 0)
        .select(
            "bucket",
            "node",
            "class",
            in_largest,
            "total",
            "to_pivot",
            residual_weight,
            *pivot_overlap_cols,
        )
    )
    rename_map = {
        name: f"outsider_{name}" for name in candidates.drop("bucket").columns
    }
    minority_members = candidates.filter("NOT in_largest").withColumnsRenamed(
        rename_map
    )
    a = {name: col(rename_map[name]) for name in rename_map}
    b = {name: col(name) for name in rename_map}
    nodes = a["node"], b["node"]
    return (
        LookupTable(minority_members, "bucket")
        .match(candidates)
        .filter(b["in_largest"] | (a["class"] < b["class"]))
        .filter(
            _meets_threshold(
                _overlap_upper_bound(a, b), a["total"] + b["total"], threshold
            )
        )
        # Jaccard distance is a metric, so prune by the triangle inequality through the pivot.
        .filter(F.abs(a["to_pivot"] - b["to_pivot"]) <= 1 - threshold)
        .select(least(*nodes).alias("a"), greatest(*nodes).alias("b"))
    )


def _overlap_upper_bound(a: dict[str, Column], b: dict[str, Column]) -> Column:
    """Bound two members' overlap by summing bounds inside and outside their pivot's weighted set."""

    def bound_within_pivot(
        member: dict[str, Column], other: dict[str, Column]
    ) -> Column:
        # Each gap bit set only in `other` marks a shingle that `member` has and `other` cannot match.
        num_unmatched = sum(
            bit_count(other[gap].bitwiseAND(bitwise_not(member[gap])))
            for gap in _GAP_COLUMNS
        )
        return member["weight"] - num_unmatched * member["least"]

    return least(bound_within_pivot(a, b), bound_within_pivot(b, a)) + least(
        a["beside"], b["beside"]
    )


def _compare(pairs: DataFrame, sets: LookupTable) -> DataFrame:
    """Compute the exact ``similarity`` and ``overlap`` of each distinct pair (``a``, ``b``)."""
    distinct_pairs = materialize(pairs.distinct())
    with_a = sets.attach(distinct_pairs.withColumn("node", col("a"))).withColumnRenamed(
        "set", "set_a"
    )
    with_both = sets.attach(with_a.withColumn("node", col("b")))
    rows = with_both.select("a", "b", "set.*", col("set_a").alias("other"))
    schema = f"a binary, b binary, similarity double, overlap {_OVERLAP_SCHEMA}"
    return checkpoint_and_clean_shuffles(
        map_slices(rows, _compute_similarities, schema, sized_by="keys")
    )


def _compute_similarities(rows: pa.RecordBatch) -> dict:
    def iter_weighted_sets(keys: pa.Array, weights: pa.Array) -> zip:
        flat_keys, offsets = flatten_list_array(keys)
        split = functools.partial(np.split, indices_or_sections=offsets[1:-1])
        return zip(
            split(flat_keys.view(np.uint64)), split(flatten_list_array(weights)[0])
        )

    other_total, *other_arrays = rows["other"].flatten()
    pairs = zip(
        iter_weighted_sets(rows["keys"], rows["weights"]),
        iter_weighted_sets(*other_arrays),
    )
    fields = zip(*(compute_overlap(*first, *second) for first, second in pairs))
    overlaps = pa.StructArray.from_arrays(list(map(pa.array, fields)), Overlap._fields)
    intersection = overlaps.field("weight").to_numpy()
    union = rows["total"].to_numpy() + other_total.to_numpy() - intersection
    return {
        "a": rows["a"],
        "b": rows["b"],
        "similarity": intersection / union,
        "overlap": overlaps,
    }
