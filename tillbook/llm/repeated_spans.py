"""Exact substring deduplication with suffix arrays.

Removes every fixed-width window of bytes that also occurs in an earlier document.

1. Each window has an *anchor* (its minimizer): the minimum hash among its substrings of half the
   width. Equal windows have equal anchors, so a window whose anchor occurs in no other document
   cannot be a duplicate. This filters out most text with no false negatives.
2. Each shard of documents builds a suffix array over its remaining text and deduplicates locally,
   so a passage is shuffled out of a shard only once, however many copies it has.
3. The first occurrences are partitioned by anchor, in *pieces* of consecutive windows, which avoids
   an all-pairs comparison of shards. Each destination indexes its pieces in chunks, and merges each
   suffix array into the earlier ones by binary search.
4. A hot anchor, one that occurs in very many documents, would skew its shard. Its pieces are
   partitioned by content hash instead, and their remaining windows are merged individually in a
   second pass.

Hashes are used only for routing. Everything that is removed has been compared byte by byte.
"""

import enum
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillbook.llm import arrays
from tillbook.llm.arrays import (
    lengths_to_offsets,
    coverage_mask,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    find_true_runs,
)
from tillbook.llm.corpus import id_rank, checkpoint_and_clean_shuffles, text_or_empty
from tillbook.llm.key_counts import (
    SHARD_BYTES,
    hash_partition_rows,
    assign_key_ranges,
    read_counts,
)
from tillbook.llm.suffix_arrays import WindowIndex, sort_windows
from tillbook.llm.words import polynomial_range_hashes

_HASH_BATCH_SIZE = 1 << 16
_PARTS_PER_SHARD = 4
_SHUFFLE_BLOCK_SCHEMA = (
    "destination int, shard int, start array<int>, windows array<int>, rank array<long>,"
    " kind array<byte>, text binary, text_bytes long"
)
_MATCH_SCHEMA = "shard int, start int, windows int, rank long, kind byte, text binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary,"
    " spans array<struct<start: long, end: long>>"
)


class _PieceKind(enum.IntEnum):
    OPEN = 0
    """Co-located with all equal windows at its destination."""
    CROWDED = 1
    """Has a hot anchor, so is co-located only with equal pieces and needs a second merge pass."""
    REPEATED = 2
    """A confirmed duplicate, which needs no text payload."""


def remove_repeated_spans(
    docs: DataFrame, width: int = 50, shard_bytes: int = SHARD_BYTES, crowd: int = 2_000
) -> DataFrame:
    """Remove every window of ``width`` bytes that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, the ``kept`` bytes, and
    the maximal removed ranges as ``spans`` of byte offsets. Texts are compared as UTF-8 bytes,
    before any removal; a span boundary may split a character. Matches never cross documents.

    Null text is treated as empty, and text shorter than ``width`` is unchanged. Rows with the same
    id are not deduplicated against each other, and a null id counts as the largest. ``shard_bytes``
    and ``crowd``, the document count at which an anchor is considered hot, don't affect the result.
    """
    if width < 1:
        raise ValueError("the width must be at least one byte")
    columns = col("doc_id").cast("long"), id_rank(), text_or_empty().cast("binary")
    shards = hash_partition_rows(
        docs.select(*columns).toDF("doc_id", "rank", "text"), shard_bytes
    )
    num_shards = shards.count
    chunk_bytes = max(shard_bytes // _PARTS_PER_SHARD, 1)

    def build_shuffle_blocks(rows: pa.Table, counts: pa.Table) -> pa.Table:
        return _Shard(rows, width).parcels(read_counts(counts), crowd, num_shards)

    def find_duplicates(pieces: pa.Table) -> pa.Table:
        return _find_repeated_windows(pieces, width, chunk_bytes)

    anchor_counts = shards.key_counts(lambda rows: _Shard(rows, width).anchor_counts())
    grouped_blocks = shards.with_rows_of(
        anchor_counts, build_shuffle_blocks, _SHUFFLE_BLOCK_SCHEMA
    ).groupBy("destination")
    first_pass = checkpoint_and_clean_shuffles(
        grouped_blocks.applyInArrow(
            lambda table: find_duplicates(_unpack_shuffle_blocks(table, width)),
            _MATCH_SCHEMA,
        )
    )
    is_duplicate = col("kind") == _PieceKind.REPEATED.value
    content_partition = pmod(xxhash64("text"), lit(num_shards))
    unresolved = first_pass.filter(~is_duplicate).withColumn(
        "destination", content_partition
    )
    duplicates = first_pass.filter(is_duplicate).union(
        unresolved.groupBy("destination").applyInArrow(find_duplicates, _MATCH_SCHEMA)
    )
    return shards.with_rows_of(
        duplicates.select("shard", "start", "windows"),
        lambda rows, shard_duplicates: _Shard(rows, width).without(shard_duplicates),
        _RESULT_SCHEMA,
    )


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


class _Shard:
    """The documents of one shard, concatenated in a deterministic order."""

    def __init__(self, rows: pa.Table, width: int):
        self._rows = rows.sort_by(
            [(name, "ascending") for name in ("rank", "doc_id", "text")]
        )
        self._text, self._bounds = arrays.flatten_binary_array(
            self._rows["text"].combine_chunks()
        )
        self._width = width

    def anchor_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct anchors and the document frequency of each."""
        runs = self._runs()
        anchors, anchor_idx = np.unique(runs.anchors, return_inverse=True)
        anchor_doc_keys = np.sort(
            anchor_idx * len(self._rows) + self._row_at(runs.starts)
        )
        return anchors, np.bincount(
            anchor_doc_keys[arrays.run_start_mask(anchor_doc_keys)] // len(self._rows)
        )

    def parcels(
        self, anchor_counts: np.ndarray, crowd: int, num_partitions: int
    ) -> pa.Table:
        """Pack the candidate duplicate windows, as pieces, into one shuffle block per destination."""
        runs = self._runs()
        doc_counts = anchor_counts[np.unique(runs.anchors, return_inverse=True)[1]]
        is_candidate = coverage_mask(
            runs.starts[doc_counts > 1], runs.ends[doc_counts > 1], len(self._text)
        )
        is_duplicate = self._repeated_here(is_candidate)

        starts, ends = find_true_runs(is_candidate & ~is_duplicate, runs.starts)
        run_idx = np.searchsorted(runs.starts, starts, "right") - 1
        is_hot = doc_counts[run_idx] >= crowd
        partition_keys = runs.anchors[run_idx]
        sizes = (ends - starts + self._width - 1)[is_hot]
        content = self._text[concat_ranges(starts[is_hot], sizes)]
        offsets = lengths_to_offsets(sizes)
        partition_keys[is_hot] = polynomial_range_hashes(
            content, offsets[:-1], offsets[1:]
        )
        unresolved_pieces = self._pieces(
            starts, ends, np.where(is_hot, _PieceKind.CROWDED, _PieceKind.OPEN)
        )
        duplicate_pieces = self._pieces(
            *find_true_runs(is_duplicate, self._bounds), _PieceKind.REPEATED
        )

        shard_id = self._rows["shard"][0].as_py()
        destination = np.r_[
            assign_key_ranges(partition_keys, num_partitions),
            np.full(len(duplicate_pieces), shard_id, np.int32),
        ]
        return self._pack(
            pa.concat_tables([unresolved_pieces, duplicate_pieces]), destination
        )

    def without(self, duplicates: pa.Table) -> pa.Table:
        """Remove the given runs of duplicate windows and return the result rows."""
        match_starts = duplicates["start"].to_numpy()
        match_ends = match_starts + duplicates["windows"].to_numpy() + self._width - 1
        is_removed = coverage_mask(match_starts, match_ends, len(self._text))
        starts, ends = find_true_runs(is_removed, self._bounds)
        span_bounds = np.searchsorted(starts, self._bounds)
        cumulative_removed = lengths_to_offsets(ends - starts)[span_bounds]
        doc_starts = self._bounds[offsets_to_row_indices(span_bounds)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": self._rows["doc_id"],
                "n_bytes": np.diff(self._bounds),
                "n_removed": np.diff(cumulative_removed),
                "n_spans": np.diff(span_bounds),
                "kept": arrays.build_binary_array(
                    self._text[~is_removed], self._bounds - cumulative_removed
                ),
                "spans": arrays.build_list_array(spans, span_bounds),
            }
        )

    def _row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._bounds, positions, "right") - 1

    def _runs(self) -> _WindowRuns:
        run_starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for batch_start in range(
            0, len(self._text) - self._width + 1, _HASH_BATCH_SIZE
        ):
            minimizers = _compute_minimizers(
                self._text[batch_start:][: _HASH_BATCH_SIZE + self._width - 1],
                self._width,
            )
            change_points = np.flatnonzero(arrays.run_start_mask(minimizers))
            run_starts.append(change_points + batch_start)
            anchors.append(arrays.mix64(minimizers[change_points]))
        run_starts = np.concatenate(run_starts)
        anchors = np.concatenate(anchors)
        is_valid_start = _valid_window_starts(self._bounds, self._width)
        starts, ends = find_true_runs(
            is_valid_start, np.append(run_starts, self._bounds)
        )
        return _WindowRuns(
            starts, ends, anchors[np.searchsorted(run_starts, starts, "right") - 1]
        )

    def _repeated_here(self, is_candidate: np.ndarray) -> np.ndarray:
        """Return a mask of the candidate windows that occur in an earlier document of this shard."""
        starts, ends = find_true_runs(is_candidate, self._bounds)
        positions = np.flatnonzero(
            coverage_mask(starts, ends + self._width - 1, len(self._text))
        )
        windows, group_offsets = sort_windows(
            self._text[positions], is_candidate[positions], self._width
        )
        doc_ranks = self._rows["rank"].to_numpy()[self._row_at(positions)[windows]]
        min_doc_ranks = np.repeat(
            np.minimum.reduceat(doc_ranks, group_offsets[:-1]), np.diff(group_offsets)
        )
        is_duplicate = np.zeros(len(self._text), bool)
        is_duplicate[positions[windows[doc_ranks > min_doc_ranks]]] = True
        return is_duplicate

    def _pieces(
        self, starts: np.ndarray, ends: np.ndarray, kind: np.ndarray | _PieceKind
    ) -> pa.Table:
        return pa.table(
            {
                "start": starts.astype(np.int32),
                "windows": (ends - starts).astype(np.int32),
                "rank": self._rows["rank"].take(self._row_at(starts)),
                "kind": np.full(len(starts), kind, np.int8),
            }
        )

    def _pack(self, pieces: pa.Table, destination: np.ndarray) -> pa.Table:
        order = np.argsort(destination, kind="stable")
        pieces, bounds = pieces.take(order), run_offsets(destination[order])
        sizes = _text_sizes(pieces, self._width)
        starts = pieces["start"].to_numpy()
        codec = pa.Codec("zstd")
        compressed_texts = [
            codec.compress(
                self._text[concat_ranges(starts[first:stop], sizes[first:stop])],
                asbytes=True,
            )
            for first, stop in pairwise(bounds)
        ]
        list_columns = (
            arrays.build_list_array(column.combine_chunks(), bounds)
            for column in pieces.columns
        )
        return pa.table(
            {
                "destination": destination[order][bounds[:-1]],
                "shard": pa.repeat(self._rows["shard"][0], len(compressed_texts)),
                **dict(zip(pieces.column_names, list_columns)),
                "text": pa.array(compressed_texts, pa.binary()),
                "text_bytes": np.diff(lengths_to_offsets(sizes)[bounds]),
            }
        )


def _compute_minimizers(text: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimum hash over its byte n-grams of half the window width."""
    ngram_size = -(-width // 2)
    step = min(ngram_size, 8)
    num_ngrams = len(text) - ngram_size + 1
    word_hashes = arrays.mix64(
        arrays.sliding_word_view(np.pad(text, (0, 8 - step))) << (64 - 8 * step)
    )
    hashes = word_hashes[ngram_size - step :].copy()
    for offset in range(0, ngram_size - step, step):
        hashes *= arrays.GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + num_ngrams]
    ngrams_covered = 1
    ngrams_per_window = width - ngram_size + 1
    while ngrams_covered < ngrams_per_window:
        shift = min(ngrams_covered, ngrams_per_window - ngrams_covered)
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        ngrams_covered = ngrams_covered + shift
    return hashes


def _valid_window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions where a window of ``width`` bytes fits within one text."""
    sizes = np.diff(bounds)
    window_counts = np.maximum(sizes - width + 1, 0)
    return np.repeat(
        np.tile([True, False], len(sizes)),
        np.c_[window_counts, sizes - window_counts].ravel(),
    )


def _text_sizes(pieces: pa.Table, width: int) -> np.ndarray:
    has_text = pieces["kind"].to_numpy() != _PieceKind.REPEATED
    return (pieces["windows"].to_numpy() + (width - 1)) * has_text


def _unpack_shuffle_blocks(blocks: pa.Table, width: int) -> pa.Table:
    list_columns = {
        name: blocks[name].combine_chunks()
        for name in ("start", "windows", "rank", "kind")
    }
    shard_ids = blocks["shard"].take(list_columns["start"].value_parent_indices())
    pieces = pa.table(
        {"shard": shard_ids}
        | {name: column.flatten() for name, column in list_columns.items()}
    )
    payloads_and_sizes = blocks["text"].to_pylist(), blocks["text_bytes"].to_pylist()
    content = np.frombuffer(
        b"".join(map(pa.Codec("zstd").decompress, *payloads_and_sizes)), np.uint8
    )
    texts = arrays.build_binary_array(
        content, lengths_to_offsets(_text_sizes(pieces, width))
    )
    return pieces.append_column("text", texts)


def _min_owner_per_window(
    texts: pa.Array, owners: np.ndarray, width: int, chunk_bytes: int
) -> np.ndarray:
    """Return each window's minimum owner (document rank) among all equal windows.

    ``texts`` must be sorted by owner in ascending order.
    """
    content, bounds = arrays.flatten_binary_array(texts)
    index = WindowIndex(width)
    results = [np.zeros(0, np.int64)]
    for chunk in arrays.slice_by_size(np.diff(bounds), chunk_bytes):
        chunk_bounds = bounds[chunk.start : chunk.stop + 1]
        text = content[chunk_bounds[0] : chunk_bounds[-1]]
        is_valid_start = _valid_window_starts(chunk_bounds, width)
        windows, group_offsets = sort_windows(text, is_valid_start, width)
        first_positions = np.minimum.reduceat(windows, group_offsets[:-1])
        min_owners = np.empty(len(text), np.int64)
        group_owners = index.merge(
            text,
            first_positions,
            owners[chunk][offsets_to_row_indices(chunk_bounds)[first_positions]],
        )
        min_owners[windows] = np.repeat(group_owners, np.diff(group_offsets))
        results.append(min_owners[is_valid_start])
    return np.concatenate(results)


def _find_repeated_windows(pieces: pa.Table, width: int, chunk_bytes: int) -> pa.Table:
    """Return the runs of duplicate windows, plus the windows that need a second merge pass."""
    pieces = pieces.sort_by("rank")
    rank, kind, window_counts = (
        pieces[name].to_numpy() for name in ("rank", "kind", "windows")
    )
    # Dictionary-encode so equal pieces are indexed once. Codes are in order of first appearance.
    texts = pieces["text"].combine_chunks().dictionary_encode()
    codes = texts.indices.to_numpy()
    owners = rank[arrays.run_start_mask(np.maximum.accumulate(codes))]
    min_owners = _min_owner_per_window(texts.dictionary, owners, width, chunk_bytes)

    content, text_bounds = arrays.flatten_binary_array(texts.dictionary)
    first_window = lengths_to_offsets(np.maximum(np.diff(text_bounds) - width + 1, 0))
    is_duplicate_piece = (kind == _PieceKind.REPEATED) | (rank > owners[codes])
    duplicate_pieces = np.flatnonzero(is_duplicate_piece)
    candidate_pieces = np.flatnonzero(~is_duplicate_piece)
    bounds = lengths_to_offsets(window_counts[candidate_pieces])
    piece_idx = candidate_pieces[offsets_to_row_indices(bounds)]
    offset = concat_ranges(
        np.zeros_like(candidate_pieces), window_counts[candidate_pieces]
    )
    is_duplicate = min_owners[first_window[codes[piece_idx]] + offset] < rank[piece_idx]
    starts, ends = find_true_runs(is_duplicate, bounds)
    unresolved = np.flatnonzero(~is_duplicate & (kind[piece_idx] == _PieceKind.CROWDED))

    def build_rows(
        piece_idx: np.ndarray,
        offset: np.ndarray,
        num_windows: np.ndarray,
        kind: _PieceKind,
    ) -> pa.Table:
        sizes = np.full(len(piece_idx), 0 if kind == _PieceKind.REPEATED else width)
        text = content[concat_ranges(text_bounds[codes[piece_idx]] + offset, sizes)]
        return pa.table(
            {
                "shard": pieces["shard"].take(piece_idx),
                "start": (pieces["start"].to_numpy()[piece_idx] + offset).astype(
                    np.int32
                ),
                "windows": num_windows.astype(np.int32),
                "rank": rank[piece_idx] * (kind != _PieceKind.REPEATED),
                "kind": np.full(len(piece_idx), kind, np.int8),
                "text": arrays.build_binary_array(text, lengths_to_offsets(sizes)),
            }
        )

    return pa.concat_tables(
        [
            build_rows(
                duplicate_pieces,
                np.zeros_like(duplicate_pieces),
                window_counts[duplicate_pieces],
                _PieceKind.REPEATED,
            ),
            build_rows(
                piece_idx[starts], offset[starts], ends - starts, _PieceKind.REPEATED
            ),
            build_rows(
                piece_idx[unresolved],
                offset[unresolved],
                np.ones_like(unresolved),
                _PieceKind.OPEN,
            ),
        ]
    )
