"""Store a tokenized corpus as files of directly addressable codes (DAC).

The folder contains ``tokens/*.dac`` and a Parquet index table, ``documents``, which records the
location of each document's token ids. The index is committed last and references only complete
files, so failed, retried or speculative tasks cannot corrupt the corpus.
"""

import functools
import os
import string
import uuid
from collections.abc import Iterable, Iterator
from itertools import compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, sequence, xxhash64
from tokenizers import Tokenizer

from tillbook.llm import dac
from tillbook.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    flatten_list_array,
    slice_by_size,
    build_list_array,
    run_offsets,
)
from tillbook.llm.chunks import ChunkCache, find_chunk_starts, split_at_offsets
from tillbook.llm.corpus import (
    id_rank,
    select_id_and_text,
    checkpoint_and_clean_shuffles,
)
from tillbook.llm.tasks import iter_row_slices, ship_package
from tillbook.operators.lookup import LookupTable
from tillbook.storage.folder import Folder

_INDEX_SCHEMA = "doc_id long, n_tokens long, file string, offset long, start long"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_SLICE_BYTES = 3 << 20
_SEPARATOR, _CHUNKS_PER_CALL = " ~", 200
_TOKENS_PER_READ = 1 << 18
_TOKENS_PER_PAGE = 1 << 22
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


class TokenEncoder:
    """Encode texts using a ``tokenizers`` tokenizer file, without adding special tokens.

    ``by_word`` encodes each distinct word once and caches the result, which is many times faster.
    It produces the same ids provided the tokenizer always splits before whitespace and between a
    letter and one of ``.,;:!?``, normalizes ASCII letters independently, and has no special
    handling for the start of a text. This holds for byte-level and end-of-word BPE.
    """

    def __init__(self, tokenizer_file: str, by_word: bool = False):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._by_word = by_word

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the flattened token ids and per-text offsets."""
        if not self._by_word:
            return flatten_list_array(self._encode(texts.to_pylist()))
        chunks, chunk_offsets = self._plain_chunks(texts)
        ids, id_offsets = flatten_list_array(self._cache(chunks))
        return ids, id_offsets[chunk_offsets]

    def _plain_chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into normalized chunks that don't depend on a word's sentence position."""
        data, offsets = flatten_binary_array(texts)
        starts = find_chunk_starts(data)
        normalized = data.copy()
        punct_positions = starts[_IS_PUNCTUATION[data[starts - 1]]] - 1
        punct_positions = punct_positions[_IS_LETTER[data[punct_positions - 1]]]
        fold_positions = np.append(starts, starts[starts + 2 < len(data)] + 1)
        fold_positions = fold_positions[
            self._normal_forms[data[fold_positions]] != data[fold_positions]
        ]
        # A following accent may compose with a lowercase letter but not with its uppercase form.
        fold_positions = fold_positions[
            data.take(fold_positions + 1, mode="clip") < 0x80
        ]
        normalized[fold_positions] = self._normal_forms[data[fold_positions]]
        return split_at_offsets(normalized, offsets, np.append(starts, punct_positions))

    @functools.cached_property
    def _normal_forms(self) -> np.ndarray:
        """Byte lookup table of the tokenizer's normalization of uppercase letters and newlines.

        A byte is left unchanged if an added token starts with it or with its normalized form.
        """
        table = np.arange(256, dtype=np.uint8)
        normalizer = self._tokenizer.normalizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        first_chars = {token.content[:1] for token in added_tokens}
        for char, normalized in zip(
            string.ascii_uppercase + "\n", string.ascii_lowercase + " "
        ):
            is_folded = (
                normalizer is not None and normalizer.normalize_str(char) == normalized
            )
            if is_folded and first_chars.isdisjoint((char, normalized)):
                table[ord(char)] = ord(normalized)
        return table

    @functools.cached_property
    def _cache(self) -> ChunkCache:
        return ChunkCache(self._encode_chunks, _TOKEN_IDS_TYPE)

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable multithreading, since each Spark task gets a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode(self, texts: Iterable[str]) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        return pa.array(
            (encode([text], add_special_tokens=False)[0].ids for text in texts),
            _TOKEN_IDS_TYPE,
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        """Encode chunks, batching those with a leading space to amortize per-call overhead."""
        is_joinable = np.array([chunk[0] == " " for chunk in chunks], bool)
        joinable = list(compress(chunks, is_joinable))
        encoded = [self._encode(compress(chunks, ~is_joinable))]
        for start in range(0, len(joinable), _CHUNKS_PER_CALL):
            encoded.append(
                self._encode_joined(joinable[start : start + _CHUNKS_PER_CALL])
            )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_joinable, kind="stable"))
        )

    def _encode_joined(self, chunks: list[str]) -> pa.Array:
        """Encode the chunks as one delimited string, then split the ids on the separator token.

        Falls back to encoding each chunk separately if the separator's id also occurs elsewhere.
        """
        separator, joined = self._encode([_SEPARATOR, _SEPARATOR.join([*chunks, ""])])
        ids = joined.values.to_numpy()
        ends = (
            np.flatnonzero(ids == separator[0].as_py()) if len(separator) == 1 else []
        )
        if len(ends) != len(chunks):
            return self._encode(chunks)
        return build_list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )


class TokenFiles:
    """A tokenized corpus stored in a folder that PyArrow can access from every executor."""

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        self._spark = spark
        self._folder = Folder(spark, path)
        self._tokens = f"{self._folder.uri}/tokens"

    def write(
        self,
        docs: DataFrame,
        encoder: TokenEncoder,
        end_id: int,
        tokens_per_file: int = 1 << 22,
    ) -> None:
        """Tokenize and write all documents in ascending id order, each followed by ``end_id``.

        An empty or null text is written as just ``end_id``. Null ids sort last. Rows with duplicate
        ids are all written, ordered by a hash of their text. A document is never split across
        files. Raises ``FileExistsError`` if the folder already contains a corpus.
        """
        if self._folder.names("documents"):
            raise FileExistsError(self._folder / "documents")
        sort_keys = id_rank(), xxhash64("text")
        sorted_docs = (
            select_id_and_text(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        encoder_bc = self._spark.sparkContext.broadcast(encoder)
        write_fn = functools.partial(
            _write_partition, encoder_bc, end_id, self._tokens, tokens_per_file
        )
        index_df = checkpoint_and_clean_shuffles(
            sorted_docs.mapInArrow(write_fn, f"{_INDEX_SCHEMA}, part int")
        )
        # One row per partition, so the unpartitioned window and the broadcast stay small.
        totals_df = index_df.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
        part_offset = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
        joined_df = index_df.join(
            broadcast(totals_df.select("part", part_offset.alias("before"))), "part"
        )
        documents_df = joined_df.withColumn("start", col("start") + col("before"))
        documents_df.drop("part", "before").write.parquet(self._folder / "documents")

    def documents(self) -> DataFrame:
        """Return each document's ``n_tokens``, ``file``, file ``offset`` and global ``start``."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(
            self._folder / "documents"
        )

    def read(self, packed: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` and token ``ids``, including the end id.

        If ``packed`` is set, ``ids`` is a binary column of little-endian int32s, not an array.
        """
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        index_df = (
            self.documents()
            .repartition(num_partitions, "file")
            .sortWithinPartitions("start")
        )
        schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
        return index_df.mapInArrow(
            functools.partial(_read_documents, self._tokens, packed), schema
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the token ``id`` at each corpus ``position``, dropping out-of-range positions."""
        file_ranges = (
            self.documents()
            .groupBy("file")
            .agg(
                F.min("start").alias("first"),
                F.max(expr("start + n_tokens - 1")).alias("last"),
            )
        )
        pages = file_ranges.withColumn(
            "page", explode(sequence(_page_number("first"), _page_number("last")))
        )
        requested = positions.select(
            col("position").cast("long"), _page_number("position").alias("page")
        )
        matched = (
            LookupTable(pages, "page")
            .match(requested)
            .filter("position BETWEEN first AND last")
        )
        fetch_fn = functools.partial(_fetch_tokens, self._tokens)
        return matched.sortWithinPartitions("position").mapInArrow(
            fetch_fn, "position long, id int"
        )


def open_token_file(uri: str) -> dac.DacReader:
    """Open a token file. Local files are memory-mapped; remote files are read in full."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        return dac.DacReader(np.memmap(path, mode="r"))
    with filesystem.open_input_file(path) as file:
        return dac.DacReader(file.read_buffer())


def _page_number(position_col: str) -> Column:
    return expr(f"{position_col} div {_TOKENS_PER_PAGE}")


def _write_partition(
    encoder: Broadcast,
    end_id: int,
    folder: str,
    tokens_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    tokens_written = 0
    encoded_batches = _encode_rows(encoder.value, end_id, batches)
    for file_index, documents in enumerate(
        _batch_into_files(encoded_batches, tokens_per_file)
    ):
        ids, offsets = flatten_list_array(documents["ids"])
        file_name = f"part-{partition_id:07d}-{file_index:05d}-{attempt_id}.dac"
        with filesystem.open_output_stream(f"{path}/{file_name}") as file:
            file.write(dac.encode(ids))
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"],
                "n_tokens": np.diff(offsets),
                "file": pa.repeat(file_name, len(documents)),
                "offset": offsets[:-1],
                "start": offsets[:-1] + tokens_written,
                "part": np.full(len(documents), partition_id, np.int32),
            }
        )
        tokens_written += len(ids)


def _encode_rows(
    encoder: TokenEncoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"], _SLICE_BYTES):
            ids, offsets = encoder(batch["text"][row_slice])
            terminated_ids = build_list_array(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "ids": terminated_ids}
            )


def _batch_into_files(
    encoded_batches: Iterator[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Buffer whole documents and yield a batch as soon as it reaches ``target_tokens`` tokens."""
    buffer, remaining = [], target_tokens
    for batch in encoded_batches:
        while len(batch):
            cumulative_tokens = np.cumsum(batch["ids"].value_lengths().to_numpy())
            num_docs = min(
                np.searchsorted(cumulative_tokens, remaining) + 1, len(batch)
            )
            buffer.append(batch[:num_docs])
            batch = batch[num_docs:]
            remaining = remaining - cumulative_tokens[num_docs - 1]
            if remaining <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining = [], target_tokens
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_file_groups(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dac.DacReader, pa.RecordBatch]]:
    for batch in batches:
        file_names = batch["file"].to_numpy(zero_copy_only=False)
        for start, stop in pairwise(run_offsets(file_names)):
            yield open_token_file(f"{folder}/{file_names[start]}"), batch[start:stop]


def _read_documents(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for reader, index_rows in _iter_file_groups(folder, batches):
        for row_slice in slice_by_size(
            index_rows["n_tokens"].to_numpy(), _TOKENS_PER_READ
        ):
            docs = index_rows[row_slice]
            start = docs["offset"][0].as_py()
            offsets = lengths_to_offsets(docs["n_tokens"].to_numpy())
            ids = reader.read(start, start + offsets[-1]).astype("<i4")
            ids_col = (
                build_binary_array(ids.view(np.uint8), 4 * offsets)
                if packed
                else build_list_array(ids, offsets)
            )
            yield docs.select(["doc_id", "start"]).append_column("ids", ids_col)


def _fetch_tokens(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for reader, requested in _iter_file_groups(folder, batches):
        ids = reader.take(
            requested["position"].to_numpy() - requested["first"].to_numpy()
        )
        yield pa.record_batch(
            {"position": requested["position"], "id": ids.view(np.int32)}
        )
