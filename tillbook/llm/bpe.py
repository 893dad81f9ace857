"""Streaming byte-level BPE encoding and decoding for the documents of a corpus.

Future input can only change a bounded suffix of a tokenization, and the bound depends only on the
merge list (Berglund and van der Merwe, 2023). The encoder buffers that lookahead and emits
everything before it, so a word of any length takes constant memory and linear time.
"""

import codecs
import functools
import json
import re
import sys
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tillbook.llm.arrays import (
    flatten_binary_array,
    flatten_list_array,
    build_list_array,
)
from tillbook.llm.chunks import ChunkCache, split_chunks
from tillbook.llm.corpus import select_id_and_text
from tillbook.llm.tasks import map_slices

# Pre-tokenization regex, with placeholders for letters (L), numbers (N) and whitespace (S).
_PRETOKENIZE_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Bytes that map to themselves in a vocabulary file. The rest map to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# All letters, numbers and whitespace are in the first four Unicode planes, outside the surrogates.
_SURROGATES = range(0xD800, 0xE000)
_END_OF_SCRIPTS = 0x40000

_NO_MERGE = sys.maxsize
_SLICE_BYTES = 2 << 20
_IDS_PER_FEED = 1 << 12


def encode(docs: DataFrame, tokenizer: "ByteBpe") -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``. Empty or null text gives an empty list."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "ids": tokenizer_bc.value.encode_all(batch["text"]),
        }

    return map_slices(
        select_id_and_text(docs),
        encode_batch,
        "doc_id long, ids array<int>",
        limit=_SLICE_BYTES,
    )


def decode(encoded_df: DataFrame, tokenizer: "ByteBpe") -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    tokenizer_bc = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "text": tokenizer_bc.value.decode_all(batch["ids"]),
        }

    ids = array_compact(col("ids").try_cast("array<int>")).alias("ids")
    ids_df = encoded_df.select(col("doc_id").cast("long"), ids)
    return map_slices(ids_df, decode_batch, "doc_id long, text string", sized_by="ids")


def encode_and_decode(docs: DataFrame, tokenizer: "ByteBpe") -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``ids`` and the ``decoded`` text."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip_batch(batch: pa.RecordBatch) -> dict:
        ids = tokenizer_bc.value.encode_all(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "decoded": tokenizer_bc.value.decode_all(ids),
        }

    schema = "doc_id long, ids array<int>, decoded string"
    return map_slices(
        select_id_and_text(docs), round_trip_batch, schema, limit=_SLICE_BYTES
    )


class MergeList:
    """BPE merge rules in rank order. Tokens are represented as bytes."""

    def __init__(self, merges: Iterable[tuple[bytes, bytes]]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.lookahead = self._sufficient_lookahead()
        self.longest_token = max(
            (len(left + right) for left, right in self._ranks), default=1
        )

    def tokenize(self, piece: bytes) -> list[bytes]:
        """Repeatedly apply the lowest-ranked matching merge, leftmost first, until none applies."""
        get_rank = self._ranks.get
        tokens = [piece[i : i + 1] for i in range(len(piece))]
        ranks = [get_rank(pair, _NO_MERGE) for pair in zip(tokens, tokens[1:])]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(min_rank)
            tokens[i] += tokens.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank((tokens[i - 1], tokens[i]), _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank((tokens[i], tokens[i + 1]), _NO_MERGE)
        return tokens

    def _sufficient_lookahead(self) -> int:
        """Return the number of bytes that must follow a token to guarantee that it is stable.

        Instability starts at the end of the known input and propagates left only through merges
        whose right token is unstable, with a higher rank at each step. ``max_distance`` tracks how
        far from the end a token can start while it is the leftmost unstable one.
        """
        max_distance = {bytes([byte]): 0 for byte in range(256)}
        for left, right in self._ranks:
            if (
                left not in max_distance
                or right not in max_distance
                or left + right in max_distance
            ):
                raise ValueError("each merge must make a new token out of earlier ones")
            max_distance[left] = max_distance[left + right] = max(
                max_distance[left], max_distance[right] + len(left)
            )
        return max(max_distance.values())


class StreamEncoder:
    """Incrementally tokenizes one pre-tokenized piece at a time, buffering ``capacity`` bytes."""

    def __init__(self, merges: MergeList):
        self._merges = merges
        self.capacity = 2 * (merges.lookahead + merges.longest_token)
        self.pending = b""

    def feed(self, data: bytes) -> list[bytes]:
        """Consume more bytes of the current piece and return the tokens that are now stable."""
        stable_tokens, consumed = [], 0
        while (free_bytes := self.capacity - len(self.pending)) <= len(data) - consumed:
            self.pending += data[consumed : consumed + free_bytes]
            consumed += free_bytes
            stable_tokens += self._release()
        self.pending += data[consumed:]
        return stable_tokens

    def finish(self) -> list[bytes]:
        """Flush the buffer and return the remaining tokens of the current piece."""
        tokens, self.pending = self._merges.tokenize(self.pending), b""
        return tokens

    def _release(self) -> list[bytes]:
        tokens = self._merges.tokenize(self.pending)
        retained_bytes = 0
        while retained_bytes < self._merges.lookahead:
            retained_bytes += len(tokens.pop())
        self.pending = self.pending[len(self.pending) - retained_bytes :]
        return tokens


class StreamDecoder:
    """Incrementally decodes token bytes to text, buffering any incomplete UTF-8 sequence."""

    def __init__(self):
        self.pending = b""

    def feed(self, data: bytes) -> str:
        """Consume more bytes and return the characters that are now complete."""
        data = self.pending + data
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self.pending = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush the buffer, replacing an incomplete character with U+FFFD."""
        text, self.pending = self.pending.decode(errors="replace"), b""
        return text


class ByteBpe:
    """A byte-level BPE tokenizer loaded from a file. Output matches the ``tokenizers`` library."""

    def __init__(self, tokenizer_path: str):
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        model = config["model"]
        added_tokens = config["added_tokens"]
        non_printable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        unicode_to_byte = dict(enumerate(non_printable_bytes, 0x100))

        def to_bytes(token: str) -> bytes:
            return token.translate(unicode_to_byte).encode("latin-1")

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = MergeList(
            (to_bytes(left), to_bytes(right)) for left, right in pairs
        )
        self._added = {token["content"]: token["id"] for token in added_tokens}
        self._ids = {
            to_bytes(t): token_id
            for t, token_id in model["vocab"].items()
            if t not in self._added
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._piece_pattern = _piece_pattern()

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode an array of non-null texts into lists of token ids."""
        chunks, chunk_bounds = split_chunks(texts)
        ids, id_bounds = flatten_list_array(self._cache(chunks))
        return build_list_array(ids, id_bounds[chunk_bounds])

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids into text."""
        ids, bounds = flatten_list_array(id_lists)
        unknown_id = len(self._token_bytes) - 1
        data, offsets = flatten_binary_array(
            self._token_bytes.take(ids.view("uint32").clip(max=unknown_id))
        )
        decoder, texts = StreamDecoder(), []
        for first, stop in pairwise(bounds.tolist()):
            feed_offsets = offsets[[*range(first, stop, _IDS_PER_FEED), stop]].tolist()
            parts = [
                decoder.feed(data[start:end].tobytes())
                for start, end in pairwise(feed_offsets)
            ]
            texts.append("".join(parts) + decoder.finish())
        return pa.array(texts, pa.string())

    def encode_text(self, text: str) -> list[int]:
        """Encode one text into token ids. Added tokens are matched first, anywhere in the text."""
        encoder = StreamEncoder(self.merges)
        token_to_id = self._ids.__getitem__
        ids = []
        for i, part in enumerate(self._added_pattern.split(text)):
            if i % 2:
                ids.append(self._added[part])
                continue
            for piece in self._piece_pattern.finditer(part):
                ids += map(
                    token_to_id, encoder.feed(piece[0].encode()) + encoder.finish()
                )
        return ids

    @functools.cached_property
    def _cache(self) -> ChunkCache:
        return ChunkCache(
            functools.partial(map, self.encode_text), pa.list_(pa.int32())
        )

    @functools.cached_property
    def _token_bytes(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry for unknown ids."""
        id_to_bytes = {token_id: token for token, token_id in self._ids.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        return pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["single_word"]
            or t["lstrip"]
            or t["rstrip"]
            or re.search(r"\s", t["content"])
            for t in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError("the tokenizer is not plain byte-level BPE")


@functools.cache
def _piece_pattern() -> re.Pattern:
    char_classes = {"L": r"\p{L}+", "N": r"\p{N}+", "S": r"\s+"}
    return re.compile(
        _PRETOKENIZE_PATTERN.format(
            **{name: _members(pattern) for name, pattern in char_classes.items()}
        )
    )


def _members(pattern: str) -> str:
    """Expand a character class into explicit ranges using the ``tokenizers`` regex engine.

    The library's Unicode version may differ from Python's.
    """
    matcher = Split(Regex(pattern), "removed", invert=True)
    step = len(_SURROGATES)
    return "".join(
        f"{re.escape(run[0])}-{re.escape(run[-1])}"
        for start in range(0, _END_OF_SCRIPTS, step)
        if start not in _SURROGATES
        for run, _ in matcher.pre_tokenize_str(
            "".join(map(chr, range(start, start + step)))
        )
    )
