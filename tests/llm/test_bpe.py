import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tillbook.llm import bpe


@pytest.fixture(scope="module")
def vocabulary(byte_tokenizer_file):
    return bpe.ByteBpe(byte_tokenizer_file)


@pytest.fixture(scope="module")
def library(byte_tokenizer_file):
    return Tokenizer.from_file(byte_tokenizer_file)


def stream_encode(
    merges: bpe.MergeList, content: bytes, chunk_size: int
) -> list[bytes]:
    encoder, tokens = bpe.StreamEncoder(merges), []
    for start in range(0, len(content), chunk_size):
        tokens += encoder.feed(content[start : start + chunk_size])
        assert len(encoder.pending) <= encoder.capacity
    return tokens + encoder.finish()


def test_lookahead_covers_chained_merges():
    merges = bpe.MergeList([(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")])

    assert merges.tokenize(b"abcd") == [b"ab", b"cd"]
    assert merges.tokenize(b"abcde") == [b"a", b"bc", b"de"]
    assert merges.lookahead == 4


@pytest.mark.parametrize("seed", range(40))
def test_streaming_matches_batch_tokenization(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    pairs = []
    while len(pairs) < seed:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens:
            pairs.append((left, right))
            tokens.append(left + right)
    merges = bpe.MergeList(pairs)
    content = b"".join(rng.choices(tokens, k=300))

    for chunk_size in (1, 17, len(content)):
        assert stream_encode(merges, content, chunk_size) == merges.tokenize(content)


def test_rejects_unsupported_vocabularies(word_tokenizer_file):
    with pytest.raises(ValueError):
        bpe.MergeList([(b"ab", b"c"), (b"a", b"b")])
    with pytest.raises(ValueError):
        bpe.ByteBpe(word_tokenizer_file)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" \n\t  'stra1.")))
def test_encoding_matches_reference_tokenizer(vocabulary, library, texts):
    actual = vocabulary.encode_all(pa.array(texts, pa.string())).to_pylist()

    assert actual == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(94, 255) | st.integers(0, 50_300)))
def test_decoding_matches_reference_tokenizer_including_invalid_utf8(
    vocabulary, library, ids
):
    actual = vocabulary.decode_all(
        pa.array([ids, ids], pa.list_(pa.int32()))
    ).to_pylist()

    assert actual == [library.decode(ids, skip_special_tokens=False)] * 2


def test_decoder_buffers_incomplete_utf8_sequences():
    decoder = bpe.StreamDecoder()

    assert [decoder.feed(bytes([byte])) for byte in "a😀".encode()] == [
        "a",
        "",
        "",
        "",
        "😀",
    ]
    assert decoder.feed(b"\xf0\x9f") + decoder.finish() == "�"


def test_corpus_encode_decode_round_trip(spark, vocabulary, library):
    long_word = (
        "".join(generate_text("word", 8_000).split()).replace(".", "").replace(",", "")
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 50_000),
        long_word,
        "=" * 20_001,
        " " * 5_000 + "a",
    ]
    data = [(None, "no id"), *enumerate(texts), (99, "twice"), (99, "twice")]
    docs = documents(spark, data)

    encoded_df = bpe.encode(docs, vocabulary)

    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in data
    ]
    assert rows(bpe.encode_and_decode(docs, vocabulary)) == expected
    assert rows(encoded_df) == [row[:2] for row in expected]
    assert rows(bpe.decode(encoded_df, vocabulary)) == [row[::2] for row in expected]


def test_handles_null_token_ids_and_empty_input(spark, vocabulary):
    data = [(1, None), (2, [64, None, -1, 65])]
    encoded_df = spark.createDataFrame(data, "doc_id int, ids array<long>")

    assert rows(bpe.decode(encoded_df, vocabulary)) == [(1, ""), (2, "ab")]
    assert bpe.encode_and_decode(documents(spark, []), vocabulary).count() == 0
