from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, id_sort_key, documents, generate_text
from tillbook.llm import dac
from tillbook.llm.chunks import ChunkCache
from tillbook.llm.token_files import TokenEncoder, TokenFiles


@settings(deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1)))
def test_dac_round_trips_arbitrary_ids(ids):
    reader = dac.DacReader(dac.encode(np.array(ids, np.uint32)))

    assert reader.read(0, len(reader)).tolist() == ids
    assert reader.take(np.arange(len(ids))[::-1]).tolist() == ids[::-1]


def test_dac_uses_multiple_levels_for_skewed_ids_and_supports_random_access():
    rng = np.random.default_rng(1)
    ids = rng.zipf(1.3, 100_003).clip(max=49_407)
    encoded = dac.encode(ids)
    reader = dac.DacReader(encoded)
    positions = rng.integers(len(ids), size=5_000)

    assert len(dac.optimal_chunk_widths(ids)) > 2
    assert len(encoded) < len(ids)
    assert (reader.take(positions) == ids[positions]).all()
    assert (reader.read(511, 70_001) == ids[511:70_001]).all()
    with pytest.raises(IndexError):
        reader.take([len(ids)])
    with pytest.raises(ValueError):
        dac.DacReader(encoded[:-8])


def test_cache_eviction_does_not_change_results():
    cache = ChunkCache(
        lambda chunks: [chunk.upper() for chunk in chunks], pa.string(), 300
    )
    for seed in range(5):
        words = generate_text(seed).split()
        assert cache(pa.array(words)).to_pylist() == [word.upper() for word in words]


@pytest.mark.parametrize("by_word", [False, True])
def test_encoding_matches_reference_tokenizer(
    word_tokenizer_file, byte_tokenizer_file, by_word
):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += [first + second for first in texts for second in texts]
    for tokenizer_file in (word_tokenizer_file, byte_tokenizer_file):
        ids, offsets = TokenEncoder(tokenizer_file, by_word)(pa.array(texts))

        expected = Tokenizer.from_file(tokenizer_file).encode_batch(
            texts, add_special_tokens=False
        )
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            e.ids for e in expected
        ]


def test_word_variants_match_reference_tokenizer(
    word_tokenizer_file, byte_tokenizer_file
):
    fragments = ["", " ", "\n", "J", "\u030c", "Ab", "'S", ".", "?!", "Σ", "~"]
    fragments += ["<|endoftext|>", "<|Endoftext|>"]
    texts = ["".join(combination) for combination in product(fragments, repeat=4)]
    for tokenizer_file in (word_tokenizer_file, byte_tokenizer_file):
        ids, offsets = TokenEncoder(tokenizer_file, by_word=True)(pa.array(texts))

        expected = Tokenizer.from_file(tokenizer_file).encode_batch(
            texts, add_special_tokens=False
        )
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            e.ids for e in expected
        ]


def test_token_files_store_corpus_in_doc_id_order(
    spark, as_if_large, target, word_tokenizer_file
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 60_000),
        *(generate_text(n, 30) for n in range(60)),
    ]
    records = [(500 - 7 * n, text) for n, text in enumerate(texts)]
    records += [(None, "no id"), (1_000, "twice"), (1_000, "twice")]
    token_files = TokenFiles(spark, target)
    encoder = TokenEncoder(word_tokenizer_file, by_word=True)

    token_files.write(documents(spark, records), encoder, end_id=1, tokens_per_file=200)

    encode = Tokenizer.from_file(word_tokenizer_file).encode
    records.sort(key=id_sort_key)
    ids_per_doc = [
        [*encode(text or "", add_special_tokens=False).ids, 1] for _, text in records
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    token_stream = [n for ids in ids_per_doc for n in ids]
    assert rows(token_files.read(), "start", "doc_id", "ids") == [
        (start, doc_id, ids)
        for start, (doc_id, _), ids in zip(offsets, records, ids_per_doc)
    ]
    positions_df = spark.range(-97, len(token_stream) + 500, 97).toDF("position")
    assert (
        rows(token_files.tokens_at(positions_df)) == list(enumerate(token_stream))[::97]
    )
    with pytest.raises(FileExistsError):
        token_files.write(documents(spark, records), encoder, end_id=1)


def test_empty_corpus_round_trips(spark, target, word_tokenizer_file):
    token_files = TokenFiles(spark, target)

    token_files.write(documents(spark, []), TokenEncoder(word_tokenizer_file), end_id=1)

    assert token_files.read().count() == 0
