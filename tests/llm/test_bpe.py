"""Tests that BPE encoding and decoding match the tokenizers library."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clutchwork.llm.bpe import (
    BpeWordEncoder,
    apply_merges,
    decode_documents,
    encode_documents,
    round_trip_digests,
)
from clutchwork.llm.corpus import resolve_tokenizer_path
from clutchwork.llm.word_cache import WordCache, load_word_tokenizer_definition
from tests.llm.support import make_documents, make_edge_case_rows, generate_words


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def forgetful_cache():
    return WordCache(
        BpeWordEncoder(load_word_tokenizer_definition(None)).encode_words, max_bytes=500
    )


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert apply_merges([1, 1, 1], {(1, 1): (0, 5)}) == [5, 1]
    assert apply_merges([1, 2, 3], {(1, 2): (1, 6), (2, 3): (0, 7)}) == [1, 7]
    assert apply_merges(
        [1, 2, 3], {(1, 2): (1, 6), (2, 3): (0, 7), (1, 7): (2, 8)}
    ) == [8]
    assert apply_merges([], {}) == []


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.text() | st.text("ab'st1.é́Σ \n\x1f\xa0"), min_size=1, max_size=4))
def test_encoding_matches_reference_tokenizer(library, forgetful_cache, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert forgetful_cache.encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_rows(spark, library):
    rows = [*make_edge_case_rows(), (1, "ab" * 50_000)]
    docs = make_documents(spark, rows).withColumnsRenamed(
        {"key": "ids", "row": "decoded"}
    )
    results = decode_documents(encode_documents(docs)).collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)


def test_plain_decoding_round_trips_lowercase_words(spark):
    text = " ".join(generate_words(random.Random(1), 500))
    assert (
        decode_documents(
            encode_documents(make_documents(spark, [(1, text)])), plain=True
        )
        .first()
        .decoded
        == text
    )


def test_null_and_unknown_ids_are_skipped(spark):
    encoded = spark.createDataFrame(
        [([0, None, -4, 10**6, 2],), (None,), ([],)], "ids array<int>"
    ).coalesce(1)
    assert [row.decoded for row in decode_documents(encoded).collect()] == [
        "! #",
        "",
        "",
    ]


def test_sample_digests_match_reference_tokenizer(spark, sample_dir, library):
    digests = {
        row.doc_id: row[1:] for row in round_trip_digests(spark, sample_dir).collect()
    }
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        assert digests[doc["doc_id"]] == (
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )


def test_empty_input(spark):
    assert decode_documents(encode_documents(make_documents(spark, []))).collect() == []


def test_rejects_vocabulary_with_whitespace_tokens(spark):
    with pytest.raises(ValueError, match="end-of-word"):
        encode_documents(
            make_documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
        )
