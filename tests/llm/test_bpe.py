"""Tests for byte-pair encoding: parity with the tokenizers library and round-trip decoding."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm import bpe, tokenizing
from ordermart.llm.tokenizing import BulkTokenizer, read_tokenizer_definition
from tests.llm.corpus import (
    documents,
    load_reference_tokenizer,
    make_edge_case_rows,
    pack_token_ids,
    tokenizer_path,
    unpack_token_ids,
)
from tests.support.compare import to_multiset
from tests.support.shop import make_df

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_STRATEGY = st.text(st.characters(codec="utf-8")) | st.text(
    st.characters(codec="latin-1")
)


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def tokenizers(request):
    definition = read_tokenizer_definition(tokenizer_path(request.param))
    return (
        load_reference_tokenizer(request.param),
        bpe.BytePairCodec(definition),
        BulkTokenizer(definition),
    )


def test_merges_lowest_rank_first_then_leftmost():
    ranks = {(2, 3): 0, (1, 2): 1, (1, 1): 2, (1, 23): 3}
    merged_ids = [23, 12, 11, 123]
    assert bpe.merge_symbols([1, 2, 3], ranks, merged_ids) == [123]
    assert bpe.merge_symbols([1, 1, 1], ranks, merged_ids) == [11, 1]
    assert bpe.merge_symbols([], ranks, merged_ids) == []


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXT_STRATEGY | st.text("aAs' \n1.é"), min_size=1, max_size=5))
def test_encode_and_decode_match_reference(tokenizers, texts):
    reference, codec, bulk_tokenizer = tokenizers
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = codec.encode(pa.array(texts))
    assert [unpack_token_ids(ids) for ids in encoded.to_pylist()] == expected
    assert bulk_tokenizer.encode(pa.array(texts)) == encoded
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(ids, False) for ids in expected
    ]


def test_latin_1_character_classes_match_reference(tokenizers):
    reference, codec, _ = tokenizers
    texts = [f"a{chr(code)}b 1{chr(code)}! {chr(code)}" for code in range(256)]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        unpack_token_ids(ids) for ids in codec.encode(pa.array(texts)).to_pylist()
    ] == expected


def test_full_cache_evicts_entries_and_returns_correct_results(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 30)
    cache, cache_misses = tokenizing.ArrowCache(), []

    def to_upper(words):
        cache_misses.extend(words)
        return pa.array([word.upper().encode() for word in words])

    for letters in ("abab", "bc", "de", "ea"):
        assert (
            b"".join(cache.map(pa.array(letters), to_upper).to_pylist())
            == letters.upper().encode()
        )
    assert "".join(cache_misses) == "abcdea"


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encodes_edge_case_rows_without_truncation(spark, name):
    reference = load_reference_tokenizer(name)
    rows = make_edge_case_rows()
    ids_per_row = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = [
        (row[0], pack_token_ids(ids), reference.decode(ids, False))
        for row, ids in zip(rows, ids_per_row)
    ]
    assert to_multiset(
        bpe.encode_and_decode(documents(spark, rows), tokenizer_path(name))
    ) == to_multiset(expected)


def test_byte_level_round_trip_preserves_text(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    rows = make_edge_case_rows()
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(documents(spark, rows), path), path
    )
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decode_ignores_null_and_unknown_ids(spark):
    encoded_df = make_df(
        spark,
        "doc_id long, ids binary",
        [(1, None), (2, pack_token_ids([0, 10**6, 1]))],
    )
    assert to_multiset(bpe.decode_documents(encoded_df)) == to_multiset(
        [(1, ""), (2, '! "')]
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="byte-level BPE"):
        BulkTokenizer(read_tokenizer_definition().replace('"BPE"', '"Unigram"'))
