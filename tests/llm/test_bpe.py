"""Round-trip and tiktoken parity tests for byte-level BPE."""

import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import bpe, queries
from cartlake.llm.perfect_hash import MinimalPerfectHash
from cartlake.runtime import create_small_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_preserves_rows_and_columns,
    generate_prose,
    write_documents,
)


@pytest.fixture(scope="module")
def codec(ranks):
    return bpe.BytePairCodec(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    pattern = bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@given(st.sets(st.binary(max_size=4), min_size=1, max_size=200))
def test_hash_is_perfect_and_minimal(keys):
    assert sorted(map(MinimalPerfectHash(keys).slot, keys)) == list(range(len(keys)))


@settings(max_examples=400, deadline=None)
@given(
    st.text(st.characters(exclude_categories=["Cn", "Cs"]))
    | st.text("ae 'st\n1\u00a0é")
)
def test_encoding_matches_tiktoken_and_round_trips(codec, library, text):
    ids = codec.encoder()(pa.array([text]))
    assert ids.to_pylist() == [library.encode_ordinary(text)]
    assert codec.decoder()(ids).to_pylist() == [text.encode()]


def test_exact_vocabulary_match_takes_precedence_over_merges():
    codec = bpe.BytePairCodec(
        {bytes([n]): n for n in range(256)} | {b"aa": 256, b"xyz": 300}
    )
    assert codec.encode_pre_token(b"xyz") == [300]
    assert codec.encode_pre_token(b"aaaxyz") == [256, *b"axyz"]


def test_digests_match_tiktoken_for_edge_case_and_long_texts(spark, tmp_path, library):
    def compute_digests(text):
        ids = library.encode_ordinary(text)
        contents = (",".join(map(str, ids)), text)
        return len(ids), *[
            hashlib.sha256(content.encode()).hexdigest() for content in contents
        ]

    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 400_000), "ab" * 10_000]
    actual = collect_sorted_rows(
        queries.bpe_round_trip(spark, write_documents(tmp_path, texts))
    )
    assert actual == [(n, *compute_digests(text or "")) for n, text in enumerate(texts)]


def test_invalid_utf8_becomes_replacement_character(spark, codec):
    invalid_df = spark.sql("SELECT string(X'61FF') AS text")
    assert collect_sorted_rows(
        bpe.decode(bpe.encode(invalid_df, codec), codec), "decoded"
    ) == [(b"a\xef\xbf\xbd",)]


def test_invalid_token_ids_decode_to_null(spark, codec):
    rows = enumerate([None, [], [64], [64, None], [-1], [10**9]])
    decoded_df = bpe.decode(
        create_small_dataframe(spark, rows, "n int, ids array<int>"), codec
    )
    assert [text for _, text in collect_sorted_rows(decoded_df, "n", "decoded")] == [
        b"",
        b"",
        b"a",
        *[None] * 3,
    ]


def test_preserves_rows_and_columns(spark, codec):
    def round_trip(docs_df):
        return bpe.decode(bpe.encode(docs_df, codec), codec)

    assert_preserves_rows_and_columns(spark, round_trip, "ids", "decoded")
