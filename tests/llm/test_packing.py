"""Tests for sequence packing: plan optimality and round-tripping of packed sequences."""

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartlake.llm import packing, patterns, queries
from cartlake.llm.vocabularies import BYTE_BPE, tokenizer_file
from cartlake.operators.skew import HotKeys
from cartlake.runtime import create_small_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_preserves_rows_and_columns,
    generate_prose,
    write_documents,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(BYTE_BPE)))
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
    )


@pytest.fixture(scope="module")
def encoder():
    return packing._make_encoder(
        tokenizer_file(BYTE_BPE).read_text(encoding="utf-8"), 2
    )


def get_validated_sequence_lengths(packed_df):
    """Assert that sequences have no gaps or overlaps and return their lengths."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text() | st.text("aZ's 1.\n\t\u00a0\u2003é\x7f"), min_size=1, max_size=4
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder(pa.array(texts)).to_pylist() == [
        ids_of(text).tobytes() for text in texts
    ]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 40) | st.just(10**10), min_size=1, max_size=30))
def test_plan_packing_assigns_every_piece_exactly_once(counts):
    plan = patterns.plan_packing(np.array([0, *counts]))
    assigned_counts = [0] * len(counts)
    for pattern, pattern_count in plan.items():
        assert sum(pattern) <= len(counts) and pattern_count > 0
        for length in pattern:
            assigned_counts[length - 1] += pattern_count
    assert assigned_counts == counts


def test_enumerates_all_exact_patterns_of_up_to_three_lengths():
    triples = itertools.combinations_with_replacement(range(12, -1, -1), 3)
    actual = sorted(
        map(tuple, patterns.enumerate_exact_patterns(np.array([0] + [1] * 12)))
    )
    assert actual == sorted(triple for triple in triples if sum(triple) == 12)


def test_fitted_pattern_counts_satisfy_least_squares_optimality_conditions():
    histogram = np.array([0, *np.random.default_rng(4).integers(0, 900, 64)])
    exact_patterns = patterns.enumerate_exact_patterns(histogram)
    counts = patterns.fit_pattern_counts(
        exact_patterns, histogram, weights=np.sign(np.arange(65))
    )
    matrix = np.array(
        [np.bincount(pattern, minlength=65)[1:] for pattern in exact_patterns]
    )
    neg_gradient = matrix @ (histogram[1:] - counts @ matrix)
    assert (
        counts.min() >= 0
        and neg_gradient.max() < 0.05
        and np.abs(neg_gradient[counts > 0]).max() < 0.05
    )


def test_pattern_packing_uses_fewer_sequences_than_best_fit_decreasing():
    histogram = np.bincount([4] * 1000 + [3] * 2000, minlength=11)
    assert patterns.plan_packing(histogram) == {(4, 3, 3): 1000}
    assert patterns.best_fit_decreasing(histogram).total() > 1150


def test_splits_only_oversized_documents_and_packs_near_optimally(
    spark, tmp_path, ids_of
):
    boundary_texts = [" a" * n for n in (1022, 1023, 1024, 2047)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        generate_prose(0, 200_000),
        *[generate_prose(n, n) for n in range(400)],
    ]
    expected = []
    for doc_id, token_ids in enumerate(ids_of(text or "") for text in texts):
        bounds = [0, *reversed(range(len(token_ids), 0, -1024))]
        for piece, (start, end) in enumerate(itertools.pairwise(bounds)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end]))
            )
    packed_df = queries.packed_pieces(spark, write_documents(tmp_path, texts))
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == expected
    lengths = get_validated_sequence_lengths(packed_df)
    assert max(lengths) <= 1024 and len(lengths) <= 1.01 * math.ceil(
        sum(lengths) / 1024
    )


def test_assembled_sequences_round_trip_all_documents(spark):
    token_ids = {n: np.arange(n, 2 * n, dtype="<u4").tobytes() for n in range(1, 9)}
    pieces_df = packing.split_into_pieces(
        create_small_dataframe(spark, token_ids.items(), "doc_id long, ids binary"), 8
    )
    recovered = {}
    for row in packing.assemble_sequences(packing.pack_pieces(pieces_df, 8)).collect():
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        recovered |= {
            key: part.tobytes() for key, part in zip(row["keys"], parts, strict=True)
        }
    assert recovered == token_ids


@pytest.mark.usefixtures("like_a_cluster")
def test_packing_handles_length_skew_and_is_independent_of_partitioning(spark):
    def build_packed_df(session):
        length_expr = "if(id % 2 = 0, 5, id % 16 + 1) AS length"
        return packing.pack_pieces(
            session.range(9000).selectExpr("id doc_id", "0 piece", length_expr), 16
        )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    packed_df = build_packed_df(spark)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        build_packed_df(other_session)
    )
    assert max(get_validated_sequence_lengths(packed_df)) == 16
    assert (
        max(
            Counter(
                collect_sorted_rows(packed_df.selectExpr("spark_partition_id()"))
            ).values()
        )
        < 3000
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_hot_keys_are_split_across_partitions_without_changing_results(
    spark, monkeypatch
):
    key_expr = "if(id % 4 = 0, id, if(id % 4 = 1, 7, NULL)) AS doc_id"
    pieces_df = spark.range(24_000).selectExpr(
        key_expr, "0 AS piece", "5 AS length", "1 AS _metadata"
    )
    packed_df = packing.pack_pieces(pieces_df, 16)
    assert set(get_validated_sequence_lengths(packed_df)) == {15}
    assert (
        max(
            Counter(
                collect_sorted_rows(packed_df.selectExpr("spark_partition_id()"))
            ).values()
        )
        < 9000
    )
    monkeypatch.setattr(HotKeys, "of", lambda _, key: HotKeys(key, {}))
    assert Counter(packed_df.collect()) == Counter(
        packing.pack_pieces(pieces_df, 16).collect()
    )


def test_packing_handles_duplicates_nulls_column_collisions_and_empty_input(spark):
    rows = [(1, 0, 2), (1, 0, 2), (None, None, 4), (2, 0, None), (3, 0, 0), (4, 0, 5)]
    pieces_df = create_small_dataframe(
        spark, rows, "doc_id long, piece int, length long"
    )
    packed_df = packing.pack_pieces(
        pieces_df.selectExpr("*", "'x' offset", "1 row", "2 rank", "3 size"), 4
    )
    assert get_validated_sequence_lengths(packed_df.filter("length IN (2, 4)")) == [
        4,
        4,
    ]
    assert collect_sorted_rows(
        packed_df.filter("offset IS NULL"), "doc_id", "rank"
    ) == [(2, 2), (3, 2), (4, 2)]
    assert collect_sorted_rows(packing.pack_pieces(pieces_df.limit(0))) == []


def test_tokenize_preserves_rows_and_columns(spark):
    tokenizer_path = tokenizer_file(BYTE_BPE)
    assert_preserves_rows_and_columns(
        spark, lambda docs_df: packing.tokenize(docs_df, tokenizer_path), "ids"
    )
