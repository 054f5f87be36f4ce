"""Tests for the attention model against a reference implementation, and for scoring held-out text."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlake.llm import language_model, queries
from cartlake.llm.attention import Architecture, AttentionModel
from cartlake.llm.language_model import TrainingConfig, salt_duplicates, train_and_score
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_preserves_rows_and_columns,
    assert_matches_named_query,
    make_documents_df,
    generate_prose,
    write_documents,
)

TOKEN_COUNTS = np.array([9, 0, 3, 3, 20, 1, 2])
END_TOKEN_ID = len(TOKEN_COUNTS) - 1
SMALL_ARCHITECTURE = Architecture(width=4, window=5, stride=3)
SHARDED_TRAINING = TrainingConfig(
    shard_tokens=20_000, steps_per_shard=100, frequent_words=50
)


@pytest.fixture
def model():
    untrained = AttentionModel.from_counts(TOKEN_COUNTS, SMALL_ARCHITECTURE, seed=1)
    return untrained.with_state(
        np.random.default_rng(1).normal(0, 0.7, len(untrained.state()))
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents_df(spark, [generate_prose(seed, 400) for seed in range(200)])


@pytest.fixture(scope="module")
def trained(corpus, ranks):
    return train_and_score(corpus, F.expr("doc_id >= 10"), ranks, SHARDED_TRAINING)


def next_token_probabilities(model, prefix):
    """Compute reference next-token probabilities for one position, without batching or masking."""
    weights, tree = model.weights, model.tree
    context_length = (
        SMALL_ARCHITECTURE.window
        - SMALL_ARCHITECTURE.stride
        + 1
        + len(prefix) % SMALL_ARCHITECTURE.stride
    )
    context = weights.embeddings[
        ([END_TOKEN_ID] * SMALL_ARCHITECTURE.window + prefix)[-context_length:][::-1]
    ]
    query = context[0] @ weights.query_key
    attention = np.exp(context @ query + weights.distance_bias[0, :context_length])
    hidden = context[0] + attention / attention.sum() @ context @ weights.value_output
    branches, signs = tree.decisions(np.arange(len(tree.turns)))
    logits = signs * (weights.branches[branches] @ hidden + tree.log_odds[branches])
    return np.multiply.reduceat(1 / (1 + np.exp(-logits)), tree.starts[:-1])


def score_token_sequences(model, *sequences):
    return model.log10_probabilities(
        np.array(sum(sequences, []), int), np.array([*map(len, sequences)])
    )


def test_windows_score_each_token_once_from_earlier_tokens_only(model):
    sequences = [
        random.Random(n).choices(range(END_TOKEN_ID), k=n)
        for n in (0, 1, 2, 3, 4, 11, 0, 1000)
    ]
    for tokens, score in zip(
        sequences, score_token_sequences(model, *sequences), strict=True
    ):
        step_probs = [
            next_token_probabilities(model, tokens[:n]) for n in range(len(tokens) + 1)
        ]
        assert np.allclose(np.sum(step_probs, axis=1), 1)
        assert score == pytest.approx(
            sum(np.log10(p[t]) for p, t in zip(step_probs, [*tokens, END_TOKEN_ID]))
        )


def test_untrained_model_matches_smoothed_unigram_probabilities():
    [score] = score_token_sequences(
        AttentionModel.from_counts(TOKEN_COUNTS, SMALL_ARCHITECTURE, seed=1), [0, 1, 4]
    )
    unigram_probs = (TOKEN_COUNTS + 0.5) / (TOKEN_COUNTS + 0.5).sum()
    assert score == pytest.approx(
        np.log10(unigram_probs[[0, 1, 4, END_TOKEN_ID]]).sum(), rel=1e-5
    )


@pytest.mark.parametrize("size", [2, 255, 256, 2**16])
def test_scores_every_token_at_id_dtype_boundaries(size):
    counts = np.random.default_rng(size).zipf(2, size)
    [score] = score_token_sequences(
        AttentionModel.from_counts(counts, SMALL_ARCHITECTURE, seed=1),
        list(range(size - 1)),
    )
    assert score == pytest.approx(
        np.log10((counts + 0.5) / (counts + 0.5).sum()).sum(), rel=1e-6
    )


def test_mean_sampled_gradient_matches_numerical_gradient(model):
    tokens = [4, 0, 2, 2, 5, 1, 4]
    state = model.state()
    windows = model.windows(np.array(tokens), np.array([len(tokens)]))
    mean_gradient = model.with_state(np.zeros_like(state))
    # 60 evenly spaced draws sample each branch equally often for any path length up to 6.
    for draw in (np.arange(60) + 0.5) / 60:
        gradients = model.gradients(
            windows, np.full(len(windows) * SMALL_ARCHITECTURE.stride, draw)
        )
        for total, (rows, gradient) in zip(
            mean_gradient.weights, gradients, strict=True
        ):
            total[rows] += gradient / 60

    def compute_loss(delta):
        return (
            -np.log(10)
            * score_token_sequences(model.with_state(state + delta), tokens)[0]
        )

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-5
        for step in 1e-5 * np.eye(len(state))
    ]
    assert mean_gradient.state() == pytest.approx(numerical_gradient, abs=1e-5)


def test_unigram_baseline_matches_sql(spark, tmp_path, tiny_dir):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(1, 300_000)]
    for corpus_dir in (tiny_dir, write_documents(tmp_path, texts)):
        scores_df = queries.language_model_scores(spark, corpus_dir)
        assert_matches_named_query(scores_df, corpus_dir, "unigram_baseline")
        assert all(
            -np.inf < score < 0 for [score] in collect_sorted_rows(scores_df, "score")
        )


def test_held_out_text_scores_higher_than_shuffled_text(spark, trained):
    texts = [generate_prose(seed, 400) for seed in range(10)]
    shuffled = [" ".join(random.Random(0).sample(text.split(), 400)) for text in texts]
    scored_df = trained[0].score(make_documents_df(spark, texts + shuffled))
    _, scores, baseline = np.array(
        collect_sorted_rows(scored_df, "doc_id", "score", "base_score")
    ).T
    assert np.allclose(baseline[:10], baseline[10:])
    assert (scores[:10] > scores[10:]).all()


def test_model_is_independent_of_partitioning_and_held_out_text(corpus, ranks, trained):
    modified_df = corpus.selectExpr(
        "doc_id", "if(doc_id < 10, 'other', text) AS text"
    ).repartition(3)
    retrained, _ = train_and_score(
        modified_df, F.expr("doc_id >= 10"), ranks, SHARDED_TRAINING
    )
    assert np.array_equal(retrained.network.state(), trained[0].network.state())


def test_joined_and_broadcast_word_lookups_give_same_scores(corpus, ranks, trained):
    model, broadcast_scored_df = train_and_score(corpus, F.expr("doc_id >= 10"), ranks)
    assert len(trained[0].words.frequent) <= 50 < len(model.words.frequent)
    columns = ("doc_id", "n_tokens", "n_known", "base_score")
    assert_same_rows(
        collect_sorted_rows(trained[1], *columns),
        collect_sorted_rows(broadcast_scored_df, *columns),
    )


def test_empty_training_set_gives_uniform_subword_distribution(spark, ranks):
    _, scored_df = train_and_score(
        make_documents_df(spark, [None]), F.lit(None).cast("boolean"), ranks
    )
    [row] = scored_df.collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (1, 0, 0, 0)
    assert row.score == pytest.approx(-np.log10(len(ranks) + 1), rel=1e-5)
    assert (
        collect_sorted_rows(
            train_and_score(make_documents_df(spark, []), F.lit(True), ranks)[1]
        )
        == []
    )


def test_preserves_rows_and_columns(spark, trained):
    def score_and_round(docs_df):
        return trained[0].score(docs_df).withColumn("score", F.round("score", 2))

    assert_preserves_rows_and_columns(
        spark, score_and_round, "n_tokens", "base_score", "score"
    )


def test_salting_preserves_duplicates_and_removes_skew_with_either_join_strategy(
    spark, monkeypatch
):
    hash_expr = "xxhash64(if(id < 3000, 0, if(id < 3002, 1, id)))"
    examples_df = spark.range(9000).selectExpr(
        f"{hash_expr} AS draw", f"binary(string({hash_expr})) subwords"
    )
    salted_rows = collect_sorted_rows(salt_duplicates(examples_df))
    assert sorted(row[1:] for row in salted_rows) == sorted(
        collect_sorted_rows(examples_df, "subwords")
    )
    assert max(Counter(salted_key % 30 for salted_key, _ in salted_rows).values()) < 400
    monkeypatch.setattr(language_model, "BROADCAST_ROWS", 0)
    assert (
        collect_sorted_rows(salt_duplicates(examples_df.repartition(3))) == salted_rows
    )


def test_duplicate_rows_are_included_in_training_and_scoring(spark, ranks):
    docs_df = make_documents_df(spark, [generate_prose(1, 99)] * 50).withColumn(
        "doc_id", F.lit(None).cast("long")
    )
    _, scored_df = train_and_score(
        docs_df, F.lit(True), ranks, TrainingConfig(shard_tokens=4000)
    )
    assert (
        collect_sorted_rows(scored_df, "n_known", "train_tokens") == [(100, 5000)] * 50
    )
