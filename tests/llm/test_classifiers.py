"""Tests for the quality and toxicity classifiers on held-out rows. Insults and corrupted texts are synthetic."""

import itertools
import shutil
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartlake.llm import queries
from cartlake.llm.corpus import CLASSIFIER_FOLD, in_fold
from cartlake.llm.labelled import SampleBounds, sample_labelled_texts
from cartlake.llm.quality_classifier import SubwordFeatures, train_quality_classifier
from cartlake.llm.sentences import Lexicon, split_sentences
from cartlake.llm.string_kernel import Landmarks, SubsequenceKernel
from cartlake.llm.toxicity import fit_svm, train_toxicity_model
from cartlake.runtime import create_small_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_preserves_rows_and_columns,
    make_documents_df,
    generate_prose,
)

INSULTS = ["numbskull", "blockhead", "dimwitted", "nincompoop"]
TRAINERS = [train_quality_classifier, train_toxicity_model]
WORDS = ["", "a", "cart", "cat", "carton", "cartoon", "écarté", "aaaaaaa"]


def make_trainer_args(spark, rows):
    """Build a trainer's documents, labels and label column arguments from (text, label) rows."""
    indexed_rows = [(n, *row) for n, row in enumerate(rows)]
    labelled_df = create_small_dataframe(
        spark, indexed_rows, "doc_id long, text string, label int"
    )
    return labelled_df, labelled_df, "label"


def score_texts(spark, model, texts):
    return [
        score
        for _, score in collect_sorted_rows(
            model.score(make_documents_df(spark, texts)), "doc_id", "score"
        )
    ]


def get_subsequences(word, kernel):
    padded, weights = f" {word} ", Counter()
    for length in kernel.lengths:
        for indices in itertools.combinations(range(len(padded)), length):
            if (skips := indices[-1] - indices[0] + 1 - length) <= kernel.max_skips:
                subsequence = "".join(padded[n] for n in indices)
                weights[subsequence] += kernel.decay**skips / len(padded) ** 0.5
    return weights


@pytest.fixture(scope="module")
def insult_model(spark):
    rows = [(generate_prose(n, 8), 0) for n in range(1500)]
    rows += [
        (f"{generate_prose(n, 4)} {INSULTS[n % 4]} {generate_prose(-n, 3)}", 1)
        for n in range(2000, 2500)
    ]
    return train_toxicity_model(*make_trainer_args(spark, rows))


def test_kernel_sums_over_all_common_subsequences():
    kernel = SubsequenceKernel()
    features = [get_subsequences(word, kernel) for word in WORDS]
    expected = [[sum(a[key] * b[key] for key in a) for b in features] for a in features]
    landmarks = Landmarks(kernel, pa.array(WORDS))
    similarities = landmarks.similarities(pa.array(WORDS))
    assert np.allclose(similarities, expected, atol=1e-4)
    vectors = similarities @ landmarks.whitening()
    assert np.allclose(vectors @ vectors.T, expected, atol=1e-3)
    coefficients = np.arange(len(WORDS)) - 3.0
    weighted_sums = kernel.weigh(pa.array(WORDS), landmarks.combine(coefficients))
    assert np.allclose(weighted_sums, expected @ coefficients, atol=1e-3)


def test_svm_converges_to_objective_minimum():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 5))
    labels = np.sign(vectors[:, 0] + rng.normal(0.4, 0.3, 300))
    weights, bias = fit_svm(vectors, labels, penalty=2)
    dual_coefs = 2 * labels * np.maximum(1 - labels * (vectors @ weights + bias), 0)
    assert np.allclose(weights, dual_coefs @ vectors) and abs(dual_coefs.sum()) < 1e-4


def test_sentences_are_sets_of_normalized_words():
    texts = pa.array(["A f.o-o, foo. Then\nb a r n 12", "", "w " * 3 + "word " * 30])
    sentences, sentence_counts = split_sentences(texts)
    words = iter(sentences.words.take(sentences.codes).to_pylist())
    actual = [set(itertools.islice(words, size)) for size in sentences.sizes]
    assert actual == [{"a", "foo"}, {"then"}, {"barn", ""}, {"w", "word"}, {"word"}]
    assert sentence_counts.tolist() == [3, 0, 2]


def test_detects_obfuscated_insults_anywhere_in_text(spark, insult_model):
    obfuscated = [
        "NUMBSKULL!",
        "b.l.o.c.k.head",
        "d i m w i t t e d",
        "nincompxoop",
        "numbskulls",
    ]
    toxic_texts = [
        f"{generate_prose(1, 50)} {word} {generate_prose(2, 50)}"
        for word in [*obfuscated, "blockhad"]
    ]
    long_text = generate_prose(3, 200_000)
    assert (
        min(score_texts(spark, insult_model, [*toxic_texts, long_text + " dimwitted"]))
        > 0.5
    )
    assert (
        max(
            score_texts(
                spark, insult_model, [*EDGE_CASE_TEXTS, long_text, "a block of numbers"]
            )
        )
        < 0.5
    )


@pytest.mark.parametrize("gap", [" ", ". ", "\n", " - "])
def test_no_sentence_boundary_inside_spelled_out_word(gap):
    for num_prefix_words in range(26):
        sentences, _ = split_sentences(
            pa.array(["word " * num_prefix_words + gap.join("barns")])
        )
        assert set(sentences.words.take(sentences.codes).to_pylist()) - {"word"} == {
            "barns"
        }


def test_word_fragments_are_not_merged_across_texts():
    texts = pa.array(["b a", "r n", "ba", "", "rn", "ba"])
    sentences, sentence_counts = split_sentences(texts, Lexicon(("barn",)))
    assert "barn" not in sentences.words.to_pylist()
    assert sentence_counts.tolist() == [1, 1, 1, 0, 1, 1]


def test_adjacent_valid_words_are_not_merged_into_lexicon_word():
    lexicon = Lexicon.of(pa.array(["carpet"]), pa.array(["car", "pet", "other"]))
    for text, should_merge in [
        ("car pet", False),
        ("carp et", True),
        ("car pe t", True),
    ]:
        sentences, _ = split_sentences(pa.array([text]), lexicon)
        assert ("carpet" in sentences.words.to_pylist()) == should_merge


def test_insults_split_by_whitespace_score_like_intact_insults(spark, insult_model):
    # These obfuscations are synthetic.
    split_variants = [f"{'numbskull'[:n]} {'numbskull'[n:]}" for n in range(1, 9)]
    split_variants += [
        "nu mbs ku ll",
        "Numb. Skull",
        "numb-\nskull",
        "a n u m b s k u l l",
    ]
    texts = [f"{'so ' * 23}{word}" for word in ["numbskull", *split_variants]]
    intact_score, *scores = score_texts(spark, insult_model, texts)
    assert intact_score > 0.5 and scores == pytest.approx(
        [intact_score] * len(split_variants), abs=0.01
    )


def test_training_and_scoring_use_same_subword_features():
    features = SubwordFeatures.of(
        pa.array([*EDGE_CASE_TEXTS[1:], generate_prose(1, 300)]), 1000
    )
    embeddings = np.random.default_rng(2).normal(size=(1000, 3))
    averages = [weights @ embeddings[buckets] for buckets, weights in features.bags()]
    assert np.allclose(features.average(embeddings), averages, atol=1e-5)
    single_text_features = SubwordFeatures.of(pa.array([generate_prose(1, 300)]), 1000)
    assert np.allclose(
        single_text_features.average(embeddings), averages[-1], atol=1e-5
    )


def test_quality_classifier_generalizes_to_unseen_words_via_subwords(spark):
    rows = [(generate_prose(n, 60), 1) for n in range(100)]
    rows += [(generate_prose(n, 60).replace(" ", "### "), 0) for n in range(100, 200)]
    model = train_quality_classifier(*make_trainer_args(spark, rows))
    corrupted_score, *clean_scores = score_texts(
        spark,
        model,
        ["quite### new###", generate_prose(999, 60), generate_prose(1, 300_000)],
    )
    assert corrupted_score < 0.3 < min(clean_scores)
    assert all(0 <= score <= 1 for score in score_texts(spark, model, EDGE_CASE_TEXTS))


@pytest.mark.parametrize(
    ("query", "label", "least_f1"),
    [
        (queries.quality_scores, "quality", 0.99),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_f1_on_held_out_documents_meets_threshold(
    spark, data_root, query, label, least_f1
):
    corpus_dir = str(data_root / "sf0.1")
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    held_out_df = query(spark, corpus_dir).filter("held_out").join(labels_df, "doc_id")
    predicted, actual = np.array(collect_sorted_rows(held_out_df, "predicted", label)).T
    assert 2 * (predicted @ actual) / (predicted.sum() + actual.sum()) >= least_f1


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, tiny_dir, tmp_path, query):
    shutil.copy(f"{tiny_dir}/documents.parquet", tmp_path)
    flip_mask = in_fold(CLASSIFIER_FOLD).cast("int")
    flipped_cols = {
        label: F.col(label).bitwiseXOR(flip_mask) for label in ("quality", "toxic")
    }
    labels_df = spark.read.parquet(f"{tiny_dir}/labels.parquet").withColumns(
        flipped_cols
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        query(spark, tiny_dir)
    )


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    rows = [(f"t{n}", 0) for n in range(30)] + [("copy", 1)] * 6
    rows += [(None, 1), ("x" * 99, 1), ("unlabelled", None), ("other", 7)]
    labelled_df, _, label_col = make_trainer_args(spark, rows)
    first, second = (
        sample_labelled_texts(df, df, label_col, SampleBounds(10, 20), "doc_id", "text")
        for df in (labelled_df, labelled_df.repartition(5, "text"))
    )
    assert first.texts.equals(second.texts)
    assert Counter(zip(first.labels, first.weights)) == {(0, 3.0): 10, (1, 4.0): 2}
    single_key_df = labelled_df.withColumn("doc_id", F.lit(1))
    sample = sample_labelled_texts(
        single_key_df, single_key_df, label_col, SampleBounds(), "doc_id", "text"
    )
    assert sample.texts.to_pylist() == ["", ""]


@pytest.mark.parametrize(
    ("wanted", "expected"), [(10, {0: 10, 1: 10}), (25, {0: 25, 1: 16})]
)
def test_duplicate_and_invalid_texts_do_not_count_toward_sample_limit(
    spark, wanted, expected
):
    rows = [(f"a{n}", 0) for n in range(40)] + [(f"b{n}", 1) for n in range(15)]
    rows += (
        [("copy", 1)] * 150
        + [("missing", 1)] * 30
        + [("x" * n, 1) for n in range(21, 51)]
    )
    labelled_df, _, label_col = make_trainer_args(spark, rows)
    docs_df = labelled_df.filter("text != 'missing'")
    sample = sample_labelled_texts(
        docs_df, labelled_df, label_col, SampleBounds(wanted, 20), "doc_id", "text"
    )
    assert Counter(sample.labels) == expected
    candidates = (
        docs_df.filter("label = 1 AND length(text) <= 20")
        .orderBy(F.xxhash64("doc_id"))
        .collect()
    )
    expected_texts = list(dict.fromkeys(row.text for row in candidates))[:wanted]
    assert sample.texts.filter(sample.labels == 1).to_pylist() == sorted(expected_texts)


@pytest.mark.parametrize("train", TRAINERS)
@pytest.mark.parametrize(
    "rows", [[], [("a b", 1)], [(None, 0), ("", 1)], [("?", 0), ("!", 1)]]
)
def test_insufficient_training_data_still_produces_valid_scores(spark, train, rows):
    model = train(*make_trainer_args(spark, rows))
    assert all(
        0 <= score <= 1 for score in score_texts(spark, model, [None, "some words"])
    )


@pytest.mark.parametrize("train", TRAINERS)
def test_preserves_rows_and_columns(spark, train):
    docs_df, labels_df, label_col = make_trainer_args(
        spark, [("fine words", 0), ("numbskull", 1)]
    )
    model = train(
        docs_df.selectExpr("*", "1 AS key"), labels_df.union(labels_df), label_col
    )
    assert_preserves_rows_and_columns(spark, model.score, "score")
    filtered_df = model.score(docs_df).filter("score > 0.5")
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
