"""Tests for quality rules and policies, using reference SQL and deliberately corrupted synthetic text."""

import random
import re

from cartlake.llm import queries
from cartlake.llm.quality_rules import (
    RULE_BITS,
    POLICIES,
    compute_ablations,
    apply_policy,
    evaluate_rules,
)
from cartlake.runtime import create_small_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_preserves_rows_and_columns,
    assert_matches_named_query,
    make_documents_df,
    generate_prose,
    write_documents,
)

CLEAN_TEXT = generate_prose(1, 90)


def test_text_metrics_match_reference_sql(spark, tmp_path, data_dir):
    repetition_cases = [
        "a b c a b c",
        "a b c d A b c",
        "a a a",
        "x\n \nx\n \nx\r\nx",
        "#*$%&|<>@",
    ]
    for input_dir in (
        data_dir,
        write_documents(
            tmp_path, [*EDGE_CASE_TEXTS, *repetition_cases, generate_prose(2, 200_000)]
        ),
    ):
        verdicts_df = queries.quality_rule_verdicts(spark, input_dir)
        assert_matches_named_query(verdicts_df, input_dir, "basic_text_measures")
        assert verdicts_df.filter("base_failed AND kept").isEmpty()


def test_hash_collisions_are_not_counted_as_repeated_phrases(spark):
    num_words = 300_000
    hashes_df = spark.range(num_words - 2).selectExpr(
        "shiftleft(xxhash64(string(id), string(id + 1), string(id + 2)), 32)"
    )
    assert hashes_df.distinct().count() < num_words - 2
    unique_words_text = " ".join(map(str, range(num_words)))
    results_df = evaluate_rules(
        make_documents_df(spark, [unique_words_text, unique_words_text + " 7 8 9"])
    )
    assert collect_sorted_rows(results_df, "doc_id", "n_repeat_words") == [
        (0, 0),
        (1, 6),
    ]


def test_each_rule_flags_text_that_violates_it(spark):
    failing_texts = {
        "too_few_words": generate_prose(1, 49),
        "repeated_phrases": CLEAN_TEXT + " " + CLEAN_TEXT,
        "short_words": " ".join(CLEAN_TEXT),
        "long_words": CLEAN_TEXT.replace(" ", ""),
        "symbol_heavy": CLEAN_TEXT.replace(" ", " | "),
        "shouting": CLEAN_TEXT.upper(),
        "few_letters": CLEAN_TEXT.replace(" ", " 1234567 "),
        "mostly_duplicate_lines": CLEAN_TEXT + "\nmenu" * 30,
        "bullet_list": "- " + CLEAN_TEXT.replace("\n", "\n• "),
        "broken_encoding": CLEAN_TEXT.replace("a", "\ufffd"),
        "truncated_lines": CLEAN_TEXT.replace(".", "... "),
        "many_duplicate_lines": CLEAN_TEXT + "\nmenu" * 7,
        "unfinished_lines": CLEAN_TEXT.replace(".", ""),
        "placeholder_text": CLEAN_TEXT + " Lorem ipsum.",
        "too_many_words": generate_prose(1, 100_001),
    }
    texts = [
        CLEAN_TEXT,
        generate_prose(1, 50),
        None,
        *[failing_texts[name] for name in RULE_BITS],
    ]
    masks = [
        mask
        for _, mask in collect_sorted_rows(
            evaluate_rules(make_documents_df(spark, texts)), "doc_id", "failures"
        )
    ]
    assert masks[:3] == [0, 0, RULE_BITS["too_few_words"]]
    assert [
        name for name, mask in zip(RULE_BITS, masks[3:]) if mask & RULE_BITS[name]
    ] == list(RULE_BITS)


def test_policies_apply_to_stored_rule_results_without_text_column(spark, tmp_path):
    texts = [CLEAN_TEXT, CLEAN_TEXT + " Lorem ipsum.", CLEAN_TEXT.upper(), ""]
    evaluate_rules(make_documents_df(spark, texts)).drop("text").write.parquet(
        f"{tmp_path}/ledger"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/ledger")
    assert [
        apply_policy(stored_df, policy).filter("kept").count() for policy in POLICIES
    ] == [3, 2, 1]


def test_ablations_match_applying_each_modified_policy(spark):
    rng = random.Random(5)
    rows = [
        (sum(rng.sample(list(RULE_BITS.values()), rng.randrange(3))), n)
        for n in range(300)
    ]

    def get_kept_word_counts(mask):
        return [n_words for failures, n_words in rows if not failures & mask]

    expected = [
        (
            *(policy.version, name, bool(policy.mask & bit)),
            *(
                len(rows) - len(get_kept_word_counts(bit)),
                len(get_kept_word_counts(policy.mask)),
            ),
            *[
                agg(get_kept_word_counts(policy.mask & ~bit))
                - agg(get_kept_word_counts(policy.mask | bit))
                for agg in (len, sum)
            ],
        )
        for policy in POLICIES
        for name, bit in RULE_BITS.items()
    ]
    results_df = create_small_dataframe(spark, rows, "failures long, n_words long")
    assert collect_sorted_rows(compute_ablations(results_df)) == sorted(expected)
    assert collect_sorted_rows(compute_ablations(results_df.limit(0))) == []


def test_standard_policy_matches_quality_labels(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    labelled_df = queries.quality_rule_verdicts(spark, data_dir).join(
        labels_df, "doc_id"
    )
    assert labelled_df.filter("NOT base_failed AND int(kept) != quality").isEmpty()


def test_kept_document_count_matches_ablation_report(spark, tiny_dir):
    kept_count = queries.quality_rule_verdicts(spark, tiny_dir).filter("kept").count()
    ablations_df = queries.quality_rule_ablations(spark, tiny_dir).filter(
        "policy_version = 2"
    )
    assert collect_sorted_rows(ablations_df, "rule", "n_kept") == [
        (rule, kept_count) for rule in sorted(RULE_BITS)
    ]


def test_rule_evaluation_splits_text_once_without_python_udfs_or_shuffle(
    spark, tiny_dir
):
    verdicts_df = apply_policy(
        evaluate_rules(spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    )
    plan = verdicts_df.filter("kept")._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("array_remove(split(") == 1


def test_evaluate_rules_preserves_rows_and_columns(spark):
    assert_preserves_rows_and_columns(
        spark, evaluate_rules, "n_words", "n_lines", "failures"
    )
