"""Tests for license scanning against reference SQL, a brute-force scan and synthetic notices."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartlake.llm import queries
from cartlake.llm.license_rules import RULES, Rule
from cartlake.llm.licenses import LICENSE_WORD_PATTERN, scan_licenses
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_preserves_rows_and_columns,
    assert_matches_named_query,
    make_documents_df,
    write_documents,
)

NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Released under the MIT License.": ["mit"],
    "the Apache License, Version 2.0": ["apache-2.0"],
    "GNU Lesser General Public License v2.1 or (at your option) any later": [
        "lgpl-2.1-or-later"
    ],
    "GNU Affero General\nPublic License": ["agpl"],
    "// SPDX-License-Identifier: GPL-2.0-only OR BSD-3-Clause": [
        "bsd-3-clause",
        "gpl-2.0",
    ],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Copyright (c) 2031 Nobody. Tous droits réservés.": ["copyright", "reserved"],
    "Er kam mit dem Zug; the general public reserved all rights; acc by": [],
}


def detect_licenses_brute_force(text, rules):
    """Match every rule against the full text and resolve overlaps by pairwise comparison."""
    normalized_text = " ".join(re.findall(LICENSE_WORD_PATTERN, text))
    detections = []
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(
            rf"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized_text
        ):
            first, last = (
                normalized_text.count(" ", 0, offset) for offset in match.span()
            )
            detections.append((first, last, rule_index, set(range(first, last + 1))))
    outermost = [a for a in detections if not any(a[3] < b[3] for b in detections)]
    unsuppressed = [
        a for a in outermost if not any(a[3] & b[3] and b[2] < a[2] for b in outermost)
    ]
    return sorted((*a[:3], a not in unsuppressed) for a in detections)


def test_assigns_most_specific_label_to_notices(spark):
    actual = collect_sorted_rows(
        scan_licenses(make_documents_df(spark, NOTICES)), "text", "licenses"
    )
    assert dict(actual) == NOTICES


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.data())
def test_every_rule_can_match_and_matches_contain_its_keyword(data):
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 250
    for rule in RULES:
        example = data.draw(st.from_regex(rule.pattern, fullmatch=True))
        assert re.findall(LICENSE_WORD_PATTERN, example) == example.split(" ")
        assert rule.keyword in example.split(" ")


def test_overlap_resolution_matches_brute_force(spark):
    patterns = ["a b", "b c", "c(?: a)+", "a b c a", "b", "(?:a|c) b"]
    rules = [
        Rule(pattern, "b" if "b" in pattern else "c", pattern, 0.5)
        for pattern in patterns
    ]
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["a", "b", "c", "ab"], k=n)) for n in range(60)]
    for row in scan_licenses(make_documents_df(spark, texts), rules).collect():
        actual = [(d["first"], d["last"], d.rule, d.suppressed) for d in row.detections]
        assert actual == detect_licenses_brute_force(row.text, rules)


def test_base_phrases_match_sql(spark, tmp_path, data_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        *NOTICES,
        "cc cc_BY by",
        "cc\u00a0by écc by",
        "<CC BY> " * 30_000,
    ]
    for corpus_dir in (data_dir, write_documents(tmp_path, texts)):
        findings_df = queries.license_findings(spark, corpus_dir)
        assert_matches_named_query(findings_df, corpus_dir, "base_license_phrases")
    labels = collect_sorted_rows(findings_df, "labels", "resolved_labels", "score")
    assert ("cc-by,cc-by-nc-4.0", "cc-by-nc-4.0", 0.9) in labels and (
        "",
        "",
        0.0,
    ) in labels


def test_scan_plan_has_no_python_udf_shuffle_or_json_parsing(spark, tiny_dir):
    scanned_df = scan_licenses(spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    plan = (
        scanned_df.filter("score > 0")._jdf.queryExecution().executedPlan().toString()
    )
    assert not re.search("Python|Arrow|Exchange|from_json|JsonToStructs", plan)
    assert plan.count("regexp_extract_all") == 1


def test_splits_words_on_every_ascii_separator_without_regex_character_ranges(
    spark, tmp_path
):
    separators = [*map(chr, range(256)), "\u212a", "\u2003", "😊", ", \x00-"]
    texts = [*EDGE_CASE_TEXTS, *(f"{c}CC{c}by{c}acc by cc bye" for c in separators)]
    docs_df = spark.read.parquet(
        f"{write_documents(tmp_path, texts)}/documents.parquet"
    )
    scanned_df = scan_licenses(docs_df)
    for row in scanned_df.collect():
        lowercase_text = (row.text or "").encode().lower().decode()
        assert row.n_words == len(re.findall(LICENSE_WORD_PATTERN, lowercase_text))
        actual = [(d["first"], d["last"], d.rule, d.suppressed) for d in row.detections]
        assert actual == detect_licenses_brute_force(lowercase_text, RULES)
    assert (
        LICENSE_WORD_PATTERN
        not in scanned_df._jdf.queryExecution().executedPlan().toString()
    )


def test_preserves_rows_and_columns(spark):
    assert_preserves_rows_and_columns(
        spark, scan_licenses, "n_words", "licenses", "score"
    )
