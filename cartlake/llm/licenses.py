"""Rule-based license detection using built-in SQL functions, without a shuffle.

Text is normalized to lowercase words separated by single spaces. A rule's regex is evaluated only
if its keyword occurs in the text, so most documents skip almost every rule. Overlaps are resolved
by suppressing matches contained in a longer match, then preferring the earlier rule.
"""

import json
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.expressions import let, lower_ascii, text_or_empty, with_struct_fields
from cartlake.llm.license_rules import RULES, Rule

# A word is a run of digits, lowercase ASCII letters and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SEPARATORS = re.sub(LICENSE_WORD_PATTERN, "", "".join(map(chr, range(128))).lower())
_RULE_TYPE = (
    "struct<rule: int, label: string, keyword: string, pattern: string, regex: string, "
    "confidence: double>"
)


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Scan each full text and add ``n_words``, ``detections``, ``licenses`` and ``score``.

    ``detections`` lists every match in text order, with its zero-based ``first`` and ``last`` word
    positions, ``rule`` index, ``label``, ``confidence`` and ``suppressed`` flag. ``licenses`` holds
    the sorted, distinct labels of unsuppressed matches, and ``score`` is their highest confidence.
    If two matches cover the same span, the earlier rule takes precedence.

    Null or empty text yields no words, no detections and a score of 0. All rows are preserved,
    including duplicates. Existing columns with the same names as the added ones are overwritten.
    Empty input returns an empty DataFrame.
    """

    def build_result(words: Column, detections: Column) -> Column:
        unsuppressed = F.filter(detections, lambda detection: ~detection.suppressed)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            detections.alias("detections"),
            F.sort_array(F.array_distinct(unsuppressed.label)).alias("licenses"),
            F.coalesce(F.array_max(unsuppressed.confidence), F.lit(0.0)).alias("score"),
        )

    def scan_words(words: Column) -> Column:
        detections = let(
            _find_matches(words, _filter_rules_by_keyword(words, rules)),
            _resolve_overlaps,
        )
        return let(detections, lambda resolved: build_result(words, resolved))

    # Replace separators while lowercasing, which visits every character anyway, because Java regex
    # character classes with multiple ranges are slow.
    normalized = lower_ascii(text_or_empty(text), blanked=_SEPARATORS)
    return with_struct_fields(
        docs, let(F.regexp_extract_all(normalized, F.lit("[^ ]+"), 0), scan_words)
    )


def _filter_rules_by_keyword(words: Column, rules: Sequence[Rule]) -> Column:
    """Return the rules whose keyword occurs in ``words``."""
    records = [
        {
            **rule._asdict(),
            "rule": index,
            "regex": f"(?<![^ ])(?:{rule.pattern})(?![^ ])",
        }
        for index, rule in enumerate(rules)
    ]
    rule_array = _nested_literal(records, f"array<{_RULE_TYPE}>")
    keywords = _nested_literal(
        sorted({rule.keyword for rule in rules}), "array<string>"
    )
    return let(
        F.array_intersect(words, keywords),
        lambda matched: F.filter(
            rule_array, lambda rule: F.array_contains(matched, rule.keyword)
        ),
    )


def _find_matches(words: Column, rules: Column) -> Column:
    """Return all rule matches, sorted by start position.

    Word positions are recovered by wrapping matches in angle brackets, which cannot occur in words.
    """

    def find_positions(
        marked_words: Column, predicate: Callable[[Column], Column]
    ) -> Column:
        return F.array_compact(
            F.transform(marked_words, lambda word, i: F.when(predicate(word), i))
        )

    def match_rule(rule: Column) -> Column:
        def build_detection(first: Column, last: Column) -> Column:
            rule_fields = [
                rule[name].alias(name) for name in ("rule", "label", "confidence")
            ]
            return F.struct(first.alias("first"), last.alias("last"), *rule_fields)

        def extract_detections(marked_words: Column) -> Column:
            starts = find_positions(marked_words, lambda word: word.startswith("<"))
            return F.zip_with(
                starts,
                find_positions(marked_words, lambda word: word.endswith(">")),
                build_detection,
            )

        return let(
            F.split(F.regexp_replace(joined_text, rule.regex, F.lit("<$0>")), " "),
            extract_detections,
        )

    def has_match(rule: Column, text: Column) -> Column:
        # Try the bare pattern first: it fails faster without a lookbehind at every character.
        return F.regexp_like(text, rule.pattern) & F.regexp_like(text, rule.regex)

    joined_text = F.concat_ws(" ", words)
    matching_rules = let(
        joined_text, lambda text: F.filter(rules, lambda rule: has_match(rule, text))
    )
    return F.sort_array(F.flatten(F.transform(matching_rules, match_rule)))


def _resolve_overlaps(matches: Column) -> Column:
    """Set ``suppressed`` on matches inside a longer match, then on those an earlier rule overlaps.

    A rule starts at most one match per word, so overlapping matches are at most (matched rules) x
    (words in the longest match) array positions apart. Limiting the search to that radius keeps
    the cost linear for long texts.
    """

    def contains(other: Column, current: Column) -> Column:
        is_longer = other["last"] - other["first"] > current["last"] - current["first"]
        return (
            is_longer
            & (other["first"] <= current["first"])
            & (other["last"] >= current["last"])
        )

    def takes_precedence(other: Column, current: Column) -> Column:
        overlaps = (other["first"] <= current["last"]) & (
            other["last"] >= current["first"]
        )
        return current.suppressed | (
            overlaps & ~other.suppressed & (other.rule < current.rule)
        )

    def suppress(candidates: Column, radius: Column, predicate: Callable) -> Column:
        def flag_match(current: Column, index: Column) -> Column:
            neighbors = F.slice(
                candidates, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
            )
            return current.withField(
                "suppressed",
                F.exists(neighbors, lambda other: predicate(other, current)),
            )

        return F.transform(candidates, flag_match)

    def resolve(radius: Column) -> Column:
        containment_flagged = suppress(matches, radius, contains)
        return let(
            containment_flagged,
            lambda flagged: suppress(flagged, radius, takes_precedence),
        )

    max_span = F.array_max(
        F.transform(matches, lambda match: match["last"] - match["first"] + 1)
    )
    return let(F.size(F.array_distinct(matches.rule)) * max_span, resolve)


def _nested_literal(value: list, data_type: str) -> Column:
    """Build a nested literal from JSON, which the optimizer parses only once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
