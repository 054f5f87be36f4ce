"""Heuristic quality rules, with failures recorded as a bitmask.

``evaluate_rules`` scans the texts once and records their metrics and one bit per failed rule.
Downstream steps need only the bits: a policy is a bitmask, and each rule's impact on a policy is
derived from the counts per distinct failure mask. Only built-in SQL functions are used.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.expressions import (
    WORD_PATTERN,
    let,
    text_or_empty,
    with_struct_fields,
)

# Failure condition per rule. Order sets the bit position in stored results, so append new rules.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_upper > 60 * n_letters",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "mostly_duplicate_lines": "100 * n_dup_lines > 70 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "truncated_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "many_duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
    "placeholder_text": "n_placeholders > 0",
    "too_many_words": "n_words > 100000",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}

_PHRASE_WORDS = 3


def build_rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(RULE_BITS[name] for name in set(rules))


@dataclass(frozen=True)
class Policy:
    """A published set of rules that reject a document. Any change requires a new version."""

    version: int
    mask: int

    def keeps(self, failures_col: str = "failures") -> Column:
        """Return a predicate that is true for rows passing all of the policy's rules."""
        return F.col(failures_col).bitwiseAND(self.mask) == 0


MINIMAL = Policy(1, build_rule_mask(["too_few_words", "repeated_phrases"]))
STANDARD = Policy(
    2,
    MINIMAL.mask
    | build_rule_mask(
        ["short_words", "long_words", "symbol_heavy", "shouting", "few_letters"]
    )
    | build_rule_mask(["mostly_duplicate_lines", "bullet_list", "broken_encoding"]),
)
STRICT = Policy(
    3,
    STANDARD.mask
    | build_rule_mask(["truncated_lines", "many_duplicate_lines", "unfinished_lines"])
    | build_rule_mask(["placeholder_text", "too_many_words"]),
)
POLICIES = (MINIMAL, STANDARD, STRICT)


def evaluate_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add metrics computed over the full text and a ``failures`` bitmask of the failed rules.

    Words are delimited by ASCII whitespace, and lines with no words are ignored.
    ``n_dup_lines`` counts duplicates of an earlier line; ``n_repeat_words`` counts the words
    covered by a repeated word trigram, including its first occurrence.

    Null or empty texts get 0 for every metric and fail only ``too_few_words``. Values exactly at
    a threshold pass. All rows are preserved, including duplicates, and existing columns with the
    same names are overwritten. Empty input returns an empty DataFrame.
    """
    content = text_or_empty(text)
    # Splitting on a single character is several times cheaper than matching every word.
    words = F.array_remove(
        F.split(F.regexp_replace(content, r"[\x09-\x0D]", " "), " "), ""
    )
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = let(
        words, lambda w: let(lines, lambda ls: _compute_text_metrics(w, ls, content))
    )
    bits = [
        f"if({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    ]
    return with_struct_fields(docs, metrics).withColumn(
        "failures", F.expr(" | ".join(bits))
    )


def apply_policy(results: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``kept`` flag and its ``policy_version`` to the output of ``evaluate_rules``."""
    return results.withColumns(
        {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
    )


def compute_ablations(
    results: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of toggling each rule in each policy, in one pass over the rule results.

    ``n_failing`` counts documents that fail the rule and ``n_kept`` those that pass the policy.
    ``n_decided`` counts documents that fail this rule but no other rule in the policy, and
    ``words_decided`` is their total word count. These documents would be accepted if an
    ``enforced`` rule were removed, or rejected if an unenforced rule were added. Empty input
    returns an empty DataFrame.
    """
    cases = ", ".join(
        f"named_struct('policy_version', {policy.version}, 'rule', '{name}', "
        f"'bit', {bit}L, 'mask', {policy.mask}L)"
        for policy in policies
        for name, bit in RULE_BITS.items()
    )
    counts_by_mask = results.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    is_only_failure = "failures & (mask | bit) = bit"
    return (
        counts_by_mask.selectExpr("*", f"inline(array({cases}))")
        .groupBy("policy_version", "rule", F.expr("mask & bit != 0").alias("enforced"))
        .agg(
            F.expr("sum(if(failures & bit != 0, docs, 0)) AS n_failing"),
            F.expr("sum(if(failures & mask = 0, docs, 0)) AS n_kept"),
            F.expr(f"sum(if({is_only_failure}, docs, 0)) AS n_decided"),
            F.expr(f"sum(if({is_only_failure}, words, 0)) AS words_decided"),
        )
    )


def _compute_text_metrics(words: Column, lines: Column, text: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def count_lines_matching(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def count_lines_ending_with(pattern: str) -> Column:
        suffixes = F.transform(
            lines, lambda line: F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(3))
        )
        return F.size(
            F.filter(suffixes, lambda suffix: suffix.rlike(f"(?:{pattern})$"))
        )

    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_phrase_words(words),
        "n_letters": count_chars(r"\p{L}\p{M}"),
        "n_upper": count_chars(r"\p{Lu}"),
        "n_broken_chars": count_chars(r"\x00-\x08\x{FFFD}"),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_lines_matching(r"^\s*[-*•‣▪◦]"),
        "n_ellipsis_lines": count_lines_ending_with(r"\.\.\.|…"),
        "n_finished_lines": count_lines_ending_with('[.!?:"”»。！？।]'),
        "n_placeholders": F.regexp_count(text, F.lit("orem ipsum(?<=[Ll]orem ipsum)")),
    }
    return F.struct(
        *[value.cast("long").alias(name) for name, value in metrics.items()]
    )


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by repeated phrases.

    Integers sort faster than strings, so phrase strings are built only for duplicate hashes.
    """

    def get_phrase_words(start: Column) -> list[Column]:
        return [F.get(words, start + k) for k in range(_PHRASE_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_phrase_words(start)), 32).bitwiseOR(start)

    def to_phrase_struct(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_phrase_words(start)).alias("phrase"),
            start.alias("start"),
        )

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - _PHRASE_WORDS), pack_hash_and_start
    )
    candidates = _find_duplicates_by_prefix(
        hashed, lambda entry: F.shiftright(entry, 32)
    )
    starts = _find_duplicates_by_prefix(
        F.transform(candidates, to_phrase_struct), lambda entry: entry.phrase
    ).start
    positions = F.transform(
        starts, lambda start: F.sequence(start, start + _PHRASE_WORDS - 1)
    )
    word_count = F.size(F.array_distinct(F.flatten(positions)))
    return F.when(F.size(words) > _PHRASE_WORDS, word_count).otherwise(0)


def _find_duplicates_by_prefix(
    entries: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the array entries that share a prefix with another, in O(n log n) with no shuffle."""

    def filter_to_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before, after = (
                get_prefix(F.get(sorted_entries, index + step)) for step in (-1, 1)
            )
            return (get_prefix(entry) == before) | (get_prefix(entry) == after)

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), filter_to_duplicates)
