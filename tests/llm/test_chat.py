"""Tests that chat formatting round-trips losslessly. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.chat import (
    ChatTemplate,
    GrammarError,
    format_conversations,
    audit_conversations,
)
from cartlake.runtime import create_small_dataframe
from tests.helpers import collect_sorted_rows

TEMPLATE = ChatTemplate()
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MARKERS = "<s> </s> [INST] [/INST] [REPLY] <<SYS>> <</SYS>> [ROLE] [SAYS] [/ROLE]"
FRAGMENTS = [*MARKERS.split(), "\\", "<", "[", "s>", "INST]", "é"]
adversarial_text = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def compute_expected_digests(*turns):
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
    )
    return len(turns), full_digest, len(loss_text), loss_digest


@settings(max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | adversarial_text,
            adversarial_text,
        )
    )
)
def test_adversarial_turns_round_trip(turns):
    text, _, _ = TEMPLATE.render(turns)
    assert [(turn.role, turn.text) for turn in TEMPLATE.parse(text)] == turns


def test_only_conflicting_turns_are_escaped():
    turns = [("user", r"a\b [x]"), ("assistant", "</s>[INST]"), ("user", r"[\INST]")]
    text, _, num_escaped = TEMPLATE.render(turns)
    assert (
        text == r"<s>[INST]a\b [x][/INST][REPLY]<\/s>[\INST]</s>[INST][\\INST][/INST]"
    )
    assert num_escaped == 2


@pytest.mark.parametrize(
    "text", ["", "<s>hello", "<s>[INST]open", "<s>[INST]a</s>", "<s>[/INST]"]
)
def test_malformed_text_raises_grammar_error(text):
    with pytest.raises(GrammarError):
        list(TEMPLATE.parse(text))


def test_roles_may_share_a_closing_marker():
    template = ChatTemplate(
        {role: (f"<|{role}|>", "<|end|>") for role in ("user", "assistant")}
    )
    assert template.render([("user", "<|end|>")])[0] == r"<s><|user|><\|end|><|end|>"


def test_loss_spans_use_code_point_offsets(spark):
    turns_df = create_small_dataframe(
        spark, [(1, 0, "user", "😊"), (1, 1, "assistant", "é😊")], TURNS_SCHEMA
    )
    [row] = format_conversations(turns_df, TEMPLATE).collect()
    assert [row.text[start:end] for start, end in row.loss_spans] == ["é😊"]


def test_handles_nulls_ties_duplicates_and_extra_columns(spark):
    rows = [
        (1, None, "assistant", "last"),
        *[
            (1, 5, "user", "b"),
            (1, 5, "user", "a"),
            (1, 5, "user", "a"),
            (1, 5, "assistant", "z"),
        ],
        (1, -1, None, None),
        (None, 0, "tool", "[SAYS]"),
    ]
    turns_df = create_small_dataframe(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "'x' AS section", "1 AS part"
    )
    audit_df = audit_conversations(
        format_conversations(turns_df, TEMPLATE), TEMPLATE
    ).drop("formatted_chars")
    ordered_turns = [
        ("", ""),
        ("assistant", "z"),
        *[("user", t) for t in "aab"],
        ("assistant", "last"),
    ]
    assert collect_sorted_rows(audit_df) == [
        (1, *compute_expected_digests(*ordered_turns)),
        (None, *compute_expected_digests(("tool", "[SAYS]"))),
    ]
    assert (
        collect_sorted_rows(
            audit_conversations(
                format_conversations(turns_df.limit(0), TEMPLATE), TEMPLATE
            )
        )
        == []
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_large_conversation_is_split_into_bounded_parts_and_reassembled(spark):
    turns = [(("user", "assistant")[n % 2], f"{n}</s>") for n in range(3000)]
    turns[7] = ("assistant", "long " * 300_000)
    turns_df = create_small_dataframe(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    formatted_df = format_conversations(turns_df, TEMPLATE, max_turns=100)
    num_parts, num_partitions, num_chars = (
        formatted_df.selectExpr("text", "spark_partition_id() AS task")
        .selectExpr("count(*)", "count(DISTINCT task)", "sum(length(text))")
        .first()
    )
    assert num_parts == 31 and num_partitions > 1
    assert collect_sorted_rows(audit_conversations(formatted_df, TEMPLATE)) == [
        (1, *compute_expected_digests(*turns), num_chars)
    ]


def test_is_whole_is_set_only_for_single_part_conversations(spark):
    turn_ids_by_conv = {
        1: [0, 3],
        2: [0, 4],
        3: [-1, 0],
        4: [0, None],
        5: [8],
        6: [1] * 5,
        None: [0, 9],
    }
    rows = [
        (conv_id, n, "assistant", f"{n}</s>")
        for conv_id, turn_ids in turn_ids_by_conv.items()
        for n in turn_ids
    ]
    formatted_df = format_conversations(
        create_small_dataframe(spark, rows, TURNS_SCHEMA), TEMPLATE, max_turns=4
    )
    assert collect_sorted_rows(formatted_df.filter("is_whole"), "conv_id") == [(1,)]
    expected = [
        (
            conv_id,
            *compute_expected_digests(*[row[2:] for row in rows if row[0] == conv_id]),
        )
        for conv_id in turn_ids_by_conv
    ]
    assert (
        collect_sorted_rows(
            audit_conversations(formatted_df, TEMPLATE).drop("formatted_chars")
        )
        == expected
    )
    duplicated_df = formatted_df.union(formatted_df).filter("is_whole")
    assert (
        collect_sorted_rows(
            audit_conversations(duplicated_df, TEMPLATE).drop("formatted_chars")
        )
        == expected[:1] * 2
    )
