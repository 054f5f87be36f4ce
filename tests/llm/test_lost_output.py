"""Tests that operators with a shuffle return the same rows after partial loss of shuffle output."""

from collections import Counter

import pytest

from cartlake.llm import queries
from cartlake.llm.chat import ChatTemplate, format_conversations, audit_conversations
from cartlake.llm.corpus import table


def compute_chat_digests(spark, corpus_dir):
    template = ChatTemplate()
    formatted_df = format_conversations(
        table(spark, corpus_dir, "conversations"), template
    )
    return audit_conversations(formatted_df, template)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.nearest_embeddings,
        queries.packed_pieces,
        compute_chat_digests,
    ],
)
def test_rows_are_unchanged_after_shuffle_output_loss(
    spark, tiny_dir, collect_after_a_loss, query
):
    rows_after_loss = collect_after_a_loss(query(spark, tiny_dir))
    assert rows_after_loss == Counter(map(tuple, query(spark, tiny_dir).collect()))
