"""Tests for the corpus pipeline stages, using sample documents and synthetic edge cases."""

import pytest

import corpus_pipeline
from cartlake.llm.corpus import table
from cartlake.llm.simhash import near_duplicate_groups
from cartlake.runtime import as_scratch_table
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import EDGE_CASE_TEXTS, make_documents_df, generate_prose


def ids(docs_df):
    return {doc_id for [doc_id] in collect_sorted_rows(docs_df, "doc_id")}


def run_stages(spark, docs_df, data_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            docs_df := as_scratch_table(stage(spark, docs_df, data_dir), name)
        )
    return results


def test_stages_remove_toxic_low_quality_and_duplicate_documents(spark, data_dir):
    docs_df = table(spark, data_dir, "documents")
    labels_df = table(spark, data_dir, "labels")
    non_toxic_df, high_quality_df, deduped_df, packed_df = run_stages(
        spark, docs_df, data_dir
    )
    assert (
        non_toxic_df.dtypes
        == high_quality_df.dtypes
        == deduped_df.dtypes
        == docs_df.dtypes
    )
    assert deduped_df.exceptAll(docs_df).isEmpty()

    toxic_ids, low_quality_ids, clean_ids = (
        ids(labels_df.filter(condition))
        for condition in ("toxic = 1", "quality = 0", "quality > toxic")
    )
    assert len(toxic_ids & ids(non_toxic_df)) <= 0.15 * len(toxic_ids)
    assert len(low_quality_ids & ids(high_quality_df)) <= 0.05 * len(low_quality_ids)
    assert len(clean_ids & ids(high_quality_df)) >= 0.98 * len(clean_ids)
    group_ids = {
        group_id
        for [group_id] in collect_sorted_rows(
            near_duplicate_groups(high_quality_df), "component_id"
        )
    }
    assert ids(packed_df) == ids(deduped_df) == group_ids < ids(high_quality_df)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_rows(packed_df)


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, generate_prose(1, 100_000)]], ids=["none", "odd"]
)
def test_stages_handle_edge_cases_duplicates_nulls_and_empty_input(
    spark, tiny_dir, texts
):
    docs_df = make_documents_df(spark, texts).selectExpr(
        "nullif(doc_id, 3) AS doc_id",
        "text",
        "'mine' AS score",
        "1 AS ids",
        "2 AS fingerprint",
    )
    non_toxic_df, high_quality_df, deduped_df, packed_df = run_stages(
        spark, docs_df.union(docs_df), tiny_dir
    )
    assert (
        non_toxic_df.dtypes
        == high_quality_df.dtypes
        == deduped_df.dtypes
        == docs_df.dtypes
    )
    assert set(collect_sorted_rows(deduped_df)) <= set(collect_sorted_rows(docs_df))
    assert len(ids(packed_df)) == len(ids(deduped_df)) == deduped_df.count()
    assert ids(deduped_df) & {0, 1, 2} == ({0} if texts else set())
