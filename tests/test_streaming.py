"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or replays."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartlake.definitions import resolve_statement
from cartlake.lake import Lake
from cartlake.sources.tables import ParquetSources
from cartlake.streaming import runner
from cartlake.streaming.clickstream import (
    CartAbandonment,
    DailyEventCounts,
    SilverEvents,
)
from cartlake.streaming.feeds import STREAMED_FEEDS, FeedLanding
from cartlake.streaming.gmv import LiveDailyGmv
from cartlake.streaming.queries import stream_feed_files_to_bronze
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_matches_sql,
    make_raw_table,
    collect_sorted_rows,
    write_sources,
)


@pytest.fixture
def deliver_in_pieces(spark, tmp_path, monkeypatch):
    """Return a function that streams each table in three shuffled chunks, restarting the job for each.

    The second run fails after the sink writes but before Spark commits the batch to the checkpoint.
    """
    original_start = runner.start

    def start_with_failing_sink(stream_df, sink, *args):
        def failing_sink(batch_df, batch_id):
            sink(batch_df, batch_id)
            raise InterruptedError

        return original_start(stream_df, failing_sink, *args)

    def run_in_chunks(job, tables):
        sources = ParquetSources(spark, str(tmp_path / "arriving"))
        for chunk_index in range(3):
            for name, rows in tables.items():
                table_dir = tmp_path / "arriving" / f"{name}.parquet"
                table_dir.mkdir(parents=True, exist_ok=True)
                shuffled = random.Random(4).sample(rows, len(rows))
                pq.write_table(
                    make_raw_table(name, shuffled[chunk_index::3]),
                    table_dir / f"{chunk_index}.parquet",
                )
            if chunk_index != 1:
                job.follow(*map(sources.stream, tables)).awaitTermination()
                continue
            expected_failure = pytest.raises(
                StreamingQueryException, match="InterruptedError"
            )
            with monkeypatch.context() as patch, expected_failure:
                patch.setattr(runner, "start", start_with_failing_sink)
                job.follow(*map(sources.stream, tables)).awaitTermination()

    return run_in_chunks


@pytest.mark.parametrize(
    ("job_type", "inputs", "statement"),
    [
        (SilverEvents, ["clickstream_events"], "distinct_events"),
        (DailyEventCounts, ["clickstream_events"], "daily_event_counts"),
        (CartAbandonment, ["clickstream_events"], "cart_abandonment"),
        (LiveDailyGmv, ["shop_orders", "order_items"], "kpi_daily_gmv"),
    ],
)
def test_stream_matches_batch_result_after_micro_batch_replay(
    spark, tmp_path, deliver_in_pieces, job_type, inputs, statement
):
    tables = {name: generate_edge_case_tables()[name] for name in inputs}
    job = job_type(spark, str(tmp_path / "job"))
    deliver_in_pieces(job, tables)
    batch_data_dir = write_sources(tmp_path / "whole", **tables)
    assert_matches_sql(job.read(), batch_data_dir, resolve_statement(statement))


def test_each_feed_file_is_ingested_exactly_once_and_logged(spark, deliver_in_pieces):
    # Synthetic files, some deliberately corrupt. Each is delivered three times.
    files = {
        "clickstream/cut.json": (b"[{", "clickstream_events", "rejected", 0),
        "clickstream/none.json": (b"[]", "clickstream_events", "landed", 0),
        "clickstream/two.json": (b"[{}, {}]", "clickstream_events", "landed", 2),
        "notes/readme.txt": (b"hello", None, "ignored", 0),
        "product_catalogue/a.csv": (
            b"p\n1,2,3,4,5,6",
            "product_catalogue",
            "landed",
            1,
        ),
        "returns/junk.json": (b'[{"refund_amount": "x"}]', "returns", "rejected", 0),
        "weekly_sales/cut.xlsx": (b"PK", "weekly_sales_summary", "rejected", 0),
    }
    bronze = Lake.scratch(spark).bronze
    landing = FeedLanding(bronze)
    rows = [
        {"file_path": path, "file_bytes": content}
        for path, (content, *_) in files.items()
    ]
    deliver_in_pieces(landing, {"feed_files": rows * 3})
    assert collect_sorted_rows(landing.log()) == [
        (path, *entry) for path, (_, *entry) in files.items()
    ]
    events_df = (
        bronze.table("clickstream_events").read().filter("_ingest_ts IS NOT NULL")
    )
    assert (
        collect_sorted_rows(events_df, "_file_name") == [("clickstream/two.json",)] * 2
    )


def test_sample_ingestion_log_row_counts_match_parser_output(spark, data_dir):
    files_df = ParquetSources(spark, data_dir).table("feed_files")
    log_df = stream_feed_files_to_bronze(spark, data_dir)
    assert collect_sorted_rows(log_df, "file_path") == collect_sorted_rows(
        files_df, "file_path"
    )
    expected = {
        feed.table: feed.parse(files_df).rows.count() for feed in STREAMED_FEEDS
    }
    assert (
        dict(collect_sorted_rows(log_df.groupBy("table_name").sum("row_count")))
        == expected
    )


def test_ingests_files_from_landing_directory(spark, tmp_path):
    landing = FeedLanding(Lake.scratch(spark).bronze)
    files = {
        "returns/a +1.json": "[{}]",
        "product_catalogue/b.csv": "p\nq",
        "clickstream/0.json": "",
    }
    for path, text in files.items():
        (tmp_path / path).parent.mkdir()
        (tmp_path / path).write_text(text)
        landing.follow_folder(str(tmp_path)).awaitTermination()
    assert collect_sorted_rows(landing.log()) == [
        ("clickstream/0.json", "clickstream_events", "rejected", 0),
        ("product_catalogue/b.csv", "product_catalogue", "landed", 2),
        ("returns/a +1.json", "returns", "landed", 1),
    ]
