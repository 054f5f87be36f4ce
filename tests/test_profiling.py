"""Tests for approximate statistics, the image profile and the report job."""

from collections import Counter

import numpy as np
import pytest

from cartlake.defaults import RUN_DATE
from cartlake.definitions import with_dependencies
from cartlake.lake import Lake
from cartlake.profiling import commerce, distributions, queries, sketches
from cartlake.profiling.study import RESULTS, ProfileReport
from cartlake.runtime import create_small_dataframe
from cartlake.schemas import ENTITIES
from cartlake.silver.tables import Silver
from cartlake.sources.images import parse_images
from cartlake.sources.tables import ParquetSources
from cartlake.storage.batches import BatchTable
from cartlake.storage.folders import MissingTableError
from tests.helpers import assert_same_rows, collect_sorted_rows, run_sql, make_silver


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_column_cardinality_is_within_tolerance_and_counts_are_exact(spark, data_dir):
    profile = collect_sorted_rows(queries.approx_column_cardinality(spark, data_dir))
    assert len(profile) == 49
    for table, column, row_count, null_count, estimate in profile:
        sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        [exact] = run_sql(data_dir, sql)[1]
        assert (row_count, null_count) == exact[:2] and is_close(estimate, exact[2])


def test_cardinality_counts_empty_strings_but_not_nulls(spark):
    df = create_small_dataframe(spark, [("", None)], "a string, b double")
    profile = sketches.column_cardinality({"t": df})
    assert collect_sorted_rows(profile) == [("t", "a", 1, 0, 1), ("t", "b", 1, 1, 0)]


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    tables = {
        "total_amount": "silver_orders WHERE total_amount IS NOT NULL",
        "price": "silver_products WHERE price IS NOT NULL",
        "refund_amount": "silver_returns WHERE refund_amount IS NOT NULL",
        "stock_qty": "silver_inventory WHERE stock_qty > 0",
    }
    estimates = collect_sorted_rows(queries.approx_amount_quartiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (m, p) for m in sorted(tables) for p in (25, 50, 75)
    ]
    for measure, percentile, count, estimate in estimates:
        _, values = run_sql(
            data_dir, with_dependencies(f"SELECT {measure} FROM {tables[measure]}")
        )
        ranks = [
            rank for rank, [value] in enumerate(values, start=1) if value == estimate
        ]
        assert count == len(values)
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 1 + count / 1000
        )


def test_monthly_activity_is_close_to_exact_counts(spark, data_dir):
    sql = """
        SELECT
            coalesce(month, 'all'), count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM (SELECT *, strftime(day, '%Y-%m') AS month FROM dated_orders)
        WHERE status != 'CANCELLED' AND day IS NOT NULL
        GROUP BY ROLLUP (month)
    """
    estimates = collect_sorted_rows(queries.approx_active_customers(spark, data_dir))
    _, counts = run_sql(data_dir, with_dependencies(sql))
    for estimate, exact in zip(estimates, counts, strict=True):
        assert estimate[:2] == exact[:2] and all(map(is_close, estimate[2:], exact[2:]))


def test_monthly_sketches_merge_across_batches(spark, tmp_path):
    store = BatchTable(spark, str(tmp_path))
    for month in ("01", "02", "04"):
        order = {
            "order_id": month,
            "customer_id": "same",
            "order_date": f"2024-{month}-09",
        }
        batch_row = {**order, "batch_id": month}
        sketches.write_monthly_sketches(
            make_silver(spark, orders=[batch_row])["orders"], store
        )
    quarter = sketches.activity_between(store, "Q1", "2024-01", "2024-03")
    assert collect_sorted_rows(quarter) == [("Q1", 2, 2, 1)]


def test_monthly_sketches_include_late_batches_idempotently(spark, tmp_path):
    store = BatchTable(spark, str(tmp_path))
    for batch in ("november", "december", "december"):
        order = {"order_id": batch, "customer_id": "c", "order_date": "2024-11-09"}
        batch_row = {**order, "batch_id": batch}
        sketches.write_monthly_sketches(
            make_silver(spark, orders=[batch_row])["orders"], store
        )
    assert collect_sorted_rows(sketches.monthly_activity(store)) == [
        ("2024-11", 2, 2, 1)
    ]


def test_correlation_is_null_for_constant_amounts_across_partitions(spark):
    orders = spark.range(44, numPartitions=4).selectExpr(
        "string(id) AS order_id",
        "string(least(id, 5)) AS customer_id",
        "0.1d AS total_amount",
    )
    assert collect_sorted_rows(commerce.amount_and_repeat_correlation(orders)) == [
        (44, None)
    ]


@pytest.mark.parametrize(
    "orders",
    [
        [],
        [("a", "5")],
        [("a", "5"), ("b", "6")],
        [("a", "0.1"), ("a", "0.1"), ("b", "0.1")],
    ],
)
def test_correlation_is_null_when_either_variable_has_no_variance(spark, orders):
    rows = [
        {"order_id": "o", "customer_id": key, "total_amount": amount}
        for key, amount in orders
    ]
    result = commerce.amount_and_repeat_correlation(
        make_silver(spark, orders=rows)["orders"]
    )
    assert collect_sorted_rows(result) == [(len(orders), None)]


def test_box_plot_whiskers_never_end_inside_iqr(spark):
    df = create_small_dataframe(spark, [(1,), (100,), (100,), (100,)], "x int")
    box_stats = distributions.box_statistics(df, "x")
    assert collect_sorted_rows(box_stats) == [(4, 75.25, 100, 100, 75.25, 100, 1)]


def test_image_profile_matches_numpy(spark, data_dir):
    files = ParquetSources(spark, data_dir).table("image_files")
    images = collect_sorted_rows(parse_images(files).rows, "width", "height")
    valid_sizes = [size for size in images if size[0] is not None]
    corrupt_count = len(images) - len(valid_sizes)
    expected = [
        ("valid", 0, None, None, len(valid_sizes)),
        ("corrupt", 0, None, None, corrupt_count),
    ]
    for measure, values in zip(("width", "height"), zip(*valid_sizes)):
        counts, edges = np.histogram(values, 20)
        expected += [
            (measure, i + 1, *edges[i : i + 2], n) for i, n in enumerate(counts)
        ]
    expected_with_pct = [(*row, 100 * row[-1] / len(images)) for row in expected]
    assert_same_rows(
        collect_sorted_rows(queries.image_profile(spark, data_dir)), expected_with_pct
    )
    expected_pairs = [(*size, n) for size, n in Counter(valid_sizes).items()]
    assert_same_rows(
        collect_sorted_rows(queries.image_dimension_pairs(spark, data_dir)),
        expected_pairs,
    )


def test_report_publishes_each_query_result(spark, tiny_dir):
    lake = Lake.scratch(spark)
    silver = Silver.from_extracts(spark, tiny_dir).publish(
        lake.silver, RUN_DATE, *ENTITIES
    )
    for _ in range(2):
        counts = ProfileReport(silver, ParquetSources(spark, tiny_dir)).publish(
            lake.reports, RUN_DATE
        )
    expected = {
        name: collect_sorted_rows(getattr(queries, name)(spark, tiny_dir))
        for name in RESULTS
    }
    assert dict(collect_sorted_rows(counts)) == {
        name: len(rows) for name, rows in expected.items()
    }
    for name, rows in expected.items():
        assert_same_rows(collect_sorted_rows(lake.reports.read(name)), rows)


def test_report_raises_when_silver_table_is_missing(spark, tiny_dir):
    lake = Lake.scratch(spark)
    silver = Silver.from_extracts(spark, tiny_dir).publish(
        lake.silver, RUN_DATE, "orders"
    )
    with pytest.raises(MissingTableError, match="customers"):
        ProfileReport(silver, ParquetSources(spark, tiny_dir)).publish(
            lake.reports, RUN_DATE
        )


def test_summary_statistics_handle_empty_input(spark):
    summary = distributions.describe(spark.range(0), ["id"])
    assert collect_sorted_rows(summary) == [("id", 0, 0, *[None] * 7)]
    assert collect_sorted_rows(distributions.box_statistics(spark.range(0), "id")) == [
        (0, *[None] * 5, 0)
    ]
