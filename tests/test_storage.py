"""Tests that stored tables stay consistent across reruns, retries and interrupted writes."""

import itertools
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartlake.runtime import create_small_dataframe
from cartlake.silver.tables import Silver
from cartlake.storage.batches import BatchTable
from cartlake.storage.folders import MissingTableError
from cartlake.storage.keyed import KeyedTable
from cartlake.storage.log import SortedLog
from cartlake.storage.snapshots import DatedTable, SnapshotStore
from tests.helpers import collect_sorted_rows

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
KEY_VALUE_SCHEMA = "k string, v int"


def write_without_success_marker(df, path):
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)


def test_rerun_overwrites_only_its_own_date_partition(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path))
    table.write(spark.range(2), MONDAY)
    table.write(spark.range(10, 15), TUESDAY)
    table.write(spark.range(20, 21), TUESDAY)
    assert collect_sorted_rows(table.history()) == [
        (0, MONDAY),
        (1, MONDAY),
        (20, TUESDAY),
    ]
    assert collect_sorted_rows(table.read()) == [(20, TUESDAY)]
    assert collect_sorted_rows(table.read(MONDAY), "id") == [(0,), (1,)]
    table.write(spark.range(0), TUESDAY)
    assert collect_sorted_rows(table.read()) == []


def test_uncommitted_snapshot_is_ignored(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path))
    table.write(spark.range(1), MONDAY)
    write_without_success_marker(
        spark.range(5), f"{tmp_path}/snapshot_date={TUESDAY}/_version=1"
    )
    assert collect_sorted_rows(table.read()) == [(0, MONDAY)]
    with pytest.raises(MissingTableError, match="2024-01-02"):
        table.read(TUESDAY)


def test_failed_rerun_preserves_existing_snapshot(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path))
    table.write(spark.range(1), MONDAY)
    with pytest.raises(PySparkException):
        table.write(
            spark.range(5, 9).filter(F.assert_true(F.col("id") < 8).isNull()), MONDAY
        )
    assert collect_sorted_rows(table.read()) == [(0, MONDAY)]
    table.write(spark.range(7, 8), MONDAY)
    assert collect_sorted_rows(table.history()) == [(7, MONDAY)]


def test_silver_tables_load_from_a_common_snapshot_date(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    for name, snapshot_date in [
        ("orders", MONDAY),
        ("order_items", MONDAY),
        ("order_items", TUESDAY),
    ]:
        store.table(name).write(
            spark.range(snapshot_date.day, snapshot_date.day + 1), snapshot_date
        )
    silver = Silver.from_store(store)
    assert (
        collect_sorted_rows(silver["orders"])
        == collect_sorted_rows(silver["order_items"])
        == [(MONDAY.day,)]
    )
    store.table("products").write(spark.range(1), TUESDAY)
    with pytest.raises(MissingTableError, match="no day in common"):
        Silver.from_store(store)


def test_reading_table_without_files_raises_error_with_table_name(spark, tmp_path):
    (tmp_path / "hollow").mkdir()
    for name, table_cls in itertools.product(
        ["hollow", "absent"], [BatchTable, DatedTable]
    ):
        with pytest.raises(MissingTableError, match=name):
            table_cls(spark, str(tmp_path / name)).read()


def test_retried_batch_overwrites_only_its_own_partition(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "k")
    write_without_success_marker(
        create_small_dataframe(spark, [(99,)], "v int"), f"{tmp_path}/k=b"
    )
    table.write_batches(
        create_small_dataframe(spark, [("a", 1), ("b", 2), ("b", 2)], KEY_VALUE_SCHEMA)
    )
    table.write_batches(
        create_small_dataframe(spark, [("b", 2), ("b", 2)], KEY_VALUE_SCHEMA)
    )
    assert collect_sorted_rows(table.read(), "k", "v") == [("a", 1), ("b", 2), ("b", 2)]
    assert collect_sorted_rows(table.read_batch("a"), "k", "v") == [("a", 1)]


@pytest.mark.parametrize(
    "ids", [["007", "08"], ["", "a/b=c", "50%", "x y:*", "2024-01-01"]]
)
def test_batch_ids_support_arbitrary_strings(spark, tmp_path, ids):
    table = BatchTable(spark, str(tmp_path), "k")
    table.write_batches(
        create_small_dataframe(
            spark, [(batch_id, 1) for batch_id in ids], KEY_VALUE_SCHEMA
        )
    )
    for batch_id in ids:
        table.write_batch(create_small_dataframe(spark, [(2,)], "v int"), batch_id)
    assert table.batch_ids() == sorted(ids)
    assert collect_sorted_rows(table.read(), "k", "v") == [
        (batch_id, 2) for batch_id in sorted(ids)
    ]


def test_batch_schemas_are_merged_by_column_name(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.write_batch(
        create_small_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA), "old"
    )
    table.write_batch(
        create_small_dataframe(spark, [(True, "b")], "extra boolean, k string"), "new"
    )
    assert collect_sorted_rows(table.read(), "k", "v", "extra") == [
        ("a", 1, None),
        ("b", None, True),
    ]


@pytest.mark.parametrize("latest_wins", [True, False])
@pytest.mark.parametrize("order", ["1234", "42314"])
def test_merge_is_idempotent_and_order_independent(spark, tmp_path, order, latest_wins):
    batches = {
        "1": [("a", 1), (None, 1)],
        "2": [("a", 2), ("b", 2)],
        "3": [("a", None), (None, 3), ("c", 3)],
        "4": [("b", 4)],
    }
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], latest_wins, compact_every=2
    )
    assert collect_sorted_rows(table.read()) == []
    for batch_id in order:
        table.merge(
            create_small_dataframe(spark, batches[batch_id], KEY_VALUE_SCHEMA),
            f"b-{batch_id}",
        )
    expected_latest = [("a", None), ("b", 4), ("c", 3), (None, 3)]
    expected_earliest = [("a", 1), ("b", 2), ("c", 3), (None, 1)]
    assert collect_sorted_rows(table.read()) == (
        expected_latest if latest_wins else expected_earliest
    )
    assert table.merged_batches() == [
        f"b-{batch_id}" for batch_id in dict.fromkeys(order)
    ]


def test_changes_list_each_merged_row_once_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], compact_every=2)
    for batch_id, key in enumerate("aba"):
        table.merge(
            create_small_dataframe(spark, [(key, batch_id)], KEY_VALUE_SCHEMA),
            str(batch_id),
        )
    assert collect_sorted_rows(table.changes()) == [
        ("0", "a", 0),
        ("1", "b", 1),
        ("2", "a", 2),
    ]


def test_failed_merge_preserves_state_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"])
    table.merge(create_small_dataframe(spark, [("0", 1)], KEY_VALUE_SCHEMA), "1")
    updates_df = spark.range(2).selectExpr("string(id) AS k", "2 AS v")
    with pytest.raises(PySparkException):
        table.merge(updates_df.filter(F.assert_true(F.col("k") == "0").isNull()), "2")
    assert collect_sorted_rows(table.read()) == [("0", 1)]
    table.merge(updates_df, "2")
    assert collect_sorted_rows(table.read()) == [("0", 2), ("1", 2)]


def test_sorted_log_compacts_files_and_pushes_down_key_filters(spark, tmp_path):
    log = SortedLog(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], fan_in=3)
    rows = [(f"{n:02d}" if n else None, n) for n in range(27)]
    for row in rows:
        log.append(
            create_small_dataframe(spark, [row], KEY_VALUE_SCHEMA), f"b-{row[1]}"
        )
        assert len(log.read().inputFiles()) <= 6
    assert len(log.read().inputFiles()) == 1
    assert (
        collect_sorted_rows(log.read())
        == collect_sorted_rows(log.read_as_appended())
        == [*rows[1:], rows[0]]
    )
    assert collect_sorted_rows(log.read(first_batches=11), "v") == [
        (n,) for n in range(11)
    ]
    filtered_df = log.read_near(
        create_small_dataframe(spark, [rows[0], rows[3], rows[25]], KEY_VALUE_SCHEMA)
    )
    assert collect_sorted_rows(filtered_df) == [rows[3], rows[25], rows[0]]
    assert (
        "PushedFilters: [Or("
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
