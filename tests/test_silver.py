"""Tests for the cleaning job, quality gate and incremental tables. Email addresses are fake."""

import json
import math
import re
import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from cartlake.defaults import RUN_DATE, RUN_TIME
from cartlake.lake import Lake
from cartlake.runtime import create_small_dataframe
from cartlake.schemas import ENTITIES
from cartlake.silver import cleaners, incremental, integrity, queries
from cartlake.silver.gate import gate_batches, build_gate_report
from cartlake.silver.job import transform
from cartlake.sources.tables import ParquetSources
from tests.helpers import make_raw_df, collect_sorted_rows, write_sources


def run_and_count_input_rows(spark, job):
    """Run a job and return its result and the number of rows its tasks read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {stage for info in jobs for stage in info.stageIds}
    return result, sum(store.lastStageAttempt(stage).inputRecords() for stage in stages)


def test_numeric_strings_are_coerced(spark):
    rows = [("3.7", " 2.5 "), ("x", "NaN"), ("-1", None), ("1e12", "12d")]
    items = create_small_dataframe(spark, rows, "quantity string, unit_price string")
    cleaned = cleaners.clean_order_items(items)
    assert collect_sorted_rows(cleaned) == [
        (-1, 0.0, True),
        (0, 0.0, True),
        (0, 0.0, True),
        (3, 2.5, False),
    ]
    assert collect_sorted_rows(
        cleaners.clean_order_items(cleaned)
    ) == collect_sorted_rows(cleaned)


def test_status_mapping_can_be_overridden(spark):
    orders = make_raw_df(spark, "shop_orders", {"status": "Cancelled"})
    assert collect_sorted_rows(cleaners.clean_orders(orders), "status") == [
        ("UNKNOWN",)
    ]
    remapped = cleaners.clean_orders(orders, {"CANCELLED": ["Cancelled"]})
    assert collect_sorted_rows(remapped, "status") == [("CANCELLED",)]


@pytest.mark.parametrize(
    ("bronze", "silver", "ratio", "issues"),
    [
        (100, 80, 0.8, []),
        (100, 79, 0.79, ["CRITICAL: row count 79 is only 79.0% of bronze 100"]),
        (
            100_000,
            79_999,
            0.8,
            ["CRITICAL: row count 79999 is only 80.0% of bronze 100000"],
        ),
        (
            35_000,
            5_000,
            0.1429,
            ["CRITICAL: row count 5000 is only 14.3% of bronze 35000"],
        ),
        (0, 0, 0.0, ["CRITICAL: row count 0 is only 0.0% of bronze 0"]),
    ],
)
def test_quality_gate_checks_unrounded_row_count_ratio(
    spark, bronze, silver, ratio, issues
):
    report = build_gate_report("t", spark.range(bronze), spark.range(silver), "id")
    assert collect_sorted_rows(report) == [
        ("t", bronze, silver, ratio, 0, not issues, issues)
    ]


@pytest.mark.parametrize("name", ENTITIES)
def test_preserves_row_count_is_true_only_for_projections(spark, name):
    cleaner = cleaners.CLEANERS[name]
    raw_df = make_raw_df(spark, ENTITIES[name].source, {}, {})
    plan = cleaner(raw_df).select("*")._jdf.queryExecution().analyzed().toString()
    nodes = set(re.findall(r"\+- (\w+)", plan))
    is_projection = (
        nodes <= {"LocalRelation", "Project", "Expand"} and cleaner(raw_df).count() == 2
    )
    assert cleaners.preserves_row_count(cleaner, unique_keys=False) == is_projection


def test_transform_handles_column_type_changes_between_batches(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    large_id = 2**53 + 1
    batches = {
        "bigint, price double": [("a", large_id, 1.5)],
        "double, price int": [("b", 3.0, 2)],
        "string, price string": [
            ("c", f"{large_id}.0", "-Infinity"),
            ("d", "n/a", "n/a"),
        ],
    }
    for batch_id, (types, rows) in enumerate(batches.items()):
        batch = create_small_dataframe(
            spark, rows, f"product_id string, category_id {types}"
        )
        lake.bronze.table("products").write_batch(batch, str(batch_id))
    transform(lake.bronze, lake.silver, RUN_TIME, tables=["products"])
    assert collect_sorted_rows(
        lake.silver.read("products"), "product_id", "category_id", "price"
    ) == [
        ("a", large_id, 1.5),
        ("b", 3, 2.0),
        ("c", large_id, -math.inf),
        ("d", -1, None),
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_all_orphan_rows_are_stored_and_counted(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(integrity, "BROADCAST_ROWS", broadcast_rows)
    inventory = [
        {"inventory_id": str(n), "product_id": p}
        for n, p in enumerate(["p", "", "", None])
    ]
    source_dir = write_sources(
        tmp_path / "in", inventory=inventory, products=[{"product_id": "p"}] * 2
    )
    orphans = Lake(spark, str(tmp_path)).reports.table("orphans")
    summary = integrity.audit_references(
        ParquetSources(spark, source_dir), orphans, RUN_DATE
    )
    assert collect_sorted_rows(summary.filter("total_rows > 0")) == [
        ("inventory", "product_id", "products", 4, 1, 2, 1)
    ]
    assert collect_sorted_rows(orphans.read(), "row_key", "unmatched_value") == [
        ("1", ""),
        ("2", ""),
    ]


def test_upsert_cleans_up_staged_backlog(spark, tmp_path):
    incremental.upsert_orders(
        make_raw_df(spark, "shop_orders", {"order_id": "a"}), str(tmp_path)
    )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("backlog-*"))


def test_quality_gate_quarantines_entire_failed_batch(spark, tmp_path):
    rows = [("a", "good"), ("b", "bad"), (None, "bad")]
    orders = make_raw_df(
        spark, "shop_orders", *[{"order_id": k, "batch_id": b} for k, b in rows]
    )
    gate_batches({"orders": orders.dropna(subset="order_id")}, str(tmp_path), RUN_TIME)
    gate_batches({"orders": orders}, str(tmp_path), RUN_TIME)
    published, quarantined = (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{zone}/orders"), "order_id", "batch_id"
        )
        for zone in ("published", "quarantine")
    )
    assert (published, quarantined) == (rows[:1], rows[1:])


def test_late_arriving_earlier_batch_replaces_stored_customer(spark, tmp_path):
    rows = [
        ("a", "Pune", "1"),
        ("a", "Goa", "2"),
        ("b", "Goa", "2"),
        (None, "Agra", "3"),
    ]
    extracts = make_raw_df(
        spark,
        "shop_customers",
        *[
            {
                "customer_id": key,
                "city": city,
                "batch_id": batch,
                "email": "x@shop.example",
            }
            for key, city, batch in rows
        ],
    )
    incremental.merge_customers(extracts.filter("batch_id = '2'"), str(tmp_path))
    table = incremental.merge_customers(extracts, str(tmp_path))
    assert table.merged_batches() == ["2", "1", "3"]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        cleaners.clean_customers(extracts)
    )
    for file in Path(tmp_path).rglob("*.parquet"):
        assert "email" not in pq.read_schema(file).names


def test_upsert_keeps_entire_latest_row_and_quarantines_null_keys(spark, tmp_path):
    extracts = make_raw_df(
        spark,
        "shop_orders",
        {"order_id": "a", "status": "new", "promo_id": "M1", "batch_id": "1"},
        {"order_id": "b", "status": "new", "batch_id": "1"},
        {"order_id": "a", "status": "void", "batch_id": "2"},
        {"status": "lost", "batch_id": "3"},
    )
    for updates in (extracts.filter("batch_id > '1'"), extracts, extracts):
        table = incremental.upsert_orders(updates, str(tmp_path))
    current = collect_sorted_rows(table.read(), "order_id", "status", "promo_id")
    assert current == [("a", "CANCELLED", None), ("b", "PLACED", None)]
    quarantined = incremental.orders_without_id(spark, str(tmp_path)).read()
    assert collect_sorted_rows(quarantined, "status") == [("lost",)]
