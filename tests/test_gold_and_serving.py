"""Tests for KPI thresholds, the incremental GMV ledger and the SQL views."""

from datetime import timedelta

import pytest

from cartlake.defaults import RUN_DATE
from cartlake.gold import kpis
from cartlake.gold.incremental import DailyGmvLedger, build_gmv_facts
from cartlake.gold.job import KPI_INPUTS, publish_kpis
from cartlake.lake import Lake
from cartlake.serving import dashboards, views
from cartlake.silver.tables import Silver
from cartlake.storage.keyed import KeyedTable
from cartlake.storage.log import SortedLog
from tests.helpers import collect_sorted_rows, make_silver


def make_single_sale_silver(spark, price):
    return make_silver(
        spark,
        orders=[
            {"order_id": "a", "order_date": "2024-05-05", "total_amount": str(price)}
        ],
        order_items=[{"order_id": "a", "quantity": 1, "unit_price": price}],
    )


def test_aov_rounds_exact_mean_half_to_even(spark):
    amounts = {"down": ["1.00", "1.01"], "up": ["1.01", "1.02"]}
    silver = make_silver(
        spark,
        customers=[{"customer_id": key, "segment": key} for key in amounts],
        orders=[
            {"order_id": "shared", "customer_id": key, "total_amount": amount}
            for key, values in amounts.items()
            for amount in values
        ],
    )
    aov = kpis.aov_by_segment(silver["orders"], silver["customers"])
    assert collect_sorted_rows(aov) == [("down", 1.0, 1), ("up", 1.02, 1)]


def test_return_rate_counts_each_order_category_and_flags_only_above_threshold(spark):
    silver = make_silver(
        spark,
        products=[{"product_id": name, "category_name": name} for name in "AB"],
        order_items=[{"order_id": str(n), "product_id": "A"} for n in range(20)]
        + [{"order_id": "0", "product_id": "B"}],
        returns=[{"return_id": str(n), "order_id": str(n)} for n in range(3)] * 2,
    )
    rates = kpis.return_rate_by_category(
        *silver.require("order_items", "products", "returns")
    )
    assert collect_sorted_rows(rates) == [
        ("A", 20, 3, 0.15, False),
        ("B", 1, 1, 1.0, True),
    ]


def test_ltv_tiers_use_exact_sum(spark):
    amounts = {
        "high": ["5000.01"],
        "low": ["0.1"] * 10_000,
        "mid": ["5000"],
        "none": [],
    }
    silver = make_silver(
        spark,
        customers=[{"customer_id": key} for key in amounts],
        orders=[
            {"customer_id": k, "total_amount": a} for k in amounts for a in amounts[k]
        ],
    )
    ltv = dashboards.customer_ltv(silver["customers"], silver["orders"])
    assert collect_sorted_rows(ltv, "lifetime_value", "ltv_tier") == [
        (1000.0, "Low"),
        (5000.0, "Mid"),
        (5000.01, "High"),
        (None, "Low"),
    ]


def test_publish_kpis_reads_one_snapshot_and_preserves_history(spark):
    lake = Lake.scratch(spark)
    yesterday = RUN_DATE - timedelta(days=1)
    for day, price in ((yesterday, 5.0), (RUN_DATE, 7.0)):
        make_single_sale_silver(spark, price).publish(lake.silver, day, *KPI_INPUTS)
        publish_kpis(Silver.from_store(lake.silver), lake.gold, day)
    history = lake.gold.table("kpi_01_gmv").history()
    assert collect_sorted_rows(history, "snapshot_date", "gmv") == [
        (yesterday, 5.0),
        (RUN_DATE, 7.0),
    ]


@pytest.fixture
def late_facts(spark):
    silver = make_silver(
        spark,
        orders=[
            {"order_id": "a", "order_date": "d", "batch_id": batch} for batch in "24"
        ],
        order_items=[
            {"order_id": "a", "quantity": 1, "unit_price": price, "batch_id": batch}
            for price, batch in ((10.0, "1"), (5.0, "3"))
        ],
    )
    return build_gmv_facts(silver["orders"], silver["order_items"])


def test_ledger_resumes_after_interruption(spark, tmp_path, late_facts, monkeypatch):
    original_merge = KeyedTable.merge

    def fail_on_third_batch(table, rows, batch_id):
        if len(table.merged_batches()) == 2:
            raise InterruptedError
        original_merge(table, rows, batch_id)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "merge", fail_on_third_batch)
        DailyGmvLedger(spark, str(tmp_path)).apply(late_facts)
    ledger = DailyGmvLedger(spark, str(tmp_path))
    assert collect_sorted_rows(ledger.daily_gmv()) == [("d", 10.0)]
    ledger.apply(late_facts)
    ledger.apply(late_facts)
    expected_log = [
        ("2", "d", 10.0, 10.0),
        ("3", "d", 5.0, 15.0),
        ("4", "d", 15.0, 30.0),
    ]
    assert collect_sorted_rows(ledger.change_log()) == expected_log


def test_ledger_applies_out_of_order_batch(spark, tmp_path, late_facts):
    ledger = DailyGmvLedger(spark, str(tmp_path))
    ledger.apply(late_facts.filter("batch_id != '1'"))
    ledger.apply(late_facts)
    assert collect_sorted_rows(ledger.daily_gmv()) == [("d", 30.0)]


def test_ledger_scans_few_files_after_many_batches(spark, tmp_path, monkeypatch):
    original_read_near = SortedLog.read_near
    file_counts = []

    def read_near_spy(*args, **kwargs):
        df = original_read_near(*args, **kwargs)
        file_counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(SortedLog, "read_near", read_near_spy)
    line_item = {"order_id": "a", "quantity": 1, "unit_price": 2.0}
    silver = make_silver(
        spark,
        orders=[{"order_id": "a", "order_date": "d", "batch_id": "00"}],
        order_items=[{**line_item, "batch_id": f"{n:02d}"} for n in range(26)],
    )
    facts = build_gmv_facts(silver["orders"], silver["order_items"])
    ledger = DailyGmvLedger(spark, str(tmp_path))
    for max_batch_id in ("23", "24", "25"):
        ledger.apply(facts.filter(f"batch_id <= '{max_batch_id}'"))
    assert file_counts == [3, 4]
    assert collect_sorted_rows(ledger.daily_gmv()) == [("d", 52.0)]


def test_views_over_missing_tables_are_skipped_with_warning(spark, caplog):
    lake = Lake.scratch(spark)
    make_single_sale_silver(spark, 5.0).publish(lake.silver, RUN_DATE, "orders")
    spark.range(1).createOrReplaceTempView("silver_products")
    assert views.register_views(lake) == ["silver_orders", "dashboard_executive"]
    assert "silver_products" in caplog.text
    assert not spark.catalog.tableExists("silver_products")
    assert collect_sorted_rows(
        spark.sql("SELECT month, gmv FROM dashboard_executive")
    ) == [("2024-05", 5.0)]


def test_refresh_dashboard_registers_views_only_when_missing(spark, monkeypatch):
    lake = Lake.scratch(spark)
    silver = make_single_sale_silver(spark, 5.0).publish(
        lake.silver, RUN_DATE, *KPI_INPUTS
    )
    publish_kpis(silver, lake.gold, RUN_DATE)
    original_register = views.register_views
    calls = []
    monkeypatch.setattr(
        views, "register_views", lambda lake: calls.append(original_register(lake))
    )
    views.refresh_dashboard(lake)
    views.refresh_dashboard(lake)
    assert len(calls) == 1
    spark.catalog.dropTempView("dashboard_customer_ltv")
    assert collect_sorted_rows(views.refresh_dashboard(lake)) == [
        ("gmv_trend", 1, "2024-05", 5.0, None)
    ]
    assert len(calls) == 2
    assert not views.dashboard_views_exist(Lake.scratch(spark))
