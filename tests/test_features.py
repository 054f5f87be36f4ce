"""Tests for feature window boundaries and the feature store."""

from datetime import date, timedelta

import pytest

from cartlake.defaults import FEATURE_DATE
from cartlake.features.customer import build_customer_features, with_forward_label
from cartlake.features.job import CREATED_TS, backfill, build_snapshot
from cartlake.lake import Lake
from cartlake.silver.tables import Silver
from cartlake.storage.folders import MissingTableError
from tests.helpers import collect_sorted_rows, make_silver


def days_ago(days):
    return (FEATURE_DATE - timedelta(days)).isoformat()


def make_order(customer_id, age_days, **overrides):
    return {
        "order_id": "o",
        "customer_id": customer_id,
        "order_date": days_ago(age_days),
        **overrides,
    }


def shop(spark, customers, **fact_tables):
    return make_silver(
        spark,
        customers=[{"customer_id": customer_id} for customer_id in customers],
        **fact_tables,
    )


def features(silver, *columns):
    return collect_sorted_rows(
        build_customer_features(silver, [FEATURE_DATE]), *columns
    )


def test_order_window_bounds_are_inclusive(spark):
    order_ages = {"a": 0, "b": 30, "c": 31, "d": 90, "e": 91, "f": 400, "g": -1}
    silver = shop(
        spark,
        order_ages,
        orders=[
            make_order(customer_id, age) for customer_id, age in order_ages.items()
        ],
    )
    columns = ["days_since_last_order", "order_count_30d", "order_count_90d", "churned"]
    assert features(silver, *columns) == [
        (0, 1, 1, 0),
        (30, 1, 1, 0),
        (31, 0, 1, 1),
        (90, 0, 1, 1),
        (91, 0, 0, 1),
        (365, 0, 0, 1),
        (365, 0, 0, 1),
    ]


def test_features_ignore_facts_after_midnight_cutoff(spark):
    past_facts = {
        "orders": [make_order("a", 3, total_amount="10")],
        "returns": [],
        "clickstream_events": [
            {"customer_id": "a", "session_id": "s", "raw_timestamp": days_ago(0)}
        ],
    }
    future_facts = {
        "orders": [make_order("a", -1, total_amount="9000", promo_id="M")],
        "returns": [{"return_id": "r", "order_id": "o", "return_date": days_ago(-1)}],
        "clickstream_events": [
            {
                "customer_id": "a",
                "session_id": "t",
                "event_type": "add_to_cart",
                "raw_timestamp": f"{FEATURE_DATE}T00:00:01",
            }
        ],
    }
    all_facts = {name: past_facts[name] + future_facts[name] for name in past_facts}
    assert features(shop(spark, "a", **all_facts)) == features(
        shop(spark, "a", **past_facts)
    )
    assert features(shop(spark, "a", **past_facts), "session_count_7d") == [(1,)]


def test_return_customer_id_takes_precedence_over_order_customer_id(spark):
    return_record = {"return_id": "r", "order_id": "o", "return_date": days_ago(1)}
    silver = shop(
        spark,
        "abc",
        orders=[make_order("a", -1), *[make_order("b", 5)] * 4, make_order("c", 5)],
        returns=[return_record, *[return_record | {"customer_id": "c"}] * 2],
    )
    assert features(silver, "customer_id", "return_rate") == [
        ("a", 0.0),
        ("b", 0.25),
        ("c", 1.0),
    ]


def test_cart_abandonment_rate_is_computed_without_any_purchase_events(spark):
    cart_event = {
        "customer_id": "a",
        "event_type": "add_to_cart",
        "raw_timestamp": days_ago(200),
    }
    silver = shop(spark, "ab", clickstream_events=[cart_event])
    assert features(silver, "customer_id", "cart_abandonment_rate") == [
        ("a", 1.0),
        ("b", 0.0),
    ]


def test_forward_label_uses_next_30_days(spark):
    order_ages = {"a": 0, "b": -1, "c": -30, "d": -31, None: -5}
    silver = shop(
        spark,
        order_ages,
        orders=[make_order(customer_id, age) for customer_id, age in order_ages.items()]
        * 2,
    )
    labelled_df = with_forward_label(
        silver["customers"], silver["orders"], FEATURE_DATE
    )
    assert collect_sorted_rows(labelled_df, "customer_id", "will_churn") == list(
        zip(order_ages, [1, 0, 0, 1, 1])
    )


def test_build_snapshot_returns_summary_report(spark):
    store = Lake.scratch(spark).feature_store
    report = build_snapshot(
        shop(spark, "abcd", orders=[make_order("a", 1)]), store, FEATURE_DATE
    )
    assert (report.rows, report.churn_rate, set(report.null_counts.values())) == (
        4,
        0.75,
        {0},
    )
    assert CREATED_TS in store.read().columns


def test_missing_silver_table_raises_before_writing(spark):
    lake = Lake.scratch(spark)
    with pytest.raises(MissingTableError):
        build_snapshot(Silver.from_store(lake.silver), lake.feature_store, FEATURE_DATE)
    assert lake.feature_store.days() == []


def test_backfill_resumes_or_overwrites_only_requested_dates(spark):
    store = Lake.scratch(spark).feature_store
    dates = [date(2024, month, 1) for month in (1, 2, 3, 4)]
    backfill(shop(spark, "a"), store, dates[:2])
    assert (
        backfill(shop(spark, "b"), store, dates, only_missing=True, dates_per_pass=1)
        == dates[2:]
    )
    backfill(shop(spark, "c"), store, dates[1:2])
    assert collect_sorted_rows(store.history(), "feature_date", "customer_id") == list(
        zip(dates, "acbb")
    )
