"""Tests for query plan properties that affect scalability."""

import re

import pytest

from cartlake.bronze.store import extract_with_lineage
from cartlake.defaults import FEATURE_DATE, RUN_DATE
from cartlake.features import queries as features
from cartlake.features.customer import FEATURE_INPUTS, build_customer_features
from cartlake.gold import kpis
from cartlake.gold import queries as gold
from cartlake.lake import Lake
from cartlake.operators import neighbours
from cartlake.operators.ranking import with_index
from cartlake.runtime import materialize
from cartlake.serving import queries as serving
from cartlake.silver import queries as silver
from cartlake.silver.tables import Silver
from cartlake.sources.images import parse_images
from cartlake.sources.json_arrays import parse_returns
from cartlake.sources.tables import ParquetSources
from cartlake.streaming.feeds import STREAMED_FEEDS
from tests.helpers import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan(capsys):
    def explain(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (silver.silver_customers, 1),
        (silver.silver_orders, 0),
        (silver.silver_order_items, 0),
        (silver.silver_products, 0),
        (silver.silver_inventory, 0),
        (silver.silver_returns, 0),
        (silver.silver_clickstream, 0),
        (gold.kpi_daily_gmv, 4),
        (gold.kpi_inventory_turnover, 2),
        (serving.dashboard_executive, 2),
        (serving.dashboard_customer_ltv, 3),
        (features.features_order_history, 3),
    ],
)
def test_core_queries_stay_in_jvm_within_shuffle_limit(
    spark, tiny_dir, plan, query, shuffles
):
    plan_text = plan(query(spark, tiny_dir), "simple")
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|Window", plan_text)
    assert plan_text.count("Exchange") <= shuffles


def test_gmv_prunes_unused_columns(spark, tiny_dir, plan):
    plan_text = plan(gold.kpi_daily_gmv(spark, tiny_dir))
    assert set(re.findall("ReadSchema: struct<(.*)>", plan_text)) == {
        "order_id:string,order_date:string,status:string",
        "order_id:string,quantity:int,unit_price:double",
    }


def test_feature_cutoff_is_pushed_down_to_every_fact_scan(spark, tiny_dir, plan):
    store = Lake.scratch(spark).silver
    published = Silver.from_extracts(spark, tiny_dir).publish(
        store, RUN_DATE, *FEATURE_INPUTS
    )
    plan_text = plan(build_customer_features(published, [FEATURE_DATE]))
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan_text))
    for column in ("order_date", "return_date", "event_timestamp"):
        assert f"LessThanOrEqual({column}," in pushed_filters


def test_expensive_parsing_is_evaluated_once(spark, tiny_dir, plan):
    sources = ParquetSources(spark, tiny_dir)
    assert (
        plan(features.features_engagement(spark, tiny_dir)).count("trim(raw_timestamp")
        == 1
    )
    assert (
        plan(parse_returns(sources.table("feed_files")).rows).count("from_json(") == 1
    )
    images = parse_images(sources.table("image_files")).rows
    assert plan(images, "simple").count("ArrowEvalPython") == 1


@pytest.mark.parametrize("feed", STREAMED_FEEDS, ids=lambda feed: feed.table)
def test_feed_path_filter_is_pushed_down(spark, tiny_dir, plan, feed):
    plan_text = plan(
        feed.parse(ParquetSources(spark, tiny_dir).table(feed.source)).records
    )
    [pushed_filters] = re.findall("PushedFilters: .*", plan_text)
    assert f"StringStartsWith(file_path,{feed.glob.split('*')[0]})" in pushed_filters


def test_ranking_shuffles_rows_once(spark, plan):
    plan_text = plan(
        with_index(spark.range(1000).selectExpr("id", "id payload"), ["id"], "n")
    )
    exchanges = re.findall(r"\) Exchange\nInput .*", plan_text)
    assert sum("payload" in exchange for exchange in exchanges) == 1
    assert "SortMergeJoin" not in plan_text


def test_clickstream_count_prunes_all_columns(spark, tiny_dir, plan):
    count_df = silver.silver_clickstream(spark, tiny_dir).selectExpr("count(*)")
    assert "ReadSchema: struct<>" in plan(count_df)


def test_lineage_avoids_per_row_regex_replace_and_timezone_arithmetic(spark, plan):
    extract = spark.range(3).selectExpr("'20240201_02000' || id AS batch_id")
    plan_text = plan(extract_with_lineage(extract, "mysql_orders"))
    assert not re.search("regexp_replace|timestampadd|as timestamp", plan_text)


def test_neighbour_search_limits_duplicates_early_and_uses_equi_joins(
    spark, plan, monkeypatch
):
    plans = []

    def explain_and_materialize(df):
        plans.append(plan(df))
        return materialize(df)

    monkeypatch.setattr(neighbours, "materialize", explain_and_materialize)
    points = spark.range(40).selectExpr("id", "array(double(id % 12)) AS vector")
    plans.append(plan(neighbours.nearest_neighbours(points, k=2, cell_size=20)))
    assert "row_number(), 3, Partial" in "".join(plans)
    assert not re.search("Cartesian|NestedLoop", "".join(plans))


def test_kpis_salt_skewed_keys_and_stay_exact(spark, plan):
    def make_df(*exprs):
        return spark.range(30_000).selectExpr(*exprs)

    skewed_key = "string(if(id % 3 = 0, 0, id))"
    orders = make_df(
        "string(id) order_id",
        f"{skewed_key} customer_id",
        "'NEW' status",
        "2d total_amount",
    )
    customers = make_df(
        "string(id) customer_id", "if(id = 0, 'guest', 'known') segment"
    )
    aov = kpis.aov_by_segment(orders, customers)
    assert "_salt" in plan(aov)
    assert collect_sorted_rows(aov) == [("guest", 2.0, 10_000), ("known", 2.0, 20_000)]

    items = make_df("string(id) order_id", f"{skewed_key} product_id")
    products = make_df(
        "string(id) product_id", "if(id = 0, 'hit', 'rest') category_name"
    )
    rates = kpis.return_rate_by_category(
        items, products, make_df("id return_id", f"{skewed_key} order_id")
    )
    assert "_salt" in plan(kpis.order_categories(items, products)) and "_salt" in plan(
        rates
    )
    assert collect_sorted_rows(rates) == [
        ("hit", 10_000, 10_000, 1.0, True),
        ("rest", 20_000, 20_000, 1.0, True),
    ]
