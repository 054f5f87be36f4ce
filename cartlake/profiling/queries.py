"""Named queries for data profiling and exploratory analysis."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.defaults import RUN_DATE
from cartlake.lake import Lake
from cartlake.profiling import distributions, media, sketches
from cartlake.profiling.study import ProfileReport
from cartlake.runtime import new_scratch_path
from cartlake.schemas import ENTITIES
from cartlake.silver.tables import Silver
from cartlake.sources.tables import ParquetSources
from cartlake.storage.batches import BatchTable


def exploration_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full profile report from one silver snapshot and return row counts per result."""
    lake = Lake.scratch(spark)
    silver = Silver.from_extracts(spark, data_dir).publish(
        lake.silver, RUN_DATE, *ENTITIES
    )
    return ProfileReport(silver, ParquetSources(spark, data_dir)).publish(
        lake.reports, RUN_DATE
    )


def profile_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the main silver tables."""
    return _build_profile_report(spark, data_dir).profile_table_overview()


def profile_stacked_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 columns by null rate, stacked across customers, orders and products."""
    return _build_profile_report(spark, data_dir).profile_stacked_null_rates()


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null rate and distinct count of each column in three silver tables."""
    return _build_profile_report(spark, data_dir).profile_columns()


def profile_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the silver columns that contain nulls, flagging null rates above 5%."""
    return _build_profile_report(spark, data_dir).profile_null_rates()


def profile_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate keys that remain after cleaning."""
    return _build_profile_report(spark, data_dir).profile_duplicate_keys()


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of order amounts, product prices and refunds."""
    return _build_profile_report(spark, data_dir).profile_histograms()


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for order statuses, customer segments and return reasons."""
    return _build_profile_report(spark, data_dir).profile_value_counts()


def stock_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier count for positive stock quantities."""
    return _build_profile_report(spark, data_dir).stock_box_stats()


def aov_by_segment_all_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average order value per customer segment, including cancelled orders."""
    return _build_profile_report(spark, data_dir).aov_by_segment_all_orders()


def top_return_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the eight product categories with the most returns."""
    return _build_profile_report(spark, data_dir).top_return_categories()


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows per customer."""
    return _build_profile_report(spark, data_dir).orders_per_customer()


def amount_repeat_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between order amount and a repeat-customer flag."""
    return _build_profile_report(spark, data_dir).amount_repeat_correlation()


def promo_order_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order value and revenue with and without a promotion."""
    return _build_profile_report(spark, data_dir).promo_order_comparison()


def review_script_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per language, inferred from Unicode character ranges."""
    return _build_profile_report(spark, data_dir).review_script_mix()


def review_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 80 most frequent review terms, for a word cloud."""
    return _build_profile_report(spark, data_dir).review_top_terms()


def image_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and corrupt product images, and compute the distribution of their dimensions."""
    return _build_profile_report(spark, data_dir).image_profile()


def stock_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock quantities beyond the box plot whiskers, as candidates for a recount."""
    return distributions.box_outliers(
        _build_profile_report(spark, data_dir).stocked(), "stock_qty"
    )


def image_dimension_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid product images by width and height, for a scatter plot."""
    return media.image_shapes(_build_profile_report(spark, data_dir).images())


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the seven raw tables."""
    sources = ParquetSources(spark, data_dir)
    raw_tables = {
        entity.source: sources.table(entity.source) for entity in ENTITIES.values()
    }
    return sketches.column_cardinality(raw_tables)


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of order amounts, prices, refunds and positive stock quantities."""
    report = _build_profile_report(spark, data_dir)
    return sketches.percentiles(
        report.money_columns() | {"stock_qty": report.stocked()}
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall order and active customer counts from persisted sketches."""
    sketch_table = BatchTable(spark, new_scratch_path(spark, "activity"))
    sketches.write_monthly_sketches(
        Silver.from_extracts(spark, data_dir)["orders"], sketch_table
    )
    return sketches.monthly_activity(sketch_table).unionByName(
        sketches.activity_between(sketch_table, "all")
    )


def _build_profile_report(spark: SparkSession, data_dir: str) -> ProfileReport:
    return ProfileReport(
        Silver.from_extracts(spark, data_dir), ParquetSources(spark, data_dir)
    )
