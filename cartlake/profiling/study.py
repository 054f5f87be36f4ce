"""Exploratory data analysis report: defines which profiles run on which tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from cartlake.profiling import commerce, distributions, media, tables
from cartlake.runtime import map_concurrently, union_all
from cartlake.schemas import ENTITIES
from cartlake.silver.tables import Silver
from cartlake.sources.images import parse_images
from cartlake.sources.tables import Sources
from cartlake.storage.snapshots import SnapshotStore

RESULTS = (
    "profile_table_overview",
    "profile_stacked_null_rates",
    "profile_columns",
    "profile_histograms",
    "profile_value_counts",
    "stock_box_stats",
    "aov_by_segment_all_orders",
    "top_return_categories",
    "orders_per_customer",
    "amount_repeat_correlation",
    "profile_null_rates",
    "profile_duplicate_keys",
    "review_script_mix",
    "review_top_terms",
    "image_profile",
    "promo_order_comparison",
)

_CORE_TABLES = ("customers", "orders", "products")


@dataclass(frozen=True)
class ProfileReport:
    """Data profiling report. Each name in ``RESULTS`` is a method returning one figure's data."""

    silver: Silver
    sources: Sources

    def publish(self, report_store: SnapshotStore, run_date: date) -> DataFrame:
        """Write all results, overwriting the ``run_date`` snapshot, and return their row counts."""
        self.silver.require(*ENTITIES)

        def write_and_count(name: str) -> DataFrame:
            report_store.table(name).write(getattr(self, name)(), run_date)
            stored_df = report_store.read(name, run_date)
            return stored_df.selectExpr(
                f"'{name}' AS result_name", "count(*) AS row_count"
            )

        return union_all(map_concurrently(report_store.spark, write_and_count, RESULTS))

    def profile_table_overview(self) -> DataFrame:
        """Return row and column counts for the main tables."""
        main_tables = self._tables(*_CORE_TABLES, "inventory", "returns")
        return tables.overview(
            main_tables | {"clickstream": self.silver["clickstream_events"]}
        )

    def profile_stacked_null_rates(self) -> DataFrame:
        """Return the columns with the highest null rates in the union of the core tables."""
        return tables.stacked_null_rates(self._tables(*_CORE_TABLES))

    def profile_columns(self) -> DataFrame:
        """Return the data type, null rate and distinct count of each core table column."""
        return tables.column_profile(self._tables(*_CORE_TABLES))

    def profile_null_rates(self) -> DataFrame:
        """Return null rates for columns that still contain nulls after cleaning."""
        cleaned_tables = self._tables(*_CORE_TABLES, "inventory")
        return tables.null_rates(
            {name: df.drop("batch_id") for name, df in cleaned_tables.items()}
        )

    def profile_duplicate_keys(self) -> DataFrame:
        """Count the duplicate rows, by key, that remain in each core table after cleaning."""
        key_columns = {name: entity.key for name, entity in ENTITIES.items()}
        return tables.duplicate_keys(self._tables(*_CORE_TABLES), key_columns)

    def profile_histograms(self) -> DataFrame:
        """Return histograms of order amounts, prices and refunds."""
        bins = {"total_amount": 50, "price": 40, "refund_amount": 40}
        return distributions.histograms(self.money_columns(), bins)

    def profile_value_counts(self) -> DataFrame:
        """Return value counts for order status, customer segment and return reason."""
        table_by_column = {
            "status": "orders",
            "segment": "customers",
            "reason": "returns",
        }
        return distributions.value_counts(
            {c: self.silver[name] for c, name in table_by_column.items()}
        )

    def stock_box_stats(self) -> DataFrame:
        """Return box plot statistics for positive stock quantities."""
        return distributions.box_statistics(self.stocked(), "stock_qty")

    def aov_by_segment_all_orders(self) -> DataFrame:
        """Return the average order value per customer segment across all orders."""
        return commerce.mean_amount_by_segment(
            self.silver["orders"], self.silver["customers"]
        )

    def top_return_categories(self) -> DataFrame:
        """Find the product categories with the most returns."""
        inputs = self._tables("returns", "order_items", "products")
        return commerce.most_returned_categories(*inputs.values())

    def orders_per_customer(self) -> DataFrame:
        """Return the order count for each customer."""
        return commerce.order_counts(self.silver["customers"], self.silver["orders"])

    def amount_repeat_correlation(self) -> DataFrame:
        """Return the correlation between order amount and repeat purchasing."""
        return commerce.amount_and_repeat_correlation(self.silver["orders"])

    def promo_order_comparison(self) -> DataFrame:
        """Compare order values with and without a promotion."""
        return commerce.promotion_effect(self.silver["orders"])

    def review_script_mix(self) -> DataFrame:
        """Return the distribution of writing scripts in reviews, as a proxy for language."""
        return media.script_mix(self.sources.table("review_files"))

    def review_top_terms(self) -> DataFrame:
        """Return the most frequent terms in reviews."""
        return media.top_terms(self.sources.table("review_files"))

    def image_profile(self) -> DataFrame:
        """Summarise the validity and size of product images."""
        return media.image_distribution(self.images())

    def money_columns(self) -> dict[str, DataFrame]:
        """Map each monetary column name to the DataFrame that contains it."""
        table_by_column = {
            "total_amount": "orders",
            "price": "products",
            "refund_amount": "returns",
        }
        return {column: self.silver[name] for column, name in table_by_column.items()}

    def stocked(self) -> DataFrame:
        """Return inventory records with a positive stock quantity."""
        return self.silver["inventory"].filter("stock_qty > 0")

    def images(self) -> DataFrame:
        """Return product image metadata."""
        return parse_images(self.sources.table("image_files")).rows

    def _tables(self, *names: str) -> dict[str, DataFrame]:
        return {name: self.silver[name] for name in names}
