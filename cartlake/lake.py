"""Storage layout of the data lake's layers under its root directory."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from cartlake.bronze.store import BronzeLayer
from cartlake.churn.registry import ModelRegistry
from cartlake.runtime import new_scratch_path
from cartlake.storage.snapshots import DatedTable, SnapshotStore


@dataclass(frozen=True)
class Lake:
    """Data stores shared across jobs. ``root`` is any path that Spark can write to."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    @property
    def bronze(self) -> BronzeLayer:
        """Raw source rows, by batch."""
        return BronzeLayer(self.spark, f"{self.root}/bronze")

    @property
    def silver(self) -> SnapshotStore:
        """Cleaned tables, by run date."""
        return SnapshotStore(self.spark, f"{self.root}/silver")

    @property
    def gold(self) -> SnapshotStore:
        """KPI tables, by run date."""
        return SnapshotStore(self.spark, f"{self.root}/gold")

    @property
    def reports(self) -> SnapshotStore:
        """Exploratory data analysis tables, by run date."""
        return SnapshotStore(self.spark, f"{self.root}/reports")

    @property
    def feature_store(self) -> DatedTable:
        """Customer features, by as-of date."""
        return DatedTable(
            self.spark, f"{self.root}/features/feature_store", "feature_date"
        )

    @property
    def models(self) -> ModelRegistry:
        """Trained models and their run metadata."""
        return ModelRegistry(self.spark, f"{self.root}/models")

    @property
    def predictions(self) -> DatedTable:
        """Churn predictions, by prediction date."""
        return DatedTable(self.spark, f"{self.root}/predictions", "prediction_date")

    @property
    def metric_store(self) -> DatedTable:
        """Drift scores and model quality metrics, by evaluation date."""
        return DatedTable(
            self.spark, f"{self.root}/monitoring/metric_store", "evaluation_date"
        )

    @property
    def retraining_decisions(self) -> DatedTable:
        """Drift-based retraining decisions, by evaluation date."""
        return DatedTable(
            self.spark, f"{self.root}/monitoring/decisions", "evaluation_date"
        )
