"""Model registry that stores trained models together with their run artifacts."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cartlake.storage.snapshots import write_with_success_marker


@dataclass(frozen=True)
class ModelRun:
    """The artifact folder of one training run. Rerunning with the same id overwrites it."""

    spark: SparkSession
    folder: str
    model_name: str
    run_id: str

    @property
    def model_path(self) -> str:
        """Path of the saved pipeline, including any scaling stage."""
        return f"{self.folder}/model"

    def save_model(self, model: PipelineModel) -> None:
        """Save the model so that ``load_model`` restores it with identical scores."""
        model.write().overwrite().save(self.model_path)

    def load_model(self) -> PipelineModel:
        """Load the saved model."""
        return PipelineModel.load(self.model_path)

    def write(self, table: str, df: DataFrame) -> None:
        """Write an artifact table, such as ``metrics`` or ``importances``, to the run folder."""
        write_with_success_marker(df, f"{self.folder}/{table}")

    def read(self, table: str) -> DataFrame:
        """Read an artifact table from the run folder."""
        return self.spark.read.parquet(f"{self.folder}/{table}")


@dataclass(frozen=True)
class ModelRegistry:
    """A file-based registry of training runs, keyed by model name and run id."""

    spark: SparkSession
    folder: str

    def run(self, model_name: str, run_id: str) -> ModelRun:
        """Return a handle to the given run, whether or not it exists yet."""
        return ModelRun(
            self.spark, f"{self.folder}/{model_name}/{run_id}", model_name, run_id
        )

    def records(self) -> DataFrame:
        """Read the parameters and metrics of all runs, one row per run and held-out split."""
        return self.spark.read.parquet(f"{self.folder}/*/*/metrics")
