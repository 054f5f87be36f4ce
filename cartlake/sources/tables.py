"""Readers for source tables stored as Parquet extracts."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from cartlake.schemas import SOURCE_SCHEMAS


class Sources(Protocol):
    """Interface for reading the tables defined in ``SOURCE_SCHEMAS``."""

    spark: SparkSession

    def table(self, name: str) -> DataFrame:
        """Read a source table with its declared schema."""


@dataclass(frozen=True)
class ParquetSources:
    """A folder with one ``<name>.parquet`` file or folder per source table."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a source table with its declared schema."""
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(
        self, name: str, max_bytes_per_trigger: int = 256 * 1024**3
    ) -> DataFrame:
        """Read a source table as a stream of existing and newly arriving files."""
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[name])
        # The streaming file source accepts a single file only if the path is a glob pattern.
        pattern = f"{self.folder}/{{{name}}}.parquet"
        return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(
            pattern
        )
