"""Append-only tables with one partition per ingested batch."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cartlake.runtime import map_concurrently, new_scratch_path, union_all
from cartlake.storage.folders import (
    MissingTableError,
    partition_folder,
    partition_values,
    remove,
)

_NO_FILES_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
# Maps each target type to the types that widen to it losslessly. Other mixes fall back to string.
_WIDER_TYPES = {
    "bigint": {"tinyint", "smallint", "int", "bigint"},
    "double": {"tinyint", "smallint", "int", "float", "double"},
}


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by batch ID. Rewriting a batch overwrites its partition."""

    spark: SparkSession
    path: str
    batch_column: str = "batch_id"

    def write_batch(self, df: DataFrame, batch_id: str) -> None:
        """Overwrite one batch partition with ``df``, even if ``df`` is empty."""
        df.drop(self.batch_column).write.mode("overwrite").parquet(
            self._folder(batch_id)
        )

    def write_batches(self, df: DataFrame) -> None:
        """Overwrite every batch partition present in ``df``, in one pass and without a shuffle."""
        writer = df.write.partitionBy(self.batch_column).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def batch_ids(self) -> list[str]:
        """Return the stored batch IDs in ascending order."""
        return partition_values(self.spark, self.path, self.batch_column)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all batches into one DataFrame.

        If ``schema`` is omitted, the batch schemas are merged by column name. A column whose type
        differs between batches is widened losslessly, falling back to string.
        """
        try:
            return self._read(self.path, schema).fillna("", [self.batch_column])
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
            return self._read_mixed_types()

    def read_batch(
        self, batch_id: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read one batch without listing or opening other partitions."""
        df = self._read(self._folder(batch_id), schema)
        return df.withColumn(self.batch_column, F.lit(batch_id))

    def read_batches(
        self, batch_ids: Sequence[str], schema: StructType | str
    ) -> DataFrame:
        """Read batches by path. Unlike a filter, this gives the planner their actual size."""
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids)).fillna(
            "", [self.batch_column]
        )

    def _read(self, path: str, schema: StructType | str | None) -> DataFrame:
        try:
            return self.spark.read.schema(schema or self._stored_schema(path)).parquet(
                path
            )
        except AnalysisException as error:
            if error.getCondition() not in _NO_FILES_ERRORS:
                raise
            raise MissingTableError(f"{path} has no files") from error

    def _read_mixed_types(self) -> DataFrame:
        """Read batches with conflicting column types, using one scan per distinct schema."""
        batch_ids = self.batch_ids()
        batches_by_ddl = defaultdict(list)
        types = defaultdict(set)
        schemas = map_concurrently(
            self.spark, self._stored_schema, map(self._folder, batch_ids)
        )
        for batch_id, schema in zip(batch_ids, schemas, strict=True):
            batches_by_ddl[schema.toDDL()].append(batch_id)
            for field in schema:
                types[field.name].add(field.dataType.simpleString())
        dfs = [
            self.read_batches(batches, ddl) for ddl, batches in batches_by_ddl.items()
        ]
        return union_all(
            df.withColumns(
                {c: df[f"`{c}`"].cast(_common_type(types[c])) for c in df.columns}
            )
            for df in dfs
        )

    def _stored_schema(self, path: str) -> StructType:
        """Infer the schema with a string batch column, so IDs like ``007`` don't become numbers."""
        stored_df = self.spark.read.option("mergeSchema", "true").parquet(path)
        return stored_df.drop(self.batch_column).schema.add(
            self.batch_column, StringType()
        )

    def _folder(self, batch_id: str) -> str:
        return partition_folder(self.path, self.batch_column, batch_id)


@contextmanager
def staged_by_batch(df: DataFrame) -> Iterator[BatchTable]:
    """Stage ``df`` in a temporary table for per-batch reads, and delete the table on exit."""
    staging_table = BatchTable(
        df.sparkSession, new_scratch_path(df.sparkSession, "backlog")
    )
    try:
        staging_table.write_batches(df)
        yield staging_table
    finally:
        remove(staging_table.spark, staging_table.path)


def _common_type(types: set[str]) -> str:
    if len(types) == 1:
        return min(types)
    return next(
        (wide for wide, narrow in _WIDER_TYPES.items() if types <= narrow), "string"
    )
