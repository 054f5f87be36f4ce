"""Named queries for file exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.runtime import map_concurrently, new_scratch_path, union_all
from cartlake.sources.exports import FILE_FORMATS, FileExport
from cartlake.sources.tables import ParquetSources


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export order returns as CSV and JSON, then read both exports back and return their union."""
    returns_df = ParquetSources(spark, data_dir).table("order_returns")
    folder = new_scratch_path(spark, "exports")

    def export_and_read(file_format: str) -> DataFrame:
        export = FileExport(folder, "order_returns", file_format)
        export.write(returns_df)
        exported_df = export.read(spark, returns_df.schema)
        return exported_df.select(F.lit(file_format).alias("file_format"), "*")

    return union_all(map_concurrently(spark, export_and_read, FILE_FORMATS))
