"""CSV and JSON exports for downstream systems."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.sources.delimited import CSV_OPTIONS

FILE_FORMATS = {
    # Set the line separator and quote all fields to preserve carriage returns inside values.
    "csv": {**CSV_OPTIONS, "lineSep": "\n", "quoteAll": "true"},
    "json": {"ignoreNullFields": "false"},
}


@dataclass(frozen=True)
class FileExport:
    """A UTF-8 export of one table, stored in ``<folder>/<table>/<format>``.

    JSON is newline-delimited. CSV has a header and cannot distinguish empty strings from nulls.
    """

    folder: str
    table: str
    file_format: str

    def write(self, df: DataFrame) -> None:
        """Export ``df``, overwriting any previous export of this table and format."""
        options = FILE_FORMATS[self.file_format]
        df.write.save(self.path, self.file_format, mode="overwrite", **options)

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the export with ``schema``, as a downstream consumer would."""
        options = FILE_FORMATS[self.file_format]
        return spark.read.load(self.path, self.file_format, schema, **options)

    @property
    def path(self) -> str:
        """The export's output directory."""
        return f"{self.folder}/{self.table}/{self.file_format}"
