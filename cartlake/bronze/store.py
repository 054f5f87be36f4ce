"""Bronze tables and the lineage columns added to every ingested row."""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.times import parse_batch_timestamp, utc_date
from cartlake.storage.batches import BatchTable

BATCH_ID = "_batch_id"
FILE_NAME = "_file_name"
LINEAGE = ("_source_system", "_ingest_ts", "_ingest_date", BATCH_ID, FILE_NAME)
# For full extracts, the number of bronze rows deduplicated into each silver row.
DELIVERIES = "_deliveries"


def format_batch_id(run_time: datetime) -> str:
    """Format a run time as a ``YYYYMMDD_HHMMSS`` batch id in UTC. Naive times are assumed UTC."""
    utc_time = run_time.astimezone(timezone.utc) if run_time.tzinfo else run_time
    return utc_time.strftime("%Y%m%d_%H%M%S")


def with_lineage(
    df: DataFrame, source_system: str, batch_id: Column, ingest_ts: Column | None = None
) -> DataFrame:
    """Add the source system, ingestion time and batch id lineage columns.

    ``ingest_ts`` defaults to the time in the batch id, so a retried batch gets the same lineage.
    """
    ingest_ts = parse_batch_timestamp(batch_id) if ingest_ts is None else ingest_ts
    lineage_df = df.withColumns(
        {"_source_system": F.lit(source_system), "_ingest_ts": ingest_ts}
    )
    return lineage_df.withColumns(
        {"_ingest_date": utc_date(F.col("_ingest_ts")), BATCH_ID: batch_id}
    )


def extract_with_lineage(extract: DataFrame, source_system: str) -> DataFrame:
    """Add lineage columns using the extract's own ``batch_id`` column, then drop that column."""
    return with_lineage(extract, source_system, F.col("batch_id")).drop("batch_id")


def drop_lineage(df: DataFrame) -> DataFrame:
    """Drop the lineage metadata, leaving only the business columns."""
    return df.drop(*LINEAGE, DELIVERIES)


@dataclass(frozen=True)
class BronzeLayer:
    """Access to the bronze tables stored under ``folder``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> BatchTable:
        """Return the table of ingested rows for one source."""
        return BatchTable(self.spark, f"{self.folder}/{name}", BATCH_ID)

    def rejects(self, name: str) -> BatchTable:
        """Return the table of files and lines rejected during ingestion into table ``name``."""
        return BatchTable(self.spark, f"{self.folder}/rejects/{name}", BATCH_ID)
