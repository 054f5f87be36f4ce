"""Data quality gate: cleaned tables must have no null keys and retain a minimum share of rows."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.bronze.store import format_batch_id
from cartlake.functions.numbers import ratio_or_zero
from cartlake.functions.times import parse_batch_timestamp
from cartlake.runtime import map_concurrently, union_all
from cartlake.schemas import ENTITIES
from cartlake.silver.cleaners import CLEANERS
from cartlake.storage.batches import BatchTable

MIN_ROW_RATIO = 0.8


class QualityGateError(ValueError):
    """Raised when at least one table fails the quality gate."""


def build_gate_report(
    table_name: str,
    bronze_df: DataFrame | None,
    silver_df: DataFrame,
    primary_key: str,
    per: Sequence[str] = (),
    min_row_ratio: float = MIN_ROW_RATIO,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Check a cleaned table for null keys and row loss, optionally grouped by the ``per`` columns.

    ``bronze_df`` may be None only if cleaning maps rows one-to-one, in which case the silver count
    is used for both layers. ``totals`` maps output column names to expressions on ``silver_df``
    that are summed in the same aggregation.
    """
    totals = totals or {}
    tagged_df = silver_df.withColumns(totals).selectExpr(
        *per, *totals, "true AS cleaned", f"`{primary_key}` IS NULL AS null_key"
    )
    if bronze_df is None:
        tagged_df = tagged_df.withColumn("delivered", F.lit(True))
    else:
        tagged_df = union_all(
            [bronze_df.selectExpr(*per, "true AS delivered"), tagged_df]
        )
    counts_df = tagged_df.groupBy(*per).agg(
        F.expr("count_if(delivered) AS bronze_count"),
        F.expr("count_if(cleaned) AS silver_count"),
        F.expr("count_if(null_key) AS pk_nulls"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in totals],
    )
    row_ratio = ratio_or_zero("silver_count", "bronze_count")
    retained_percent = F.bround(
        ratio_or_zero(F.expr("100 * silver_count"), "bronze_count"), 1
    )
    null_key_msg = F.format_string(
        "CRITICAL: %s has %d nulls", F.lit(primary_key), "pk_nulls"
    )
    row_loss_msg = F.format_string(
        "CRITICAL: row count %d is only %.1f%% of bronze %d",
        "silver_count",
        retained_percent,
        "bronze_count",
    )
    issues = F.array_compact(
        F.array(
            F.when(F.expr("pk_nulls > 0"), null_key_msg),
            F.when(row_ratio < min_row_ratio, row_loss_msg),
        )
    )
    return counts_df.select(
        F.lit(table_name).alias("table_name"),
        *per,
        "bronze_count",
        "silver_count",
        F.bround(row_ratio, 4).alias("row_ratio"),
        "pk_nulls",
        (F.size(issues) == 0).alias("passed"),
        issues.alias("issues"),
        *totals,
    )


def require_passed(reports_df: DataFrame) -> None:
    """Raise ``QualityGateError`` listing the issues if any report failed."""
    failures = reports_df.filter("NOT passed").collect()
    if failures:
        raise QualityGateError(
            "; ".join(f"{f.table_name}: {f.issues}" for f in failures)
        )


def write_gate_report(
    report_df: DataFrame, folder: str, table_name: str, run_time: datetime
) -> DataFrame:
    """Write a gate report as timestamped JSON and return a DataFrame backed by those files."""
    run_id = format_batch_id(run_time)
    path = f"{folder}/{table_name}_{run_id}"
    report_df.withColumn("timestamp", parse_batch_timestamp(F.lit(run_id))).write.mode(
        "overwrite"
    ).json(path)
    return report_df.sparkSession.read.schema(report_df.schema).json(path)


def gate_batches(
    raw_tables: Mapping[str, DataFrame], folder: str, run_time: datetime
) -> DataFrame:
    """Clean the given tables and apply the quality gate to each batch independently.

    Passing batches are written to ``<folder>/published``; failing batches are written in full to
    ``<folder>/quarantine``. Returns the reports, which are also saved in ``<folder>/reports``.
    """
    spark = next(iter(raw_tables.values())).sparkSession

    def gate_table(name: str) -> DataFrame:
        entity, raw_df = ENTITIES[name], raw_tables[name]
        cleaned_df = CLEANERS[name](raw_df)
        report_df = build_gate_report(
            entity.source, raw_df, cleaned_df, entity.key, per=["batch_id"]
        )
        report_df = write_gate_report(report_df, f"{folder}/reports", name, run_time)
        results = report_df.select("batch_id", "passed").collect()
        passed_ids = {batch_id for batch_id, passed in results if passed}
        failed_ids = {batch_id for batch_id, passed in results if not passed}
        _write_to_zone(
            cleaned_df,
            passed_ids,
            failed_ids,
            BatchTable(spark, f"{folder}/published/{name}"),
        )
        _write_to_zone(
            cleaned_df,
            failed_ids,
            passed_ids,
            BatchTable(spark, f"{folder}/quarantine/{name}"),
        )
        return report_df

    return union_all(map_concurrently(spark, gate_table, raw_tables))


def _write_to_zone(
    df: DataFrame, ids_to_write: set[str], ids_to_clear: set[str], zone: BatchTable
) -> None:
    """Write a zone's batches and clear any existing batch whose gate result has changed."""
    if ids_to_write:
        zone.write_batches(df.filter(F.col("batch_id").isin(ids_to_write)))
    for batch_id in ids_to_clear.intersection(zone.batch_ids()):
        zone.write_batch(df.filter(F.lit(False)), batch_id)
