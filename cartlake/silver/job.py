"""Bronze-to-silver job: clean all bronze data into a dated snapshot and run the quality gate."""

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.bronze.store import BATCH_ID, DELIVERIES, BronzeLayer, drop_lineage
from cartlake.operators.dedup import deduplicate_keep_first, deduplicate_keep_latest
from cartlake.runtime import map_concurrently, union_all
from cartlake.schemas import ENTITIES, SOURCE_SCHEMAS, Entity
from cartlake.silver.cleaners import CLEANERS, preserves_row_count
from cartlake.silver.gate import write_gate_report, build_gate_report
from cartlake.storage.snapshots import SnapshotStore

log = logging.getLogger(__name__)

REPORTS = "gate_reports"


def transform(
    bronze: BronzeLayer,
    silver: SnapshotStore,
    run_time: datetime,
    full_extracts: bool = False,
    tables: Iterable[str] = ENTITIES,
) -> DataFrame:
    """Clean, write and validate ``tables``, returning one gate report per table.

    A table that fails the gate is still written; the caller decides how to act on the report. A
    table missing from bronze raises an error after the other tables finish.

    Set ``full_extracts`` when every batch contains the whole table. ``deduplicate_entity`` then
    runs before cleaning and validation, and each report also includes ``dropped_rows``.
    """

    def clean_and_gate(name: str) -> DataFrame:
        entity, cleaner = ENTITIES[name], CLEANERS[name]
        raw_df = read_bronze_batches(bronze, entity)
        if full_extracts:
            raw_df = deduplicate_entity(raw_df, entity)
        baseline_df = (
            None if preserves_row_count(cleaner, unique_keys=full_extracts) else raw_df
        )
        return write_and_gate(
            name, baseline_df, cleaner(raw_df), entity.key, silver, run_time
        )

    return log_gate_failures(
        union_all(map_concurrently(bronze.spark, clean_and_gate, tables))
    )


def read_bronze_batches(bronze: BronzeLayer, entity: Entity) -> DataFrame:
    """Read all bronze batches of a table, with declared columns first and missing ones as nulls."""
    bronze_df = bronze.table(entity.name).read().withColumn("batch_id", F.col(BATCH_ID))
    schema = StructType.fromDDL(SOURCE_SCHEMAS[entity.source])
    missing_fields = [field for field in schema if field.name not in bronze_df.columns]
    aligned_df = bronze_df.withColumns(
        {f.name: F.lit(None).cast(f.dataType) for f in missing_fields}
    )
    return aligned_df.select(*dict.fromkeys([*schema.names, *bronze_df.columns]))


def deduplicate_entity(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate by primary key and record how many times each key was delivered.

    Keeps the latest record so that cancellations and stock recounts take effect, except for
    customers, which keep the earliest. Rows with a null key are duplicates only if they match on
    all columns other than batch and lineage metadata.
    """
    if entity.name == "customers":
        return deduplicate_keep_first(raw_df, [entity.key], DELIVERIES)
    content = F.struct(*drop_lineage(raw_df).drop("batch_id").columns)
    keyed_df = raw_df.withColumn("_content", F.when(F.isnull(entity.key), content))
    return deduplicate_keep_latest(keyed_df, [entity.key, "_content"], DELIVERIES).drop(
        "_content"
    )


def write_and_gate(
    name: str,
    raw_df: DataFrame | None,
    cleaned_df: DataFrame,
    primary_key: str,
    silver: SnapshotStore,
    run_time: datetime,
) -> DataFrame:
    """Write a table's daily snapshot, validate the written data and save the gate report.

    ``raw_df`` is recomputed to count its rows. It may be None if cleaning preserves every row.
    """
    silver.table(name).write(cleaned_df, run_time.date())
    snapshot_df = silver.read(name, run_time.date())
    report_df = build_gate_report(
        name, raw_df, snapshot_df, primary_key, totals=_dropped_rows(snapshot_df)
    )
    return write_gate_report(report_df, f"{silver.folder}/{REPORTS}", name, run_time)


def log_gate_failures(reports_df: DataFrame) -> DataFrame:
    """Log a warning for each gate failure and return the reports unchanged."""
    for failure in reports_df.filter("NOT passed").collect():
        log.warning(
            "Quality gate failed for %s: %s",
            failure.table_name,
            "; ".join(failure.issues),
        )
    return reports_df


def _dropped_rows(df: DataFrame) -> dict[str, Column]:
    return {"dropped_rows": F.col(DELIVERIES) - 1} if DELIVERIES in df.columns else {}
