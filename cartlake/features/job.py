"""The feature job: write one snapshot of customer features per feature date."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.features.customer import (
    FEATURE_INPUTS,
    FEATURES,
    LABEL,
    build_customer_features,
)
from cartlake.runtime import map_concurrently, materialize
from cartlake.silver.tables import Silver
from cartlake.storage.snapshots import DatedTable

log = logging.getLogger(__name__)

CREATED_TS = "_created_ts"


@dataclass(frozen=True)
class SnapshotReport:
    """Data quality metrics for a stored snapshot."""

    rows: int
    churn_rate: float | None
    null_counts: dict[str, int]


def build_snapshot(
    silver: Silver, store: DatedTable, feature_date: date
) -> SnapshotReport:
    """Overwrite only the snapshot for ``feature_date`` and return its data quality metrics."""
    store.write(_build_timestamped_features(silver, [feature_date]), feature_date)
    columns = (*FEATURES, LABEL)
    row_count, churn_rate, *null_counts = (
        store.read(feature_date)
        .selectExpr(
            "count(*)",
            f"avg({LABEL})",
            *[f"count_if({name} IS NULL)" for name in columns],
        )
        .first()
    )
    report = SnapshotReport(
        row_count, churn_rate, dict(zip(columns, null_counts, strict=True))
    )
    log.info("Features of %s: %s", feature_date, report)
    return report


def backfill(
    silver: Silver,
    store: DatedTable,
    feature_dates: Sequence[date],
    only_missing: bool = False,
    dates_per_pass: int = 6,
) -> list[date]:
    """Backfill snapshots, computing up to ``dates_per_pass`` dates per pass over the fact tables.

    Other dates are left unchanged. Use ``only_missing`` to resume an interrupted backfill. Returns
    the dates that were written.
    """
    pending_dates = sorted(
        set(feature_dates) - set(store.days() if only_missing else ())
    )
    for start in range(0, len(pending_dates), dates_per_pass):
        _write_snapshots(silver, store, pending_dates[start : start + dates_per_pass])
    return pending_dates


def _write_snapshots(silver: Silver, store: DatedTable, dates: list[date]) -> None:
    features = materialize(_build_timestamped_features(silver, dates))

    def write_snapshot(feature_date: date) -> None:
        store.write(
            features.filter(F.col("feature_date") == feature_date), feature_date
        )

    map_concurrently(store.spark, write_snapshot, dates)


def _build_timestamped_features(silver: Silver, dates: Sequence[date]) -> DataFrame:
    silver.require(*FEATURE_INPUTS)
    return build_customer_features(silver, dates).withColumn(
        CREATED_TS, F.current_timestamp()
    )
