"""Reference and current windows of the feature history for drift detection."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.ranking import range_partition_id, values_at_ranks

DateRange = tuple[date | None, date | None]


@dataclass(frozen=True)
class DriftWindows:
    """Feature rows with an ``is_reference`` flag, and the date range of each window."""

    rows: DataFrame
    reference: DateRange
    current: DateRange

    @classmethod
    def by_share(
        cls, features: DataFrame, reference_percent: int = 70
    ) -> "DriftWindows":
        """Use the first ``reference_percent`` of rows, by date and customer, as the reference.

        Row counts per date locate the split date. Only that date's customer ids are ranked,
        and the feature rows themselves are never shuffled.
        """
        daily_counts = sorted(features.groupBy("feature_date").count().collect())
        remaining = (
            sum(row_count for _, row_count in daily_counts) * reference_percent // 100
        )
        reference_days = []
        current_days = []
        is_reference = F.lit(True)
        for day, row_count in daily_counts:
            if remaining > 0:
                reference_days.append(day)
            if remaining < row_count:
                current_days.append(day)
            if 0 <= remaining < row_count:
                is_reference = _sorts_before(features, day, row_count, remaining)
            remaining -= row_count
        return cls(
            features.withColumn("is_reference", is_reference),
            _date_range(reference_days),
            _date_range(current_days),
        )

    @classmethod
    def by_dates(
        cls, features: DataFrame, reference: DateRange, current: DateRange
    ) -> "DriftWindows":
        """Build windows from two inclusive date ranges, e.g. the training period and last month."""
        if reference[0] <= current[1] and current[0] <= reference[1]:
            raise ValueError("The two windows overlap")
        in_reference, in_current = (
            F.col("feature_date").between(*w) for w in (reference, current)
        )
        df = features.filter(in_reference | in_current).withColumn(
            "is_reference", in_reference
        )
        return cls(df, reference, current)

    def assignments(self) -> DataFrame:
        """Return the window name, start date and end date for each feature row."""

        def value_by_window(reference: object, current: object) -> Column:
            return F.when(F.col("is_reference"), F.lit(reference)).otherwise(
                F.lit(current)
            )

        return self.rows.select(
            "customer_id",
            "feature_date",
            value_by_window("reference", "current").alias("window_name"),
            value_by_window(self.reference[0], self.current[0])
            .cast("date")
            .alias("window_start"),
            value_by_window(self.reference[1], self.current[1])
            .cast("date")
            .alias("window_end"),
        )


def _sorts_before(features: DataFrame, day: date, row_count: int, rank: int) -> Column:
    """Build a predicate for rows before the customer at ``rank`` on ``day``. Null ids sort last."""
    on_day = F.col("feature_date") == day
    customer_id = F.col("customer_id")
    ids = (
        features.filter(on_day)
        .selectExpr("0 AS group", "customer_id AS value")
        .dropna()
    )
    num_ranges = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = ids.withColumn(
        "bucket", range_partition_id(ids, ["value"], row_count, num_ranges)
    )
    [split_id] = values_at_ranks(bucketed, lambda _: [rank]).get(0, [None])
    before_split = F.lit(True) if split_id is None else customer_id < split_id
    return (F.col("feature_date") < day) | (
        on_day & customer_id.isNotNull() & before_split
    )


def _date_range(days: list[date]) -> DateRange:
    return min(days, default=None), max(days, default=None)
