"""Exact running totals, ranks and quantiles over groups of any size.

A window over a whole group sorts that group in a single task. Instead, these operators
range-partition the rows on sampled boundaries, sum each range independently, and compute offsets
from a prefix sum of the range totals. The rows themselves are shuffled once.
"""

from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.runtime import BROADCAST_ROWS, materialize, create_small_dataframe

_SAMPLES_PER_RANGE = 40


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weights: Sequence[str],
) -> DataFrame:
    """Add ``<weight>_before`` (exclusive running total) and ``<weight>_total`` for each group.

    ``order_by`` should be unique within a group; aggregate duplicate values into counts first.
    """
    materialized = materialize(df.withColumn("_group", F.struct(F.lit(0), *group_by)))
    # Use one range per input partition, since those are already sized to fit a task.
    num_ranges = materialized.rdd.getNumPartitions()
    range_id = F.lit(0)
    can_broadcast = False
    if num_ranges > 1:
        group_count = (
            F.approx_count_distinct(F.hash("_group"), 0.2) if group_by else F.lit(1)
        )
        row_count, num_groups = materialized.agg(F.count("*"), group_count).first()
        range_id = range_partition_id(
            materialized, [*group_by, *order_by], row_count, num_ranges
        )
        can_broadcast = num_groups + num_ranges <= BROADCAST_ROWS
    ranged = materialized.withColumn("_range", range_id)
    range_sums = ranged.groupBy("_group", "_range").agg(
        *[F.sum(w).alias(w) for w in weights]
    )
    offsets = range_sums.selectExpr(
        "_group",
        "_range",
        *[
            f"sum({w}) OVER (PARTITION BY _group ORDER BY _range) - {w} {w}_before"
            for w in weights
        ],
        *[f"sum({w}) OVER (PARTITION BY _group) {w}_total" for w in weights],
    )
    range_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Ranges are ordered by group, so there is one offset row per group plus one per boundary.
    if can_broadcast:
        offsets = F.broadcast(offsets)
    local_sums = {
        f"_{w}_local": F.sum(w).over(range_window) - F.col(w) for w in weights
    }
    global_sums = {
        f"{w}_before": F.col(f"{w}_before") + F.col(f"_{w}_local") for w in weights
    }
    result = (
        ranged.withColumns(local_sums)
        .join(offsets, ["_group", "_range"])
        .withColumns(global_sums)
    )
    return result.drop("_group", "_range", *local_sums)


def with_index(df: DataFrame, order_by: Sequence[str], index_col: str) -> DataFrame:
    """Add a consecutive 0-based row index."""
    indexed = with_running_totals(
        df.withColumn("_one", F.lit(1)), [], order_by, ["_one"]
    )
    return indexed.select(*df.columns, F.col("_one_before").alias(index_col))


def ranked_values(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``n_before`` and ``n_total`` per group and distinct non-null ``value``."""
    counts = (
        df.filter("value IS NOT NULL")
        .groupBy(*group_by, "value")
        .agg(F.expr("count(*) AS n"))
    )
    return with_running_totals(counts, group_by, ["value"], ["n"])


def value_at(rank: Column) -> Column:
    """Aggregate ``ranked_values`` to the value at a 0-based rank, or null if past the end."""
    return F.min(F.when(F.expr("n_before + n") > rank, F.col("value")))


def values_at_ranks(
    df: DataFrame, get_ranks: Callable[[int], Sequence[int]]
) -> dict[int, list]:
    """Collect a few order statistics for a small number of groups, without a full sort.

    ``df`` must have an integer ``group``, a ``value``, and an integer ``bucket`` that is
    non-decreasing in ``value``. ``get_ranks`` maps a group's size to the 0-based ranks to fetch;
    a rank past the end yields ``None``. Row counts locate the buckets containing those ranks, and
    only those buckets are sorted.
    """
    counts = sorted(df.groupBy("group", "bucket").count().collect())
    targets = {}
    for group, group_counts in groupby(counts, lambda row: row.group):
        _, buckets, sizes = zip(*group_counts, strict=True)
        offsets = [0, *accumulate(sizes[:-1])]
        bucket_ranks = [
            (bisect_right(offsets, rank) - 1, rank) for rank in get_ranks(sum(sizes))
        ]
        targets[group] = [
            (group, buckets[i], rank - offsets[i]) for i, rank in bucket_ranks
        ]
    targets_df = create_small_dataframe(
        df.sparkSession,
        sum(targets.values(), []),
        "group long, bucket long, place long",
    )
    matches = (
        df.join(F.broadcast(targets_df), ["group", "bucket"], "semi")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY group, bucket ORDER BY value) - 1 place",
        )
        .filter(
            F.col("place").isin(
                [index for keys in targets.values() for *_, index in keys]
            )
        )
    )
    values = {
        (row.group, row.bucket, row.place): row.value for row in matches.collect()
    }
    return {group: [values.get(key) for key in keys] for group, keys in targets.items()}


def quantile(probability: float) -> Column:
    """Aggregate ``ranked_values`` to an exact quantile, using linear interpolation."""
    position = F.expr("n_total - 1") * probability
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position % 1)


def quantiles(probabilities: Mapping[str, float]) -> list[Column]:
    """Build one ``quantile`` aggregate per entry, aliased to its key."""
    return [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]


def top_k(df: DataFrame, k: int, score_col: str, label_col: str) -> DataFrame:
    """Return the top ``k`` rows by score with a 1-based ``position``; lower labels win ties."""
    order_by = [F.desc_nulls_last(score_col), F.asc_nulls_last(label_col)]
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )


def range_partition_id(
    df: DataFrame, columns: Sequence[str], row_count: int, num_ranges: int
) -> Column:
    """Return a range id that is non-decreasing in ``columns`` and splits rows roughly evenly.

    The boundaries come from a fixed-size sample and are embedded in the query plan, so the
    assignment is deterministic across task retries. The boundaries do not affect the totals.
    """
    key = F.struct(*columns)
    fraction = min(num_ranges * _SAMPLES_PER_RANGE / max(row_count, 1), 1.0)
    sampled_keys = F.sort_array(F.collect_list(key))
    split_keys = F.filter(
        sampled_keys, lambda _, index: (index + 1) % _SAMPLES_PER_RANGE == 0
    )
    bounds_json, num_bounds = (
        df.sample(fraction, seed=0)
        .agg(F.to_json(split_keys), F.size(split_keys))
        .first()
    )
    bounds_type = f"array<struct<{df.select(*columns).schema.toNullable().toDDL()}>>"
    bounds = F.sort_array(F.from_json(F.lit(bounds_json), bounds_type))
    steps = [2**n for n in reversed(range(max(num_bounds, 1).bit_length()))]

    def bisect(acc: Column, step: Column) -> Column:
        return F.when(F.get(bounds, acc + step - 1) < key, acc + step).otherwise(acc)

    return F.aggregate(F.lit(steps), F.lit(0), bisect)
