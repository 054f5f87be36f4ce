"""Key salting for skewed joins whose hot keys cannot be pre-aggregated."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"

# Limits for the approx_top_k sketch: max keys returned, and min and max items tracked.
_MOST_KEYS = 100_000
_FEWEST_WATCHED = 10_000
_MOST_WATCHED = 1_000_000
_MIN_ROWS_PER_SALT = 2_000


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of ``key``, with ``slices`` mapping each to its number of salt buckets.

    Salting only affects partitioning. Joins stay correct if a hot key is missed or misestimated.
    """

    key: str
    slices: dict

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "HotKeys":
        """Detect keys that exceed half a shuffle partition, using a single-pass top-k sketch."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # At most this many keys can each fill half a partition.
        max_keys = min(2 * num_partitions, _MOST_KEYS)
        max_tracked = min(max(10 * max_keys, _FEWEST_WATCHED), _MOST_WATCHED)
        # Merge sketches in shards, since a single task could not merge them all for a huge input.
        shard = F.spark_partition_id() % num_partitions
        sketches = (
            df.select(F.col(key).alias("item"), shard.alias("share"))
            .filter("item IS NOT NULL")
            .groupBy("share")
            .agg(
                F.expr("count(*) AS n"),
                F.expr(f"approx_top_k(item, {max_keys}, {max_tracked}) AS top"),
            )
        )
        # Use the null key as a sentinel for the total row count.
        counts = sketches.selectExpr(
            "inline(top || array(struct(NULL AS item, n AS count)))"
        )
        totals = counts.groupBy("item").agg(F.sum("count").alias("n"))
        top_counts = dict(totals.orderBy(F.desc("n")).limit(max_keys + 1).collect())
        rows_per_salt = max(
            top_counts.pop(None, 0) / (2 * num_partitions), _MIN_ROWS_PER_SALT
        )
        salt_counts = {
            item: math.ceil(n / rows_per_salt)
            for item, n in top_counts.items()
            if n > rows_per_salt
        }
        return cls(key, salt_counts)

    def spread(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt hashes ``spread_by`` and the input partition id, so even identical rows can be
        spread out. It is not random, so a retried task assigns the same salts.
        """
        salt = F.pmod(F.xxhash64(spread_by, F.spark_partition_id()), self.slice_count())
        return df.withColumn(SALT, salt.cast("int"))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's salt buckets; only hot keys are duplicated."""
        return df.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self.slice_count() - 1))
        )

    def join(self, facts: DataFrame, lookup: DataFrame, spread_by: str) -> DataFrame:
        """Inner-join on the key, salting hot keys in ``facts`` by the ``spread_by`` column."""
        if not self.slices:
            return facts.join(lookup, self.key)
        salted = self.spread(facts, spread_by)
        return salted.join(self.replicate(lookup), [self.key, SALT]).drop(SALT)

    def slice_count(self) -> Column:
        """Return the number of salt buckets for each row's key."""
        if not self.slices:
            return F.lit(1)
        salt_counts = F.create_map(
            *[F.lit(part) for pair in self.slices.items() for part in pair]
        )
        # Map lookups are linear scans, so guard with ``IN``, which Spark optimises to a hash set.
        key = F.col(self.key)
        return F.when(key.isin(list(self.slices)), salt_counts[key]).otherwise(1)
