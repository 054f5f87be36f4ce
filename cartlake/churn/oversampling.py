"""Synthetic minority oversampling (SMOTE; Chawla et al., 2002) with exact nearest neighbours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.defaults import SEED
from cartlake.features.customer import FEATURES, KEY_COLUMNS, LABEL
from cartlake.operators.neighbours import nearest_neighbours
from cartlake.operators.ranking import with_index

# Broadcast threshold for neighbour pairs. Above it, a shuffle join is used, which is not skewed
# because the samples are spread evenly across the pairs.
_MAX_BROADCAST_PAIRS = 100_000


def balance_classes(train_df: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    """Add synthetic minority rows to the training data until both classes are the same size.

    Each synthetic row is interpolated at fraction ``gap`` between a minority customer and one of
    their ``k`` nearest minority neighbours. The customer, neighbour and gap are chosen by hashing
    the seed and the row index, so task retries are deterministic.
    """
    original_df = train_df.selectExpr(
        "customer_id",
        "false AS is_synthetic",
        "string(NULL) AS neighbour_id",
        "double(NULL) AS gap",
        LABEL,
        *[f"double({name}) AS {name}" for name in FEATURES],
    )
    class_counts = {0: 0, 1: 0} | dict(train_df.groupBy(LABEL).count().collect())
    minority, majority = sorted(class_counts, key=class_counts.get)
    if class_counts[minority] < 2 or class_counts[minority] == class_counts[majority]:
        return original_df

    vector_expr = (
        f"array({', '.join(f'double({name})' for name in FEATURES)}) AS vector"
    )
    minority_df = train_df.filter(F.col(LABEL) == minority).selectExpr(
        *KEY_COLUMNS, vector_expr
    )
    num_neighbours = min(k, class_counts[minority] - 1)
    pairs_df = nearest_neighbours(
        with_index(minority_df, KEY_COLUMNS, "id"), num_neighbours
    ).selectExpr("*", "point.id")
    if class_counts[minority] * num_neighbours <= _MAX_BROADCAST_PAIRS:
        pairs_df = F.broadcast(pairs_df)

    def seeded_randint(salt: str, upper_bound: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "id"), F.lit(upper_bound))

    samples_df = train_df.sparkSession.range(
        class_counts[majority] - class_counts[minority]
    ).select(
        seeded_randint("customer", class_counts[minority]).alias("id"),
        (seeded_randint("neighbour", num_neighbours) + 1).alias("rank"),
        (seeded_randint("gap", 2**53) / 2**53).alias("gap"),
    )
    synthetic_df = samples_df.join(pairs_df, ["id", "rank"]).selectExpr(
        "point.customer_id",
        "true AS is_synthetic",
        "neighbour.customer_id AS neighbour_id",
        "gap",
        f"{minority} AS {LABEL}",
        *[
            f"point.vector[{i}] + gap * (neighbour.vector[{i}] - point.vector[{i}]) AS {name}"
            for i, name in enumerate(FEATURES)
        ],
    )
    return original_df.unionByName(synthetic_df)
