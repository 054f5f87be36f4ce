"""Z-score standardisation using training set statistics."""

from dataclasses import dataclass

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession

from cartlake.features.customer import FEATURES
from cartlake.runtime import create_small_dataframe

SCALED = [f"z_{name}" for name in FEATURES]


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and population standard deviation (set to 1 for constant features).

    Spark's ``StandardScaler`` divides by the sample standard deviation instead.
    """

    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Scaling":
        """Compute the scaling statistics from the training data only."""
        # Special-case constant features: floating-point error gives them a slightly positive
        # standard deviation and an inexact mean.
        stat_exprs = [
            f"if(min({name}) < max({name}), array(avg({name}), stddev_pop({name})), "
            f"array(nvl(min({name}), 0), 1d))"
            for name in FEATURES
        ]
        return cls(*zip(*train_df.selectExpr(*stat_exprs).first(), strict=True))

    def stage(self) -> SQLTransformer:
        """Build a pipeline stage that adds the ``SCALED`` columns and is saved with the model."""
        z_score_exprs = [
            f"({name} - double('{mean!r}')) / double('{stddev!r}') AS z_{name}"
            for name, mean, stddev in zip(
                FEATURES, self.means, self.deviations, strict=True
            )
        ]
        return SQLTransformer(
            statement=f"SELECT *, {', '.join(z_score_exprs)} FROM __THIS__"
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per feature."""
        rows = zip(FEATURES, self.means, self.deviations, strict=True)
        return create_small_dataframe(
            spark, rows, "feature string, mean double, deviation double"
        )

    def z_scores(self, df: DataFrame) -> DataFrame:
        """Return the raw and standardised values, unpivoted to one row per customer and feature."""
        structs = ", ".join(
            f"struct('{name}' AS feature, split, double({name}) AS raw_value, z_{name} AS z_value)"
            for name in FEATURES
        )
        return (
            self.stage()
            .transform(df)
            .selectExpr("customer_id", f"inline(array({structs}))")
        )
