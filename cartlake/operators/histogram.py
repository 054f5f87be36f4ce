"""Equal-width histograms over multiple measures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of ``measure`` (the column name) and ``value``."""
    numeric = df.selectExpr(
        *keep, *[f"double(`{name}`) AS `{name}`" for name in measures]
    )
    return numeric.unpivot(list(keep), list(measures), "measure", "value")


def histogram(
    values: DataFrame,
    bins: Mapping[str, int],
    conditions: Mapping[str, Column],
    reference: DataFrame | None = None,
) -> DataFrame:
    """Return one row per ``measure`` and 1-based ``bin`` with its edges, including empty bins.

    ``bins`` maps each measure to its number of bins, and ``conditions`` maps output column names
    to the predicates to count. Bins span the min to max ``value`` of ``reference`` (default:
    ``values``), padded by 0.5 on each side if these are equal. Each bin includes its lower edge,
    and the last also includes its upper edge. Out-of-range values are not binned, but still count
    towards the measure's ``<name>_total``.
    """
    ranges = _measure_ranges(values if reference is None else reference, bins)
    # Floating-point division can be off by one bin near an edge, so check against the edges.
    estimated_bin = """if(value BETWEEN low AND high,
                  least(try_cast(try_divide(value - low, width) AS int), bins - 1), NULL)"""
    corrected_bin = """CASE WHEN value < low + guess * width THEN guess
                      WHEN value < low + (guess + 1) * width OR guess + 1 = bins THEN guess + 1
                      ELSE guess + 2 END"""
    binned = (
        values.filter("value IS NOT NULL")
        .join(F.broadcast(ranges), "measure")
        .withColumn("guess", F.expr(estimated_bin))
        .withColumns({"bin": F.expr(corrected_bin), **conditions})
    )
    empty_bins = ranges.selectExpr("*", "explode(sequence(1, bins)) AS bin")
    bin_counts = (
        binned.unionByName(empty_bins, allowMissingColumns=True)
        .groupBy(*empty_bins.columns)
        .agg(*[F.count_if(name).alias(name) for name in conditions])
    )
    return bin_counts.selectExpr(
        "measure",
        "bin",
        "low + (bin - 1) * width AS lower_edge",
        "if(bin = bins, high, low + bin * width) AS upper_edge",
        *conditions,
        *[
            f"sum({name}) OVER (PARTITION BY measure) AS {name}_total"
            for name in conditions
        ],
    ).filter("bin IS NOT NULL")


def _measure_ranges(values: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Return ranges and bin widths. At most one row per ``bins`` entry, so safe to broadcast."""
    bins_by_measure = F.create_map(
        *[F.lit(part) for pair in bins.items() for part in pair]
    )
    return (
        values.filter(F.col("measure").isin(*bins) & F.col("value").isNotNull())
        .groupBy("measure")
        .agg(F.expr("min(value) AS lowest"), F.expr("max(value) AS highest"))
        .select(
            "measure",
            bins_by_measure[F.col("measure")].alias("bins"),
            F.expr("if(lowest = highest, lowest - 0.5, lowest) AS low"),
            F.expr("if(lowest = highest, highest + 0.5, highest) AS high"),
        )
        .withColumn("width", F.expr("(high - low) / bins"))
    )
