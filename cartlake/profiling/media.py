"""Profiling of review text and product images."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import percent
from cartlake.operators.histogram import histogram, unpivot_measures
from cartlake.operators.ranking import top_k
from cartlake.runtime import materialize, create_small_dataframe, union_all
from cartlake.sources.feed import path_matches
from cartlake.sources.reviews import REVIEW_FILES

# Common English words excluded from term counts.
STOP_WORDS = tuple(
    "an and are as at but for in is it my of on so that the this to was with".split()
)


def script_mix(review_files: DataFrame) -> DataFrame:
    """Count reviews per language, inferred from Devanagari and accented Latin characters."""
    text = F.col("file_text")
    language = (
        F.when(text.rlike(r"[\u0900-\u097f]"), "Hindi")
        .when(text.rlike(r"[\u0080-\u00ff]"), "French/Latin")
        .otherwise("English")
    )
    reviews = review_files.filter(path_matches(REVIEW_FILES))
    return reviews.groupBy(language.alias("language")).agg(
        F.expr("count(*) AS review_count")
    )


def top_terms(
    review_files: DataFrame, k: int = 80, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return the ``k`` most frequent terms, excluding stop words, numbers and single characters."""
    tokens = F.regexp_extract_all("file_text", F.lit(r"[\p{L}\p{N}_]+"), 0)
    # Count raw tokens first so that each is normalised once rather than once per occurrence.
    token_counts = (
        review_files.filter(path_matches(REVIEW_FILES))
        .select(F.explode_outer(tokens).alias("spelling"))
        .groupBy("spelling")
        .count()
    )
    normalised = F.lower(F.regexp_replace("spelling", r"[\x{10000}-\x{10FFFF}]", ""))
    term = F.col("term")
    is_valid_term = (
        (F.length(term) > 1) & ~term.rlike(r"^\p{Nd}+\z") & ~term.isin(*stop_words)
    )
    term_counts = (
        token_counts.withColumn("term", normalised)
        .groupBy("term")
        .agg(F.sum(F.when(is_valid_term, F.col("count"))).alias("occurrences"))
    )
    return top_k(term_counts.filter("occurrences > 0"), k, "occurrences", "term")


def image_distribution(images: DataFrame, bins: int = 20) -> DataFrame:
    """Count valid and corrupt images, and compute width and height histograms."""
    metadata = materialize(images.select("width", "height", "is_corrupt"))
    total_count, corrupt_count = metadata.selectExpr(
        "count(*)", "count_if(is_corrupt)"
    ).first()
    status_counts = create_small_dataframe(
        images.sparkSession,
        [("valid", 0, total_count - corrupt_count), ("corrupt", 0, corrupt_count)],
        "measure string, bin int, image_count bigint",
    )
    size_bins = {"width": bins, "height": bins}
    binned = histogram(
        unpivot_measures(metadata, list(size_bins)),
        size_bins,
        {"image_count": F.lit(True)},
    )
    return union_all([binned.drop("image_count_total"), status_counts]).withColumn(
        "pct", percent(F.col("image_count"), F.lit(total_count))
    )


def image_shapes(images: DataFrame) -> DataFrame:
    """Count valid images by width and height."""
    counts = images.groupBy("width", "height").agg(
        F.expr("count_if(NOT is_corrupt) AS image_count")
    )
    return counts.filter("image_count > 0")
