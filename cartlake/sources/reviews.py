"""Parser for customer reviews: one text file per review, with the keys in the file name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.text import file_name
from cartlake.sources.feed import REJECT_REASON, Feed, path_matches

REVIEW_FILES = "**.txt"


def parse_reviews(files_df: DataFrame) -> Feed:
    """Parse each ``<customer>_<product>_<date>.txt`` file into one row, with its text unchanged."""
    stem = F.replace(file_name(F.col("file_path")), F.lit(".txt"))
    reviews_df = files_df.filter(path_matches(REVIEW_FILES)).withColumn(
        "pieces", F.split(stem, "_")
    )
    return Feed.of(
        reviews_df.selectExpr(
            "file_path",
            "get(pieces, 0) AS customer_id",
            "get(pieces, 1) AS product_id",
            "get(pieces, 2) AS review_date",
            "file_text AS review_text",
            f"if(size(pieces) < 3, 'name lacks customer, product or date', NULL) {REJECT_REASON}",
        )
    )
