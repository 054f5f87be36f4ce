"""Readers for the two CSV feeds: supplier catalogues and promotions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.functions.text import null_if_marker, strip_whitespace, decode_utf8
from cartlake.schemas import SOURCE_SCHEMAS
from cartlake.sources.feed import REJECT_REASON, REJECTED_LINE, Feed, path_matches

CATALOGUE_FILES = "product_catalogue/*.csv"
CATALOGUE_FIELDS = ("product_id", "product_name", "price", "stock", "supplier")

# RFC 4180 quoting. By default, Spark escapes with backslashes and trims whitespace on write.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parse_catalogues(files_df: DataFrame) -> Feed:
    """Parse headerless, unquoted supplier catalogues that mix ``,`` and ``;`` delimiters.

    Short lines are padded with nulls. Lines with too many fields, usually caused by a comma in a
    supplier name, cannot be mapped to columns and are rejected.
    """
    lines = F.split(decode_utf8(F.col("file_bytes")), r"\r\n?|\n")
    fields_df = (
        files_df.filter(path_matches(CATALOGUE_FILES))
        .select("file_path", F.explode(lines).alias("line"))
        .filter(strip_whitespace(F.col("line")) != "")
        .withColumn("fields", F.split("line", "[,;]"))
    )
    has_extra_fields = F.size("fields") > len(CATALOGUE_FIELDS)
    return Feed.of(
        fields_df.select(
            "file_path",
            *[
                null_if_marker(F.get("fields", i)).alias(name)
                for i, name in enumerate(CATALOGUE_FIELDS)
            ],
            F.when(has_extra_fields, "too many fields").alias(REJECT_REASON),
            F.when(has_extra_fields, F.col("line")).alias(REJECTED_LINE),
        )
    )


def read_promotions(spark: SparkSession, path: str) -> DataFrame:
    """Read the promotions CSV by header, as strings to preserve values like ``15%`` and ``007``."""
    raw_df = spark.read.options(**CSV_OPTIONS).csv(path)
    columns = StructType.fromDDL(SOURCE_SCHEMAS["promotions"]).names
    return raw_df.select([null_if_marker(F.col(name)).alias(name) for name in columns])
