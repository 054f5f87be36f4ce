"""Named query for an end-to-end pipeline run."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.defaults import FEATURE_DATE, RUN_TIME
from cartlake.lake import Lake
from cartlake.sources.tables import ParquetSources
