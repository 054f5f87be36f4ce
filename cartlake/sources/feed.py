"""Result type for file parsers: accepted rows, plus rejected records with their reasons."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_REASON = "reject_reason"
REJECTED_LINE = "rejected_line"


@dataclass(frozen=True)
class Feed:
    """Accepted and rejected records, held in one DataFrame so a single parse can produce both.

    A record with a ``reject_reason`` represents an entire rejected file, or a single line if
    ``rejected_line`` is also set.
    """

    records: DataFrame

    @classmethod
    def of(cls, parsed_df: DataFrame) -> "Feed":
        """Create a ``Feed`` from parsed records, adding any missing reject columns as nulls."""
        missing_columns = [
            name
            for name in (REJECT_REASON, REJECTED_LINE)
            if name not in parsed_df.columns
        ]
        return cls(
            parsed_df.selectExpr(
                "*", *[f"string(NULL) AS {name}" for name in missing_columns]
            )
        )

    @property
    def rows(self) -> DataFrame:
        """The accepted rows, each with its ``file_path``."""
        return self.records.filter(f"{REJECT_REASON} IS NULL").drop(
            REJECT_REASON, REJECTED_LINE
        )

    @property
    def rejects(self) -> DataFrame:
        """The rejected files and lines."""
        rejected_df = self.records.filter(f"{REJECT_REASON} IS NOT NULL")
        return rejected_df.select("file_path", REJECT_REASON, REJECTED_LINE)


def path_matches(glob: str) -> Column:
    """Match ``file_path`` against a glob, where ``**`` spans directories and ``*`` does not."""
    pattern = re.escape(glob).replace(r"\*\*", ".*").replace(r"\*", "[^/]*")
    path = F.col("file_path")
    # Unlike the regex, the prefix filter is pushed down, so the scan skips other folders' content.
    return path.startswith(glob.partition("*")[0]) & path.rlike(rf"(?s)^{pattern}\z")
