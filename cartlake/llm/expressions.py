"""Column expressions shared by the text operators."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def lower_ascii(text: Column, blanked: str = "") -> Column:
    """Lowercase ASCII letters only, so the result is independent of Unicode version and locale.

    Characters in ``blanked`` are replaced with spaces in the same pass.
    """
    spaces = " " * len(blanked)
    return F.translate(
        text, string.ascii_uppercase + blanked, string.ascii_lowercase + spaces
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if it is used in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but stop downstream filters from re-evaluating ``value``.

    The optimizer pushes predicates through projections, but not through a generator they depend on.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name."""
    name = temp_column_name("record")
    struct_df = with_pushdown_barrier(df, name, struct_col)
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )
