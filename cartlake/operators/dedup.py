"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Keep the row with the lowest ``batch_id`` per key. Null is treated as a regular key value.

    Ties are broken by the remaining columns in schema order, ascending with nulls last, so the
    result does not depend on input order. Using an aggregate instead of a window allows map-side
    partial aggregation, so a hot key shuffles only one row per task.
    ``count_as`` names an optional column for each key's row count before deduplication.
    """
    return _deduplicate_by_key(
        df, keys, ["batch_id"] if "batch_id" in df.columns else [], count_as
    )


def deduplicate_keep_latest(
    df: DataFrame, keys: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Like ``deduplicate_keep_first``, but keep the highest ``batch_id`` (same tie-breaking)."""
    # Complementing each hex digit and appending a terminator that sorts after all of them
    # reverses the sort order of arbitrary strings.
    descending_key = (
        "translate(hex(batch_id), '0123456789ABCDEF', 'FEDCBA9876543210') || 'G'"
    )
    return _deduplicate_by_key(df, keys, [descending_key], count_as)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: list[str], count_as: str | None
) -> DataFrame:
    sort_exprs = order_by + [
        f"`{name}`" for name in df.columns if name not in (*keys, *order_by)
    ]
    fields = ", ".join(f"({expr}) IS NULL, {expr}" for expr in sort_exprs)
    deduplicated = df.groupBy(*keys).agg(
        F.expr(f"min(struct({fields})) AS _first"), F.expr("count(*) AS _copies")
    )
    columns = [
        f"`{name}`" if name in keys else f"_first.`{name}`" for name in df.columns
    ]
    return deduplicated.selectExpr(
        *columns, *([f"_copies AS `{count_as}`"] if count_as else [])
    )
