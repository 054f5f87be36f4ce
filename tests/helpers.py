"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.runtime import create_small_dataframe
from cartlake.schemas import ENTITIES, SOURCE_SCHEMAS
from cartlake.silver.cleaners import CLEANERS
from cartlake.silver.tables import Silver

BATCH_ID = "20240201_020000"
# Disable partition coalescing and auto-broadcast so small inputs are shuffled like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_raw_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow source table from partial rows. Omitted columns are null, except ``batch_id``."""
    schema = to_arrow_schema(StructType.fromDDL(SOURCE_SCHEMAS[name]))
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist([{"batch_id": BATCH_ID, **row} for row in rows], schema)


def make_raw_df(spark, name: str, *rows: dict) -> DataFrame:
    """Build a source DataFrame from partial rows, with the same defaults as ``make_raw_table``."""
    records = [
        tuple(row.values()) for row in make_raw_table(name, list(rows)).to_pylist()
    ]
    return create_small_dataframe(spark, records, SOURCE_SCHEMAS[name])


def make_silver(spark, **tables: list[dict]) -> Silver:
    """Build the silver layer from partial raw rows. Unspecified tables are empty."""
    return Silver(
        spark,
        lambda name: CLEANERS[name](
            make_raw_df(spark, ENTITIES[name].source, *tables.get(name, []))
        ),
    )


def write_sources(output_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables as Parquet and return the directory. Unspecified tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            make_raw_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps converted to naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _canonicalize_rows(
        zip(*[column.to_pylist() for column in table.columns], strict=True)
    )


def collect_column(df: DataFrame, column: str) -> list:
    """Collect one column's values, preserving row order."""
    return [
        _normalize_value(value) for value in df.select(column).toArrow()[0].to_pylist()
    ]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the source tables and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SOURCE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), _canonicalize_rows(result.fetchall())


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL query result."""
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        _canonicalize_rows(actual), _canonicalize_rows(expected), strict=True
    ):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def run_jobs_concurrently(
    request, spark, job: Callable, param_name: str
) -> Iterator[dict[str, Future]]:
    """Submit ``job`` for each selected test case in its own SparkSession. For module-scoped fixtures."""
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in tests if hasattr(item, "callspec")]
    values = dict.fromkeys(case[param_name] for case in cases if param_name in case)
    with ThreadPoolExecutor(4) as pool:
        yield {value: pool.submit(job, spark.newSession(), value) for value in values}


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return float(value) if isinstance(value, Decimal) else value


def _canonicalize_rows(rows) -> list[tuple]:
    def sort_key(value):
        if value is None or value != value:
            return (1 if value is None else 2, 0)
        return (0, round(value, 6) if isinstance(value, float) else value)

    normalized_rows = [tuple(map(_normalize_value, row)) for row in rows]
    return sorted(normalized_rows, key=lambda row: [sort_key(value) for value in row])
