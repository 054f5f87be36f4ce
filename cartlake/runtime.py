"""Runtime helpers for Spark jobs that must tolerate executor loss."""

import atexit
import shutil
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.storage.folders import remove_at_exit

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8
# Broadcast threshold: this many keys with a few numeric columns fit easily in executor memory.
BROADCAST_ROWS = 500_000

_checkpoint_setup = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    sc = spark.sparkContext
    with _checkpoint_setup:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="cartlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def as_scratch_table(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back.

    Prefer this to ``materialize`` for large rows, as it adds compression and column pruning.
    The table is written to a unique directory that is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        path, compression="zstd"
    )
    remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the ``with`` block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, workers: int = CONCURRENT_JOBS
) -> list:
    """Apply ``func`` to each item in a thread pool so independent Spark jobs run concurrently.

    A failure does not cancel other items. Once all finish, the first error in item order is raised.
    """
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def ensure_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a small but compute-intensive input across all cores.

    Shuffles only if at least half the cores would otherwise be idle. The check reads no data
    columns and stops at the first row whose partition ID is at least half the core count.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    probe_df = df.select(F.spark_partition_id().alias("number")).where(
        F.col("number") >= parallelism // 2
    )
    return df.repartition(parallelism, partition_key) if probe_df.isEmpty() else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so reading it starts no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
