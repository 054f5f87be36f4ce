"""Tests for the cluster runtime helpers."""

from types import SimpleNamespace

import pytest

from cartlake import runtime


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (runtime.new_scratch_path(spark, "x") for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    sc = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    cores = spark.sparkContext.defaultParallelism
    repartitioned = runtime.ensure_parallelism(spark.range(0, 1000, 1, 1), "id")
    assert repartitioned.selectExpr("spark_partition_id()").distinct().count() == cores
    assert sorted(row.id for row in repartitioned.collect()) == list(range(1000))
    assert runtime.ensure_parallelism(spark.range(0), "id").isEmpty()

    prepartitioned = spark.range(0, 1000, 1, cores).selectExpr(
        "id", "raise_error('computed') AS costly"
    )
    assert runtime.ensure_parallelism(prepartitioned, "id") is prepartitioned


def test_failed_job_does_not_cancel_remaining_jobs(spark):
    results = []

    def job(divisor):
        results.append(1 / divisor)

    with pytest.raises(ZeroDivisionError):
        runtime.map_concurrently(spark, job, [0, 1, 2], workers=1)
    assert results == [1, 0.5]


def test_concurrent_jobs_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "data")
    try:
        assert runtime.map_concurrently(spark, sc.getLocalProperty, ["team"]) == [
            "data"
        ]
    finally:
        sc.setLocalProperty("team", None)
