"""Shared pytest fixtures."""

import contextlib
import os
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from cartlake.session import build_session
from tests.helpers import CLUSTER_LIKE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession in a time zone far from UTC, to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # The optimizing JIT and UI history aren't worth the cost for thousands of tiny queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.ui.retainedExecutions": "20",
            # Let concurrent sessions share the codegen cache.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The root directory of the sample datasets, one per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    """The path to the sample dataset with 1,000 customers."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    """The path to the sample dataset with 100 customers."""
    return str(data_root / "sf0.001")


@pytest.fixture
def like_a_cluster(spark):
    """Configure Spark to plan the test's queries as it would for large inputs."""
    for key, value in CLUSTER_LIKE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in CLUSTER_LIKE_CONF:
        spark.conf.unset(key)


@pytest.fixture
def collect_after_a_loss(spark):
    """Simulate output loss only in this test's shuffles, as older ones may be incomplete."""
    return partial(
        _collect_after_shuffle_loss, spark.sparkContext._jsc.sc().newShuffleId()
    )


def _collect_after_shuffle_loss(first_shuffle_id, df):
    """Collect ``df``, unregister one map output from each shuffle, and collect it again.

    Partial loss is the hard case, because recomputed output must be consistent with the rest.
    """
    df.collect()
    sc = df.sparkSession.sparkContext._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    block_manager_id = sc.env().blockManager().blockManagerId()
    remaining_outputs = []
    for shuffle_id in range(first_shuffle_id, sc.newShuffleId()):
        # Shuffles from completed auxiliary jobs may be cleaned up at any time.
        with contextlib.suppress(Py4JJavaError):
            if num_outputs := tracker.getNumAvailableOutputs(shuffle_id):
                tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
                remaining_outputs.append((shuffle_id, num_outputs - 1))
    assert all(
        tracker.getNumAvailableOutputs(shuffle_id) <= n
        for shuffle_id, n in remaining_outputs
    )
    row_counts = Counter(map(tuple, df.collect()))
    assert any(
        tracker.getNumAvailableOutputs(shuffle_id) > n
        for shuffle_id, n in remaining_outputs
    )
    return row_counts
