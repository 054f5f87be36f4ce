"""Tests that results stay correct after shuffle output is lost, as on executor failure."""

from collections import Counter

import pytest

from cartlake.operators.ranking import with_index
from cartlake.operators.skew import HotKeys

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_salted_join_does_not_drop_or_duplicate_rows_on_recompute(
    spark, collect_after_a_loss
):
    facts = spark.range(30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) k", "id % 7 x"
    )
    hot_keys = HotKeys.of(facts, "k")
    joined = hot_keys.join(facts, spark.range(30_000).toDF("k"), spread_by="x")
    assert hot_keys.slices
    assert collect_after_a_loss(joined) == Counter(map(tuple, facts.collect()))


def test_ranking_preserves_range_partition_bounds_on_recompute(
    spark, collect_after_a_loss
):
    indexed = with_index(
        spark.range(20_000, numPartitions=6).selectExpr("-id AS x"), ["x"], "n"
    )
    assert collect_after_a_loss(indexed) == Counter(
        (n - 19_999, n) for n in range(20_000)
    )
