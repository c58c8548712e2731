"""Global ranking without shuffling all rows to a single partition."""

import pytest
from pyspark.sql import functions as F

from tastescope.operators.ranking import with_global_rank
from tests.support import get_physical_plan, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("k", [None, 1, 2_500, 10_000])
def test_ranks_are_consecutive_across_range_partitions_and_ties(spark, k):
    df = spark.range(6_000).withColumn("is_common", F.col("id") % 100 == 0)
    with settings(spark, NO_COALESCE_CONF):
        ranked = with_global_rank(df, [F.desc("is_common"), "id"], k)
    expected = sorted(range(6_000), key=lambda id_: id_ % 100 != 0)[:k]
    assert sorted((row.rank, row.id) for row in ranked.collect()) == list(
        enumerate(expected, 1)
    )
    assert len(ranked.inputFiles()) > 1 and "SinglePartition" not in get_physical_plan(
        ranked
    )


def test_empty_input(spark):
    ranked = with_global_rank(spark.range(0), ["id"])
    assert (ranked.dtypes, ranked.collect()) == (
        [("id", "bigint"), ("rank", "int")],
        [],
    )
