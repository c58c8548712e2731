"""Lookup joins below and above the broadcast threshold."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tastescope.operators.joins import LookupTable
from tests.support import NO_BROADCAST_CONF, get_physical_plan, settings

ROW_COUNT = 120_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have join key 7 and a third a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(ROW_COUNT, numPartitions=8).select(key.alias("key"))


@pytest.fixture
def names(spark):
    """Return a lookup DataFrame with two rows for each join key from 0 to 999."""
    return spark.range(2_000).select(
        (F.col("id") % 1_000).alias("key"), F.col("id").alias("name")
    )


def test_small_table_is_broadcast(skewed, names):
    plan = get_physical_plan(LookupTable(names, "key").attach(skewed))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_table_lookup_matches_standard_join(spark, skewed, names, how):
    with settings(spark, NO_BROADCAST_CONF):
        joined = LookupTable(names, "key").attach(skewed, how)
        expected = skewed.join(names, "key", how)
        assert "Broadcast" not in get_physical_plan(joined)
        assert joined.columns == expected.columns
        assert joined.exceptAll(expected).union(expected.exceptAll(joined)).isEmpty()


@pytest.mark.parametrize("screen", [None, "key"])
def test_hot_and_null_keys_are_distributed_across_partitions(
    spark, skewed, names, screen
):
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, NO_BROADCAST_CONF | shuffle_conf):
        joined = LookupTable(names, "key").attach(skewed, "left_anti", screen=screen)
        partition_sizes = joined.groupBy(F.spark_partition_id()).count()
        assert partition_sizes.agg(F.max("count")).first()[0] < ROW_COUNT / 8


def test_skew_detection_evaluates_expensive_key_field_only_if_cheap_field_is_hot(spark):
    def make_keyed_df(id_, expensive_col):
        key = F.struct(
            id_.cast("long").alias("id"), expensive_col.cast("long").alias("costly")
        )
        return spark.range(ROW_COUNT).select(key.alias("key"))

    error_col = F.raise_error("the costly part was read")
    with settings(spark, NO_BROADCAST_CONF):
        lookup = LookupTable(make_keyed_df(F.col("id"), F.lit(0)), "key", reread=True)
        lookup.attach(make_keyed_df(F.col("id"), error_col), screen="key.id")
        with pytest.raises(SparkRuntimeException, match="costly part"):
            lookup.attach(make_keyed_df(F.col("id") % 3, error_col), screen="key.id")
