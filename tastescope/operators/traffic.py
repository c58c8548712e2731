"""Traffic estimates from mergeable sketches, which stay small regardless of log size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastescope.operators.audience import Audience

# 2^14 HyperLogLog registers give a standard error of 0.8%; low cardinalities are nearly exact.
REACH_PRECISION = 14

# The count error of a frequent-items sketch tracking m items is at most this factor * total / m.
SKETCH_ERROR_FACTOR = 3.5

# Per-task sketches are first merged in this many groups, so no single task receives all of them.
MERGE_GROUPS = 256


def estimate_domain_reach(hits: DataFrame, audience: Audience) -> DataFrame:
    """Return each domain's exact hit count and approximate distinct user and member counts."""

    def approx_distinct(ids: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(ids, REACH_PRECISION))

    return (
        audience.flagged_counts(hits, "domain")
        .groupBy("domain")
        .agg(
            F.sum("n").alias("n_hits"),
            approx_distinct(F.col("id")).alias("n_users"),
            approx_distinct(F.when(F.col("autouser") == 1, F.col("id"))).alias(
                "n_members"
            ),
        )
    )


def find_heavy_hitter_domains(hits: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return ``(domain, n_hits, total)`` for domains with at least ``min_share`` of all hits.

    Runs in a single pass and shuffles only sketches. Domains below ``min_share / 2`` are never
    reported, and the error in ``n_hits`` is at most ``total * min_share / 4``.
    """
    max_error = min_share / 4
    max_items_tracked = math.ceil(SKETCH_ERROR_FACTOR / max_error)
    partial_sketches = (
        hits.withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(domain, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant so that an empty log, which has no sketch to read, produces no rows.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    most_frequent = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    estimates = merged.select(
        F.inline(most_frequent).alias("domain", "n_hits"), "total"
    )
    return estimates.filter(F.col("n_hits") >= (min_share - max_error) * F.col("total"))
