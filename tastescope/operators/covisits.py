"""Find related domains by visitor overlap.

Counting shared visitors generates all domain pairs per user, which blows up quadratically for bots
that visit most domains. Bots are therefore excluded from pair generation. Instead, each domain has
a bitmask of the bots that visit it, and two properties keep the result exact:

* The bots shared by two domains are given by the bitwise AND of their masks.
* Among domains with the same mask that share only bots with a given domain, those with the fewest
  visitors score highest. Only the first few per mask can therefore appear in any top-k result, and
  one pruned cosine search over those candidates covers all domains with a given mask.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastescope.operators.joins import LookupTable
from tastescope.operators.pairing import (
    ITEMS_PER_SLICE,
    both_directions,
    count_pairs,
    pairs_within,
    wide_users,
)
from tastescope.operators.ranking import top_overall, top_per_group
from tastescope.operators.vector_search import exact_matches
from tastescope.session import get_shuffle_partitions
from tastescope.sources.scratch import materialize

# The cost per visit is roughly the degree (domain count) for a regular user, and this factor times
# the bot count for a bot. The highest-degree users are treated as bots as long as that is cheaper.
BOT_COST = 4

# A domain is hot if its share of visits exceeds 1 / MAX_HOT_DOMAINS, so at most this many are hot.
MAX_HOT_DOMAINS = 1_000

# Cosine similarities of visitor sets are compared at full double precision.
EXACT_DECIMAL_PLACES = 15


def find_related_domains(
    user_counts: DataFrame, k: int = 10, domains_per_slice: int = ITEMS_PER_SLICE
) -> DataFrame:
    """Return ``(domain, rank, related, n_shared, metric)``; expects one row per ``(id, domain)``.

    The metric is the affinity of one domain to the other's visitors: the squared count of shared
    visitors, divided by the product of their visitor counts.
    """
    visits = materialize(user_counts.select("id", "domain"))
    high_degree_users = wide_users(visits, domains_per_slice)
    bots, n_bots = _find_bots(high_degree_users.table, BOT_COST * domains_per_slice)
    flagged_visits = visits.join(F.broadcast(bots), "id", "left")
    domains = LookupTable(_compute_domain_stats(flagged_visits, n_bots), "domain")

    non_bot_visits = domains.attach(flagged_visits.filter(F.col("robot").isNull()))
    # Key each pair by its less-visited domain, so a hot key is only paired with other hot domains.
    pairs = pairs_within(
        non_bot_visits.select("id", "code", "visitors", "mask"),
        high_degree_users,
        "code",
        "visitors",
    )
    candidates = _count_shared_visitors(pairs, n_bots, _is_hot(domains.table))
    if n_bots:
        # For a pair on both sides of the union, max picks the full count over the bot-only count.
        candidates = (
            top_per_group(candidates, ["code"], _overlap_sort_order(), k)
            .drop("rank")
            .unionByName(_top_pairs_by_shared_bots(domains.table, k))
            .groupBy("code", "other_code", "other_visitors")
            .agg(F.max("n_shared").alias("n_shared"))
        )
    ranked = top_per_group(candidates, ["code"], _overlap_sort_order(), k)
    domain_names = domains.table.selectExpr("code AS other_code", "domain AS related")
    named_pairs = LookupTable(domain_names, "other_code").attach(
        ranked.join(domains.table, "code")
    )
    n_shared = F.col("n_shared").cast("double")
    metric = (
        n_shared
        * n_shared
        / (F.col("visitors").cast("double") * F.col("other_visitors"))
    )
    return named_pairs.select(
        "domain", "rank", "related", "n_shared", metric.alias("metric")
    )


def _find_bots(high_degree_users: DataFrame, min_degree: int) -> tuple[DataFrame, int]:
    """Return ``(id, robot)`` rows, indexed from 0 by descending degree, and the bot count.

    The count is below the square root of total visits, which bounds the table and bitmask sizes.
    """
    candidates = high_degree_users.filter(F.col("degree") > min_degree)
    max_bots = math.isqrt((candidates.agg(F.sum("degree")).first()[0] or 0) // BOT_COST)
    ranked = top_overall(candidates, [F.desc("degree"), "id"], max_bots)
    bots = ranked.filter(F.col("degree") >= BOT_COST * F.col("rank"))
    return (
        bots.select("id", (F.col("rank") - 1).alias("robot")),
        max_bots and bots.count(),
    )


def _compute_domain_stats(flagged_visits: DataFrame, n_bots: int) -> DataFrame:
    """Compute each domain's visitor count, bots, bitmask and an integer ``code`` in name order."""
    domains = flagged_visits.groupBy("domain").agg(
        F.count("*").alias("visitors"),
        F.sort_array(F.collect_list("robot"), asc=False).alias("robots"),
    )
    mask = F.expr(
        f"transform(sequence(0, {n_bots // 64}), word -> aggregate("
        "filter(robots, robot -> robot div 64 = word), 0L, (bits, robot) -> bits | 1L << robot))"
    )
    encoded = domains.orderBy("domain").withColumn(
        "code", F.monotonically_increasing_id()
    )
    return encoded.withColumn("mask", mask)


def _is_hot(domains: DataFrame) -> Column:
    """Build the hot-domain predicate, capping the threshold at one partition's share of visits."""
    n_visits = domains.agg(F.sum("visitors")).first()[0] or 0
    return F.col("visitors") > n_visits // max(
        get_shuffle_partitions(domains.sparkSession), MAX_HOT_DOMAINS
    )


def _count_shared_visitors(pairs: DataFrame, n_bots: int, is_hot: Column) -> DataFrame:
    """Count shared visitors, bots included, for pairs sharing a non-bot; emit both directions."""

    def count_shared_bots(other_mask: Column) -> Column:
        bit_counts = F.zip_with(
            "mask", other_mask, lambda left, right: F.bit_count(left.bitwiseAND(right))
        )
        return (
            F.aggregate(bit_counts, F.lit(0), lambda acc, n: acc + n)
            if n_bots
            else F.lit(0)
        )

    with_bot_counts = pairs.withColumn(
        "robots", F.transform("other_mask", count_shared_bots)
    ).drop("mask", "other_mask")
    counts = count_pairs(
        with_bot_counts, "code", ["other_code", "other_visitors", "robots"], is_hot
    )
    pair_cols = ("code", "visitors", "other_code", "other_visitors")
    overlaps = counts.select(
        *pair_cols, (F.col("count") + F.col("robots")).alias("n_shared")
    )
    return both_directions(overlaps, "code", "visitors").drop("visitors")


def _top_pairs_by_shared_bots(domains: DataFrame, k: int) -> DataFrame:
    """Find each domain's top matches by bot overlap alone, searching once per distinct bitmask."""
    crawled_domains = domains.filter(F.size("robots") > 0)
    least_visited = materialize(
        top_per_group(crawled_domains, ["mask"], ["visitors", "code"], k + 1)
    )
    vectors = least_visited.selectExpr(
        "code AS id",
        "'' AS lang",
        "robots AS buckets",
        "array_repeat(1D, size(robots)) AS weights",
        "double(visitors) AS mass",
        "rank = 1 AS asks",
        "true AS answers",
    )
    matches = exact_matches(vectors, k + 1, places=EXACT_DECIMAL_PLACES)
    candidates = LookupTable(
        least_visited.selectExpr("code AS other", "visitors AS other_visitors"), "other"
    )
    n_shared = F.col("cosine_sim") * F.sqrt("visitors") * F.sqrt("other_visitors")
    queries = least_visited.selectExpr("code AS id", "visitors", "mask")
    matches_by_mask = candidates.attach(matches.join(queries, "id")).select(
        "mask",
        F.col("other").alias("other_code"),
        "other_visitors",
        F.round(n_shared).cast("bigint").alias("n_shared"),
    )
    pairs = LookupTable(matches_by_mask, "mask", reread=True).attach(
        crawled_domains.select("mask", "code")
    )
    return pairs.filter("code != other_code").drop("mask")


def _overlap_sort_order() -> list[Column]:
    """Sort by metric descending, then name. Separate integer and fractional parts preserve ties."""
    return [
        F.expr("n_shared * n_shared div other_visitors").desc(),
        F.expr("n_shared * n_shared % other_visitors / other_visitors").desc(),
        F.col("other_code"),
    ]
