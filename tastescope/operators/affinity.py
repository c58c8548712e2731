"""Affinity: how characteristic a domain is of an audience.

Given ``n`` hits on a domain, ``a`` of them from the audience, and ``A`` total audience hits, the
metric is ``(a / n) * (a / A)``: the audience's share of the domain times the domain's share of the
audience. ``A`` is constant within a ranking, so rankings compare ``a^2 / n`` in exact arithmetic.

Functions that take ``counts`` scan it twice, for the total and the rows; pass a materialized table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from tastescope.functions.numbers import WIDE_INTEGER, square_and_divide
from tastescope.functions.text import lower
from tastescope.functions.urls import percent_decode
from tastescope.operators.audience import Audience
from tastescope.operators.joins import LookupTable
from tastescope.operators.ranking import top_overall, top_per_group
from tastescope.sources.scratch import materialize

TOP_DOMAINS = 200


def count_audience_hits(
    hits: DataFrame, audience: Audience, *group_cols: str
) -> DataFrame:
    """Count total hits ``n`` and member hits ``a`` by ``group_cols`` and domain."""
    return _sum_hits(audience.flagged_counts(hits, *group_cols, "domain"), *group_cols)


def merge_domain_variants(counts: DataFrame) -> DataFrame:
    """Sum the counts of domains that differ only in case or percent-encoding."""
    canonical = lower(percent_decode(F.col("domain"))).alias("domain")
    return counts.groupBy(canonical).agg(F.sum("n").alias("n"), F.sum("a").alias("a"))


def with_total(counts: DataFrame) -> DataFrame:
    """Add ``total``, the audience's hit count across all domains."""
    return counts.withColumn("total", _total_audience_hits(counts))


def with_affinity(counts: DataFrame) -> DataFrame:
    """Add the affinity ``metric`` to every domain."""
    return with_total(counts).withColumn("metric", affinity_metric()).drop("total")


def rank_domains(
    counts: DataFrame, k: int = TOP_DOMAINS, total: Column | None = None
) -> DataFrame:
    """Return the top ``k`` domains by affinity as ``(rank, domain, n, a, metric)``."""
    top_domains = top_overall(counts, affinity_sort_order(), k)
    top_domains = top_domains.withColumn(
        "total", _total_audience_hits(counts) if total is None else total
    )
    return top_domains.select(
        "rank", "domain", "n", "a", affinity_metric().alias("metric")
    )


def rank_domains_within(
    counts: DataFrame, group_col: str, k: int = TOP_DOMAINS
) -> DataFrame:
    """Rank domains as in ``rank_domains`` per ``group_col`` value, using each group's total."""
    totals = counts.groupBy(group_col).agg(F.sum("a").alias("total"))
    top_domains = top_per_group(counts, [group_col], affinity_sort_order(), k).join(
        totals, group_col
    )
    return top_domains.select(
        group_col, "rank", "domain", "n", "a", affinity_metric().alias("metric")
    )


def decode_ranking_domains(ranking: DataFrame) -> DataFrame:
    """Return ``(rank, domain, metric)`` with the domains percent-decoded."""
    return ranking.select(
        "rank", percent_decode(F.col("domain")).alias("domain"), "metric"
    )


def rank_by_users(
    user_counts: DataFrame, audience: Audience, k: int = TOP_DOMAINS
) -> DataFrame:
    """Rank domains using distinct users instead of hits; expects one row per ``(id, domain)``."""
    visitors = materialize(audience.flag(user_counts.select("id", "domain")))
    counts = _sum_hits(visitors.withColumn("n", F.lit(1)))
    n_active_members = (
        visitors.filter(F.col("autouser") == 1).agg(F.count_distinct("id")).scalar()
    )
    return rank_domains(counts, k, n_active_members).withColumnsRenamed(
        {"n": "n_users", "a": "n_members"}
    )


def rank_by_segment(
    visits: DataFrame, segment_col: str, k: int = TOP_DOMAINS
) -> DataFrame:
    """Treat each value of ``segment_col`` as an audience and rank the domains it visited."""
    segment_counts = materialize(
        visits.groupBy(segment_col, "domain").agg(F.count("*").alias("a"))
    )
    domain_totals = segment_counts.groupBy("domain").agg(F.sum("a").alias("n"))
    return rank_domains_within(
        segment_counts.join(domain_totals, "domain"), segment_col, k
    )


def count_weighted_hits(hits: DataFrame, weight: Column) -> DataFrame:
    """Return hit count ``n`` and total weight ``a`` per domain; integer weights sum exactly."""
    weighted = hits.select("domain", weight.alias("weight"))
    is_integer = isinstance(weighted.schema["weight"].dataType, IntegralType)
    widened_weight = F.col("weight").cast(WIDE_INTEGER if is_integer else "double")
    return weighted.groupBy("domain").agg(
        F.count("*").alias("n"), F.sum(widened_weight).alias("a")
    )


def rank_weighted(counts: DataFrame, k: int = TOP_DOMAINS) -> DataFrame:
    """Rank the output of ``count_weighted_hits`` as ``(rank, domain, metric)``.

    The report format only supports fractions. A metric that is undefined, or not strictly between
    -1 and 1, is null and ranks last.
    """
    a = F.col("a")
    n = F.col("n")
    total = F.col("total")
    if isinstance(counts.schema["a"].dataType, DecimalType):
        score = square_and_divide(a, n)
    else:
        score = F.struct((a * a / n).alias("whole"))
    is_in_range = F.col("size.whole") < F.abs(total)
    scored = with_total(counts).withColumn("size", score)
    metric = F.when(is_in_range, affinity_metric()).alias("metric")
    order_by = [
        F.when(is_in_range & (total > 0), F.col("size")).desc_nulls_last(),
        F.when(is_in_range & (total < 0), F.col("size")).asc_nulls_last(),
        "domain",
    ]
    return top_overall(scored, order_by, k).select("rank", "domain", metric)


def compute_lookalike_scores(hits: DataFrame, audience: Audience) -> DataFrame:
    """Score non-members by the mean affinity of their hits, returning ``(id, n_hits, score)``."""
    flagged = materialize(
        audience.flag(hits.groupBy("id", "domain").agg(F.count("*").alias("n")))
    )
    metrics = with_affinity(materialize(_sum_hits(flagged))).select("domain", "metric")
    non_members = flagged.filter(F.col("id").isNotNull() & (F.col("autouser") == 0))
    return (
        LookupTable(metrics, "domain")
        .attach(non_members)
        .groupBy("id")
        .agg(
            F.sum("n").alias("n_hits"),
            (F.sum(F.col("n") * F.col("metric")) / F.sum("n")).alias("score"),
        )
    )


def compute_reach_curve(
    hits: DataFrame, audience: Audience, k: int = TOP_DOMAINS
) -> DataFrame:
    """Compute the cumulative user and member reach of the top 1, 2, ... ``k`` domains.

    Each user is counted once, at their best-ranked domain, which avoids unioning sets of users.
    """
    flagged = materialize(
        audience.flag(hits.groupBy("id", "domain").agg(F.count("*").alias("n")))
    )
    top_domains = top_overall(_sum_hits(flagged), affinity_sort_order(), k).select(
        "rank", "domain"
    )
    rank_lookup = LookupTable(top_domains, "domain", reread=True)
    by_user = rank_lookup.attach(flagged.dropna(subset="id"), "left").groupBy(
        "id", "autouser"
    )
    incremental_reach = materialize(
        by_user.agg(F.min("rank").alias("rank"))
        .groupBy("rank")
        .agg(F.count("*").alias("n_users"), F.sum("autouser").alias("n_members"))
    )
    running_totals = {
        name: F.sum(name).over(Window.orderBy("rank"))
        for name in ("n_users", "n_members")
    }
    shares = {
        "member_share": F.try_divide("n_members", "n_users"),
        "audience_share": F.try_divide(
            "n_members", incremental_reach.agg(F.sum("n_members")).scalar()
        ),
    }
    return (
        rank_lookup.table.join(incremental_reach, "rank", "left")
        .withColumns(running_totals)
        .withColumns(shares)
        .fillna(0)
    )


def _sum_hits(flagged: DataFrame, *group_cols: str) -> DataFrame:
    return flagged.groupBy(*group_cols, "domain").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("autouser")).alias("a")
    )


def _total_audience_hits(counts: DataFrame) -> Column:
    return counts.agg(F.sum("a")).scalar()


def affinity_metric() -> Column:
    """Build the affinity expression from the ``a``, ``n`` and audience ``total`` columns."""
    a, n, total = (F.col(name).cast("double") for name in ("a", "n", "total"))
    return F.when(total == 0, 0.0).otherwise(a * a / (n * total))


def affinity_sort_order() -> list[Column]:
    """Return sort keys for exact affinity descending, with ties broken by domain."""
    return [square_and_divide(F.col("a"), F.col("n")).desc(), F.col("domain")]
