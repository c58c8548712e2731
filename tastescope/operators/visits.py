"""Operators for nested visit histories: rows with a ``visits`` array of timestamps and URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastescope.functions.planning import evaluate_once
from tastescope.functions.urls import (
    get_domain_rule,
    heuristic_domain,
    standard_host,
    strict_domain,
)
from tastescope.operators.joins import LookupTable
from tastescope.session import get_shuffle_partitions

# A training example is identified by a (user, label) pair.
LABEL_COLUMN = "gender_age"
EXAMPLE_KEYS = ("uid", LABEL_COLUMN)


def visit_urls() -> Column:
    """Return the visit URLs in array order, or an empty array if there are no visits."""
    return F.coalesce(F.col("visits.url"), F.array())


def accepted_domains(rule: str = "strict") -> Column:
    """Return the domain of each visit accepted by ``rule``, in array order."""
    return F.array_compact(F.transform(visit_urls(), get_domain_rule(rule)))


def has_domain(rule: str = "strict") -> Column:
    """Return whether ``rule`` accepts at least one visit."""
    parse_domain = get_domain_rule(rule)
    return F.exists(visit_urls(), lambda url: parse_domain(url).isNotNull())


def extract_domain_lists(histories: DataFrame, rule: str = "strict") -> DataFrame:
    """Return ``(uid, urls, domains)``, one entry per visit; rejected URLs get an empty domain."""
    parse_domain = get_domain_rule(rule)
    domains = F.transform("urls", lambda url: F.coalesce(parse_domain(url), F.lit("")))
    return histories.select("uid", visit_urls().alias("urls")).withColumn(
        "domains", domains
    )


def flatten_visits(histories: DataFrame) -> DataFrame:
    """Explode to one row per visit, with its array index ``pos``, ``visit_ms`` and ``url``."""
    other_cols = histories.drop("visits").columns
    return histories.select(
        *other_cols, F.posexplode("visits").alias("pos", "visit")
    ).select(
        *other_cols, "pos", F.col("visit.timestamp").alias("visit_ms"), "visit.url"
    )


def with_domain(df: DataFrame, rule: str = "strict") -> DataFrame:
    """Add a ``domain`` column and drop rows whose ``url`` is rejected by ``rule``."""
    domain = evaluate_once(get_domain_rule(rule)(F.col("url")))
    return df.withColumn("domain", domain).filter(F.col("domain").isNotNull())


def explode_visit_domains(histories: DataFrame, *cols: str) -> DataFrame:
    """Return ``cols`` and ``domain`` for each visit accepted by the strict rule."""
    return with_domain(
        histories.select(*cols, F.explode("visits.url").alias("url"))
    ).drop("url")


def filter_labelled(histories: DataFrame) -> DataFrame:
    """Keep rows where both the user ID and the label are non-null."""
    return histories.filter(F.col("uid").isNotNull() & F.col(LABEL_COLUMN).isNotNull())


def count_domains(
    histories: DataFrame,
    *keys: str,
    rule: str = "strict",
    partitions: int | None = None
) -> DataFrame:
    """Count visits per key and domain, returning ``(*keys, domain, n)``.

    All keys are preserved: a key with no accepted visits gets a null domain and an ``n`` of 0.

    If ``partitions`` is given, rows are repartitioned by key before their domain arrays are
    exploded and counted. Grouping the counts by key then needs no second shuffle.
    """
    if partitions is None:
        urls = histories.select(
            *keys, F.posexplode_outer("visits.url").alias("pos", "url")
        )
        domain = F.when(F.col("pos").isNotNull(), get_domain_rule(rule)(F.col("url")))
        domains = urls.select(*keys, domain.alias("domain"))
    else:
        domain_array = F.transform(visit_urls(), get_domain_rule(rule)).alias("domains")
        repartitioned = histories.select(*keys, domain_array).repartition(
            partitions, *keys
        )
        domains = repartitioned.select(
            *keys, F.explode_outer("domains").alias("domain")
        )
    return domains.groupBy(*keys, "domain").agg(F.count("domain").alias("n"))


def count_example_domains(
    histories: DataFrame, rule: str = "strict", partitions: int | None = None
) -> DataFrame:
    """Apply ``count_domains`` to every training example."""
    return count_domains(
        filter_labelled(histories), *EXAMPLE_KEYS, rule=rule, partitions=partitions
    )


def count_unlabelled_domains(histories: DataFrame, rule: str = "strict") -> DataFrame:
    """Apply ``count_domains`` to users who have no labelled rows."""
    label_counts = histories.groupBy("uid").agg(F.count(LABEL_COLUMN).alias("labels"))
    unlabelled_users = LookupTable(
        label_counts.filter(F.col("labels") == 0).select("uid"), "uid"
    )
    counts = count_domains(
        histories.filter(F.col(LABEL_COLUMN).isNull()), "uid", rule=rule
    )
    return unlabelled_users.attach(counts, "left_semi")


def build_domain_bags(histories: DataFrame, rule: str = "strict") -> DataFrame:
    """Build a sorted ``domains`` array per training example, with one entry per accepted visit.

    Repeated domains are aggregated as counts and only expanded in the output row.
    """
    # Each task holds partial counts, final counts and collected lists, so use 3x the partitions.
    counts = count_example_domains(
        histories, rule, 3 * get_shuffle_partitions(histories.sparkSession)
    )
    entry = F.when(
        F.col("n") > 0, F.struct("domain", F.col("n").cast("int").alias("n"))
    )
    entries = F.sort_array(F.collect_list(entry))
    domains = F.flatten(F.transform(entries, lambda x: F.array_repeat(x.domain, x.n)))
    return counts.groupBy(*EXAMPLE_KEYS).agg(domains.alias("domains"))


def count_visits_by_url(histories: DataFrame) -> DataFrame:
    """Return each visited URL with its standard ``host`` and visit count."""
    counts = _explode_urls(histories).groupBy("url").agg(F.count("*").alias("n_visits"))
    return counts.select("url", standard_host(F.col("url")).alias("host"), "n_visits")


def compare_domain_rules(histories: DataFrame) -> DataFrame:
    """Count visits per (strict, heuristic) domain pair and flag matching pairs in ``agree``."""
    url = F.col("url")
    pairs = _explode_urls(histories).groupBy(
        F.coalesce(strict_domain(url), F.lit("")).alias("strict_domain"),
        heuristic_domain(url).alias("heuristic_domain"),
    )
    return pairs.agg(F.count("*").alias("n_visits")).withColumn(
        "agree", F.col("strict_domain") == F.col("heuristic_domain")
    )


def _explode_urls(histories: DataFrame) -> DataFrame:
    return histories.select(F.explode("visits.url").alias("url")).dropna()
