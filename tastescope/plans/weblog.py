"""Queries on the ``weblog`` and ``audience`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastescope.jobs.weblog import report_affinity, report_weighted_affinity
from tastescope.operators import affinity, covisits, traffic, weblog
from tastescope.operators.affinity import TOP_DOMAINS
from tastescope.operators.audience import Audience, compute_member_coverage
from tastescope.operators.expansion import expand_audience
from tastescope.operators.joins import PROBE_SAMPLE_FRACTION
from tastescope.sources.reports import write_json_lines
from tastescope.sources.scratch import materialize, new_result_path
from tastescope.sources.tables import read_table, write_table


def parse_weblog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line into user id, timestamp and URL."""
    return weblog.parse_log(_read_log_lines(spark, data_dir)).select(
        "line_id", "id", "ts", "url"
    )


def log_domains(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the user id and domain of each hit to a table."""
    hits = _read_hits(spark, data_dir).select("line_id", "id", "domain")
    return write_table(hits, output or new_result_path(spark, "log_domains"))


def weblog_reject_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count parse outcomes per file and quarantine raw lines with no domain in ``output``."""
    outcome_counts, rejected_lines = weblog.audit_lines(
        _read_log_lines(spark, data_dir)
    )
    write_table(rejected_lines, output or new_result_path(spark, "quarantine"))
    return outcome_counts


def decode_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain variant in the log with its percent-decoded form."""
    return weblog.count_domain_variants(_read_hits(spark, data_dir))


def weblog_to_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the log to nested per-user visits and write them as JSON Lines partitioned by day."""
    daily_visits = weblog.collect_daily_visits(_read_log_lines(spark, data_dir))
    return write_json_lines(
        daily_visits, output or new_result_path(spark, "daily_visits"), "visit_day"
    )


def audience_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each hit comes from an audience member."""
    hits = _read_hits(spark, data_dir).select("line_id", "id", "domain")
    sampled_hits = weblog.extract_hits(
        _read_log_lines(spark, data_dir).sample(PROBE_SAMPLE_FRACTION, seed=0)
    )
    return (
        _read_audience(spark, data_dir)
        .flag(hits, sampled_hits)
        .select(*hits.columns, "autouser")
    )


def audience_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and distinct domains for each audience member."""
    return compute_member_coverage(
        _read_hits(spark, data_dir), _read_audience(spark, data_dir)
    )


def domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all hits and audience hits per domain, and add the audience's grand total."""
    return affinity.with_total(materialize(_load_audience_counts(spark, data_dir)))


def domain_ranking(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    top: int = TOP_DOMAINS,
) -> DataFrame:
    """Rank domains by audience affinity and write the top domains to a TSV file."""
    audience_lists = read_table(spark, data_dir, "audience")
    output = output or new_result_path(spark, "domains.tsv")
    return report_affinity(
        _read_log_lines(spark, data_dir), audience_lists, output, top
    )


def domain_affinity_weighted(
    spark: SparkSession, data_dir: str, output: str | None = None, weight: str = "id"
) -> DataFrame:
    """Rank domains by affinity, weighting each hit by the SQL expression ``weight``.

    Weighting by user id (the default) reproduces the legacy report.
    """
    output = output or new_result_path(spark, "domains.tsv")
    return report_weighted_affinity(
        _read_log_lines(spark, data_dir), F.expr(weight), output
    )


def domain_affinity_by_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank domains by affinity over distinct users, so bots and heavy users cannot dominate."""
    return affinity.rank_by_users(
        _load_user_counts(spark, data_dir), _read_audience(spark, data_dir)
    )


def domain_affinity_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank domains by affinity after merging variants that differ in case or percent-encoding."""
    return affinity.rank_domains(
        materialize(
            affinity.merge_domain_variants(_load_audience_counts(spark, data_dir))
        )
    )


def domain_affinity_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the audience's top domains for each day to a table partitioned by day."""
    hits = weblog.with_hit_day(_read_hits(spark, data_dir))
    counts = materialize(
        affinity.count_audience_hits(hits, _read_audience(spark, data_dir), "hit_day")
    )
    rankings = affinity.rank_domains_within(counts, "hit_day").drop("n", "a")
    return write_table(
        rankings, output or new_result_path(spark, "daily_rankings"), "hit_day"
    )


def audience_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each non-member by the audience affinity of the domains they visited."""
    return affinity.compute_lookalike_scores(
        _read_hits(spark, data_dir), _read_audience(spark, data_dir)
    )


def audience_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user by propagating audience membership over the user-domain graph."""
    return expand_audience(
        _load_user_counts(spark, data_dir), _read_audience(spark, data_dir)
    )


def audience_reach_curve(
    spark: SparkSession, data_dir: str, top: int = TOP_DOMAINS
) -> DataFrame:
    """Compute cumulative reach among members and other users, adding domains in affinity order."""
    return affinity.compute_reach_curve(
        _read_hits(spark, data_dir), _read_audience(spark, data_dir), top
    )


def related_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 related domains for each domain by co-visitation affinity."""
    return covisits.find_related_domains(_load_user_counts(spark, data_dir))


def domain_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and audience members per domain."""
    return traffic.estimate_domain_reach(
        _read_hits(spark, data_dir), _read_audience(spark, data_dir)
    )


def top_domains_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains with at least 0.1% of all traffic using a heavy-hitters sketch."""
    return traffic.find_heavy_hitter_domains(_read_hits(spark, data_dir))


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weblog")


def _read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.extract_hits(_read_log_lines(spark, data_dir))


def _load_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.count_user_domain_hits(_read_hits(spark, data_dir))


def _read_audience(spark: SparkSession, data_dir: str) -> Audience:
    return Audience(read_table(spark, data_dir, "audience"))


def _load_audience_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.count_audience_hits(
        _read_hits(spark, data_dir), _read_audience(spark, data_dir)
    )
