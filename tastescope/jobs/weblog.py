"""Jobs that process raw web logs and audience lists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastescope.operators import affinity
from tastescope.operators.affinity import TOP_DOMAINS
from tastescope.operators.audience import Audience, extract_members
from tastescope.operators.weblog import extract_hits
from tastescope.sources import stores
from tastescope.sources.deliveries import merge_new_files
from tastescope.sources.files import read_audience, read_lines
from tastescope.sources.reports import write_ranking
from tastescope.sources.scratch import materialize
from tastescope.sources.tables import write_table

WEIGHTED_DECIMALS = 20


def load_audience(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load JSON lists of user ids into a membership table."""
    return write_table(extract_members(read_audience(spark, source)), output)


def rank_domains(
    spark: SparkSession, log: str, audience: str, output: str, top: int = TOP_DOMAINS
) -> DataFrame:
    """Rank domains in raw logs by audience affinity and write the top ones to a TSV file."""
    return report_affinity(
        read_lines(spark, log), read_audience(spark, audience), output, top
    )


def rank_domains_weighted(
    spark: SparkSession,
    log: str,
    output: str,
    weight: str = "id",
    top: int = TOP_DOMAINS,
) -> DataFrame:
    """Rank domains with a per-hit weight, given as a SQL expression over id, ts, url and domain."""
    return report_weighted_affinity(read_lines(spark, log), F.expr(weight), output, top)


def merge_log_files(
    spark: SparkSession, delivery: str, audience: str, store: str
) -> DataFrame:
    """Merge new log files into the stored per-domain counts and return every domain's affinity.

    Hits are attributed using the audience membership at the time their file is merged.
    """
    table = stores.domain_counts(spark, store)
    target_audience = Audience(read_audience(spark, audience))

    def count_hits(lines: DataFrame) -> DataFrame:
        return affinity.count_audience_hits(extract_hits(lines), target_audience)

    merge_new_files(table, delivery, count_hits)
    return affinity.with_affinity(table.publish())


def report_affinity(
    lines: DataFrame, audience_lists: DataFrame, output: str, top: int = TOP_DOMAINS
) -> DataFrame:
    """Rank the domains in log ``lines`` by audience affinity and write the report."""
    counts = materialize(
        affinity.count_audience_hits(extract_hits(lines), Audience(audience_lists))
    )
    ranking = materialize(
        affinity.decode_ranking_domains(affinity.rank_domains(counts, top))
    )
    write_ranking(ranking, output)
    return ranking


def report_weighted_affinity(
    lines: DataFrame, weight: Column, output: str, top: int = TOP_DOMAINS
) -> DataFrame:
    """Rank the domains in log ``lines`` using a per-hit ``weight`` and write the report."""
    counts = materialize(affinity.count_weighted_hits(extract_hits(lines), weight))
    ranking = materialize(
        affinity.decode_ranking_domains(affinity.rank_weighted(counts, top))
    )
    write_ranking(ranking, output, WEIGHTED_DECIMALS)
    return ranking
