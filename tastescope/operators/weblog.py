"""Raw web log processing: parsing, domain extraction, reject auditing and daily visit records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastescope.functions.arrays import collect_in_order
from tastescope.functions.numbers import parse_integer
from tastescope.functions.planning import evaluate_once
from tastescope.functions.times import hour_start, log_time_millis, utc_day
from tastescope.functions.urls import percent_decode, strict_domain
from tastescope.operators.visits import with_domain
from tastescope.sources.scratch import materialize


def parse_log(lines: DataFrame) -> DataFrame:
    """Parse the first three whitespace-separated ``line`` fields: user ``id``, ``ts``, ``url``."""
    fields = {
        "id": parse_integer(F.get("fields", 0)),
        "ts": F.get("fields", 1),
        "url": F.get("fields", 2),
    }
    split = lines.withColumn("fields", evaluate_once(F.split("line", r"\s+", 4)))
    return split.withColumns(fields).drop("fields")


def extract_hits(lines: DataFrame, rule: str = "strict") -> DataFrame:
    """Parse log lines and keep those whose URL has a ``domain``, including anonymous hits."""
    return with_domain(parse_log(lines).filter(F.col("url") != ""), rule)


def with_hit_day(hits: DataFrame) -> DataFrame:
    """Add the UTC ``hit_day`` and drop hits without a valid timestamp."""
    dated_hits = hits.withColumn(
        "hit_day", evaluate_once(utc_day(log_time_millis(F.col("ts"))))
    )
    return dated_hits.dropna(subset="hit_day")


def count_user_domain_hits(hits: DataFrame) -> DataFrame:
    """Count hits per user and domain as ``(id, domain, n)``, excluding anonymous hits."""
    return hits.dropna(subset="id").groupBy("id", "domain").agg(F.count("*").alias("n"))


def count_domain_variants(hits: DataFrame) -> DataFrame:
    """Count hits per raw domain string and add its percent-decoded form as ``decoded``."""
    counts = hits.groupBy("domain").agg(F.count("*").alias("n_hits"))
    return counts.select(
        "domain", percent_decode(F.col("domain")).alias("decoded"), "n_hits"
    )


def audit_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count lines by file and ``outcome``, and list the lines with no domain, in a single pass.

    The outcome is ``kept`` or the rejection reason. Returns the counts, where ``n_anonymous``
    counts lines without a user ID, and the rejected ``(line_id, file_name, line, outcome)`` rows.
    """
    url = F.col("url")
    outcome = (
        F.when(url.isNull() | (url == ""), "no_url")
        .when(~url.startswith("http"), "not_http")
        .when(strict_domain(url).isNull(), "no_domain")
        .otherwise("kept")
    )
    # Kept lines are reduced to counts map-side, while each rejected line forms its own group.
    is_rejected = F.col("outcome") != "kept"
    reject_keys = (
        F.when(is_rejected, F.col(name)).alias(name) for name in ("line_id", "line")
    )
    groups = materialize(
        parse_log(lines)
        .withColumn("outcome", outcome)
        .groupBy("file_name", "outcome", *reject_keys)
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("id").isNull()).alias("n_anonymous"),
        )
    )
    counts = groups.groupBy("file_name", "outcome").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("n_anonymous").alias("n_anonymous")
    )
    return counts, groups.filter(is_rejected).select(
        "line_id", "file_name", "line", "outcome"
    )


def collect_daily_visits(lines: DataFrame) -> DataFrame:
    """Collect requests per user and UTC day as ``(uid, visit_day, visits)``, oldest visit first.

    Each hour is sorted separately to limit skew: the task that receives a bot's full day of
    requests only has to concatenate them, not sort them.
    """
    requests = (
        parse_log(lines)
        .select(
            "id", "url", evaluate_once(log_time_millis(F.col("ts"))).alias("timestamp")
        )
        .filter(
            F.col("id").isNotNull()
            & F.col("timestamp").isNotNull()
            & (F.col("url") != "")
        )
    )
    ts = F.col("timestamp")
    by_hour = requests.groupBy(
        "id", utc_day(ts).alias("visit_day"), hour_start(ts).alias("hour")
    )
    hourly = by_hour.agg(
        F.sort_array(F.collect_list(F.struct("timestamp", "url"))).alias("visits")
    )
    concatenated = F.flatten(collect_in_order("visits", "hour")).alias("visits")
    daily = hourly.groupBy("id", "visit_day").agg(concatenated)
    return daily.select(F.col("id").cast("string").alias("uid"), "visit_day", "visits")
