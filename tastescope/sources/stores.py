"""Keyed tables maintained by incremental and streaming jobs."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tastescope.operators import leaderboard
from tastescope.operators.messages import listed_urls
from tastescope.sources.keyed_table import KeyedTable, latest
from tastescope.sources.schemas import TERMS

LINE_POSITION = "struct<file_name:string,delivery:bigint,block:bigint,row:bigint>"


def rating_counts(spark: SparkSession, path: str) -> KeyedTable:
    """Counts per film and rating value; ``n_added`` counts those from incremental loads."""
    schema = "item_id bigint, rating int, n bigint, n_added bigint"
    return KeyedTable(spark, path, schema, {"n": F.sum, "n_added": F.sum})


def film_catalogue(spark: SparkSession, path: str) -> KeyedTable:
    """One entry per film, deduplicated by highest position regardless of arrival order."""
    entry_type = (
        f"struct<position:{LINE_POSITION},item_title:string,release_date:string>"
    )
    schema = f"item_id bigint, entry {entry_type}, was_listed boolean"
    return KeyedTable(spark, path, schema, {"entry": F.max, "was_listed": F.bool_or})


def catalogue_files(spark: SparkSession, path: str) -> KeyedTable:
    """The first delivery to load each file into ``film_catalogue``, keyed by name and digest."""
    schema = "file_name string, digest bigint, delivery bigint"
    return KeyedTable(spark, f"{path}/files", schema, {"delivery": F.min})


def course_terms(spark: SparkSession, path: str) -> KeyedTable:
    """The current and previous versions of each course's language and term counts."""
    version_type = f"struct<lang:string,terms:{TERMS}>"
    schema = (
        f"id bigint, version {version_type}, replaced {version_type}, delivery bigint"
    )
    merge = dict.fromkeys(("version", "replaced", "delivery"), latest)
    return KeyedTable(spark, path, schema, merge)


def term_frequencies(spark: SparkSession, path: str) -> KeyedTable:
    """Document frequencies per language in ``course_terms``; the null term counts all courses."""
    schema = "lang string, term int, df bigint"
    return KeyedTable(spark, f"{path}/frequencies", schema, {"df": F.sum})


def film_histograms(spark: SparkSession, path: str) -> KeyedTable:
    """The five-star rating histogram of each film."""
    return KeyedTable(
        spark, path, "item_id bigint, hist array<bigint>", {"hist": latest}
    )


def domain_counts(spark: SparkSession, path: str) -> KeyedTable:
    """Total hits (``n``) and audience hits (``a``) per domain."""
    return KeyedTable(
        spark, path, "domain string, n bigint, a bigint", {"n": F.sum, "a": F.sum}
    )


def domain_ranking(spark: SparkSession, path: str) -> KeyedTable:
    """The top-N domain ranking, stored under the same path as ``domain_counts``."""
    merge = dict.fromkeys(("top", "total", "bar", "reserve"), latest)
    return KeyedTable(
        spark, f"{path}/ranking", leaderboard.SCHEMA, merge, leaderboard.ranking
    )


def url_histories(spark: SparkSession, path: str) -> KeyedTable:
    """Each user's URL history, stored as counts per ``(uid, url)`` to avoid hot keys."""
    return KeyedTable(
        spark, path, "uid string, url string, n bigint", {"n": F.sum}, listed_urls
    )


def distinct_visits(spark: SparkSession, path: str) -> KeyedTable:
    """Deduplicated visits, with the number of times each was received."""
    schema = "uid string, visit_ms bigint, url string, n_received bigint"
    return KeyedTable(spark, path, schema, {"n_received": F.sum})


def hourly_domains(spark: SparkSession, path: str) -> KeyedTable:
    """Visit counts per hour and domain."""
    schema = "hour_ms bigint, domain string, n_visits bigint"
    return KeyedTable(spark, path, schema, {"n_visits": F.sum})


def person_segments(spark: SparkSession, path: str) -> KeyedTable:
    """Each user's latest predicted segment."""
    schema = "uid string, n_messages bigint, n_visits bigint, gender_age string"
    value_columns = ("n_messages", "n_visits", "gender_age")
    return KeyedTable(spark, path, schema, dict.fromkeys(value_columns, latest))


def hourly_segments(spark: SparkSession, path: str) -> KeyedTable:
    """The distribution of predicted segments per hour."""
    schema = "hour_ms bigint, n_messages bigint, counts array<struct<gender_age:string,n:bigint>>"
    return KeyedTable(spark, path, schema, {"n_messages": latest, "counts": latest})


STORE_FACTORIES = {
    factory.__name__: factory
    for factory in (
        rating_counts,
        film_catalogue,
        film_histograms,
        course_terms,
        term_frequencies,
        domain_counts,
        domain_ranking,
        url_histories,
        distinct_visits,
        hourly_domains,
        person_segments,
        hourly_segments,
    )
}
