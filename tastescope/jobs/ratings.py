"""Jobs that process film ratings and the film catalogue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastescope.operators import catalogue
from tastescope.operators.joins import LookupTable
from tastescope.operators.ratings import (
    count_ratings,
    build_histogram_report,
    parse_rating_lines,
)
from tastescope.sources import schemas, stores
from tastescope.sources.deliveries import merge_new_files
from tastescope.sources.files import read_lines, read_ordered_lines
from tastescope.sources.reports import write_json_report
from tastescope.sources.scratch import materialize
from tastescope.sources.tables import write_table

# The film tracked by the recurring reports.
FILM_ID = 302


def report_histograms(
    spark: SparkSession,
    ratings: str,
    films: str,
    output: str,
    film_id: int = FILM_ID,
    levels: Sequence[int] | None = None,
) -> DataFrame:
    """Write rating histograms for one film and for all films from Parquet tables to a JSON file."""
    report = build_histogram_report(
        spark.read.schema(schemas.RATINGS).parquet(ratings),
        spark.read.schema(schemas.FILMS).parquet(films),
        film_id,
        levels,
    )
    return write_json_report(report, output)


def report_histograms_from_files(
    spark: SparkSession,
    ratings: str,
    films: str,
    output: str,
    film_id: int = FILM_ID,
    levels: Sequence[int] | None = None,
) -> DataFrame:
    """Write the histogram report from raw tab-separated ratings and pipe-separated films."""
    report = build_histogram_report(
        parse_rating_lines(read_lines(spark, ratings)),
        catalogue.parse_film_lines(read_lines(spark, films)),
        film_id,
        levels,
    )
    return write_json_report(report, output)


def load_ratings(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load tab-separated rating files into a typed table, flagging malformed lines."""
    return write_table(parse_rating_lines(read_lines(spark, source)), output)


def load_films(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load pipe-separated catalogue files into a typed table."""
    return write_table(
        catalogue.parse_film_lines(read_lines(spark, source).select("line")), output
    )


def merge_rating_files(
    spark: SparkSession, delivery: str, store: str, history: str | None = None
) -> DataFrame:
    """Incrementally merge new rating files into the stored per-film counts.

    A new store is initialized with counts from the Parquet table ``history``.
    """
    table = stores.rating_counts(spark, store)

    def count_by_film(ratings: DataFrame) -> DataFrame:
        return count_ratings(ratings.dropna(subset=["item_id", "rating"]), "item_id")

    def count_new_ratings(lines: DataFrame) -> DataFrame:
        return count_by_film(parse_rating_lines(lines)).withColumn(
            "n_added", F.col("n")
        )

    if history is not None and table.last_commit() < 0:
        historical_ratings = spark.read.schema(schemas.RATINGS).parquet(history)
        table.upsert(
            count_by_film(historical_ratings).withColumn("n_added", F.lit(0)), 0
        )
    merge_new_files(table, delivery, count_new_ratings)
    return table.publish()


def merge_film_files(
    spark: SparkSession, films: str, delivery: str, store: str
) -> DataFrame:
    """Upsert catalogue files into a store initialized from the Parquet table ``films``.

    Files are ordered by name, and the last line for each film is kept. For files with the same
    name, the later delivery takes precedence unless it duplicates an earlier one.
    """
    initial_films = spark.read.schema(schemas.FILMS).parquet(films)
    return upsert_catalogue(initial_films, read_ordered_lines(spark, delivery), store)


def upsert_catalogue(films: DataFrame, lines: DataFrame, store: str) -> DataFrame:
    """Upsert ``(position, line)`` rows into the catalogue at ``store``, initialized from ``films``.

    Returns one row per film, with an ``outcome`` of ``kept``, ``updated`` or ``inserted``.
    """
    table = stores.film_catalogue(films.sparkSession, store)

    def upsert_entries(entries: DataFrame, was_listed: bool) -> None:
        entry = F.struct("position", "item_title", "release_date").alias("entry")
        changes = entries.select(
            "item_id", entry, F.lit(was_listed).alias("was_listed")
        )
        table.upsert(changes, table.last_commit() + 1)

    if table.last_commit() < 0:
        null_position = F.lit(None).cast(stores.LINE_POSITION)
        upsert_entries(
            catalogue.deduplicate_films(films).withColumn("position", null_position),
            was_listed=True,
        )
    incoming_entries = _get_latest_entries_per_file(
        catalogue.parse_film_lines(lines), store
    )
    upsert_entries(catalogue.get_latest_films(incoming_entries), was_listed=False)
    outcome = (
        F.when(F.col("entry.position").isNull(), "kept")
        .when(F.col("was_listed"), "updated")
        .otherwise("inserted")
    )
    snapshot = table.publish().withColumn("outcome", outcome)
    return snapshot.select(
        "item_id", "entry.item_title", "entry.release_date", "outcome"
    )


def _get_latest_entries_per_file(entries: DataFrame, store: str) -> DataFrame:
    """Return each file's last entry per film, with the file's first ``delivery`` in ``position``."""
    with_file_name = entries.withColumn("file_name", F.col("position.file_name"))
    entries = materialize(catalogue.get_latest_films(with_file_name, "file_name"))
    row_hash = F.xxhash64(F.to_json(F.struct("item_id", "item_title", "release_date")))
    file_digests = entries.groupBy("file_name").agg(F.bit_xor(row_hash).alias("digest"))
    manifest = stores.catalogue_files(entries.sparkSession, store)
    delivery_id = manifest.last_commit() + 1
    manifest.upsert(
        file_digests.withColumn("delivery", F.lit(delivery_id)), delivery_id
    )
    delivery_lookup = LookupTable(
        manifest.read().join(file_digests, file_digests.columns),
        "file_name",
        reread=True,
    )
    position = F.struct("file_name", "delivery", "position.block", "position.row")
    return delivery_lookup.attach(entries).withColumn("position", position)
