"""Film ratings: parsing, counts and histograms.

Ratings are always aggregated before they are joined to the catalogue, so a film with a large share
of all ratings contributes only a few rows and does not skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastescope.functions.arrays import collect_in_order
from tastescope.functions.numbers import parse_integer
from tastescope.functions.text import is_blank
from tastescope.functions.times import utc_month, utc_text
from tastescope.sources.scratch import materialize

STARS = (1, 2, 3, 4, 5)

# The fields of a rating line, in order, with their types.
LINE_FIELDS = {
    "user_id": "bigint",
    "item_id": "bigint",
    "rating": "int",
    "unix_epoch_time": "bigint",
}


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank, tab-separated ``line`` into typed columns and a ``malformed`` flag.

    Non-integer fields become null and valid fields are kept. A line is malformed if a non-empty
    field fails to parse, or if it has the wrong number of fields.
    """
    split = lines.filter(~is_blank(F.col("line"))).withColumn(
        "fields", F.split("line", "\t")
    )
    columns = {}
    malformed = F.size("fields") != len(LINE_FIELDS)
    for position, (name, data_type) in enumerate(LINE_FIELDS.items()):
        raw_value = F.get("fields", position)
        columns[name] = parse_integer(raw_value, data_type)
        malformed |= (raw_value != "") & F.col(name).isNull()
    return (
        split.withColumns(columns)
        .withColumn("malformed", malformed)
        .drop("line", "fields")
    )


def with_rating_time(ratings: DataFrame) -> DataFrame:
    """Add ``rated_at``, the rating timestamp as a UTC string."""
    return ratings.withColumn("rated_at", utc_text(F.col("unix_epoch_time")))


def count_ratings(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Count ratings as ``n`` by ``group_cols`` and ``rating``. Null ratings get a count of 0."""
    return ratings.groupBy(*group_cols, "rating").agg(F.count("rating").alias("n"))


def count_ratings_by_film(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Count ratings by film and rating value, repeating counts for each matching catalogue row."""
    return count_ratings(ratings, "item_id").join(films, "item_id")


def build_histogram_report(
    ratings: DataFrame,
    films: DataFrame,
    film_id: int,
    levels: Sequence[int] | None = None,
) -> DataFrame:
    """Return one row with ``hist_film`` (one film) and ``hist_all`` (all films) in a single scan.

    Each array has one count per observed rating value, in ascending rating order, with a leading 0
    if there are null ratings. If ``levels`` is given, exactly those values are counted instead.
    The film's counts repeat once per matching catalogue row, so ``hist_film`` is empty if the film
    is not in the catalogue.
    """
    is_film = F.col("item_id") == film_id
    if levels is None:
        counts = ratings.groupBy("rating").agg(
            F.sum(F.when(is_film, F.col("rating").isNotNull().cast("int"))).alias(
                "n_film"
            ),
            F.count("rating").alias("n_all"),
        )
        report = counts.agg(
            F.array_compact(collect_in_order("n_film", "rating")).alias("hist_film"),
            collect_in_order("n_all", "rating").alias("hist_all"),
        )
    else:
        report = ratings.agg(
            histogram(F.when(is_film, F.col("rating")), levels).alias("hist_film"),
            histogram(F.col("rating"), levels).alias("hist_all"),
        )
    n_matches = films.filter(is_film).agg(F.count("*").cast("int")).scalar()
    repeated = F.flatten(
        F.transform("hist_film", lambda n: F.array_repeat(n, F.col("listings")))
    )
    return report.withColumn("listings", n_matches).select(
        repeated.alias("hist_film"), "hist_all"
    )


def histogram(rating: Column, levels: Sequence[int] = STARS) -> Column:
    """Aggregate ratings into an array with one count per level."""
    return F.array(*(F.count_if(rating == level) for level in levels))


def build_star_histograms(ratings: DataFrame) -> DataFrame:
    """Return each rated film's 1-5 star counts as ``(item_id, hist)``, in batch or streaming."""
    valid_ratings = ratings.filter(
        F.col("item_id").isNotNull() & F.col("rating").isin(*STARS)
    )
    return valid_ratings.groupBy("item_id").agg(
        histogram(F.col("rating")).alias("hist")
    )


def build_film_profiles(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Return each catalogue film's star histogram, rating count ``n`` and ``distance``.

    ``distance`` is the total variation distance between the film's rating distribution and the
    overall distribution, or null if ``n`` is 0.
    """

    def total(hist_col: str) -> Column:
        return sum(F.col(hist_col)[index] for index in range(len(STARS)))

    def share(hist_col: str, index: int) -> Column:
        return F.try_divide(F.col(hist_col)[index], total(hist_col))

    hists = materialize(
        ratings.groupBy("item_id").agg(histogram(F.col("rating")).alias("hist"))
    )
    overall_hist = F.array(
        *(F.sum(F.col("hist")[index]) for index in range(len(STARS)))
    )
    film_ids = films.select("item_id").dropna().distinct()
    profiles = film_ids.join(hists, "item_id", "left").select(
        "item_id",
        F.coalesce("hist", F.array_repeat(F.lit(0).cast("bigint"), len(STARS))).alias(
            "hist"
        ),
        hists.agg(overall_hist).scalar().alias("overall"),
    )
    diffs = (
        F.abs(share("hist", index) - share("overall", index))
        for index in range(len(STARS))
    )
    return profiles.select(
        "item_id", "hist", total("hist").alias("n"), (sum(diffs) / 2).alias("distance")
    )


def count_ratings_by_month(ratings: DataFrame, film_id: int) -> DataFrame:
    """Count ratings by UTC month and rating value, for all films and for ``film_id``."""
    counts = (
        ratings.dropna(subset="rating")
        .groupBy(utc_month(F.col("unix_epoch_time")).alias("rating_month"), "rating")
        .agg(
            F.count("*").alias("n_all"),
            F.count_if(F.col("item_id") == film_id).alias("n_film"),
        )
    )
    return counts.withColumn(
        "rating_month", F.left(F.col("rating_month").cast("string"), F.lit(7))
    )


def count_ratings_by_release_year(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Count ratings and rated films by each film's earliest release year and by rating value."""
    year = F.regexp_substr("release_date", F.lit("[0-9]{4}")).cast("int")
    release_years = films.groupBy("item_id").agg(F.min(year).alias("release_year"))
    return (
        count_ratings(ratings.dropna(subset="rating"), "item_id")
        .join(release_years, "item_id", "left")
        .groupBy("release_year", "rating")
        .agg(F.sum("n").alias("n"), F.count("item_id").alias("n_films"))
    )
