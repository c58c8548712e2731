"""Parse, audit and deduplicate the film catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastescope.functions.numbers import parse_integer
from tastescope.functions.text import is_blank
from tastescope.operators.ranking import top_per_group

# Matches one field and its trailing pipe delimiter. Only double-quoted fields may contain pipes.
FIELD_PATTERN = r'(?s)\G(".*?"|[^|]*)\|'
QUOTED_FIELD_PATTERN = r'(?s)\A"(.*)"\z'


def parse_film_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank, pipe-delimited ``line`` into id, title and release date columns.

    Empty fields, missing fields and non-integer ids become null.
    """

    def get_field(index: int) -> Column:
        return F.nullif(
            F.regexp_replace(F.get("fields", index), QUOTED_FIELD_PATTERN, "$1"),
            F.lit(""),
        )

    fields = F.regexp_extract_all(F.concat("line", F.lit("|")), F.lit(FIELD_PATTERN))
    film_cols = {
        "item_id": parse_integer(get_field(0)),
        "item_title": get_field(1),
        "release_date": get_field(2),
    }
    split_lines = lines.filter(~is_blank(F.col("line"))).withColumn("fields", fields)
    return split_lines.withColumns(film_cols).drop("line", "fields")


def audit_catalogue(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Find rated films that are ``missing`` from the catalogue or ``repeated`` in it."""
    rating_counts = ratings.groupBy("item_id").agg(F.count("*").alias("n_ratings"))
    catalogue_counts = films.groupBy("item_id").agg(F.count("*").alias("n_listed"))
    return (
        rating_counts.join(catalogue_counts, "item_id", "left")
        .fillna(0, "n_listed")
        .filter(F.col("n_listed") != 1)
        .withColumn(
            "problem", F.when(F.col("n_listed") == 0, "missing").otherwise("repeated")
        )
    )


def deduplicate_films(films: DataFrame) -> DataFrame:
    """Keep the first row per film, ordered by title and then release date with nulls last."""
    return _deduplicate_by_film(
        films, [F.asc_nulls_last("item_title"), F.asc_nulls_last("release_date")]
    )


def get_latest_films(films: DataFrame, *group_cols: str) -> DataFrame:
    """Return the row with the highest ``position`` for each film within ``group_cols``."""
    return _deduplicate_by_film(films, [F.desc("position")], *group_cols)


def _deduplicate_by_film(
    films: DataFrame, order_by: list[Column], *group_cols: str
) -> DataFrame:
    films_with_id = films.dropna(subset="item_id")
    return top_per_group(films_with_id, ["item_id", *group_cols], order_by, 1).drop(
        "rank"
    )
