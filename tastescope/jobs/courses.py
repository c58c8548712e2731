"""Jobs that recommend similar courses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastescope.functions.text import normalize
from tastescope.operators import corpus
from tastescope.operators.course_index import CourseIndex
from tastescope.operators.joins import LookupTable
from tastescope.operators.neighbours import (
    approximate_neighbours,
    exact_neighbours,
    neighbours_of_newcomers,
)
from tastescope.operators.similarity import nearest_to_seeds, neighbour_lists
from tastescope.operators.tfidf import TfIdfIndex
from tastescope.sources.files import read_courses
from tastescope.sources.reports import write_neighbour_map
from tastescope.sources.scratch import materialize
from tastescope.sources.tables import write_table

# Seed courses for the recurring reports, and the course that sets their primary language.
SEED_IDS = (23126, 21617, 16627, 11556, 16704, 13702)
ANCHOR_ID = 13702

# The recurring reports skip each course's top match.
FIRST_RANK = 2
LAST_RANK = 11


def recommend_by_language(
    spark: SparkSession,
    courses: str,
    seed_ids: Sequence[int] = SEED_IDS,
    first_rank: int = FIRST_RANK,
    last_rank: int = LAST_RANK,
) -> DataFrame:
    """Recommend courses from JSON Lines, with IDF computed per language."""
    seeds = corpus.create_id_table(spark, seed_ids)
    catalogue = corpus.filter_by_seed_languages(read_courses(spark, courses), seeds)
    index = TfIdfIndex.build(corpus.tokenize_by_word(catalogue))
    return nearest_to_seeds(index, seeds, first_rank, last_rank)


def recommend_across_catalogue(
    spark: SparkSession,
    courses: str,
    seed_ids: Sequence[int] = (ANCHOR_ID,),
    lang: str = "en",
    first_rank: int = FIRST_RANK,
    last_rank: int = LAST_RANK,
) -> DataFrame:
    """Recommend courses in one language, using whitespace tokens and catalogue-wide IDF."""
    catalogue = read_courses(spark, courses)
    index = TfIdfIndex.build(
        corpus.tokenize_by_whitespace(catalogue), per_language=False
    )
    seeds = corpus.create_id_table(spark, seed_ids)
    neighbours = nearest_to_seeds(index.in_language(lang), seeds, first_rank, last_rank)
    return _join_catalogue(neighbours, catalogue)


def recommend_full_records(
    spark: SparkSession,
    courses: str,
    revisions: str | None = None,
    seed_ids: Sequence[int] = (ANCHOR_ID,),
    requests: str | None = None,
    fields: Sequence[str] = (),
    first_rank: int = FIRST_RANK,
    last_rank: int = LAST_RANK,
) -> DataFrame:
    """Recommend courses across the catalogue, including additional fields from each record.

    Specify a string field as ``title`` and any other type as ``tags:array<string>``. Records in
    ``revisions`` are upserted into those from ``courses``. ``requests`` is the path to a Parquet
    table whose ``course_id`` column overrides ``seed_ids``.
    """
    catalogue = read_courses(spark, courses, fields)
    if revisions is not None:
        catalogue = corpus.upsert_revisions(
            catalogue, read_courses(spark, revisions, fields)
        )
    seeds = corpus.create_id_table(spark, seed_ids)
    if requests is not None:
        seeds = spark.read.parquet(requests).select(F.col("course_id").alias("id"))
    index = TfIdfIndex.build(
        corpus.tokenize_by_whitespace(catalogue), per_language=False
    )
    return _join_catalogue(
        nearest_to_seeds(index, seeds, first_rank, last_rank), catalogue
    )


def build_course_index(spark: SparkSession, courses: str, index: str) -> DataFrame:
    """Build and save a per-language TF-IDF index of JSON Lines courses for later searches."""
    documents = corpus.tokenize_by_word(read_courses(spark, courses))
    return TfIdfIndex.build(documents).save(index).weights


def publish_neighbour_map(
    spark: SparkSession,
    index: str,
    output: str,
    seed_ids: Sequence[int] = SEED_IDS,
    first_rank: int = 1,
    last_rank: int = 10,
) -> DataFrame:
    """Search a stored index and write a JSON map from each seed to its neighbours' ids."""
    seeds = corpus.create_id_table(spark, seed_ids)
    neighbours = nearest_to_seeds(
        TfIdfIndex.load(spark, index), seeds, first_rank, last_rank
    )
    return write_neighbour_map(materialize(neighbour_lists(neighbours)), output)


def recommend_for_all(
    spark: SparkSession,
    index: str,
    output: str,
    top: int = 10,
    approximate: bool = False,
) -> DataFrame:
    """Search a stored index and write every course's nearest neighbours to a table."""
    search_fn = approximate_neighbours if approximate else exact_neighbours
    return write_table(search_fn(TfIdfIndex.load(spark, index), top), output)


def recommend_for_new_courses(
    spark: SparkSession, courses: str, index: str, top: int = 10
) -> DataFrame:
    """Recommend indexed courses for new JSON Lines courses, without refitting the index."""
    documents = corpus.tokenize_by_word(read_courses(spark, courses))
    return neighbours_of_newcomers(TfIdfIndex.load(spark, index), documents, top)


def merge_course_files(
    spark: SparkSession, courses: str, store: str, index: str | None = None
) -> DataFrame:
    """Merge JSON Lines courses into the stored term counts and report the IDF changes.

    ``index`` is an optional path where the merged weights are saved for the search jobs.
    """
    course_index = CourseIndex(spark, store)
    idf_changes = course_index.merge(
        corpus.tokenize_by_word(read_courses(spark, courses))
    )
    if index is not None:
        course_index.current().save(index)
    return idf_changes


def _join_catalogue(neighbours: DataFrame, catalogue: DataFrame) -> DataFrame:
    joined = LookupTable(neighbours, "id", reread=True).attach(catalogue.drop("lang"))
    normalized = joined.withColumn("description", normalize(F.col("description")))
    return normalized.select("seed_id", *catalogue.columns, "cosine_sim", "rank")
