"""Queries on the ``courses``, ``new_courses``, ``course_requests`` and ``stop_words`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastescope.functions import text
from tastescope.jobs.courses import ANCHOR_ID, FIRST_RANK, LAST_RANK, SEED_IDS
from tastescope.operators import corpus, neighbours, similarity, tfidf
from tastescope.operators.course_index import CourseIndex
from tastescope.operators.tfidf import TfIdfIndex
from tastescope.sources.reports import write_neighbour_map
from tastescope.sources.scratch import materialize, new_result_path
from tastescope.sources.tables import read_table, write_table


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize non-blank course descriptions and split them on whitespace."""
    description = text.normalize(F.col("description"))
    courses = corpus.drop_blank_descriptions(_courses(spark, data_dir)).withColumn(
        "description", description
    )
    return courses.withColumn("tokens", F.split("description", " "))


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove punctuation and unsupported characters from each description."""
    stripped = text.strip_punctuation(F.col("description"))
    return _courses(spark, data_dir).select("id", stripped.alias("stripped"))


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each description into lowercase words in the Latin and Russian alphabets."""
    return corpus.tokenize_by_word(_courses(spark, data_dir))


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each non-blank description on whitespace into lowercase tokens."""
    return corpus.tokenize_by_whitespace(_courses(spark, data_dir))


def tokenize_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each description using the alphabet of its language."""
    return corpus.tokenize_by_alphabet(_courses(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each description's tokens and count how many were removed."""
    documents = tokenize_by_language(spark, data_dir).withColumn(
        "n_words", F.size("tokens")
    )
    filtered = corpus.drop_stop_words(
        documents, read_table(spark, data_dir, "stop_words")
    )
    n_removed = (F.col("n_words") - F.size("tokens")).cast("bigint")
    return filtered.select("id", "tokens", n_removed.alias("n_removed"))


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course's term frequencies by hash bucket."""
    counts = tfidf.count_terms(tokenize_words(spark, data_dir))
    return counts.select("id", F.col("term").alias("bucket"), "tf")


def tfidf_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save a per-language TF-IDF index, and return each course's weights."""
    index = TfIdfIndex.build(tokenize_words(spark, data_dir))
    saved_index = index.save(output or new_result_path(spark, "course_index"))
    return saved_index.weights.withColumnRenamed("term", "bucket")


def dense_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dense TF-IDF vectors of the requested courses, for tools that need dense input."""
    weights = _build_global_index(spark, data_dir).weights
    return tfidf.to_dense_vectors(
        corpus.select_seeds(weights, _read_requested_ids(spark, data_dir))
    )


def hash_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct words per language and hash bucket."""
    return tfidf.count_bucket_collisions(tokenize_words(spark, data_dir))


def course_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's top 10 words by per-language TF-IDF weight."""
    return tfidf.extract_keywords(
        TfIdfIndex.build(tokenize_words(spark, data_dir), buckets=None)
    )


def requested_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct courses for which recommendations were requested."""
    return corpus.select_seeds(
        _courses(spark, data_dir), _read_requested_ids(spark, data_dir)
    )


def seed_language_corpus(
    spark: SparkSession, data_dir: str, anchor_id: int = ANCHOR_ID
) -> DataFrame:
    """Return the courses in the anchor course's language, with the default seeds flagged."""
    anchor = corpus.create_id_table(spark, [anchor_id])
    courses = corpus.filter_by_seed_languages(_courses(spark, data_dir), anchor)
    return courses.withColumn("is_seed", F.col("id").isin(*SEED_IDS))


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each requested course with its recommendation candidates."""
    courses = _courses(spark, data_dir).select("id", "lang")
    return similarity.candidate_pairs(courses, _read_requested_ids(spark, data_dir))


def cosine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity between each requested course and its same-language candidates."""
    index = TfIdfIndex.build(tokenize_words(spark, data_dir))
    return similarity.score_candidates(index, _read_requested_ids(spark, data_dir))


def rank_band(
    spark: SparkSession,
    data_dir: str,
    first_rank: int = FIRST_RANK,
    last_rank: int = LAST_RANK,
) -> DataFrame:
    """Return each requested course's neighbours ranked from ``first_rank`` to ``last_rank``."""
    index = TfIdfIndex.build(tokenize_words(spark, data_dir))
    return similarity.nearest_to_seeds(
        index, _read_requested_ids(spark, data_dir), first_rank, last_rank
    )


def neighbour_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the IDs of each requested course's 10 nearest neighbours as a JSON map."""
    return _publish_neighbour_map(rank_band(spark, data_dir, 1, 10), output)


def standing_neighbour_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the recommendations for the six default seeds as a JSON map."""
    index = TfIdfIndex.build(tokenize_words(spark, data_dir))
    seeds = corpus.create_id_table(spark, SEED_IDS)
    return _publish_neighbour_map(
        similarity.nearest_to_seeds(index, seeds, FIRST_RANK, LAST_RANK), output
    )


def similar_docs_all(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find each course's exact 10 nearest neighbours and write them to a table."""
    ranked = neighbours.exact_neighbours(
        TfIdfIndex.build(tokenize_words(spark, data_dir))
    )
    return write_table(ranked, output or new_result_path(spark, "similar_courses"))


def similar_docs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each course's 10 approximate nearest neighbours without comparing all pairs."""
    return neighbours.approximate_neighbours(
        TfIdfIndex.build(tokenize_words(spark, data_dir))
    )


def similar_docs_for_new_courses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the catalogue index and recommend 10 catalogue courses for each new course."""
    index = TfIdfIndex.build(tokenize_words(spark, data_dir))
    saved_index = index.save(output or new_result_path(spark, "course_index"))
    return neighbours.neighbours_of_newcomers(
        saved_index, _read_new_documents(spark, data_dir)
    )


def course_index_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the new courses into the saved catalogue index and return the IDF changes."""
    index = CourseIndex(spark, output or new_result_path(spark, "course_terms"))
    if index.is_new():
        index.upsert(tokenize_words(spark, data_dir))
    return index.merge(_read_new_documents(spark, data_dir))


def similar_docs_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend courses from unhashed (collision-free) tokens, minus punctuation and stop words."""
    stop_words = read_table(spark, data_dir, "stop_words")
    documents = corpus.clean_and_tokenize(_courses(spark, data_dir), stop_words)
    index = TfIdfIndex.build(documents, buckets=None)
    return similarity.nearest_to_seeds(index, _read_requested_ids(spark, data_dir))


def similar_docs_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations with the three shared words that contribute most to each score."""
    index = TfIdfIndex.build(tokenize_words(spark, data_dir), buckets=None)
    ranked = similarity.nearest_to_seeds(index, _read_requested_ids(spark, data_dir))
    return similarity.explain_matches(index, ranked.drop("lang"))


def similarity_variant_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap of per-language and global TF-IDF neighbours per requested course."""
    requested_ids = _read_requested_ids(spark, data_dir)
    overlap = similarity.list_overlap(
        requested_courses(spark, data_dir)
        .select(F.col("id").alias("seed_id"), "lang")
        .dropna(),
        rank_band(spark, data_dir, 1, 10),
        similarity.nearest_to_seeds(
            _build_global_index(spark, data_dir), requested_ids
        ),
    )
    return overlap.withColumnsRenamed({"n_first": "n_by_lang", "n_second": "n_global"})


def _courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "courses")


def _read_new_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.tokenize_by_word(read_table(spark, data_dir, "new_courses"))


def _read_requested_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "course_requests").select(
        F.col("course_id").alias("id")
    )


def _build_global_index(spark: SparkSession, data_dir: str) -> TfIdfIndex:
    return TfIdfIndex.build(tokenize_whitespace(spark, data_dir), per_language=False)


def _publish_neighbour_map(ranked: DataFrame, output: str | None) -> DataFrame:
    lists = materialize(similarity.neighbour_lists(ranked))
    return write_neighbour_map(
        lists, output or new_result_path(ranked.sparkSession, "neighbours")
    )
