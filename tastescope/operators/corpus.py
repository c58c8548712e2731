"""Filter courses and tokenize them into ``(id, lang, tokens)`` documents."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastescope.functions import text
from tastescope.operators.joins import LookupTable

# Up to this many stop words are inlined in the query plan; longer lists use a join.
MAX_INLINE_STOP_WORDS = 1_000


def create_id_table(spark: SparkSession, ids: Sequence[int]) -> DataFrame:
    """Create a DataFrame with a single ``id`` column from the given course ids."""
    return spark.createDataFrame(pa.table({"id": pa.array(ids, pa.int64())}))


def select_seeds(courses: DataFrame, seed_ids: DataFrame) -> DataFrame:
    """Select rows whose ``id`` is in ``seed_ids``, ignoring duplicate, null and unknown seeds."""
    return courses.join(seed_ids.select("id"), "id", "left_semi")


def filter_by_seed_languages(courses: DataFrame, seed_ids: DataFrame) -> DataFrame:
    """Keep courses in the same language as any seed course."""
    languages = select_seeds(courses, seed_ids).select("lang").distinct()
    return (
        LookupTable(languages, "lang")
        .attach(courses, "left_semi")
        .select(*courses.columns)
    )


def upsert_revisions(courses: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert ``revisions`` into ``courses`` by id, filling missing columns with null."""
    unchanged = courses.join(revisions.select("id"), "id", "left_anti")
    return unchanged.unionByName(revisions, allowMissingColumns=True)


def drop_blank_descriptions(courses: DataFrame) -> DataFrame:
    """Keep only courses whose description contains non-whitespace text."""
    return courses.filter(~text.is_blank(F.col("description")))


def tokenize_by_word(courses: DataFrame) -> DataFrame:
    """Tokenize each description into words in the Latin and Russian alphabets."""
    return _to_documents(courses, text.word_tokens(F.col("description")))


def tokenize_by_alphabet(courses: DataFrame) -> DataFrame:
    """Tokenize each description into words in the alphabet of the course's language."""
    return _to_documents(
        courses, text.language_tokens(F.col("description"), F.col("lang"))
    )


def tokenize_by_whitespace(courses: DataFrame) -> DataFrame:
    """Split descriptions on whitespace, dropping courses with a blank description."""
    return _to_documents(
        drop_blank_descriptions(courses), text.whitespace_tokens(F.col("description"))
    )


def clean_and_tokenize(courses: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Strip punctuation from each description, split on whitespace and remove stop words."""
    tokens = text.whitespace_tokens(text.strip_punctuation(F.col("description")))
    return drop_stop_words(_to_documents(courses, tokens), stop_words)


def load_default_stop_words(
    spark: SparkSession, language: str = "english"
) -> DataFrame:
    """Load MLlib's default stop words for ``language`` as a DataFrame with a ``word`` column."""
    words = pa.table({"word": StopWordsRemover.loadDefaultStopWords(language)})
    return spark.createDataFrame(words)


def drop_stop_words(
    documents: DataFrame,
    stop_words: DataFrame,
    inline_limit: int = MAX_INLINE_STOP_WORDS,
) -> DataFrame:
    """Remove ``tokens`` that match a lowercased stop ``word``, preserving token order."""
    words = (
        stop_words.select(text.lower(F.col("word")).alias("word")).dropna().distinct()
    )
    inline_words = [row.word for row in words.take(inline_limit + 1)]
    if len(inline_words) <= inline_limit:
        return documents.withColumn(
            "tokens", F.filter("tokens", lambda token: ~token.isin(inline_words))
        )
    doc_words = documents.select(
        "id", F.explode(F.array_distinct("tokens")).alias("word")
    )
    matched = LookupTable(words, "word").attach(doc_words)
    doc_stop_words = matched.groupBy("id").agg(F.collect_set("word").alias("stop"))
    filtered_tokens = F.filter(
        "tokens", lambda token: ~F.array_contains(F.coalesce("stop", F.array()), token)
    )
    return (
        documents.join(doc_stop_words, "id", "left")
        .withColumn("tokens", filtered_tokens)
        .select(*documents.columns)
    )


def _to_documents(courses: DataFrame, tokens: Column) -> DataFrame:
    return courses.select("id", "lang", tokens.alias("tokens"))
