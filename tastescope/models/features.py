"""Domain vocabulary and count vector features.

Features are built from ``(*keys, domain, n)`` counts rather than lists of visits, so even a very
active user's vector has at most one entry per vocabulary domain.
"""

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tastescope.functions.times import utc_day
from tastescope.operators.joins import LookupTable
from tastescope.operators.ranking import with_global_rank
from tastescope.operators.visits import accepted_domains
from tastescope.sources.scratch import materialize

VOCABULARY_SIZE = 262_144

# The vectorizer's input column is named "<rule>_domains", so the rule is saved with the model.
INPUT_SUFFIX = "_domains"

# MLlib requires at least one feature. No domain rule can produce this value.
PLACEHOLDER_DOMAIN = "/"

# MLlib's Parquet schema for vectors, and its type code for sparse vectors.
VECTOR_STRUCT_SCHEMA = (
    "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
)
SPARSE_VECTOR_TYPE = 0


def build_vocabulary(totals: DataFrame, vocab_size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the top ``vocab_size`` domains by ``n_visits`` with a zero-based ``feature_index``."""
    ranked = with_global_rank(totals, [F.desc("n_visits"), "domain"], vocab_size)
    return ranked.withColumn("feature_index", F.col("rank") - 1).drop("rank")


def domain_totals(counts: DataFrame) -> DataFrame:
    """Aggregate visit and example counts per domain."""
    return (
        counts.dropna(subset="domain")
        .groupBy("domain")
        .agg(F.sum("n").alias("n_visits"), F.count("*").alias("n_examples"))
    )


def build_vectorizer(
    vocabulary: DataFrame, rule: str = "strict"
) -> CountVectorizerModel:
    """Build a vectorizer from ``build_vocabulary`` output, newly computed or read from storage.

    Each domain's position in the vectors is its ``feature_index``.
    """
    sorted_vocab = (
        vocabulary.select("feature_index", "domain").toArrow().sort_by("feature_index")
    )
    domains = sorted_vocab["domain"].to_pylist() or [PLACEHOLDER_DOMAIN]
    return CountVectorizerModel.from_vocabulary(
        domains, rule + INPUT_SUFFIX, "features"
    )


def get_domain_rule_name(vectorizer: CountVectorizerModel) -> str:
    """Return the name of the domain rule that the vectorizer was fitted with."""
    return vectorizer.getInputCol().removesuffix(INPUT_SUFFIX)


def vocabulary_table(spark: SparkSession, domains: list[str]) -> DataFrame:
    """Convert a vectorizer's vocabulary to a ``(domain, feature_index)`` DataFrame."""
    indices = pa.array(range(len(domains)), pa.int32())
    return spark.createDataFrame(
        pa.table({"domain": domains, "feature_index": indices})
    )


def vectorize_counts(counts: DataFrame, vectorizer: CountVectorizerModel) -> DataFrame:
    """Vectorize counts into materialized ``(*keys, n_visits, n_domains, features)`` rows.

    Out-of-vocabulary domains contribute only to ``n_visits`` and ``n_domains``.
    """
    domains = list(vectorizer.vocabulary)
    vocabulary = vocabulary_table(counts.sparkSession, domains)
    return _build_count_vectors(
        counts.join(F.broadcast(vocabulary), "domain", "left"), len(domains)
    )


def vectorize_by_table(
    counts: DataFrame, vocabulary: DataFrame, n_features: int
) -> DataFrame:
    """Vectorize like ``vectorize_counts`` without collecting the vocabulary to the driver.

    Expects materialized ``counts`` and a ``vocabulary`` from ``build_vocabulary``.
    """
    vocab_lookup = LookupTable(
        vocabulary.select("domain", "feature_index"),
        "domain",
        reread=True,
        broadcast=False,
    )
    return _build_count_vectors(vocab_lookup.attach(counts, "left"), n_features)


def _build_count_vectors(indexed_counts: DataFrame, size: int) -> DataFrame:
    """Aggregate indexed counts into one sparse vector per key.

    Spark SQL cannot construct sparse vectors, so write structs and read them back as ``VectorUDT``.
    """
    keys = indexed_counts.drop("domain", "n", "feature_index").columns
    entry = F.when(F.col("feature_index").isNotNull(), F.struct("feature_index", "n"))
    aggregated = indexed_counts.groupBy(*keys).agg(
        F.sum("n").alias("n_visits"),
        F.count("domain").alias("n_domains"),
        F.sort_array(F.collect_list(entry)).alias("entries"),
    )
    vector_struct = F.struct(
        F.lit(SPARSE_VECTOR_TYPE), F.lit(size), "entries.feature_index", "entries.n"
    )
    df = aggregated.withColumn(
        "features", vector_struct.cast(VECTOR_STRUCT_SCHEMA)
    ).drop("entries")
    schema = StructType(
        [*df.drop("features").schema, StructField("features", VectorUDT())]
    )
    return materialize(df, schema)


def vectorize_visits(df: DataFrame, vectorizer: CountVectorizerModel) -> DataFrame:
    """Add ``n_visits`` and ``features`` from each row's ``visits``, without a shuffle."""
    input_col = vectorizer.getInputCol()
    with_domains = df.withColumn(
        input_col, accepted_domains(get_domain_rule_name(vectorizer))
    )
    with_counts = with_domains.withColumn("n_visits", F.size(input_col).cast("bigint"))
    return vectorizer.transform(with_counts).drop(input_col)


def daily_coverage(messages: DataFrame, vectorizer: CountVectorizerModel) -> DataFrame:
    """Count out-of-vocabulary visits and messages with no vocabulary domain, per arrival day."""
    n_known = F.aggregate(
        F.unwrap_udt("features")["values"], F.lit(0.0), lambda acc, x: acc + x
    )
    return (
        vectorize_visits(messages, vectorizer)
        .withColumn("n_known", n_known.cast("bigint"))
        .groupBy(utc_day(F.unix_millis("arrived_at")).alias("arrival_day"))
        .agg(
            F.count("*").alias("n_messages"),
            F.sum("n_visits").alias("n_visits"),
            F.sum(F.col("n_visits") - F.col("n_known")).alias("n_unknown"),
            F.count_if(F.col("n_known") == 0).alias("n_blind"),
        )
    )
