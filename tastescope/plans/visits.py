"""Queries on the ``labelled_visits`` and ``visit_messages`` tables that need no classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastescope.models import features
from tastescope.models.labels import number_labels
from tastescope.operators import visits
from tastescope.operators.affinity import rank_by_segment
from tastescope.operators.joins import LookupTable
from tastescope.operators.messages import decode_messages, valid_messages
from tastescope.operators.visits import EXAMPLE_KEYS, LABEL_COLUMN
from tastescope.sources.scratch import materialize, new_result_path
from tastescope.sources.tables import read_table, write_table


def explode_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the nested histories into one row per visit."""
    return visits.flatten_visits(_read_histories(spark, data_dir))


def url_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per URL and extract each host using standard URL syntax."""
    return visits.count_visits_by_url(_read_histories(spark, data_dir))


def domain_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the domains extracted by the strict and heuristic rules."""
    return visits.compare_domain_rules(_read_histories(spark, data_dir))


def user_domain_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each labelled user's visited domains into one training record."""
    return visits.build_domain_bags(_read_histories(spark, data_dir))


def segment_domain_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank domains by affinity within each gender and age group."""
    histories = visits.filter_labelled(_read_histories(spark, data_dir))
    return rank_by_segment(
        visits.explode_visit_domains(histories, LABEL_COLUMN), LABEL_COLUMN
    )


def domain_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the segment classifier's domain vocabulary and write it to a table."""
    totals = features.domain_totals(
        visits.count_example_domains(_read_histories(spark, data_dir))
    )
    vocabulary = features.build_vocabulary(totals)
    return write_table(vocabulary, output or new_result_path(spark, "vocabulary"))


def domain_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled user's visit counts over the vocabulary, one row per domain."""
    counts = materialize(visits.count_example_domains(_read_histories(spark, data_dir)))
    vocabulary = features.build_vocabulary(features.domain_totals(counts))
    indexed_counts = LookupTable(
        vocabulary.select("domain", "feature_index"), "domain"
    ).attach(counts)
    return indexed_counts.select(*EXAMPLE_KEYS, "domain", "feature_index", "n")


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the segment labels by descending frequency."""
    examples = (
        visits.filter_labelled(_read_histories(spark, data_dir))
        .select(*EXAMPLE_KEYS)
        .distinct()
    )
    return number_labels(examples, LABEL_COLUMN)


def decode_visits_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archived visit messages into typed columns and flag invalid messages."""
    return decode_messages(
        read_table(spark, data_dir, "visit_messages").drop("arrived_at")
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily traffic to out-of-vocabulary domains."""
    domains = visits.explode_visit_domains(
        visits.filter_labelled(_read_histories(spark, data_dir))
    )
    totals = domains.groupBy("domain").agg(F.count("*").alias("n_visits"))
    vectorizer = features.build_vectorizer(features.build_vocabulary(totals))
    messages = valid_messages(read_table(spark, data_dir, "visit_messages"))
    return features.daily_coverage(messages, vectorizer)


def _read_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_visits")
