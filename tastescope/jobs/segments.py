"""Jobs that process visit histories and train or apply the segment classifier."""

from pyspark.sql import DataFrame, SparkSession

from tastescope.models.classifier import (
    MAX_ITERATIONS,
    PENALTY,
    DomainClassifier,
    TrainingSet,
)
from tastescope.models.insights import score_log_users
from tastescope.operators.visits import (
    EXAMPLE_KEYS,
    count_domains,
    extract_domain_lists,
)
from tastescope.sources.files import read_histories, read_lines
from tastescope.sources.tables import write_table


def list_visit_domains(
    spark: SparkSession, histories: str, rule: str = "strict"
) -> DataFrame:
    """Extract URL and domain lists from JSON Lines histories using the strict or heuristic rule."""
    return extract_domain_lists(read_histories(spark, histories), rule)


def train_segments(
    spark: SparkSession,
    histories: str,
    model: str,
    rule: str = "strict",
    penalty: float = PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train the segment classifier on JSON Lines histories, save it and score the training set."""
    training_set = TrainingSet.of_histories(read_histories(spark, histories), rule)
    classifier = training_set.fit(penalty, max_iterations)
    classifier.save(model)
    predictions = classifier.predict(training_set.examples)
    return predictions.select(*EXAMPLE_KEYS, "n_visits", "predicted", "probability")


def score_histories(
    spark: SparkSession, histories: str, model: str, output: str
) -> DataFrame:
    """Predict the segment of every user in JSON Lines histories with a saved model."""
    classifier = DomainClassifier.load(model)
    user_histories = read_histories(spark, histories).dropna(subset="uid")
    predictions = classifier.predict_counts(
        count_domains(user_histories, "uid", rule=classifier.rule)
    )
    return write_table(
        predictions.select("uid", "n_visits", "predicted", "probability"), output
    )


def score_log(spark: SparkSession, log: str, model: str, output: str) -> DataFrame:
    """Predict the segment of every user in raw log files with a saved model."""
    predictions = score_log_users(DomainClassifier.load(model), read_lines(spark, log))
    return write_table(predictions, output)
