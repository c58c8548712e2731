"""Segment classifier evaluation: holdout testing, cross-validation and convergence."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from tastescope.models import features
from tastescope.models.classifier import (
    MAX_ITERATIONS,
    DomainClassifier,
    LabelledVectors,
    TrainingSet,
)
from tastescope.models.labels import LabelIndex
from tastescope.operators.visits import LABEL_COLUMN
from tastescope.sources.scratch import materialize

PENALTIES = (0.0001, 0.001, 0.01, 0.1)
FOLDS = 3

# High enough that the optimizer converges well before reaching the iteration limit.
CONVERGED_ITERATIONS = 5_000


def is_held_out() -> Column:
    """Return whether ``uid`` ends in 0-3, which selects 25% of UUIDs for the holdout set."""
    return F.right("uid", F.lit(1)).isin("0", "1", "2", "3")


def predict_held_out(counts: DataFrame, is_test: Column) -> DataFrame:
    """Predict the examples matching ``is_test`` with a model trained on the rest."""
    model = TrainingSet.of_counts(counts.filter(~is_test)).fit()
    return model.predict_counts(counts.filter(is_test))


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Count the examples (``n``) for each pair of true and ``predicted`` labels."""
    return predictions.groupBy(LABEL_COLUMN, "predicted").agg(F.count("*").alias("n"))


def label_scores(confusion: DataFrame) -> DataFrame:
    """Compute per-label precision and recall, plus overall accuracy. Undefined metrics are null."""
    n_correct = F.sum(
        F.when(F.col(LABEL_COLUMN) == F.col("predicted"), F.col("n")).otherwise(0)
    )
    actual = confusion.groupBy(LABEL_COLUMN).agg(
        F.sum("n").alias("n_true"), n_correct.alias("n_correct")
    )
    predicted = (
        confusion.groupBy("predicted").sum("n").toDF(LABEL_COLUMN, "n_predicted")
    )
    metrics = {
        "precision": F.try_divide("n_correct", "n_predicted"),
        "recall": F.try_divide("n_correct", "n_true"),
        "accuracy": confusion.agg(F.try_divide(n_correct, F.sum("n"))).scalar(),
    }
    return actual.join(predicted, LABEL_COLUMN, "full").fillna(0).withColumns(metrics)


def cross_validate(
    counts: DataFrame, penalties: Sequence[float] = PENALTIES, folds: int = FOLDS
) -> DataFrame:
    """Cross-validate on materialized counts; return ``(penalty, fold, n_test, n_correct, chosen)``.

    Folds are assigned by the last character of ``uid``, so a user's examples share a fold.
    ``chosen`` flags the penalty with the most correct predictions; ties go to the larger penalty.
    """
    spark = counts.sparkSession
    fold_id = F.ascii(F.right("uid", F.lit(1))) % folds

    @inheritable_thread_target(spark)
    def evaluate_fold(fold: int) -> DataFrame:
        scores = _evaluate_penalties(counts, fold_id == fold, penalties)
        return materialize(scores.withColumn("fold", F.lit(fold)))

    with ThreadPoolExecutor(folds) as pool:
        results = reduce(DataFrame.unionByName, pool.map(evaluate_fold, range(folds)))
    totals = results.groupBy("penalty").agg(F.sum("n_correct").alias("total"))
    best_penalty = totals.agg(
        F.max_by("penalty", F.struct("total", "penalty"))
    ).scalar()
    return results.filter(F.col("n_test") > 0).select(
        "penalty",
        "fold",
        "n_test",
        "n_correct",
        (F.col("penalty") == best_penalty).alias("chosen"),
    )


def fit_to_convergence(training_set: TrainingSet) -> tuple[DomainClassifier, DataFrame]:
    """Return a converged model and its ``(iteration, objective)`` history from iteration 0."""
    model = training_set.fit(max_iterations=CONVERGED_ITERATIONS)
    history = list(enumerate(model.objectives))
    spark = training_set.examples.sparkSession
    return model, spark.createDataFrame(
        history, "iteration int, objective double"
    ).coalesce(1)


def convergence_summary(training_set: TrainingSet, history: DataFrame) -> DataFrame:
    """Return one row comparing the final objective with that at the default iteration limit."""
    early_objective = F.when(F.col("iteration") <= MAX_ITERATIONS, F.col("objective"))
    domains = set(training_set.vectorizer.vocabulary) - {features.PLACEHOLDER_DOMAIN}
    return history.select(
        F.lit(training_set.size).cast("bigint").alias("n_examples"),
        F.lit(len(training_set.index.labels)).alias("n_labels"),
        F.lit(len(domains)).alias("n_features"),
        F.min("objective").alias("objective"),
        F.min(early_objective).alias(f"objective_at_{MAX_ITERATIONS}"),
        F.max("iteration").alias("iterations"),
    )


def _evaluate_penalties(
    counts: DataFrame, is_test: Column, penalties: Sequence[float]
) -> DataFrame:
    """Vectorize a train/test split once and evaluate every penalty on it.

    The models are discarded, so the vocabulary and any sharded weights stay on the executors.
    """
    vocabulary = features.build_vocabulary(
        features.domain_totals(counts.filter(~is_test))
    )
    n_features = max(vocabulary.count(), 1)
    vectors = features.vectorize_by_table(counts, vocabulary, n_features)
    train_df = vectors.filter(~is_test)
    test_df = vectors.filter(is_test)
    index = LabelIndex.fit(train_df, LABEL_COLUMN)
    n_test = test_df.count()
    n_correct = [0] * len(penalties)
    if index.labels and n_test:
        train_vectors = LabelledVectors(train_df, n_features, LABEL_COLUMN, index)
        n_correct = train_vectors.count_correct(test_df, penalties)
    scores = {
        "penalty": penalties,
        "n_test": [n_test] * len(penalties),
        "n_correct": n_correct,
    }
    return counts.sparkSession.createDataFrame(pa.table(scores)).coalesce(1)
