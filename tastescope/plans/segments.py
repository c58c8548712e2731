"""Queries that train a classifier on visited domains and then apply or evaluate it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastescope.models import evaluation, insights
from tastescope.models.classifier import DomainClassifier, TrainingSet
from tastescope.models.refresh import refresh_model
from tastescope.operators.audience import Audience
from tastescope.operators.messages import valid_messages
from tastescope.operators.visits import (
    EXAMPLE_KEYS,
    count_example_domains,
    count_unlabelled_domains,
)
from tastescope.operators.weblog import extract_hits
from tastescope.sources.scratch import materialize, new_result_path, new_temp_path
from tastescope.sources.tables import read_table, write_table

PREDICTION_COLUMNS = ("predicted", "probability")


def train_and_save(spark: SparkSession, data_dir: str) -> str:
    """Train the default model on ``data_dir``, save it to a temporary path and return the path."""
    model_path = new_temp_path(spark)
    TrainingSet.of_histories(_read_histories(spark, data_dir)).fit().save(model_path)
    return model_path


def segment_train_heuristic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the classifier on heuristic domains, save it and score the training set."""
    training_set = TrainingSet.of_histories(
        _read_histories(spark, data_dir), "heuristic"
    )
    model = training_set.fit()
    model.save(output or new_result_path(spark, "model"))
    return model.predict(training_set.examples).select(
        *EXAMPLE_KEYS, "n_domains", *PREDICTION_COLUMNS
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions before and after a save and reload that overwrites an untrained model."""
    model_path = new_temp_path(spark)
    training_set = TrainingSet.of_histories(_read_histories(spark, data_dir))
    training_set.fit(max_iterations=0).save(model_path)
    model = training_set.fit()
    model.save(model_path)
    predictions = model.predict(training_set.examples).select(
        *EXAMPLE_KEYS, *PREDICTION_COLUMNS
    )
    counts = training_set.counts.select(
        F.struct(*EXAMPLE_KEYS).alias("example"), "domain", "n"
    )
    loaded_predictions = DomainClassifier.load(model_path).predict_counts(counts)
    loaded_cols = (F.col(name).alias(f"loaded_{name}") for name in PREDICTION_COLUMNS)
    return predictions.join(
        loaded_predictions.select("example.*", *loaded_cols), list(EXAMPLE_KEYS)
    )


def segment_score_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the segment of each user with an unlabelled history."""
    histories = _read_histories(spark, data_dir)
    model = TrainingSet.of_histories(histories).fit()
    return model.predict_counts(count_unlabelled_domains(histories)).select(
        "uid", "n_visits", *PREDICTION_COLUMNS
    )


def segment_holdout_eval(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the holdout set and write its confusion matrix and per-label metrics to ``output``."""
    output = output or new_result_path(spark, "evaluation")
    counts = materialize(count_example_domains(_read_histories(spark, data_dir)))
    scored_holdout = evaluation.predict_held_out(counts, evaluation.is_held_out())
    predictions = materialize(
        scored_holdout.select(*EXAMPLE_KEYS, "n_visits", *PREDICTION_COLUMNS)
    )
    confusion_matrix = write_table(
        evaluation.confusion_counts(predictions), f"{output}/confusion"
    )
    write_table(evaluation.label_scores(confusion_matrix), f"{output}/scores")
    return predictions


def segment_penalty_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate each L2 penalty, then refit the best model on all data and save it."""
    counts = materialize(count_example_domains(_read_histories(spark, data_dir)))
    cv_results = evaluation.cross_validate(counts)
    best_penalty = cv_results.filter("chosen").agg(F.max("penalty")).first()[0]
    TrainingSet.of_counts(counts).fit(best_penalty).save(
        output or new_result_path(spark, "model")
    )
    return cv_results.withColumn("penalty", F.col("penalty").cast("decimal(5,4)"))


def segment_fit_converged(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train to convergence and report the cost of early stopping.

    Writes the converged model and its objective history to ``output``.
    """
    output = output or new_result_path(spark, "converged")
    training_set = TrainingSet.of_histories(_read_histories(spark, data_dir))
    model, history = evaluation.fit_to_convergence(training_set)
    model.save(f"{output}/model")
    return evaluation.convergence_summary(
        training_set, write_table(history, f"{output}/objective")
    )


def segment_model_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a baseline model and replace it if one retrained with streamed visits is no worse."""
    model_path = output or new_result_path(spark, "model")
    histories = _read_histories(spark, data_dir)
    TrainingSet.of_histories(histories.filter(~evaluation.is_held_out())).fit().save(
        model_path
    )
    messages = valid_messages(read_table(spark, data_dir, "visit_messages"))
    return refresh_model(histories, messages, model_path)


def segment_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most predictive domains for each gender and age group."""
    training_set = TrainingSet.of_histories(_read_histories(spark, data_dir))
    return insights.top_domains_per_label(training_set.fit(), training_set)


def segment_score_weblog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Write each log user's predicted segment to a table, training a model if none is given."""
    classifier = DomainClassifier.load(model or train_and_save(spark, data_dir))
    predictions = insights.score_log_users(classifier, _read_log_lines(spark, data_dir))
    return write_table(predictions, output or new_result_path(spark, "user_segments"))


def audience_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted gender and age distributions of the audience and other log users."""
    model = TrainingSet.of_histories(_read_histories(spark, data_dir)).fit()
    predictions = insights.score_log_users(model, _read_log_lines(spark, data_dir))
    return insights.segment_profile(
        predictions, _read_audience(spark, data_dir), model.labels
    )


def audience_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each log user's probability of audience membership from their visited domains."""
    hits = extract_hits(_read_log_lines(spark, data_dir))
    return insights.membership_propensity(hits, _read_audience(spark, data_dir))


def _read_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_visits")


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weblog")


def _read_audience(spark: SparkSession, data_dir: str) -> Audience:
    return Audience(read_table(spark, data_dir, "audience"))
