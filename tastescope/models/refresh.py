"""Model retraining on updated histories, with promotion based on holdout accuracy."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastescope.models.classifier import DomainClassifier, TrainingSet
from tastescope.models.evaluation import is_held_out
from tastescope.operators.joins import LookupTable
from tastescope.operators.visits import (
    EXAMPLE_KEYS,
    LABEL_COLUMN,
    count_domains,
    count_example_domains,
    filter_labelled,
)
from tastescope.sources.scratch import materialize

logger = logging.getLogger(__name__)


def refresh_model(histories: DataFrame, messages: DataFrame, path: str) -> DataFrame:
    """Retrain with the visits in ``messages`` added, and promote the new model if it is no worse.

    Promotion overwrites the model at ``path``, which must not have been trained on holdout users.
    Both models are evaluated on those users' full histories. Returns their predictions along with
    ``n_visits``, ``n_streamed`` and ``promoted``.
    """
    old_model = DomainClassifier.load(path)
    label_lookup = LookupTable(
        filter_labelled(histories).select(*EXAMPLE_KEYS).distinct(), "uid"
    )
    streamed_counts = label_lookup.attach(
        count_domains(messages, "uid", rule=old_model.rule)
    )
    combined = count_example_domains(histories, old_model.rule).withColumn(
        "n_streamed", F.lit(0)
    )
    combined = combined.unionByName(
        streamed_counts.withColumn("n_streamed", F.col("n"))
    )
    aggregated = (
        combined.groupBy(*EXAMPLE_KEYS, "domain")
        .sum("n", "n_streamed")
        .toDF(*combined.columns)
    )
    merged_counts = materialize(aggregated)
    counts = merged_counts.drop("n_streamed")
    holdout = merged_counts.filter(is_held_out())
    new_model = TrainingSet.of_counts(
        counts.filter(~is_held_out()), rule=old_model.rule
    ).fit()

    results = (
        holdout.groupBy(*EXAMPLE_KEYS)
        .sum("n", "n_streamed")
        .toDF(*EXAMPLE_KEYS, "n_visits", "n_streamed")
    )
    models = {"old_predicted": old_model, "new_predicted": new_model}
    for col_name, model in models.items():
        predictions = model.predict_counts(counts.filter(is_held_out())).select(
            *EXAMPLE_KEYS, "predicted"
        )
        results = results.join(
            predictions.withColumnRenamed("predicted", col_name), list(EXAMPLE_KEYS)
        )
    results = materialize(results)
    correct_counts = (
        F.count_if(F.col(col_name) == F.col(LABEL_COLUMN)) for col_name in models
    )
    n_test, old_correct, new_correct = results.agg(
        F.count("*"), *correct_counts
    ).first()
    accuracies = old_correct / max(n_test, 1), new_correct / max(n_test, 1)
    logger.info(
        "held-out accuracy of the old model %.4f, of the new one %.4f", *accuracies
    )
    if promoted := new_correct >= old_correct:
        new_model.save(path)
    return results.withColumn("promoted", F.lit(promoted))
