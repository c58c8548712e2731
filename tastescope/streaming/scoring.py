"""Segment predictions for decoded visit messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastescope.functions.times import hour_start
from tastescope.models.classifier import DomainClassifier
from tastescope.operators.visits import LABEL_COLUMN
from tastescope.sources.filesystem import make_folder, glob_paths

# Sum evidence as decimals so the result does not depend on message order.
EVIDENCE_TYPE = "decimal(26,12)"


def predict_per_message(
    messages: DataFrame, model: DomainClassifier, label_column: str = LABEL_COLUMN
) -> DataFrame:
    """Score each message on its own visits, adding ``n_visits`` and ``label_column``."""
    predictions = model.predict_visits(messages)
    return predictions.select(
        *messages.columns, "n_visits", F.col("predicted").alias(label_column)
    )


def predict_per_user(messages: DataFrame, model: DomainClassifier) -> DataFrame:
    """Return ``(uid, n_messages, n_visits, gender_age)`` based on all of each user's messages.

    The state holds one running sum per label instead of the raw visits, so it has a small, constant
    size per user regardless of activity.
    """
    evidence_sums = (
        F.sum(F.col("evidence")[index].cast(EVIDENCE_TYPE)).cast("double")
        for index in range(len(model.labels))
    )
    user_totals = (
        model.weigh_visits(messages)
        .groupBy("uid")
        .agg(
            F.count("*").alias("n_messages"),
            F.sum("n_visits").alias("n_visits"),
            F.array(*evidence_sums).alias("evidence"),
        )
    )
    return user_totals.withColumn(
        LABEL_COLUMN, model.label_for(F.col("evidence"))
    ).drop("evidence")


def count_hourly_segments(messages: DataFrame, model: DomainClassifier) -> DataFrame:
    """Count messages per arrival hour and predicted label as ``(hour_ms, n_messages, counts)``."""
    label_counts = (
        F.struct(
            F.lit(label).alias(LABEL_COLUMN),
            F.count_if(F.col(LABEL_COLUMN) == label).alias("n"),
        )
        for label in sorted(model.labels)
    )
    hourly_counts = (
        predict_per_message(messages, model)
        .groupBy(hour_start(F.unix_millis("arrived_at")).alias("hour_ms"))
        .agg(F.count("*").alias("n_messages"), F.array(*label_counts).alias("counts"))
    )
    return hourly_counts.withColumn(
        "counts", F.filter("counts", lambda count: count.n > 0)
    )


def ensure_checkpoint_matches_model(
    spark: SparkSession, checkpoint: str, model: DomainClassifier
) -> None:
    """Record the model UID, or raise if the checkpoint holds another model's evidence sums."""
    marker_dir = f"{checkpoint}/model"
    model_uids = {
        path.rsplit("/", 1)[1] for path in glob_paths(spark, f"{marker_dir}/*")
    }
    if model_uids - {model.regression.uid}:
        raise ValueError(
            f"{checkpoint} belongs to another model; replay into a new checkpoint"
        )
    make_folder(spark, f"{marker_dir}/{model.regression.uid}")
