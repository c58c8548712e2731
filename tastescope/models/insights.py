"""Classifier insights: domain importance and scores for web log users."""

import pyarrow as pa
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastescope.models.classifier import DomainClassifier, TrainingSet
from tastescope.models.features import PLACEHOLDER_DOMAIN
from tastescope.operators.audience import Audience
from tastescope.operators.ranking import SCORE_DECIMAL_PLACES, top_per_group
from tastescope.operators.visits import LABEL_COLUMN
from tastescope.operators.weblog import extract_hits, count_user_domain_hits
from tastescope.sources.scratch import materialize

# Users whose id is a multiple of this are held out when training the membership model.
HOLD_OUT_EVERY = 5


def top_domains_per_label(
    model: DomainClassifier, training_set: TrainingSet, k: int = 20
) -> DataFrame:
    """Return each label's top ``k`` domains by weight, with their visit counts for that label.

    Weights are standardized coefficients, so common and rare domains are comparable.
    """
    label_col = training_set.label
    feature_std = (
        training_set.examples.select(Summarizer.std(F.col("features")))
        .first()[0]
        .toArray()
    )
    scaled_weights = (model.regression.coefficientMatrix.toArray() * feature_std).T
    domain_weights = training_set.examples.sparkSession.createDataFrame(
        pa.table(
            {
                "domain": list(model.vectorizer.vocabulary),
                "weights": list(scaled_weights),
            }
        )
    )
    label_weights = (
        domain_weights.filter(F.col("domain") != PLACEHOLDER_DOMAIN)
        .select("domain", F.explode(F.map_from_arrays(F.lit(model.labels), "weights")))
        .select(
            F.col("key").alias(label_col),
            "domain",
            F.round("value", SCORE_DECIMAL_PLACES).alias("weight"),
        )
    )
    top_domains = top_per_group(
        label_weights, [label_col], [F.desc("weight"), "domain"], k
    )
    visit_counts = training_set.counts.groupBy(label_col, "domain").agg(
        F.sum("n").alias("n_visits")
    )
    joined = top_domains.join(visit_counts, [label_col, "domain"], "left").fillna(
        0, "n_visits"
    )
    return joined.select(label_col, "rank", "domain", "weight", "n_visits")


def score_log_users(model: DomainClassifier, log_lines: DataFrame) -> DataFrame:
    """Return ``(id, n_hits, gender_age, probability)`` for each known user in raw log lines."""
    hits = extract_hits(log_lines, model.rule)
    return model.score_counts(count_user_domain_hits(hits)).select(
        "id",
        F.col("n_visits").alias("n_hits"),
        F.col("predicted").alias(LABEL_COLUMN),
        "probability",
    )


def segment_profile(
    scored_users: DataFrame, audience: Audience, labels: list[str]
) -> DataFrame:
    """Compute predicted label distributions for members and non-members, including zero counts."""
    segments = (
        F.struct(
            F.lit(label).alias(LABEL_COLUMN),
            F.count_if(F.col(LABEL_COLUMN) == label).alias("n_users"),
        )
        for label in labels
    )
    group_counts = (
        audience.flag(scored_users)
        .groupBy("autouser")
        .agg(F.count("*").alias("group_users"), F.array(*segments).alias("segments"))
    )
    share = (F.col("n_users") / F.col("group_users")).alias("share")
    segment_counts = group_counts.select(
        "autouser", "group_users", F.inline("segments")
    )
    return segment_counts.select(
        "autouser", LABEL_COLUMN, "group_users", "n_users", share
    )


def membership_propensity(hits: DataFrame, audience: Audience) -> DataFrame:
    """Fit a membership model and return ``(id, autouser, held_out, probability)`` for each user."""
    counts = materialize(audience.flag(count_user_domain_hits(hits))).withColumns(
        {
            "held_out": F.col("id") % HOLD_OUT_EVERY == 0,
            "group": F.when(F.col("autouser") == 1, "member").otherwise("other"),
        }
    )
    model = TrainingSet.of_counts(counts.filter(~F.col("held_out")), "group").fit(
        family="binomial"
    )
    probability = model.chance_of("member").alias("probability")
    return model.predict_counts(counts).select(
        "id", "autouser", "held_out", probability
    )
