"""Tests comparing sharded regression with MLlib on synthetic visit counts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastescope.models import classifier, evaluation, sharded_regression
from tastescope.models.classifier import DomainClassifier, TrainingSet
from tastescope.sources.scratch import materialize
from tests.support import assert_same_rows, table, traffic

COUNTS_SCHEMA = "uid string, gender_age string, domain string, n long"


def generate_visit_counts(
    spark, n_users: int, n_labels: int, n_domains: int, domains_per_user: int
):
    """Generate per-user visit counts for random domains, plus one domain with a constant count."""
    rng = np.random.default_rng(n_users)
    rows = []
    for uid in range(n_users):
        example = (str(uid), str(uid % (n_labels + 1) % n_labels))
        visited = rng.choice(n_domains, domains_per_user, replace=False)
        rows += [(*example, f"d{domain}", rng.integers(1, 9)) for domain in visited]
        rows += [(*example, "constant", 3)]
    return table(spark, rows, COUNTS_SCHEMA)


@pytest.mark.parametrize(
    ("family", "labels", "penalty"), [("multinomial", 3, 0.001), ("binomial", 2, 2.0)]
)
def test_sharded_fit_matches_mllib(
    spark, monkeypatch, tmp_path, family, labels, penalty
):
    training = TrainingSet.of_counts(generate_visit_counts(spark, 200, labels, 60, 5))
    mllib_model = training.fit(penalty, 5, family)
    monkeypatch.setattr(classifier, "GATHERED_WEIGHTS", 0)
    overrides = {
        "WEIGHTS_PER_SHARD": 60,
        "EXAMPLES_PER_BLOCK": 100,
        "STEPS_PER_CHECKPOINT": 3,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(sharded_regression, name, value)
    sharded_model = training.fit(penalty, 5, family)
    assert sharded_model.objectives == pytest.approx(mllib_model.objectives, rel=1e-9)

    sharded_model.save(str(tmp_path / "model"))
    loaded_model = DomainClassifier.load(str(tmp_path / "model"))
    assert loaded_model.regression.getRegParam() == penalty
    actual, expected = (
        model.predict(training.examples) for model in (loaded_model, mllib_model)
    )
    assert_same_rows(actual.drop("features"), expected.drop("features"))


def test_large_model_is_collected_to_driver_only_once(spark):
    training = TrainingSet.of_counts(generate_visit_counts(spark, 200, 40, 4_000, 60))
    with traffic(spark) as metrics:
        training.fit(max_iterations=4)
    assert metrics["gathered"] < 2 * 8 * 40 * len(training.vectorizer.vocabulary)


def test_cross_validation_collects_at_most_one_model_per_fit(spark):
    counts = generate_visit_counts(spark, 120, 40, 4_000, 100)
    with traffic(spark) as metrics:
        results = evaluation.cross_validate(counts, [0.1], folds=2).collect()
    assert sum(row.n_test for row in results) == 120
    assert metrics["gathered"] < len(results) * 2 * 8 * 40 * 4_000


def test_cross_validation_does_not_collect_weights_or_vocabulary(spark):
    counts = generate_visit_counts(spark, 120, 40, 40_000, 600)
    counts = materialize(counts.withColumn("domain", F.sha2("domain", 512)))
    with traffic(spark) as metrics:
        results = evaluation.cross_validate(counts, [0.1], folds=2).collect()
    assert sum(row.n_test for row in results) == 120
    # Each fold's vocabulary has over 20,000 domains at 128 bytes each, excluding their weights.
    assert metrics["gathered"] < 20_000 * 128


def test_sharded_cross_validation_matches_collected_models(spark, monkeypatch):
    unseen_label_df = table(
        spark, [("1000", "unseen in the other fold", None, 0)], COUNTS_SCHEMA
    )
    counts = generate_visit_counts(spark, 300, 4, 60, 5).union(unseen_label_df)
    penalties = [0.001, 2.0]
    expected = []
    for fold in range(2):
        is_test = F.col("uid").cast("int") % 2 == fold
        training = TrainingSet.of_counts(counts.filter(~is_test))
        for penalty in penalties:
            rows = (
                training.fit(penalty).predict_counts(counts.filter(is_test)).collect()
            )
            n_correct = sum(row.predicted == row.gender_age for row in rows)
            expected.append((penalty, fold, len(rows), n_correct))
    assert_same_rows(
        evaluation.cross_validate(counts, penalties, 2).drop("chosen"), expected
    )

    monkeypatch.setattr(classifier, "GATHERED_WEIGHTS", 0)
    monkeypatch.setattr(sharded_regression, "WEIGHTS_PER_SHARD", 160)
    monkeypatch.setattr(sharded_regression, "EXAMPLES_PER_BLOCK", 100)
    assert_same_rows(
        evaluation.cross_validate(counts, penalties, 2).drop("chosen"), expected
    )
