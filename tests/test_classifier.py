"""Classifier training, persistence and evaluation on synthetic histories with a known signal."""

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastescope.jobs import segments as jobs
from tastescope.models import evaluation, features, insights
from tastescope.models.classifier import PENALTY, DomainClassifier, TrainingSet
from tastescope.models.labels import LabelIndex
from tastescope.operators.audience import Audience
from tastescope.operators.visits import count_example_domains
from tastescope.operators.weblog import extract_hits
from tastescope.sources.schemas import AUDIENCE, HISTORIES
from tests.odd_tables import make_visits
from tests.planted import LABELS, generate_labeled_histories, generate_urls_for_label
from tests.support import assert_same_rows, table, write_files


@pytest.fixture(scope="module")
def histories(spark):
    return table(spark, generate_labeled_histories(), HISTORIES)


@pytest.fixture(scope="module")
def training(histories):
    return TrainingSet.of_histories(histories)


@pytest.fixture(scope="module")
def model(training):
    return training.fit()


def test_holdout_predictions_are_accurate_without_data_leakage(
    spark, histories, training
):
    def predict(counts):
        predictions = evaluation.predict_held_out(counts, evaluation.is_held_out())
        return predictions.select(
            "uid", "gender_age", "predicted", "probability"
        ).collect()

    before = predict(training.counts)
    assert np.mean([row.predicted == row.gender_age for row in before]) > 0.95
    outlier = ("intruder-0", "other", make_visits(*["http://own0-a.example/"] * 99))
    after = predict(
        count_example_domains(histories.union(table(spark, [outlier], HISTORIES)))
    )
    assert_same_rows([row for row in after if row.uid != "intruder-0"], before)


def test_predictions_from_counts_visits_and_summed_weights_match(
    spark, histories, model
):
    edge_cases = [
        ("a", "?", None),
        ("b", "?", [None]),
        ("c", "?", make_visits("http://unseen.example/", None)),
    ]
    df = histories.union(table(spark, edge_cases, HISTORIES))
    columns = ["uid", "n_visits", "predicted", "probability"]
    by_counts = (
        model.predict_counts(count_example_domains(df)).select(columns).collect()
    )
    assert_same_rows(model.predict_visits(df).select(columns), by_counts)
    by_weights = model.weigh_visits(df).select(
        "uid", "n_visits", model.label_for(F.col("evidence"))
    )
    assert_same_rows(by_weights, [row[:3] for row in by_counts])
    assert len({row[2:] for row in by_counts if row.uid in ("a", "b", "c")}) == 1


def test_save_overwrites_existing_model_and_preserves_domain_rule(
    spark, model, tmp_path
):
    records = [
        {
            "uid": "a",
            "gender_age": "F",
            "visits": make_visits("http://sport.example:80/"),
        },
        {
            "uid": "b",
            "gender_age": "M",
            "visits": make_visits("http://news.example:80/"),
        },
    ]
    source = write_files(
        tmp_path / "in", {"a.json": "\n".join(map(json.dumps, records))}
    )
    path = str(tmp_path / "model")
    model.save(path)
    train_predictions = jobs.train_segments(spark, source, path, "heuristic").drop(
        "gender_age"
    )

    loaded = DomainClassifier.load(path)
    assert (loaded.rule, loaded.labels) == ("heuristic", ["F", "M"])
    assert_same_rows(
        jobs.score_histories(spark, source, path, str(tmp_path / "people")),
        train_predictions,
    )
    log_dir = write_files(
        tmp_path / "log", {"a.log": "1 0 http://m.news.example:80/\n2 0 ftp://x\n"}
    )
    users = jobs.score_log(spark, log_dir, path, str(tmp_path / "users"))
    assert users.filter("id = 1").first().gender_age == "M"


def test_vocabulary_keeps_top_domains_by_visit_count_then_name(spark):
    rows = [("top", 9), ("b", 2), ("я", 2), ("B", 2), ("a", 1), (None, 0)]
    counts = table(spark, rows, "domain string, n bigint")
    vocabulary = features.build_vocabulary(features.domain_totals(counts), 3)
    assert_same_rows(
        vocabulary.select("domain", "feature_index"), [("top", 0), ("B", 1), ("b", 2)]
    )
    assert set(features.build_vectorizer(vocabulary).vocabulary) == {"top", "B", "b"}


def test_label_encoding_round_trip(spark):
    examples = table(spark, [("b",), ("b",), ("a",), ("",), ("B",)], "label string")
    index = LabelIndex.fit(examples, "label")
    encoded = index.encoder("label", "number").transform(examples)
    decoded = index.decoder("number", "again").transform(encoded).distinct()
    assert_same_rows(
        decoded, [("b", 0.0, "b"), ("", 1.0, ""), ("B", 2.0, "B"), ("a", 3.0, "a")]
    )


@pytest.mark.parametrize(
    "rows",
    [
        [("a", "F", make_visits("http://a.example/")), ("b", "F", None)],
        [("a", "F", None), ("b", "F", []), ("c", "M", make_visits("no url"))],
    ],
    ids=["one label", "no domains"],
)
def test_degenerate_data_predicts_majority_class(spark, rows):
    df = table(spark, rows, HISTORIES)
    fitted = TrainingSet.of_histories(df).fit()
    assert {row.predicted for row in fitted.predict_visits(df).collect()} == {"F"}
    labels = fitted.weigh_visits(df).select(fitted.label_for(F.col("evidence")))
    assert_same_rows(labels.distinct(), [("F",)])


def test_training_requires_labelled_examples(spark):
    with pytest.raises(ValueError, match="no labelled examples"):
        TrainingSet.of_histories(table(spark, [("a", None, None)], HISTORIES)).fit()


def test_converged_objective_matches_gradient_descent_minimum(training):
    rows = training.examples.collect()
    counts = np.array([row.features.toArray() for row in rows])
    inputs = (counts - counts.mean(axis=0)) / counts.std(axis=0, ddof=1)
    targets = np.array([[row.gender_age == label for label in LABELS] for row in rows])
    weights = np.zeros((inputs.shape[1], len(LABELS)))
    intercepts = np.zeros(len(LABELS))
    for _ in range(20_000):
        probs = np.exp(inputs @ weights + intercepts)
        probs /= probs.sum(axis=1, keepdims=True)
        weights -= inputs.T @ (probs - targets) / len(rows) + PENALTY * weights
        intercepts -= (probs - targets).mean(axis=0)
    min_objective = -np.log(probs[targets]).mean() + PENALTY / 2 * (weights**2).sum()

    _, history = evaluation.fit_to_convergence(training)
    summary = evaluation.convergence_summary(training, history).first()
    assert summary[:3] == (len(rows), len(LABELS), inputs.shape[1])
    assert summary.objective == pytest.approx(min_objective, rel=1e-4)
    assert summary.objective <= summary.objective_at_10
    assert history.count() == summary.iterations + 1


def test_cross_validation_breaks_ties_by_larger_penalty(training):
    results = evaluation.cross_validate(
        training.counts, [0.01, 0.010001, 1e6]
    ).collect()
    assert {row.penalty for row in results if row.chosen} == {0.010001}
    assert sorted(row.fold for row in results if row.chosen) == [0, 1, 2]
    assert sum(row.n_test for row in results if row.chosen) == training.size


def test_top_domains_per_label_match_synthetic_signal(model, training):
    rows = insights.top_domains_per_label(model, training, k=4).collect()
    assert len(rows) == 4 * len(LABELS)
    for row in rows:
        assert (
            row.domain.startswith(f"own{LABELS.index(row.gender_age)}")
            and row.n_visits > 0
        )


def generate_log_and_audience(spark):
    """Return log lines and an audience of odd-ID users, who visit URLs typical of the last label."""
    rng = random.Random(6)
    lines = [
        (f"{user}\t0\t{url}",)
        for user in range(-10, 50)
        for url in generate_urls_for_label(LABELS[2 if user % 2 else 0], 12, rng)
    ]
    lines += [("-\t0\thttp://mail.example/",), ("77\t0\tno url",), ("",)]
    audience_rows = [([str(user) for user in range(-9, 99, 2)],), (None,)]
    return table(spark, lines, "line string"), Audience(
        table(spark, audience_rows, AUDIENCE)
    )


def test_segment_profile_separates_audience_from_other_users(spark, model):
    lines, audience = generate_log_and_audience(spark)
    profile = insights.segment_profile(
        insights.score_log_users(model, lines), audience, LABELS
    )
    dominant = {(0, LABELS[0]), (1, LABELS[2])}
    groups = [(autouser, label) for autouser in (0, 1) for label in LABELS]
    expected = [
        (*group, 30, 30 * (group in dominant), float(group in dominant))
        for group in groups
    ]
    assert_same_rows(profile, expected)


def test_propensity_identifies_holdout_members(spark):
    lines, audience = generate_log_and_audience(spark)
    users = insights.membership_propensity(extract_hits(lines), audience)
    expected = [
        (user, user % 2, user % 5 == 0, user % 2 == 1) for user in range(-10, 50)
    ]
    assert_same_rows(
        users.withColumn("probability", F.col("probability") > 0.5), expected
    )
