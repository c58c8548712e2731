"""Tests for classifier queries: accuracy on realistic data and output on edge-case data."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastescope.models.classifier import DomainClassifier, TrainingSet
from tastescope.models.evaluation import fit_to_convergence
from tastescope.models.insights import score_log_users
from tastescope.operators.visits import count_example_domains, count_unlabelled_domains
from tastescope.plans import segments, streams, visits
from tastescope.sources.schemas import HISTORIES
from tastescope.sources.tables import read_table
from tests import odd_tables
from tests.planted import LABELS, generate_labeled_histories
from tests.support import assert_same_rows, get_dataset_dir, settings, table


@pytest.fixture(scope="module")
def data_dir():
    return get_dataset_dir("sf0.01")


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return segments.train_and_save(spark, data_dir)


def accuracy(rows) -> float:
    return np.mean([row.predicted == row.gender_age for row in rows])


def test_model_roundtrip_preserves_predictions(spark, odd_dir):
    rows = segments.model_roundtrip(spark, odd_dir).collect()
    assert len(rows) == 6
    for row in rows:
        assert (row.loaded_predicted, row.loaded_probability) == (
            row.predicted,
            row.probability,
        )


def test_heuristic_model(spark, data_dir, tmp_path):
    path = str(tmp_path / "model")
    assert (
        accuracy(segments.segment_train_heuristic(spark, data_dir, path).collect())
        >= 0.6
    )
    assert DomainClassifier.load(path).rule == "heuristic"


def test_holdout_report(spark, data_dir, tmp_path):
    rows = segments.segment_holdout_eval(spark, data_dir, str(tmp_path)).collect()
    assert accuracy(rows) >= 0.35 and {row.uid[-1] for row in rows} == set("0123")
    pair_counts = Counter((row.gender_age, row.predicted) for row in rows)
    confusion_df = spark.read.parquet(str(tmp_path / "confusion"))
    assert_same_rows(confusion_df, [(*pair, n) for pair, n in pair_counts.items()])
    for score in spark.read.parquet(str(tmp_path / "scores")).collect():
        actual = [row for row in rows if row.gender_age == score.gender_age]
        predicted = [row for row in rows if row.predicted == score.gender_age]
        expected = [
            accuracy(group) if group else None for group in (predicted, actual, rows)
        ]
        assert [score.precision, score.recall, score.accuracy] == pytest.approx(
            expected
        )


def test_penalty_search_saves_best_model(spark, data_dir, tmp_path):
    path = str(tmp_path / "model")
    rows = segments.segment_penalty_search(spark, data_dir, path).collect()
    chosen = [row for row in rows if row.chosen]
    assert len(rows) == 12 and len(chosen) == 3
    assert sum(row.n_correct for row in chosen) >= 0.35 * sum(
        row.n_test for row in chosen
    )
    assert DomainClassifier.load(path).regression.getRegParam() == float(
        chosen[0].penalty
    )


def test_segment_profile_matches_weblog_predictions(spark, data_dir, model):
    users = segments.segment_score_weblog(spark, data_dir, model=model).collect()
    profile = segments.audience_segment_profile(spark, data_dir).collect()
    assert len(profile) == 2 * len(DomainClassifier.load(model).labels)
    assert sum(row.share for row in profile) == pytest.approx(2)
    totals = sum((Counter({row.gender_age: row.n_users}) for row in profile), Counter())
    assert totals == Counter(user.gender_age for user in users)


def test_propensity_ranks_holdout_members_above_non_members(spark, data_dir):
    rows = segments.audience_propensity(spark, data_dir).filter("held_out").collect()
    positives, negatives = (
        [row.probability for row in rows if row.autouser == n] for n in (1, 0)
    )
    assert np.greater.outer(positives, negatives).mean() >= 0.6


@pytest.mark.parametrize(
    "query", [streams.segment_score_stream, streams.segment_history_score_stream]
)
def test_streaming_predictions_beat_majority_class_baseline(
    spark, data_dir, model, query
):
    labels_df = (
        read_table(spark, data_dir, "labelled_visits")
        .select("uid", "gender_age")
        .dropna()
    )
    labels = dict(labels_df.collect())
    rows = [
        row
        for row in query(spark, data_dir, model=model).collect()
        if row.uid in labels
    ]
    majority_label = DomainClassifier.load(model).labels[0]
    n_correct = sum(labels[row.uid] == row.gender_age for row in rows)
    assert n_correct > sum(labels[row.uid] == majority_label for row in rows)


def test_published_messages_and_hourly_counts_match_scored_stream(
    spark, odd_dir, model
):
    scored = streams.segment_score_stream(spark, odd_dir, model=model).select(
        "uid", "gender_age"
    )
    assert_same_rows(
        streams.stream_encode(spark, odd_dir, model=model).drop("message"), scored
    )
    hourly_counts = streams.stream_segment_counts(spark, odd_dir, model=model)
    totals = hourly_counts.selectExpr("inline(counts)").groupBy("gender_age").sum("n")
    assert_same_rows(totals, scored.groupBy("gender_age").count())


def test_only_unlabelled_users_are_scored(spark, odd_dir):
    scored = segments.segment_score_unlabelled(spark, odd_dir).dropna()
    assert_same_rows(scored.select("uid", "n_visits"), [("u7", 2), ("u8", 0)])


def test_convergence_report_on_edge_case_data(spark, odd_dir, tmp_path):
    summary = segments.segment_fit_converged(spark, odd_dir, str(tmp_path)).first()
    saved_model = DomainClassifier.load(str(tmp_path / "model"))
    assert summary[:3] == (6, 4, len(saved_model.vectorizer.vocabulary))
    assert (
        segments.segment_top_domains(spark, odd_dir).count() == 4 * summary.n_features
    )


def fit_converged_model(spark, data_dir) -> DomainClassifier:
    histories = read_table(spark, data_dir, "labelled_visits")
    return fit_to_convergence(TrainingSet.of_histories(histories))[0]


def compute_label_agreement(left, right) -> float:
    """Return the fraction of keys with matching labels in two (key, label) DataFrames."""
    left, right = dict(left.collect()), dict(right.collect())
    return np.mean([label == right[key] for key, label in left.items()])


def test_model_roundtrip_meets_training_accuracy_threshold(spark, data_dir):
    assert accuracy(segments.model_roundtrip(spark, data_dir).collect()) >= 0.6


def test_unlabelled_predictions_mostly_match_converged_model(spark):
    data_dir = get_dataset_dir("sf0.1")
    counts = count_unlabelled_domains(read_table(spark, data_dir, "labelled_visits"))
    converged = fit_converged_model(spark, data_dir).predict_counts(counts)
    scored = segments.segment_score_unlabelled(spark, data_dir)
    assert (
        compute_label_agreement(
            scored.select("uid", "predicted"), converged.select("uid", "predicted")
        )
        >= 0.7
    )


def test_weblog_predictions_mostly_match_converged_model(spark, data_dir, model):
    lines = read_table(spark, data_dir, "weblog")
    converged = score_log_users(fit_converged_model(spark, data_dir), lines)
    scored = segments.segment_score_weblog(spark, data_dir, model=model)
    assert (
        compute_label_agreement(
            scored.select("id", "gender_age"), converged.select("id", "gender_age")
        )
        >= 0.7
    )


def test_most_top_domains_are_overrepresented_in_their_segment(spark, data_dir):
    counts = count_example_domains(read_table(spark, data_dir, "labelled_visits"))
    n_users = dict(counts.groupBy("gender_age").agg(F.count_distinct("uid")).collect())
    domain_totals = dict(counts.groupBy("domain").sum("n").collect())
    is_overrepresented = [
        row.n_visits / n_users[row.gender_age]
        > domain_totals[row.domain] / sum(n_users.values())
        for row in segments.segment_top_domains(spark, data_dir).collect()
    ]
    assert np.mean(is_overrepresented) >= 0.7


@pytest.mark.parametrize("partitions", ["1", "5"])
def test_saved_model_uses_published_feature_indices(spark, data_dir, partitions):
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        loaded_model = DomainClassifier.load(segments.train_and_save(spark, data_dir))
    vocabulary_df = visits.domain_vocabulary(spark, data_dir).select(
        "feature_index", "domain"
    )
    assert dict(vocabulary_df.collect()) == dict(
        enumerate(loaded_model.vectorizer.vocabulary)
    )


def test_refresh_evaluates_old_and_new_models_on_holdout(spark, data_dir):
    rows = segments.segment_model_refresh(spark, data_dir).collect()
    old_acc, new_acc = (
        np.mean([row[column] == row.gender_age for row in rows])
        for column in ("old_predicted", "new_predicted")
    )
    assert min(old_acc, new_acc) >= 0.35 and {row.promoted for row in rows} == {
        new_acc >= old_acc
    }


@pytest.mark.parametrize(("streamed", "promoted"), [("fm", True), ("mf", False)])
def test_refresh_promotes_model_unless_accuracy_drops(
    spark, tmp_path, streamed, promoted
):
    def make_message(uid, site):
        return odd_tables.make_payload(
            uid, *[f"http://new-{site}.test/"] * (9 if "0" in uid else 1)
        )

    users = [(f"{label}{digit}", label) for label in "fm" for digit in "0456"]
    histories = [
        (uid, label, odd_tables.make_visits(f"http://{label}.test/"))
        for uid, label in users
    ]
    sites = dict(users) | dict(zip(["f0", "m0"], streamed))
    tables = {
        "labelled_visits": histories,
        "visit_messages": odd_tables.make_message_rows(
            [make_message(*pair) for pair in sites.items()]
        ),
    }
    input_dir = odd_tables.write_tables(spark, tmp_path, tables)
    path = str(tmp_path / "model")
    predicted = "fm" if promoted else "mf"
    assert_same_rows(
        segments.segment_model_refresh(spark, input_dir, path),
        [
            (f"{old}0", old, 10, 9, old, new, promoted)
            for old, new in zip("fm", predicted)
        ],
    )
    assert (
        "new-f.test" in DomainClassifier.load(path).vectorizer.vocabulary
    ) == promoted


@pytest.mark.parametrize(
    ("n_labels", "family"), [(3, "multinomial"), (2, "binomial"), (1, "auto")]
)
def test_join_based_scoring_matches_vector_scoring(spark, n_labels, family):
    rows = [row for row in generate_labeled_histories() if row[1] in LABELS[:n_labels]]
    model = TrainingSet.of_histories(table(spark, rows, HISTORIES)).fit(family=family)
    counts = count_example_domains(
        table(spark, [*generate_labeled_histories(), ("idle", "", [])], HISTORIES)
    )
    scored = model.score_counts(counts)
    assert_same_rows(scored, model.predict_counts(counts).select(scored.columns))
