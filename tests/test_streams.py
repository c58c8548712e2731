"""Tests for streaming jobs across micro-batches, restarts and crashes, using synthetic data."""

import json
import random
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tastescope.jobs import streams
from tastescope.models.classifier import DomainClassifier, TrainingSet
from tastescope.operators import messages
from tastescope.operators.visits import count_domains
from tastescope.sources import stores
from tastescope.sources.keyed_table import KeyedTable
from tastescope.sources.schemas import HISTORIES, MESSAGES
from tastescope.streaming import endpoints, scoring
from tastescope.streaming.running import Schedule
from tests.odd_tables import make_message_rows, make_payload
from tests.planted import LABELS, generate_labeled_histories, generate_urls_for_label
from tests.support import assert_same_rows, settings, table, write_files

DRAIN_SCHEDULE = Schedule(drain=True)


def make_payload_for_label(uid: str, label: str, count: int) -> bytes:
    return make_payload(
        uid, *generate_urls_for_label(label, count, random.Random(count))
    )


BATCHES = [
    [
        make_payload_for_label("ann", LABELS[0], 3),
        make_payload_for_label("bob", LABELS[1], 6),
        b'{"uid": "cut',
    ],
    [
        make_payload_for_label("ann", LABELS[2], 30),
        make_payload("bob"),
        make_payload("eve", "no url"),
        None,
    ],
    [
        make_payload_for_label("bob", LABELS[1], 6),
        make_payload(None, "http://mail.example/"),
    ],
]


class FakeTopic:
    """A Parquet-backed fake topic that appends message batches one at a time."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.path = str(base_dir / "topic")

    def arrivals(self):
        for batch_id, payloads in enumerate(BATCHES):
            batch_df = table(
                self.spark, make_message_rows(payloads, 4 * batch_id), MESSAGES
            )
            batch_df.coalesce(1).write.mode("append").parquet(self.path)
            yield batch_id

    def valid_messages(self):
        return messages.valid_messages(self.spark.read.parquet(self.path))


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def topic(spark, tmp_path):
    return FakeTopic(spark, tmp_path)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.of_histories(
        table(spark, generate_labeled_histories(), HISTORIES)
    )


@pytest.fixture(scope="module")
def model(training, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("saved") / "model")
    training.fit().save(path)
    return path


def drain_with_crash_and_restart(start_query) -> None:
    """Inject a failure immediately after an upsert, then restart the streaming query."""
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(*args):
        original_upsert(*args)
        raise RuntimeError("crash for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        with pytest.raises(StreamingQueryException, match="crash for the test"):
            start_query().awaitTermination()
    start_query().awaitTermination()


def drain_each_batch(topic: FakeTopic, start_query) -> None:
    for batch_id in topic.arrivals():
        if batch_id == 1:
            drain_with_crash_and_restart(start_query)
        else:
            start_query().awaitTermination()


@pytest.mark.parametrize(
    ("job", "store", "summarise"),
    [
        (streams.track_url_histories, stores.url_histories, messages.url_histories),
        (streams.track_visits, stores.distinct_visits, messages.distinct_visits),
        (
            streams.track_hourly_domains,
            stores.hourly_domains,
            messages.hourly_domain_counts,
        ),
    ],
)
def test_streaming_output_matches_batch_result(
    spark, topic, output, job, store, summarise
):
    drain_each_batch(topic, lambda: job(spark, topic.path, output, DRAIN_SCHEDULE))
    assert_same_rows(store(spark, output).read(), summarise(topic.valid_messages()))
    assert_same_rows(
        spark.read.parquet(f"{output}/current"), summarise(topic.valid_messages())
    )


def test_person_segments_match_full_history_scoring(spark, topic, model, output):
    drain_each_batch(
        topic,
        lambda: streams.track_person_segments(
            spark, topic.path, model, output, DRAIN_SCHEDULE
        ),
    )
    actual = stores.person_segments(spark, output).read()
    counts = count_domains(topic.valid_messages(), "uid")
    expected = DomainClassifier.load(model).predict_counts(counts)
    assert_same_rows(
        actual.drop("n_messages"), expected.select("uid", "n_visits", "predicted")
    )
    assert_same_rows(
        actual.select("uid", "n_messages"), [("ann", 2), ("bob", 3), ("eve", 1)]
    )


def test_hourly_segments_match_batch_result(spark, topic, model, output):
    drain_each_batch(
        topic,
        lambda: streams.track_hourly_segments(
            spark, topic.path, model, output, DRAIN_SCHEDULE
        ),
    )
    expected = scoring.count_hourly_segments(
        topic.valid_messages(), DomainClassifier.load(model)
    )
    assert_same_rows(stores.hourly_segments(spark, output).read(), expected)


def test_segment_updates_accumulate_and_reject_model_change(
    spark, topic, training, model, output
):
    for _ in topic.arrivals():
        streams.emit_segment_updates(
            spark, topic.path, model, output, DRAIN_SCHEDULE
        ).awaitTermination()
    expected = [
        ("ann", 3, LABELS[0], 0),
        ("bob", 6, LABELS[1], 0),
        ("ann", 33, LABELS[2], 1),
        ("bob", 12, LABELS[1], 2),
    ]
    assert_same_rows(spark.read.parquet(output), expected)
    training.fit(penalty=1.0).save(f"{output}-model")
    with pytest.raises(ValueError, match="another model"):
        streams.emit_segment_updates(
            spark, topic.path, f"{output}-model", output, DRAIN_SCHEDULE
        )


def test_each_message_is_published_once_across_restarts(spark, topic, model, output):
    for _ in topic.arrivals():
        query = streams.publish_predictions(
            spark, topic.path, model, output, "segment", DRAIN_SCHEDULE
        )
        query.awaitTermination()
    published = [json.loads(row.value) for row in spark.read.text(output).collect()]
    assert {tuple(message) for message in published} == {("uid", "segment")}
    assert Counter(message["uid"] for message in published) == {
        "ann": 2,
        "bob": 3,
        "eve": 1,
    }
    assert {"uid": "ann", "segment": LABELS[2]} in published


def test_console_scoring_stays_active_with_ten_second_trigger(
    spark, topic, model, output
):
    next(topic.arrivals())
    query = streams.score_messages(
        spark, topic.path, model, "console", Schedule(checkpoint=output)
    )
    try:
        query.processAllAvailable()
        assert query.isActive and query.recentProgress[0].sink.numOutputRows == 2
        assert query._jsq.streamingQuery().trigger().intervalMs() == 10_000
    finally:
        query.stop()


def test_film_histograms_update_incrementally(spark, tmp_path, output):
    input_dir = write_files(
        tmp_path / "inbox", {"a.tsv": "1\t7\t5\t0\n1\t8\t1\t0\nrubbish\n"}
    )
    streams.track_film_histograms(
        spark, input_dir, output, DRAIN_SCHEDULE
    ).awaitTermination()
    write_files(tmp_path / "inbox", {"b.tsv": "2\t7\t5\t0\nx\t7\t2\n2\t9\t10\t0\n"})
    drain_with_crash_and_restart(
        lambda: streams.track_film_histograms(spark, input_dir, output, DRAIN_SCHEDULE)
    )
    expected = [(7, [0, 1, 0, 0, 2]), (8, [1, 0, 0, 0, 0])]
    assert_same_rows(stores.film_histograms(spark, output).read(), expected)


def test_backlog_is_processed_in_micro_batches_and_compacted(
    spark, topic, output, monkeypatch
):
    monkeypatch.setattr(endpoints, "BYTES_PER_BATCH", 1)
    for _ in range(3):
        list(topic.arrivals())
    streams.track_url_histories(
        spark, topic.path, output, DRAIN_SCHEDULE
    ).awaitTermination()
    store = stores.url_histories(spark, output)
    assert store.last_commit() == 8
    assert store.superseded_folders() == [] and store.merged().columns == [
        "uid",
        "url",
        "n",
    ]
    assert_same_rows(store.read(), messages.url_histories(topic.valid_messages()))
    with pytest.raises(ValueError, match="not written from this checkpoint"):
        streams.track_url_histories(
            spark, topic.path, output, Schedule(checkpoint=f"{output}-new")
        )


def test_domain_ranking_updates_incrementally(spark, tmp_path, output):
    audience = write_files(tmp_path / "audience", {"a.json": '{"autousers": ["1"]}'})
    input_dir = write_files(
        tmp_path / "inbox", {"a.log": "1 0 http://a.test/\n2 0 http://b.test/\n"}
    )

    def start_query():
        return streams.track_domain_ranking(
            spark, input_dir, audience, output, 2, DRAIN_SCHEDULE
        )

    start_query().awaitTermination()
    ranking = stores.domain_ranking(spark, output)
    assert_same_rows(ranking.read(), [(1, "a.test", 1.0), (2, "b.test", 0.0)])
    write_files(tmp_path / "inbox", {"b.log": "1 0 http://c.test/\n" * 3})
    drain_with_crash_and_restart(start_query)
    assert_same_rows(ranking.read(), [(1, "c.test", 0.75), (2, "a.test", 0.25)])
    write_files(tmp_path / "inbox", {"c.log": "1 0 http://a.test/\n" * 4})
    streams.track_domain_ranking(spark, input_dir, audience, output, 1, DRAIN_SCHEDULE)
    assert_same_rows(
        spark.read.parquet(f"{output}/ranking/current"), [(1, "a.test", 0.625)]
    )


def test_kafka_endpoints(spark):
    assert endpoints.parse_kafka_endpoint("kafka://a:1,b:2/visits") == (
        "a:1,b:2",
        "visits",
    )
    with pytest.raises(ValueError, match="host:port/topic"):
        endpoints.parse_kafka_endpoint("kafka://a:1")
    with pytest.raises(ValueError, match="needs a checkpoint"):
        Schedule().checkpoint_for("kafka://a:1/visits")
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    records = table(spark, [(b"{}", 3, 9, datetime(2024, 3, 1, tzinfo=UTC))], schema)
    assert (
        endpoints.from_kafka_records(records).schema
        == table(spark, [], MESSAGES).schema
    )
