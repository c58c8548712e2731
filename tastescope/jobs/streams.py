"""Streaming jobs. Each returns its query and resumes from its checkpoint on restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastescope.models.classifier import DomainClassifier
from tastescope.operators import affinity, leaderboard
from tastescope.operators.audience import Audience
from tastescope.operators.messages import (
    distinct_visits,
    hourly_domain_counts,
    url_counts,
    valid_messages,
)
from tastescope.operators.ratings import parse_rating_lines, build_star_histograms
from tastescope.operators.visits import LABEL_COLUMN, has_domain
from tastescope.operators.weblog import extract_hits
from tastescope.sources import stores
from tastescope.sources.files import read_audience
from tastescope.streaming import endpoints, scoring
from tastescope.streaming.running import Schedule, upsert_summaries, upsert_updates


def decode_messages(
    spark: SparkSession, source: str, sink: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Decode visit messages into typed visits and URL lists, dropping invalid messages."""
    output_df = _read_valid_messages(spark, source).select(
        "shard_id", "msg_offset", "uid", "visits", F.col("visits.url").alias("urls")
    )
    return schedule.start(endpoints.row_writer(output_df, sink), sink)


def score_messages(
    spark: SparkSession,
    source: str,
    model: str,
    sink: str,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Predict a segment for each visit message with a saved model."""
    predictions = scoring.predict_per_message(
        _read_valid_messages(spark, source), DomainClassifier.load(model)
    )
    output_df = predictions.select(
        "shard_id", "msg_offset", "uid", "n_visits", LABEL_COLUMN
    )
    return schedule.start(endpoints.row_writer(output_df, sink), sink)


def publish_predictions(
    spark: SparkSession,
    source: str,
    model: str,
    sink: str,
    label: str = LABEL_COLUMN,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Publish each message's uid and predicted segment as a JSON message."""
    predictions = scoring.predict_per_message(
        _read_valid_messages(spark, source), DomainClassifier.load(model), label
    )
    return schedule.start(
        endpoints.json_writer(predictions.select("uid", label), sink), sink
    )


def emit_segment_updates(
    spark: SparkSession,
    source: str,
    model: str,
    sink: str,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Emit an updated prediction for each user with new visits since the last micro-batch."""
    classifier = DomainClassifier.load(model)
    scoring.ensure_checkpoint_matches_model(
        spark, schedule.checkpoint_for(sink), classifier
    )
    messages_with_domain = _read_valid_messages(spark, source).filter(
        has_domain(classifier.rule)
    )
    updates = scoring.predict_per_user(messages_with_domain, classifier).select(
        "uid", "n_visits", LABEL_COLUMN
    )
    return schedule.start(endpoints.update_writer(updates, sink), sink)


def track_person_segments(
    spark: SparkSession,
    source: str,
    model: str,
    store: str,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Maintain each user's predicted segment, based on their full message history."""
    classifier = DomainClassifier.load(model)
    scoring.ensure_checkpoint_matches_model(
        spark, schedule.checkpoint_for(store), classifier
    )
    predictions = scoring.predict_per_user(
        _read_valid_messages(spark, source), classifier
    )
    return upsert_updates(predictions, stores.person_segments(spark, store), schedule)


def track_hourly_segments(
    spark: SparkSession,
    source: str,
    model: str,
    store: str,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Maintain hourly counts of predicted segments."""
    hourly_counts = scoring.count_hourly_segments(
        _read_valid_messages(spark, source), DomainClassifier.load(model)
    )
    return upsert_updates(hourly_counts, stores.hourly_segments(spark, store), schedule)


def track_url_histories(
    spark: SparkSession, source: str, store: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Accumulate every URL that each user has visited."""
    table = stores.url_histories(spark, store)
    return upsert_summaries(
        _read_valid_messages(spark, source), url_counts, table, schedule
    )


def track_visits(
    spark: SparkSession, source: str, store: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Maintain a table of distinct visits, deduplicating redeliveries."""
    table = stores.distinct_visits(spark, store)
    return upsert_summaries(
        _read_valid_messages(spark, source), distinct_visits, table, schedule
    )


def track_hourly_domains(
    spark: SparkSession, source: str, store: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Count visits per domain and hour, updating past hours with late-arriving visits."""
    table = stores.hourly_domains(spark, store)
    return upsert_summaries(
        _read_valid_messages(spark, source), hourly_domain_counts, table, schedule
    )


def track_film_histograms(
    spark: SparkSession, inbox: str, store: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Update each film's five-star histogram as rating files arrive in a directory."""
    histograms = build_star_histograms(
        parse_rating_lines(endpoints.read_line_files(spark, inbox))
    )
    return upsert_updates(histograms, stores.film_histograms(spark, store), schedule)


def track_domain_ranking(
    spark: SparkSession,
    inbox: str,
    audience: str,
    store: str,
    top: int = affinity.TOP_DOMAINS,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Update an audience's top domains as log files arrive in a directory."""
    target_audience = Audience(read_audience(spark, audience), reread=True)
    counts_table = stores.domain_counts(spark, store)
    ranking_table = stores.domain_ranking(spark, store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = affinity.count_audience_hits(
            extract_hits(batch_df), target_audience
        ).persist()
        try:
            counts_table.upsert(batch_counts, batch_id)
            updated_ranking = leaderboard.update_leaderboard(
                ranking_table.merged(), batch_counts, counts_table.read, top
            )
            ranking_table.upsert(updated_ranking, batch_id)
        finally:
            batch_counts.unpersist()

    lines = endpoints.read_line_files(spark, inbox)
    return schedule.feed(
        lines.writeStream.foreachBatch(process_batch), counts_table, ranking_table
    )


def _read_valid_messages(spark: SparkSession, source: str) -> DataFrame:
    return valid_messages(endpoints.read_messages(spark, source))
