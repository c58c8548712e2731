"""Queries that replay the ``visit_messages`` archive through a streaming job.

Each query processes all available messages and returns the contents of ``output``. Rerunning with
the same ``output`` processes only messages that arrived since the last run. Scoring queries train a
model unless a saved one is provided.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastescope.jobs import streams
from tastescope.plans.segments import train_and_save
from tastescope.sources import stores
from tastescope.sources.schemas import VISITS
from tastescope.sources.scratch import new_result_path
from tastescope.sources.tables import table_path
from tastescope.streaming.running import Schedule

_MESSAGE_SCHEMA = "shard_id bigint, msg_offset bigint, uid string"


def stream_decode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode valid messages into typed visits and URL lists."""
    sink_path = _replay(streams.decode_messages, spark, data_dir, output)
    return spark.read.schema(
        f"{_MESSAGE_SCHEMA}, visits {VISITS}, urls array<string>"
    ).parquet(sink_path)


def stream_user_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Collect the URLs each user has visited across all of their messages."""
    store_path = _replay(streams.track_url_histories, spark, data_dir, output)
    return stores.url_histories(spark, store_path).read()


def stream_visit_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate streamed visits and count how many times each was received."""
    store_path = _replay(streams.track_visits, spark, data_dir, output)
    return stores.distinct_visits(spark, store_path).read()


def stream_domain_hourly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count streamed visits by domain and event-time hour."""
    store_path = _replay(streams.track_hourly_domains, spark, data_dir, output)
    return stores.hourly_domains(spark, store_path).read()


def segment_score_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict the segment of each valid message."""
    model = model or train_and_save(spark, data_dir)
    sink_path = _replay(streams.score_messages, spark, data_dir, output, model)
    return spark.read.schema(
        f"{_MESSAGE_SCHEMA}, n_visits bigint, gender_age string"
    ).parquet(sink_path)


def stream_encode(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Publish a JSON prediction for each valid message and return it with its parsed fields."""
    model = model or train_and_save(spark, data_dir)
    sink_path = _replay(streams.publish_predictions, spark, data_dir, output, model)
    fields = F.json_tuple("value", "uid", "gender_age").alias("uid", "gender_age")
    return spark.read.text(sink_path).select(fields, F.col("value").alias("message"))


def segment_history_score_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict each user's segment from their full history of streamed visits."""
    model = model or train_and_save(spark, data_dir)
    store_path = _replay(streams.track_person_segments, spark, data_dir, output, model)
    return stores.person_segments(spark, store_path).read()


def stream_segment_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Compute the hourly distribution of predicted segments in the stream."""
    model = model or train_and_save(spark, data_dir)
    store_path = _replay(streams.track_hourly_segments, spark, data_dir, output, model)
    return stores.hourly_segments(spark, store_path).read()


def _replay(
    job: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    *inputs: str,
) -> str:
    """Run ``job(spark, source, *inputs, output)`` over the archive and return the output path."""
    output = output or new_result_path(spark, job.__name__)
    source = table_path(data_dir, "visit_messages")
    job(
        spark, source, *inputs, output, schedule=Schedule(drain=True)
    ).awaitTermination()
    return output
