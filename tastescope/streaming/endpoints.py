"""Streaming sources and sinks.

An endpoint is a directory, a Kafka topic in the form ``kafka://host:port[,host:port]/topic``, or
``console`` (sink only).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tastescope.sources.files import line_text
from tastescope.sources.filesystem import is_file
from tastescope.sources.schemas import MESSAGES

CONSOLE = "console"
KAFKA_PREFIX = "kafka://"

# Cap the micro-batch size so a large backlog is processed in separately committed batches.
BYTES_PER_BATCH = 64 * 2**30
MESSAGES_PER_BATCH = 100_000_000


def is_folder(endpoint: str) -> bool:
    """Return whether the endpoint is a file system path."""
    return endpoint != CONSOLE and not endpoint.startswith(KAFKA_PREFIX)


def parse_kafka_endpoint(endpoint: str) -> tuple[str, str]:
    """Parse a Kafka endpoint into its bootstrap servers and topic."""
    servers, _, topic = endpoint.removeprefix(KAFKA_PREFIX).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected {KAFKA_PREFIX}host:port/topic, got {endpoint!r}")
    return servers, topic


def read_messages(spark: SparkSession, source: str) -> DataFrame:
    """Stream ``(shard_id, msg_offset, arrived_at, payload)`` from the source's earliest offset.

    A directory source must contain Parquet files with these columns, such as a topic archive.
    """
    if is_folder(source):
        return (
            _file_stream_reader(spark, source).format("parquet").schema(MESSAGES).load()
        )
    servers, topic = parse_kafka_endpoint(source)
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": MESSAGES_PER_BATCH,
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename and cast Kafka columns to match the message archive schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("shard_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").alias("payload"),
    )


def read_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream text files as they arrive in ``folder``, with one row per ``line``."""
    return (
        _file_stream_reader(spark, folder)
        .format("text")
        .option("lineSep", "\n")
        .load()
        .select(line_text())
    )


def as_json(rows: DataFrame) -> DataFrame:
    """Serialize each row as a single-line JSON object in the ``value`` column."""
    return rows.select(F.to_json(F.struct(*rows.columns)).alias("value"))


def row_writer(rows: DataFrame, sink: str) -> DataStreamWriter:
    """Return a writer that appends rows to a Parquet directory, the console, or Kafka as JSON."""
    if is_folder(sink):
        return rows.writeStream.format("parquet").option("path", sink)
    return (
        rows.writeStream.format(CONSOLE) if sink == CONSOLE else json_writer(rows, sink)
    )


def json_writer(rows: DataFrame, sink: str) -> DataStreamWriter:
    """Return a UTF-8 JSON message writer: exactly-once for files, at-least-once for Kafka."""
    writer = as_json(rows).writeStream
    if is_folder(sink):
        return writer.format("text").option("path", sink)
    if sink == CONSOLE:
        return writer.format(CONSOLE).option("truncate", False)
    servers, topic = parse_kafka_endpoint(sink)
    return writer.format("kafka").options(
        topic=topic, **{"kafka.bootstrap.servers": servers}
    )


def update_writer(updates: DataFrame, sink: str) -> DataStreamWriter:
    """Return an update-mode writer. File sinks get one ``batch_id=<n>`` partition per batch."""
    if not is_folder(sink):
        return row_writer(updates, sink).outputMode("update")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return updates.writeStream.outputMode("update").foreachBatch(write_batch)


def _file_stream_reader(spark: SparkSession, path: str) -> DataStreamReader:
    """Return a stream reader for all files that arrive at ``path``, regardless of file age."""
    if is_file(spark, path):
        # Spark's file source accepts only directories and globs, so express the file as a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return spark.readStream.options(
        path=path, maxBytesPerTrigger=BYTES_PER_BATCH, maxFileAge="36500d"
    )
