"""Helpers to start streaming queries and upsert their output into keyed tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tastescope.sources.filesystem import is_file
from tastescope.sources.keyed_table import KeyedTable
from tastescope.streaming.endpoints import is_folder


@dataclass(frozen=True)
class Schedule:
    """Trigger and checkpoint settings for a streaming query.

    Attributes:
        interval: The processing-time trigger interval.
        drain: Process all available data and then stop, using the ``availableNow`` trigger.
        checkpoint: The checkpoint location; defaults to a subdirectory of the output directory.
    """

    interval: str = "10 seconds"
    drain: bool = False
    checkpoint: str | None = None

    def checkpoint_for(self, sink: str) -> str:
        """Return the checkpoint location for a query that writes to ``sink``."""
        if self.checkpoint is None and not is_folder(sink):
            raise ValueError(f"a stream to {sink} needs a checkpoint folder")
        return self.checkpoint or f"{sink}/_checkpoint"

    def start(self, writer: DataStreamWriter, sink: str) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists."""
        trigger = (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )
        writer = writer.option("checkpointLocation", self.checkpoint_for(sink))
        return writer.trigger(**trigger).start()

    def feed(
        self, writer: DataStreamWriter, table: KeyedTable, *related_tables: KeyedTable
    ) -> StreamingQuery:
        """Start or resume a query whose batch IDs are the commit IDs of ``table``.

        If ``drain`` is set, wait for termination, then publish ``table`` and ``related_tables``.
        """
        is_new_checkpoint = not is_file(
            table.spark, f"{self.checkpoint_for(table.path)}/metadata"
        )
        if is_new_checkpoint and table.last_commit() >= 0:
            raise ValueError(f"{table.path} was not written from this checkpoint")
        query = self.start(writer, table.path)
        if self.drain:
            query.awaitTermination()
            for output_table in (table, *related_tables):
                output_table.publish()
        return query


def upsert_updates(
    agg_df: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation with small per-key state."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # The batch is already committed, but Spark only saves its state if the batch runs.
            batch_df.write.format("noop").mode("overwrite").save()

    return schedule.feed(
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch), table
    )


def upsert_summaries(
    stream_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Aggregate each micro-batch independently and upsert it using the table's merge rules.

    The query is stateless, so key cardinality can be unbounded and late data is never dropped.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(aggregate_batch(batch_df), batch_id)

    return schedule.feed(stream_df.writeStream.foreachBatch(upsert_batch), table)
