"""Bulk-synchronous best-fit bin packing of pieces into fixed-capacity sequences.

Each step range-sorts the pending pieces together with the gaps (free space) of all sequences,
largest first. Sweeping that order with a stack of gaps matches each piece to the smallest free gap
that fits it. When pieces compete for a gap, the first in sort order gets it and the next piece gets
the next gap. The sweep runs in parallel: stack depth is a prefix sum over the range partitions, and
each piece matches the most recent gap at its depth. The gaps are then updated, and unmatched pieces
carry over to the next step. Every step is materialized, and planning one collects only a count per
size and range.
"""

from bisect import bisect_left
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastescope.functions.arrays import collect_in_order
from tastescope.llm.batches import lengths_to_offsets
from tastescope.session import shuffles_released
from tastescope.sources.scratch import materialize

CAPACITY = 2_048


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to every row of ``pieces``.

    ``length`` must be between 1 and ``capacity``; any other value, including null, raises an error.
    Pieces are contiguous within a sequence, longest first. Duplicate rows are placed separately,
    and empty input gives empty output. Existing ``sequence_id`` and ``offset`` columns are
    overwritten; all other columns are preserved.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = F.col("length").cast("long")
    size = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(f"every piece needs a length from 1 to {capacity}")
    )
    item_id = F.monotonically_increasing_id().alias("item")
    items = materialize(
        pieces.select(item_id, size.alias("size"), F.struct("*").alias("piece"))
    )
    with shuffles_released(pieces.sparkSession):
        assignments = _assign_sequences(items.select("item", "size"), capacity)
    end_offset = F.sum("size").over(
        Window.partitionBy("sequence").orderBy(F.desc("size"), "item")
    )
    return items.join(assignments, "item").select(
        "piece.*",
        F.col("sequence").alias("sequence_id"),
        (end_offset - F.col("size")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and collect the pieces' ``doc_ids`` and ``offsets``."""
    ids = F.aggregate(
        collect_in_order("ids", "offset"), F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"),
        collect_in_order("doc_id", "offset").alias("doc_ids"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
    )


@dataclass(frozen=True)
class _PackingStep:
    """Plan for one step: pending size range, number of new sequences and maximum pieces per gap."""

    shortest: int
    longest: int
    n_opened: int
    pieces_per_gap: int


def _assign_sequences(items: DataFrame, capacity: int) -> DataFrame:
    """Assign every item to a sequence and return the ``(item, sequence)`` pairs.

    Each state row is either a pending ``item`` with its ``size``, or a ``sequence`` with its gap
    ``size`` and the items ``placed`` in it during that step. Pieces over half the capacity cannot
    share a sequence, so each starts its own. Those sequences get even IDs; later ones get odd IDs.
    """
    is_large = F.col("size") * 2 > capacity
    state = items.select(
        F.when(is_large, F.col("item") * 2).alias("sequence"),
        F.when(~is_large, F.col("item")).alias("item"),
        F.when(is_large, capacity - F.col("size"))
        .otherwise(F.col("size"))
        .alias("size"),
        F.when(is_large, F.array("item")).alias("placed"),
    )
    states, n_opened = [state], 0
    while step := _plan_next_step(state, capacity):
        new_sequences = items.sparkSession.range(
            n_opened, n_opened + step.n_opened
        ).select((F.col("id") * 2 + 1).alias("sequence"), F.lit(capacity).alias("size"))
        entries = _build_match_entries(
            state.drop("placed").unionByName(new_sequences, True), step
        )
        state = materialize(_update_state(_match_pieces_to_gaps(entries)))
        states.append(state)
        n_opened += step.n_opened
    history = reduce(DataFrame.unionByName, states)
    return history.select(F.explode("placed").alias("item"), "sequence")


def _plan_next_step(state: DataFrame, capacity: int) -> _PackingStep | None:
    """Plan the next step, opening only as many sequences as the pending pieces provably need."""
    piece_counts, gap_counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, n in (
        state.groupBy(F.col("item").isNull(), "size").count().collect()
    ):
        (gap_counts if is_gap else piece_counts)[size] = n
    lengths = np.flatnonzero(piece_counts).tolist()
    sizes = np.arange(capacity + 1)
    if not lengths:
        return None
    # Pieces of length >= n only fit gaps of size >= n, giving lower bounds by volume and by count.
    pieces_at_least, gaps_at_least = (
        np.cumsum(counts[::-1])[::-1] for counts in (piece_counts, gap_counts)
    )
    volume_bound = (
        np.cumsum(((piece_counts - gap_counts) * sizes)[::-1]).max() / capacity
    )
    count_bound = max(
        (pieces_at_least[n] - gaps_at_least[n::n].sum()) / (capacity // n)
        for n in lengths
    )
    n_opened = int(np.ceil(max(volume_bound, count_bound, 0)))
    longest = lengths[-1]
    cumulative_slots = np.cumsum(gaps_at_least[longest::longest] + n_opened)
    return _PackingStep(
        lengths[0],
        longest,
        n_opened,
        bisect_left(cumulative_slots, piece_counts.sum()) + 1,
    )


def _build_match_entries(state: DataFrame, step: _PackingStep) -> DataFrame:
    """Return the pending pieces and usable gaps, with each gap's total free space in ``room``.

    A gap that fits the longest piece several times is exploded into slots whose ``size`` decreases
    by that length each time, so it can accept several pieces in one step without overflowing.
    """
    usable = state.filter(F.col("size") >= step.shortest)
    free_space = F.when(F.col("item").isNull(), F.col("size"))
    n_slots = F.least(F.floor(F.col("size") / step.longest), F.lit(step.pieces_per_gap))
    slot_index = F.explode(
        F.sequence(F.lit(0), F.greatest(n_slots - 1, F.lit(0)))
    ).alias("taken")
    size = (F.col("size") - F.col("taken") * step.longest).alias("size")
    return usable.select("*", slot_index).select(
        "sequence", "item", free_space.alias("room"), size
    )


def _sweep_order() -> list[Column]:
    """Return the sort keys: size descending, gaps before pieces of equal size, then ID."""
    return [F.desc("size"), F.asc_nulls_first("item"), F.asc("sequence")]


def _match_pieces_to_gaps(entries: DataFrame) -> DataFrame:
    """Return all entries, setting each matched piece's ``sequence`` to that of its gap."""
    depth_delta = F.when(F.col("item").isNull(), 1).otherwise(-1)
    partitioned = entries.repartitionByRange(*_sweep_order())
    partitioned = materialize(partitioned.withColumn("range", F.spark_partition_id()))
    range_ids, range_deltas = zip(
        *sorted(partitioned.groupBy("range").agg(F.sum(depth_delta)).collect())
    )
    depth_offsets = pa.table(
        {
            "range": pa.array(range_ids, pa.int32()),
            "carried": lengths_to_offsets(range_deltas)[:-1],
        }
    )
    with_offsets = partitioned.join(
        F.broadcast(entries.sparkSession.createDataFrame(depth_offsets)), "range"
    )
    range_window = Window.partitionBy("range").orderBy(*_sweep_order())
    depth = (
        F.col("carried")
        + F.sum(depth_delta).over(range_window)
        + (depth_delta < 0).cast("int")
    )
    # At a given depth, gaps and pieces alternate, with at most one gap and one piece of each size.
    previous_gap = F.lag("sequence").over(
        Window.partitionBy("depth").orderBy(*_sweep_order())
    )
    return with_offsets.withColumn("depth", depth).withColumn(
        "sequence", F.coalesce("sequence", previous_gap)
    )


def _update_state(matched: DataFrame) -> DataFrame:
    """Build the next state from each gap's remaining space and the unmatched pieces."""
    unmatched_item = F.when(F.col("sequence").isNull(), F.col("item"))
    total_piece_size = F.sum(F.when(F.col("item").isNull(), 0).otherwise(F.col("size")))
    return (
        matched.groupBy("sequence", unmatched_item.alias("loser"))
        .agg(
            F.coalesce(F.max("room") - total_piece_size, total_piece_size).alias(
                "size"
            ),
            F.collect_list(F.when(unmatched_item.isNull(), F.col("item"))).alias(
                "placed"
            ),
        )
        .withColumnRenamed("loser", "item")
    )
