"""Arrow batches as the tasks of the operators see them."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# What a row counts for besides its text, so that a run of empty texts ends a batch too.
ROW_BYTES = 32


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    batch_bytes: int,
) -> DataFrame:
    """Apply ``function`` to consecutive batches of about ``batch_bytes`` of ``text``."""
    return rows.mapInArrow(
        lambda batches: map(function, rebatch_by_bytes(batches, batch_bytes)), schema
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that end with the first row to reach ``batch_bytes`` of ``text``."""
    held, room = [], batch_bytes
    for batch in batches:
        while len(batch):
            ends = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + np.int64(ROW_BYTES)
            )
            taken = min(np.searchsorted(ends, room) + 1, len(batch))
            held.append(batch.slice(0, taken))
            batch = batch.slice(taken)
            room = room - ends[taken - 1]
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], batch_bytes
    if held:
        yield pa.concat_batches(held)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries end to end, and the bounds of each among them."""
    values = values.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """``values`` cut into one list between each two ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The numbers of all lists, end to end."""
    return pc.list_flatten(lists).to_numpy()
