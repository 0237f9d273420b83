"""Helpers for executor-side code: model broadcasting, size-bounded Arrow batch slicing and NumPy conversion."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20


def broadcast_model[Model](spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a bounded-size model with its code. Return a loader for tasks that deserializes it once per worker."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(model)})

    def load_model() -> Model:
        if "model" not in broadcast.value:
            broadcast.value["model"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["model"]

    return load_model


def yield_and_release_memory[Batch](results: Iterator[Batch]) -> Iterator[Batch]:
    """Yield a task's results, then release unused memory to the operating system.

    Spark keeps idle workers for each UDF type, and each would otherwise retain its peak memory allocation.
    """
    yield from results
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices with about ``target_bytes`` of text each. A single text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(texts)])
    )


def map_texts(
    text: Column | str,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    schema: str,
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF. It must produce one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return yield_and_release_memory(
            func(
                texts[row_slice]
                for texts in batches
                for row_slice in iter_text_slices(texts)
            )
        )

    return arrow_udf(process_batches, schema)(text)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | list[int]
) -> pa.ListArray:
    """Build a list array by splitting the values at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_single_row_list_array(values: np.ndarray) -> pa.ListArray:
    """Flatten the values into a list array with a single row."""
    return to_list_array(values.ravel(), [0, values.size])
