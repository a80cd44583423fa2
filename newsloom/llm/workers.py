"""Helpers for running Python UDFs on text columns with bounded memory."""

import mmap
import pickle
from collections.abc import Callable, Iterable
from functools import cached_property
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20

# Marks the start of the array in a pickle. Its length keeps a large array 8-byte aligned.
_SHARED_ARRAY_PREFIX = b"shared array:"


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts``, each exceeding ``slice_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    _, starts, lengths = np.unique(
        (np.cumsum(sizes) - sizes) // slice_bytes, return_index=True, return_counts=True
    )
    for start, length in zip(starts, lengths):
        yield texts.slice(start, length)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column one slice at a time, producing one value per text."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_slices(texts, slice_bytes))
            # Workers are reused across tasks, and Arrow would otherwise retain its peak memory.
            pa.default_memory_pool().release_unused()

    return arrow_udf(map_batches, return_type)(text)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a small object with its code. Workers reuse it, and its caches, across tasks."""
    return spark.sparkContext.broadcast(_PickleWrapper(cloudpickle.dumps(model)))


class SharedArray:
    """A large broadcast ``uint64`` array, assembled from chunks at given byte offsets.

    An executor's Python workers memory-map the broadcast file, so they share a single copy.
    """

    def __init__(
        self, spark: SparkSession, size: int, chunks: Iterable[tuple[int, bytes]]
    ) -> None:
        buffer = bytearray(_SHARED_ARRAY_PREFIX).ljust(
            len(_SHARED_ARRAY_PREFIX) + size, b"\0"
        )
        for offset, chunk in chunks:
            start = len(_SHARED_ARRAY_PREFIX) + offset
            buffer[start : start + len(chunk)] = chunk
        self._broadcast = spark.sparkContext.broadcast(buffer)
        self._size = size

    @cached_property
    def words(self) -> np.ndarray:
        # An encrypted broadcast has no backing file.
        if path := getattr(self._broadcast, "_path", None):
            with open(path, "rb") as file:
                buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        else:
            buffer = self._broadcast.value
        start = buffer.find(_SHARED_ARRAY_PREFIX) + len(_SHARED_ARRAY_PREFIX)
        words = np.frombuffer(buffer, np.uint64, self._size // 8, start)
        return np.require(words, requirements=["ALIGNED"])


class _PickleWrapper:
    """Wraps pickled bytes and unpickles directly to the original object."""

    def __init__(self, content: bytes) -> None:
        self.content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.content,)
