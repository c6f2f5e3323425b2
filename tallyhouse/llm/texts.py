"""Helpers for processing texts in size-limited batches within Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

T = TypeVar("T")

# Normalized text used by every operator: null becomes an empty string and invalid UTF-8 becomes U+FFFD.
VALID_TEXT_EXPR = "coalesce(make_valid_utf8(string(text)), '')"

# Approximate number of bytes or tokens processed at a time in Python, regardless of the Arrow batch size.
BATCH_BYTES = 4 << 20


def slice_by_size(sizes: np.ndarray, max_size: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most ``max_size``. An oversized row gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        stop = max(
            start + 1,
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right"),
        )
        yield slice(start, int(stop))
        start = int(stop)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values and their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` in a zero-copy Arrow binary array, split at the given element offsets."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def slice_text_batches(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    return slice_by_size(np.diff(flatten_bytes(texts)[1]), max_bytes)


def map_texts(batch_fn: Callable[[pa.Array], object], return_type: str) -> Column:
    """Return a column of ``return_type`` computed by applying ``batch_fn`` to batches of whole texts."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_text_batches(texts):
                yield pa.array(batch_fn(texts[batch_slice]), arrow_type)

    return F.arrow_udf(map_batches, spark_type)(F.expr(VALID_TEXT_EXPR))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter that evaluates ``factory(*args)`` once per Python worker and caches it across tasks.

    The arguments are broadcast, so they must be plain data of a fixed size, such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "made" not in cache:
            cache["made"] = factory(*cache["arguments"])
        return cache["made"]

    return get_or_create
