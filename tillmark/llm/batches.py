"""Helpers for processing Arrow batches in bounded chunks within a task."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillmark.functions.columns import ColumnOrName
from tillmark.session import session_settings

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 18
_ALLOCATOR_BYTES = 30 << 20


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python to a few megabytes for jobs run in this context."""
    return session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices that each total under ``limit``, excluding their first item."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def slices_by_count(count: int, batch_size: int) -> list[slice]:
    """Split ``range(count)`` into slices of ``batch_size``, which is clamped to at least 1."""
    batch_size = max(batch_size, 1)
    return [slice(start, start + batch_size) for start in range(0, count, batch_size)]


def concatenated_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every pair into one array."""
    offsets = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - offsets, lengths)


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield small chunks of whole texts, replacing nulls with empty strings."""
    # Freeing one large block makes the C allocator retain that much memory between chunks. It would
    # otherwise release each chunk's arrays to the OS, which takes as long as computing them.
    np.empty(_ALLOCATOR_BYTES, np.uint8)
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for chunk_slice in slices_by_size(sizes, _CHUNK_BYTES):
        yield texts[chunk_slice].fill_null("")


def make_text_udf(
    func: Callable[[pa.Array], Any], return_type: str
) -> Callable[[ColumnOrName], Column]:
    """Build an Arrow UDF from ``func``, which maps :func:`iter_text_chunks` to one result per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def map_chunks(texts: pa.Array) -> pa.Array:
        results = map(func, iter_text_chunks(texts))
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return map_chunks
