"""Run NumPy and Arrow code inside Spark tasks on batches of bounded byte size.

A *kernel* takes Arrow arrays of equal length, the first of which is a string or binary array, and
returns one array or list for each column of its declared schema.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Small enough for a kernel's arrays to stay in the CPU cache.
SLICE_BYTES = 256 << 10

Kernel = Callable[..., Sequence]


def _make_sliced_kernel(
    kernel: Kernel, schema: str, slice_bytes: int
) -> Callable[[Sequence[pa.Array]], Iterator[pa.RecordBatch]]:
    """Wrap a kernel to run on slices. Sets a small Arrow batch size if the session has none."""
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run_kernel(columns: Sequence[pa.Array]) -> Iterator[pa.RecordBatch]:
        row_bytes = pc.binary_length(columns[0]).to_numpy().astype(np.int64)
        slice_ids = (np.cumsum(row_bytes) - row_bytes) // slice_bytes
        offsets = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(row_bytes)]
        for start, end in pairwise(offsets):
            results = kernel(*(column[start:end] for column in columns))
            yield pa.record_batch(list(results), schema=arrow_schema)

    return run_kernel


def make_struct_udf(
    kernel: Kernel, schema: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from a kernel that returns one struct of ``schema`` per row."""
    run_kernel = _make_sliced_kernel(kernel, schema, slice_bytes)

    @F.arrow_udf(schema)
    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch.to_struct_array() for batch in run_kernel(columns)]
        )

    return apply


def flat_map(
    df: DataFrame, kernel: Kernel, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply a kernel to the columns of ``df``. The kernel may return any number of rows."""
    run_kernel = _make_sliced_kernel(kernel, schema, slice_bytes)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                result for result in run_kernel(batch.columns) if result.num_rows
            )

    return df.mapInArrow(apply, schema)


def pack(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Serialize each slice of ``values`` between consecutive ``offsets`` to bytes."""
    return [values[start:end].tobytes() for start, end in pairwise(offsets)]


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a column created by :func:`pack` into flat values and per-row lengths."""
    lengths = (
        pc.binary_length(column).to_numpy().astype(np.int64) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(column.to_pylist()), dtype), lengths
