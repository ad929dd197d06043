"""Helpers for converting between Spark's Arrow batches and NumPy in bounded-size chunks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Processing a chunk of text uses tens of times its size in memory.
CHUNK_BYTES = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert nulls to empty strings and invalid UTF-8 to replacement characters for UDF input."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def map_text(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a sanitized text column in an Arrow UDF, one chunk of rows at a time."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in chunk_slices(texts)]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return apply_in_chunks(sanitize_text(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a batch size suited to large rows, such as full documents."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices for evenly sized chunks of about ``chunk_bytes``, never splitting a text."""
    offsets = flat_bytes(texts)[1]
    target_offsets = np.linspace(
        0, offsets[-1], max(round(offsets[-1] / chunk_bytes), 1), endpoint=False
    )
    boundaries = np.unique([*np.searchsorted(offsets, target_offsets), len(texts)])
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def chunk_text_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each ``text`` column holds about ``chunk_bytes`` or less."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in chunk_slices(batch["text"], chunk_bytes)
        )
        # Python workers are reused across tasks, and Arrow would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and value offsets of a string or binary array."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the bytes of one run of ``values``."""
    buffers = [offsets.astype(np.int64) * values.itemsize, np.ascontiguousarray(values)]
    large_array = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
    return large_array.cast(pa.binary())


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit unless it is explicitly configured.

    Spark's default is 64 MiB, and a task holds several copies of a batch outside the JVM heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_BATCH_BYTES))
