"""Utilities for running NumPy code over texts in batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 1 << 19
BATCH_ROWS = 512
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 3 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Batches of 10,000 texts leave large off-heap buffers allocated in every worker. The setting
    is not restored afterwards because the plan is evaluated lazily.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def iter_batch_slices(
    sizes: Sequence[int], max_size: int = BATCH_BYTES, max_rows: int = BATCH_ROWS
) -> Iterator[slice]:
    """Yield row slices within both limits. A row larger than ``max_size`` gets its own batch."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        end = max(start + 1, min(max_end, start + max_rows))
        yield slice(start, end)
        start = end


def iter_text_batches(
    texts: pa.Array, max_bytes: int = BATCH_BYTES, max_rows: int = BATCH_ROWS
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield each batch's row slice and texts, replacing nulls with empty strings.

    Workers are reused across tasks, so unused Arrow memory is released after the last batch.
    """
    for row_slice in iter_batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes, max_rows
    ):
        yield row_slice, texts[row_slice].fill_null("")
    pa.default_memory_pool().release_unused()


def text_udf(
    batch_fn: Callable[[list[str]], Sequence], schema_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column to a struct defined by ``schema_ddl``.

    ``batch_fn`` receives a batch of complete texts, with nulls replaced by empty strings, and
    returns one sequence per field with a value for each text.
    """
    limit_arrow_batch_size(SparkSession.active())
    result_type = DataType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(result_type)

    def analyse_column(column: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for _, texts in iter_text_batches(column):
            results = zip(batch_fn(texts.to_pylist()), arrow_type, strict=True)
            arrays = [pa.array(values, field.type) for values, field in results]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    # Mark as nondeterministic so Catalyst does not re-evaluate the UDF for a filter on its result.
    return arrow_udf(analyse_column, result_type).asNondeterministic()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return a flat word array with each text's offset into it."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(pa.array(is_word)),
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
