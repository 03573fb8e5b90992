"""Helpers for processing Arrow batches of texts inside tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from quarterbook.llm.corpus import text_or_empty

# Spark sizes batches by row count. Slicing them again by bytes keeps working memory independent of text length.
SLICE_BYTES = 4 * 1024 * 1024

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 64


class TokenizedTexts(NamedTuple):
    """The words of several texts in one flat array; text ``i`` spans offsets ``bounds[i]`` to ``bounds[i + 1]``."""

    flat: pa.Array
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        totals = np.zeros(len(self.bounds) - 1, np.result_type(values, np.int64))
        non_empty = self.sizes() > 0
        totals[non_empty] = np.add.reduceat(
            values, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    non_empty = pc.binary_length(words).to_numpy() > 0
    if non_empty.all():
        return TokenizedTexts(words, offsets)
    return TokenizedTexts(
        words.filter(non_empty),
        offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets),
    )


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the offsets of its values within that view."""
    _, offset_buffer, data = values.buffers()
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )[values.offset :]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def to_numpy_mask(values: pa.Array) -> np.ndarray:
    """Convert an Arrow boolean array to a NumPy mask."""
    return values.to_numpy(zero_copy_only=False)


def slice_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``limit`` bytes; an oversized value gets its own slice."""
    return slice_by_offsets(get_byte_buffers(values)[1], limit)


def slice_by_offsets(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Like ``slice_by_bytes``, but for values of any type delimited by the given offsets."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Workers otherwise retain it, and an executor keeps several idle workers."""
    pa.default_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at about one slice, unless the session already sets a limit.

    Ten thousand texts make a batch of tens of megabytes, of which a task holds several off-heap copies.
    Spark reads the setting only at execution time, so it is left set. It does not affect results.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, SLICE_BYTES)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield the first column of a task's batches in slices of bounded size."""
    for batch in batches:
        yield from (batch[0][row_slice] for row_slice in slice_by_bytes(batch[0]))


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Regroup rows into blocks of about ``block_bytes``, independent of Spark's batch boundaries."""
    parts, remaining_bytes = [], block_bytes
    for batch in batches:
        while batch.num_rows:
            _, offsets = get_byte_buffers(batch["text"])
            cumulative_bytes = offsets[1:] + _ROW_BYTES * np.arange(
                1, batch.num_rows + 1
            )
            row_count = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            parts.append(batch[:row_count])
            batch = batch[row_count:]
            remaining_bytes = remaining_bytes - cumulative_bytes[row_count - 1]
            if remaining_bytes <= 0:
                yield parts
                parts, remaining_bytes = [], block_bytes
    if parts:
        yield parts


def map_texts(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Return a column that applies ``func`` to the documents' texts slice by slice, with nulls as empty strings.

    Texts are processed independently, so there is no downside to using smaller slices.
    """

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in slice_by_bytes(texts, SLICE_BYTES // 2)
            ]
        )
        release_memory()
        return results

    # Marked nondeterministic so that the optimizer does not duplicate the UDF in every filter that reads the result.
    return arrow_udf(apply_in_slices, result_type).asNondeterministic()(text_or_empty())
