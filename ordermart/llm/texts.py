"""Document normalization for the operators, and vectorized helpers for text batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tasks import Batches

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\v\f\r"
SLICE_BYTES = 3 * 2**20


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_id_and_text(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns`` to avoid output name collisions."""
    return documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_columns
    )


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_weight``; an oversized item gets its own slice."""
    offsets = sizes_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` of text each; an oversized row gets its own batch."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and each text's offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.values, word_lists.offsets.to_numpy().astype(np.int64)


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct values and each input value's index into it."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def lookup_indices(
    values: pa.Array | np.ndarray, value_set: pa.Array | np.ndarray
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to cumulative offsets, from 0 to the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def concat_segments(
    values: pa.Array, offsets: np.ndarray, separator: bytes = b""
) -> pa.Array:
    """Concatenate the byte strings within each segment defined by ``offsets``."""
    segments = pa.LargeListArray.from_arrays(offsets, values)
    return pc.binary_join(segments, pa.scalar(separator, values.type))
