"""Vectorized helpers for processing Arrow batches of text on executors."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Intermediate arrays are many times larger than the input text, so batches are processed in slices of about this size.
SLICE_BYTES = 2 << 20


def iter_text_slices(
    texts: pa.Array, *other_arrays: pa.Array
) -> Iterator[tuple[pa.Array, ...]]:
    """Yield slices of whole texts, with nulls replaced by empty strings, plus the matching rows of `other_arrays`."""
    slice_ids = (
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
        // SLICE_BYTES
    )
    for start, stop in itertools.pairwise(
        [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
    ):
        # Rebase the offsets: some Arrow kernels misread a cast slice whose first offset is not zero.
        text_slice = buffers_to_strings(
            *strings_to_buffers(texts[start:stop].fill_null("").cast(pa.large_string()))
        )
        yield text_slice, *(array[start:stop] for array in other_arrays)
    # Python workers are reused across tasks, so release unused Arrow memory before they go idle.
    pa.default_memory_pool().release_unused()


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap `func` in an Arrow UDF that processes a text column in slices. All other columns stay in the JVM.

    Spark strings may contain invalid UTF-8, which Arrow and Python reject. Invalid bytes are replaced with U+FFFD.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for (text_slice,) in iter_text_slices(texts)]
        )

    udf = arrow_udf(apply, return_type)
    return lambda column: udf(make_valid_utf8(column))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with the given lengths, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element after flattening lists with the given lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def strings_to_buffers(strings: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' UTF-8 bytes, along with their offsets rebased to zero."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from UTF-8 bytes and offsets. The inverse of `strings_to_buffers`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def buffers_to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of `values` between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
