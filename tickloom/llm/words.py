"""Word splitting on ASCII whitespace, and word n-gram hashing."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickloom.llm.arrays import (
    strings_to_buffers,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    splitmix64_finalize,
)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """A flat array of words from multiple texts. The words of text `i` are `values[offsets[i] : offsets[i + 1]]`."""

    values: pa.LargeStringArray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        encoded = self.values.dictionary_encode()
        unique_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
            encoded.indices.to_numpy()
        ]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and end of each `width`-word shingle. A shorter non-empty text yields one."""
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        text_indices = lengths_to_parent_indices(counts)
        starts = concat_ranges(self.offsets[:-1], counts)
        return (
            text_indices,
            starts,
            np.minimum(starts + width, self.offsets[1:][text_indices]),
        )

    def joined(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return each span of words as UTF-8 bytes, joined by single spaces. Spans must be non-empty."""
        empty, space = pa.array(["", " "], self.values.type)
        data, offsets = strings_to_buffers(
            pc.binary_join_element_wise(self.values, empty, space)
        )
        return map(
            data.tobytes().__getitem__,
            map(slice, offsets[starts].data, (offsets[ends] - 1).data),
        )


def split_words(texts: pa.LargeStringArray) -> Words:
    parts = pc.ascii_split_whitespace(texts)
    values = parts.flatten()
    is_word = pc.binary_length(values).to_numpy() > 0
    return Words(
        values if is_word.all() else values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` words starting at each position, zero-padding past the end."""
    hashes = np.zeros(len(word_hashes), np.uint64)
    for offset in range(width):
        shifted_hashes = word_hashes[offset:]
        hashes *= _MULTIPLIER
        hashes[: len(shifted_hashes)] += shifted_hashes
    return splitmix64_finalize(hashes)
