"""Compact MinHash fingerprints for estimating the Jaccard similarity of documents' word shingles.

Each shingle is hashed once into a bin, and each bin keeps its minimum hash (one-permutation hashing; Li, Owen and
Zhang, 2012). An empty bin copies the first filled bin on its own pseudorandom probe sequence (optimal densification;
Shrivastava, 2017). Only a few low-order bits per bin are stored, and the estimate is corrected for random collisions
(b-bit MinHash; Li and König, 2010). Neither computing nor comparing fingerprints requires a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    conv,
    greatest,
    isnotnull,
    lit,
    sequence,
    shiftright,
    substring,
    transform,
    when,
)

from tickloom.llm.arrays import (
    buffers_to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    splitmix64_finalize,
    text_udf,
)
from tickloom.llm.words import split_words, window_hashes

_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MinHasher:
    """Compute and compare fingerprints of `bins * bits / 8` bytes. Both operations are column expressions, so they
    leave other columns unchanged, preserve duplicate rows and work on empty DataFrames.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.bins < 1 or self.bins * self.bits % 32:
            raise ValueError(
                "a bin has 1, 2, 4 or 8 bits, and all bins together a multiple of 32"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the bit-packed fingerprint of the full text, without truncation.

        A text shorter than `shingle_words` counts as one shingle, so null, empty and blank texts share a fingerprint.
        """
        return text_udf(self._fingerprints, "binary")(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints; null if either is null."""
        low_bit_mask = sum(1 << bit for bit in range(0, 32, self.bits))

        def read_uint32(fingerprint: Column | str, start: Column) -> Column:
            return conv(F.hex(substring(fingerprint, start, 4)), 16, 10).cast("bigint")

        def add_mismatch_count(acc: Column, xor_word: Column) -> Column:
            mismatch_bits = xor_word
            for shift in range(1, self.bits):
                mismatch_bits = mismatch_bits.bitwiseOR(shiftright(xor_word, shift))
            return acc + bit_count(mismatch_bits.bitwiseAND(low_bit_mask))

        starts = sequence(lit(1), lit(self.bins * self.bits // 8), lit(4))
        xor_words = transform(
            starts,
            lambda start: read_uint32(left, start).bitwiseXOR(
                read_uint32(right, start)
            ),
        )
        mismatch_rate = aggregate(xor_words, lit(0), add_mismatch_count) / self.bins
        similarity = greatest(1 - mismatch_rate / (1 - 0.5**self.bits), lit(0.0))
        return when(isnotnull(left) & isnotnull(right), similarity)

    def _fingerprints(self, texts: pa.LargeStringArray) -> pa.BinaryArray:
        text_indices, hashes = self._shingle_hashes(texts)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(
            min_hashes, text_indices * self.bins + self._bin_of(hashes), hashes >> 1
        )
        # Rehash with a per-bin salt so that bins densified from the same value have independent low-bit collisions.
        salts = splitmix64_finalize(np.arange(1, self.bins + 1, dtype=np.uint64))
        low_bits = splitmix64_finalize(
            self._densify(min_hashes).reshape(-1, self.bins) ^ salts
        ).astype(np.uint8) & (2**self.bits - 1)
        shifts = np.arange(0, 8, self.bits, dtype=np.uint8)
        packed = np.bitwise_or.reduce(
            low_bits.reshape(-1, len(shifts)) << shifts, axis=1
        )
        return buffers_to_binary_array(
            packed, np.arange(len(texts) + 1) * (self.bins // len(shifts))
        )

    def _shingle_hashes(
        self, texts: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        padded_counts = np.maximum(words.counts, self.shingle_words)
        offsets = lengths_to_offsets(padded_counts)
        padded_hashes = np.zeros(offsets[-1], np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        shingle_counts = padded_counts - self.shingle_words + 1
        return (
            lengths_to_parent_indices(shingle_counts),
            window_hashes(padded_hashes, self.shingle_words)[
                concat_ranges(offsets[:-1], shingle_counts)
            ],
        )

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.bins >> 32).astype(np.int64)

    def _densify(self, min_hashes: np.ndarray) -> np.ndarray:
        is_filled = min_hashes != _EMPTY_BIN
        empty_indices = np.flatnonzero(~is_filled)
        attempt = 1
        while len(empty_indices):
            attempts = np.arange(
                attempt,
                attempt
                + np.clip(_PROBE_BATCH_SIZE // len(empty_indices), 1, self.bins),
            )
            probes = self._bin_of(
                splitmix64_finalize(
                    (np.arange(self.bins)[:, None] << 32 | attempts).astype(np.uint64)
                )
            )
            bin_ids = empty_indices % self.bins
            source_indices = (empty_indices - bin_ids)[:, None] + probes[bin_ids]
            source_indices = source_indices[
                np.arange(len(empty_indices)), is_filled[source_indices].argmax(axis=1)
            ]
            found = is_filled[source_indices]
            min_hashes[empty_indices[found]] = min_hashes[source_indices[found]]
            empty_indices = empty_indices[~found]
            attempt = attempt + len(attempts)
        return min_hashes
