"""Fast text encoding with a `tokenizers` vocabulary file.

A byte-level BPE tokenizer never merges a visible character with following whitespace, or a letter with punctuation.
Splitting texts at these boundaries and caching each chunk's token IDs gives identical output several times faster.
Other tokenizer types fall back to encoding whole texts.
"""

import functools
import itertools
import json
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickloom.llm.arrays import (
    strings_to_buffers,
    lengths_to_offsets,
    concat_ranges,
    splitmix64_finalize,
    buffers_to_strings,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# An encoder clears its chunk cache once the cache exceeds this size.
CACHE_BYTES = 48 << 20
# Approximate input size per tokenizer call. Limits memory use, which is about 100 bytes per token.
CALL_BYTES = 32 << 10
_SPACES, _PUNCTUATION = b" \n", b"!,.:;?"
# Number of slots in the chunk cache's hash table.
_SLOTS = 1 << 22
# The pre-tokenizer regex never splits a chunk matching this pattern, so it can be skipped for those chunks.
_PLAIN_WORD = r"\A [A-Za-zÀ-ÖØ-öø-ſ]*[A-Za-z]\z"
_WORDS_PER_STRING = 32


class TokenizerDefinition:
    """The contents of a tokenizer file, shipped to executors. The default file is read from `$TOKENIZER_DIR`."""

    def __init__(self, path: str | None = None):
        self.definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        definition = json.loads(self.definition)
        token_ids = Tokenizer.from_str(self.definition).get_vocab()
        self.splits_into_words = _supports_word_splitting(definition)
        self.ends_at_spaces = bool(
            self.splits_into_words
        ) and _merges_respect_word_boundaries(definition)
        self.size = max(token_ids.values()) + 1
        self.token_bytes = np.zeros(self.size, np.int32)
        self.token_bytes[list(token_ids.values())] = list(map(len, token_ids))
        self.id_type = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")


def _supports_word_splitting(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(_is_chunk_safe_token, definition["added_tokens"]))
    )


def _merges_respect_word_boundaries(definition: dict) -> bool:
    """Return whether BPE merges alone encode concatenated plain words as the full tokenizer encodes each word."""
    model = definition["model"]
    return not (
        model.get("ignore_merges")
        # Byte-level vocabularies represent a space as U+0120.
        or any(re.search("[A-Za-z]Ġ", token) for token in model["vocab"])
        or any(
            re.fullmatch(r" ?[^\W\d_]*", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _is_chunk_safe_token(added_token: dict) -> bool:
    prefixed_bytes = np.frombuffer(f"ab{added_token['content']}".encode(), np.uint8)
    return not (
        _safe_split_mask(prefixed_bytes).any()
        or any(map(added_token.get, ["lstrip", "rstrip", "single_word"]))
    )


class _RaggedArray:
    """Variable-length numeric lists stored as flat values and offsets. Buffers grow by doubling to amortize copies."""

    def __init__(self, dtype: np.dtype):
        self.values = np.empty(0, dtype)
        self.offsets = np.zeros(1, np.int64)
        self.count = 0

    @property
    def nbytes(self) -> int:
        return (
            self.offsets[self.count] * self.values.itemsize
            + self.count * self.offsets.itemsize
        )

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        end = self.offsets[self.count]
        self.values = _write_with_resize(self.values, end, values)
        self.offsets = _write_with_resize(self.offsets, self.count, end + offsets)
        self.count += len(offsets) - 1

    def take(self, indices: np.ndarray) -> pa.LargeBinaryArray:
        """Return the raw bytes of the lists at `indices`."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        data = self.values[concat_ranges(starts, lengths)]
        return buffers_to_strings(
            data, lengths_to_offsets(lengths) * data.itemsize
        ).view(pa.large_binary())


def _write_with_resize(array: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    stop = start + len(values)
    if stop > len(array):
        existing = array[:start]
        array = np.empty(2 * stop, array.dtype)
        array[:start] = existing
    array[start:stop] = values
    return array


class Encoder:
    """A per-task tokenizer. Adds no special tokens, but any that appear literally in a text get their own IDs."""

    def __init__(self, vocabulary: TokenizerDefinition):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_tokenizer = Tokenizer(self._tokenizer.model)
        self._word_tokenizer.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._forget()

    def _forget(self) -> None:
        self._chunks, self._chunk_ids = _RaggedArray(np.uint8), _RaggedArray(
            self._vocabulary.id_type
        )
        # Unused slots point to an empty sentinel chunk, which never matches a real chunk.
        self._slots = np.zeros(_SLOTS, np.int32)
        for ragged_array in (self._chunks, self._chunk_ids):
            ragged_array.extend(ragged_array.values, np.zeros(2, np.int64))

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs for all texts, and each text's offsets into it."""
        id_type = self._vocabulary.id_type
        if self._vocabulary.splits_into_words:
            chunks, chunk_offsets = _split_into_chunks(texts)
            encoded = chunks.dictionary_encode()
            data, offsets = strings_to_buffers(
                self._look_up(encoded.dictionary).take(encoded.indices)
            )
            return data.view(id_type), offsets[chunk_offsets] // id_type.itemsize
        ids_per_text = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        )
        ids = pa.array(ids_per_text, pa.large_list(pa.from_numpy_dtype(id_type)))
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _look_up(self, chunks: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Return token IDs for distinct chunks, encoding cache misses. Lookup cost is independent of cache size.

        Hash matches are verified by a full comparison, so a collision causes re-encoding but never a wrong ID.
        """
        if self._chunks.nbytes + self._chunk_ids.nbytes > CACHE_BYTES:
            self._forget()
        slots = _hash_to_slots(chunks)
        indices = self._slots[slots]
        is_cached = pc.equal(self._chunks.take(indices), chunks.view(pa.large_binary()))
        misses = np.flatnonzero(~np.asarray(is_cached))
        is_word = (
            np.asarray(pc.match_substring_regex(chunks.take(misses), _PLAIN_WORD))
            & self._vocabulary.ends_at_spaces
        )
        for group, are_words in [(misses[is_word], True), (misses[~is_word], False)]:
            self._slots[slots[group]] = indices[group] = self._chunks.count + np.arange(
                len(group)
            )
            self._learn(chunks.take(group), are_words)
        return self._chunk_ids.take(indices)

    def _learn(self, chunks: pa.LargeStringArray, are_words: bool) -> None:
        """Encode and cache chunks in batches, using token byte lengths to map the IDs back to their chunks."""
        tokenizer = self._word_tokenizer if are_words else self._tokenizer
        _, offsets = strings_to_buffers(chunks)
        batch_starts = np.flatnonzero(np.diff(offsets[:-1] // CALL_BYTES, prepend=-1))
        for start, stop in itertools.pairwise([*batch_starts, len(chunks)]):
            data, boundaries = strings_to_buffers(chunks[start:stop])
            # Concatenate adjacent chunks that the tokenizer would split anyway, since one string encodes faster.
            if are_words:
                split_offsets = np.append(boundaries[:-1:_WORDS_PER_STRING], len(data))
            else:
                split_offsets = boundaries[~_safe_split_mask(data)[boundaries]]
            batch = buffers_to_strings(data, split_offsets).to_pylist()
            (encoding,) = tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, self._vocabulary.id_type)
            self._chunks.extend(data, boundaries)
            self._chunk_ids.extend(
                ids,
                lengths_to_offsets(self._vocabulary.token_bytes[ids]).searchsorted(
                    boundaries
                ),
            )


_idle_encoder: dict[str, Encoder] = {}


@contextmanager
def worker_encoder(vocabulary: TokenizerDefinition) -> Iterator[Encoder]:
    """Yield this worker's cached encoder for the vocabulary, or a new one. It is discarded if the task fails."""
    encoder = _idle_encoder.pop(vocabulary.definition, None) or Encoder(vocabulary)
    yield encoder
    _idle_encoder.clear()
    _idle_encoder[vocabulary.definition] = encoder


def _hash_to_slots(chunks: pa.LargeStringArray) -> np.ndarray:
    """Hash each chunk to a slot below `_SLOTS`, using its length and its first, middle and last eight bytes."""
    data, offsets = strings_to_buffers(chunks)
    byte_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    starts, lengths = offsets[:-1], np.diff(offsets)
    tail_offsets = np.maximum(lengths - 8, 0)
    shift_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    hashes = splitmix64_finalize(lengths.astype(np.uint64))
    for window_offset in (0, tail_offsets // 2, tail_offsets):
        hashes = splitmix64_finalize(
            hashes ^ (byte_windows[starts + window_offset] << shift_bits)
        )
    return (hashes % _SLOTS).astype(np.int64)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets, including the end, that is true only where no token can span the offset."""
    is_safe = np.zeros(len(data) + 1, bool)
    prev2 = data[:-2]
    prev1 = data[1:-1]
    current = data[2:]
    # Neither visible ASCII nor the two-byte characters from U+00C0 onwards include whitespace.
    follows_visible = ((prev1 > 0x20) & (prev1 < 0x7F)) | (prev2 >= 0xC3)
    follows_letter = (prev1 | 0x20) - np.uint8(ord("a")) < 26
    for delimiters, can_split in [
        (_SPACES, follows_visible),
        (_PUNCTUATION, follows_letter),
    ]:
        is_safe[2:-1] |= can_split & functools.reduce(
            np.logical_or, (current == byte for byte in delimiters)
        )
    return is_safe


def _split_into_chunks(
    texts: pa.LargeStringArray,
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Return a flat array of chunks for all texts, and each text's offsets into it."""
    data, offsets = strings_to_buffers(texts)
    is_boundary = _safe_split_mask(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return buffers_to_strings(data, boundaries), boundaries.searchsorted(offsets)
