"""Hierarchical multi-length packing of documents into training sequences (after Yao et al., 2025).

Documents are split into parts no longer than the longest context, and each part is assigned to the shortest context
tier that fits it. Tiers are packed longest first, and space left in long windows is filled from shorter tiers. Finally,
each tier's sequences are grouped into training steps of similar attention cost and load-balanced across devices.

Texts are tokenized once and their token ids shuffled once, into shards of bounded size that are packed independently.
Parts are hash-partitioned, so large sources and long documents cause no skew, and reruns are deterministic. Duplicate
rows, such as repeated epochs in a data mix, need one more shuffle so that each copy is sharded independently.
"""

import bisect
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, pmod, xxhash64

from tickloom.llm.arrays import (
    buffers_to_binary_array,
    strings_to_buffers,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    iter_text_slices,
)
from tickloom.llm.tables import with_copy_number
from tickloom.llm.tokenizing import TokenizerDefinition, worker_encoder

_PARTS_SCHEMA = "doc_id BIGINT, start BIGINT, doc_tokens BIGINT, ids BINARY"
PIECES_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, "
    "context BIGINT, step_id BIGINT, device BIGINT"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    `tiers` lists the context lengths in ascending order. Each of the `devices` processes `device_tokens` per training
    step. The `end_id` token is appended to every document. `shard_bytes` is the approximate amount of text packed
    together in one task.
    """

    tiers: tuple[int, ...] = (128, 256, 512, 1024)
    devices: int = 8
    device_tokens: int = 2048
    end_id: int = 0
    shard_bytes: int = 8 << 20

    def __post_init__(self):
        if not self.tiers or any(
            shorter >= longer
            for shorter, longer in itertools.pairwise((0, *self.tiers))
        ):
            raise ValueError("tiers must be positive and ascending")
        if self.device_tokens < self.tiers[-1]:
            raise ValueError(
                "a device must take at least one sequence of the longest tier"
            )


def _encode_parts(
    vocabulary: TokenizerDefinition,
    layout: PackingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    max_context = layout.tiers[-1]
    with worker_encoder(vocabulary) as encoder:
        for texts, doc_ids in (
            chunk
            for batch in batches
            for chunk in iter_text_slices(batch["text"], batch["doc_id"])
        ):
            ids, offsets = encoder.encode(texts)
            ids, doc_tokens = (
                np.insert(ids, offsets[1:], layout.end_id),
                np.diff(offsets) + 1,
            )
            n_parts = -(-doc_tokens // max_context)
            doc_idx, starts = (
                lengths_to_parent_indices(n_parts),
                concat_ranges(np.zeros_like(n_parts), n_parts) * max_context,
            )
            part_ids = buffers_to_binary_array(
                ids,
                np.append(lengths_to_offsets(doc_tokens)[doc_idx] + starts, len(ids)),
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx),
                    "start": starts,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": part_ids,
                }
            )


def _pack_context_windows(
    lengths: list[int], tiers: tuple[int, ...]
) -> Iterator[tuple[int, ...]]:
    """Yield (sequence, context, offset in sequence, part index, offset in part, length) per piece, in sequence order.

    Each window is filled greedily with the longest pending part that fits, so it starts with a part from its own tier
    and continues with shorter tiers. If no part fits, the shortest one is split and its prefix fills the window.
    """
    pending = sorted((length, part_idx, 0) for part_idx, length in enumerate(lengths))
    sequence = 0
    for shorter_tier, context in reversed(list(itertools.pairwise((0, *tiers)))):
        while pending and pending[-1][0] > shorter_tier:
            remaining = context
            while remaining and pending:
                length, part_idx, offset_in_part = pending.pop(
                    max(bisect.bisect_left(pending, (remaining + 1,)) - 1, 0)
                )
                if length > remaining:
                    bisect.insort(
                        pending,
                        (length - remaining, part_idx, offset_in_part + remaining),
                    )
                    length = remaining
                yield sequence, context, context - remaining, part_idx, offset_in_part, length
                remaining -= length
            sequence += 1


def _balance_steps(
    contexts: np.ndarray, costs: np.ndarray, layout: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each sequence a training step and a device.

    A step holds sequences of one tier and similar cost, distributed across devices in snake order.
    """
    steps = np.empty_like(contexts)
    devices = np.empty_like(contexts)
    n_steps = 0
    for context in np.unique(contexts):
        seq_idx = np.flatnonzero(contexts == context)
        seq_idx = seq_idx[np.argsort(-costs[seq_idx], kind="stable")]
        step, position = np.divmod(
            np.arange(len(seq_idx)), layout.devices * (layout.device_tokens // context)
        )
        round_idx, slot = np.divmod(position, layout.devices)
        steps[seq_idx], devices[seq_idx] = n_steps + step, np.where(
            round_idx % 2, layout.devices - 1 - slot, slot
        )
        n_steps += step[-1] + 1
    return steps, devices


def _pack_shard(parts: pa.Table, id_type: np.dtype, layout: PackingConfig) -> pa.Table:
    parts = parts.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    data, byte_offsets = strings_to_buffers(
        parts["ids"].cast(pa.large_binary()).combine_chunks()
    )
    ids = data.view(id_type)
    part_offsets = byte_offsets // id_type.itemsize
    pieces = np.array(
        list(_pack_context_windows(np.diff(part_offsets).tolist(), layout.tiers))
    )
    sequence, context, offset, part_idx, offset_in_part, length = pieces.T
    steps, devices = _balance_steps(
        context[offset == 0], np.bincount(sequence, length**2), layout
    )
    piece_starts = part_offsets[part_idx] + offset_in_part
    packed_ids = np.concatenate(
        [ids[piece] for piece in map(slice, piece_starts, piece_starts + length)],
        dtype="<u4",
    )
    base_id = parts["shard"][0].as_py() << 32
    return pa.table(
        {
            "doc_id": parts["doc_id"].take(part_idx),
            "start": pc.add(parts["start"].take(part_idx), offset_in_part),
            "length": length,
            "ids": buffers_to_binary_array(packed_ids, lengths_to_offsets(length)),
            "doc_tokens": parts["doc_tokens"].take(part_idx),
            "sequence_id": base_id + sequence,
            "offset": offset,
            "context": context,
            "step_id": base_id + steps[sequence],
            "device": devices[sequence],
        }
    )


def pack_documents(
    documents: DataFrame,
    layout: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack documents into training sequences, returning one row per document piece.

    Every token, including the end token, belongs to exactly one piece. A piece's `ids` holds `length` of its document's
    `doc_tokens` token ids, beginning at `start`, as little-endian unsigned 32-bit integers. It is placed at `offset` in
    sequence `sequence_id`, which has tier `context` and is assigned to `device` in training step `step_id`. Every
    sequence except the last in a shard fills its context exactly.

    Only `doc_id` and `text` are read. A null or empty text yields just the end token, and a long one spans multiple
    sequences. Every row is packed, including duplicates and rows with a null id. Ties between parts of equal length are
    broken deterministically by their ids. Empty input produces no rows.
    """
    vocabulary = TokenizerDefinition(tokenizer_path)
    id_type = vocabulary.id_type
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    # The constant accounts for per-row overhead, so shards of very short texts stay bounded too.
    total_bytes, has_duplicate_ids = texts.selectExpr(
        "coalesce(sum(coalesce(octet_length(text), 0) + 128), 1)",
        "count(*) > count(DISTINCT doc_id)",
    ).first()
    encode = partial(_encode_parts, vocabulary, layout)
    parts = texts.withColumn("text", make_valid_utf8("text")).mapInArrow(
        encode, _PARTS_SCHEMA
    )
    parts = (
        with_copy_number(parts)
        if has_duplicate_ids
        else parts.selectExpr("*", "0L AS copy_no")
    )
    shard = pmod(
        xxhash64("doc_id", "start", "ids", "copy_no"),
        lit(math.ceil(total_bytes / layout.shard_bytes)),
    )
    return (
        parts.withColumn("shard", shard)
        .drop("copy_no")
        .groupBy("shard")
        .applyInArrow(lambda parts: _pack_shard(parts, id_type, layout), PIECES_SCHEMA)
    )
