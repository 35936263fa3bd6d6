import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, corpus, to_sorted_tuples, generate_text
from tickloom.llm.packing import PackingConfig, _pack_context_windows, pack_documents
from tickloom.llm.queries import packed_pieces

LAYOUT = PackingConfig(
    tiers=(16, 64, 256), devices=4, device_tokens=512, shard_bytes=100_000
)


def collect_validated_sequences(pieces):
    """Group pieces by sequence, asserting that they are contiguous and fit within the context window."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert 0 < piece.length <= piece.context - piece.offset
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


@pytest.fixture(scope="module")
def rows():
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 20_000),
        *(generate_text(n, n % 120 if n % 4 == 0 else n % 20) for n in range(800)),
    ]
    texts += [generate_text(f"short{n}", 1 + n % 3) for n in range(1500)]
    return [
        *enumerate(texts),
        (None, "no id"),
        (9, texts[9]),
        (9, "another text under a used id"),
    ]


@pytest.fixture(scope="module")
def pieces(spark, rows):
    return pack_documents(
        corpus(spark, rows, "shard", "ids", "start"), LAYOUT
    ).collect()


def test_every_token_is_packed_exactly_once(pieces, rows, tokenizer):
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 0]) for doc_id, text in rows
    ]
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    ) == Counter(
        (doc_id, len(token_ids), *token)
        for doc_id, token_ids in encoded
        for token in enumerate(token_ids)
    )


def test_uses_all_tiers_and_pads_at_most_one_sequence_per_shard(pieces):
    last_pieces = [sequence[-1] for sequence in collect_validated_sequences(pieces)]
    padded_per_shard = Counter(
        piece.sequence_id >> 32
        for piece in last_pieces
        if piece.offset + piece.length < piece.context
    )
    assert {piece.context for piece in last_pieces} == set(LAYOUT.tiers)
    assert len({piece.sequence_id >> 32 for piece in last_pieces}) > 1 and set(
        padded_per_shard.values()
    ) <= {1}


def test_each_step_uses_one_tier_and_balances_device_load(pieces):
    pieces_by_step = defaultdict(list)
    for piece in pieces:
        pieces_by_step[piece.step_id].append(piece)
    total_mean_cost = total_max_cost = 0
    for step_pieces in pieces_by_step.values():
        devices, lengths = np.array(
            [(piece.device, piece.length) for piece in step_pieces]
        ).T
        assert (
            len({piece.context for piece in step_pieces}) == 1
            and np.bincount(devices, lengths).max() <= 512
        )
        if lengths.sum() == 4 * 512:
            costs = np.bincount(devices, lengths**2)
            total_mean_cost = total_mean_cost + costs.mean()
            total_max_cost = total_max_cost + costs.max()
    assert total_max_cost < 1.03 * total_mean_cost


def test_fills_gaps_from_shorter_tiers_before_splitting_documents():
    assert list(_pack_context_windows([6, 2, 5, 4, 4, 4], (4, 8))) == [
        (0, 8, 0, 0, 0, 6),
        (0, 8, 6, 1, 0, 2),
        (1, 8, 0, 2, 0, 5),
        (1, 8, 5, 3, 0, 3),
        (2, 4, 0, 5, 0, 4),
        (3, 4, 0, 4, 0, 4),
        (4, 4, 0, 3, 3, 1),
    ]


def test_output_is_independent_of_input_order_and_partitioning(spark, rows, pieces):
    assert to_sorted_tuples(
        pack_documents(corpus(spark, rows[::-1]).repartition(5), LAYOUT).collect()
    ) == to_sorted_tuples(pieces)


def test_duplicate_rows_are_distributed_across_shards(spark, monkeypatch, tokenizer):
    monkeypatch.setattr("tickloom.llm.tables.COPIES_AT_ONCE", 100)
    text = generate_text("copied", 20)
    shard_tokens = Counter()
    for piece in pack_documents(
        corpus(spark, [(7, text)] * 3000 + [(None, text)] * 1000), LAYOUT
    ).collect():
        shard_tokens[piece.sequence_id >> 32] += piece.length
    assert shard_tokens.total() == 4000 * (len(tokenizer.encode(text)) + 1)
    assert max(shard_tokens.values()) < shard_tokens.total() / 8


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert pack_documents(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError):
        PackingConfig(tiers=(512, 256))


def test_packs_sample_corpus(spark, sample_dir, sample_documents, tokenizer):
    token_ids_by_doc = {
        row["doc_id"]: np.array([*tokenizer.encode(row["text"]).ids, 0], "<u4")
        for row in sample_documents
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
    n_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert (
        sum(sequence[0].context for sequence in collect_validated_sequences(pieces))
        < n_tokens + 1024
    )
