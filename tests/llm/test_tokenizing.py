"""Test that the encoder's cache and fast paths avoid redundant work without changing token IDs."""

import json

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import generate_text
from tickloom.llm.packing import PackingConfig, _encode_parts
from tickloom.llm.tokenizing import Encoder, TokenizerDefinition


def encode_text(encoder, text):
    return encoder.encode(pa.array([text], pa.large_string()))[0].tolist()


def test_worker_reuses_encoder_cache_across_tasks(monkeypatch):
    encoded_chunks = []
    original_learn = Encoder._learn

    def learn_spy(encoder, chunks, are_words):
        encoded_chunks.extend(chunks.to_pylist())
        original_learn(encoder, chunks, are_words)

    monkeypatch.setattr(Encoder, "_learn", learn_spy)
    monkeypatch.setattr("tickloom.llm.tokenizing._idle_encoder", {})
    for text in ("one two three", "one three four two"):
        list(
            _encode_parts(
                TokenizerDefinition(),
                PackingConfig(),
                iter([pa.record_batch({"doc_id": [1], "text": [text]})]),
            )
        )
    assert sorted(encoded_chunks) == [" four", " three", " two", "one"]


def test_cache_slot_collisions_do_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr("tickloom.llm.tokenizing._SLOTS", 3)
    encoder = Encoder(TokenizerDefinition())
    for text in (f"{generate_text(seed, 500)} größer déjà vu" for seed in (0, 1, 0)):
        assert encode_text(encoder, text) == tokenizer.encode(text).ids


@pytest.mark.parametrize("oddity", ["merge across a space", "added word"])
def test_word_fast_path_is_skipped_when_it_would_change_token_ids(tmp_path, oddity):
    definition = json.loads(TokenizerDefinition().definition)
    if oddity == "merge across a space":
        vocab = definition["model"]["vocab"]
        merges = definition["model"]["merges"]
        vocab["aĠ"] = max(vocab.values()) + 1
        merges.insert(0, "a Ġ" if isinstance(merges[0], str) else ["a", "Ġ"])
    custom_tokenizer = Tokenizer.from_str(json.dumps(definition))
    if oddity == "added word":
        custom_tokenizer.add_tokens(["zqzq"])
    custom_tokenizer.save(path := str(tmp_path / "odd.json"))
    text = "so la la azqzqa la"
    assert (
        encode_text(Encoder(TokenizerDefinition(path)), text)
        == custom_tokenizer.encode(text).ids
    )
