import math
import os
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, corpus, to_sorted_tuples, generate_text
from tickloom.llm.queries import token_length_histogram
from tickloom.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncation_totals,
)
from tickloom.llm.tokenizing import Encoder, TokenizerDefinition

FRAGMENTS = [
    *" \n\t  　\x85\x1c'.,!7aZ@[é漢😀à",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    definition = TokenizerDefinition()
    assert definition.splits_into_words
    return Encoder(definition)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.just(" ")).map("".join) | st.text()
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.large_string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == expected


def test_full_cache_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr("tickloom.llm.tokenizing.CACHE_BYTES", 20_000)
    encoder = Encoder(TokenizerDefinition())
    for text in (generate_text(seed, 9000, 50_000) for seed in range(3)):
        assert (
            encoder.encode(pa.array([text], pa.large_string()))[0].tolist()
            == tokenizer.encode(text).ids
        )


def test_histogram_quantiles_and_truncation_totals_match_reference(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text("long", 60_000),
        *(generate_text(n, n % 9) for n in range(35)),
    ]
    lengths = sorted(len(tokenizer.encode(text or "").ids) for text in texts)
    histogram = length_histogram(
        corpus(spark, [(None, text) for text in texts], "n_tokens", "n_docs")
    ).cache()

    rows = histogram.collect()
    assert {row.n_tokens: row.n_docs for row in rows} == Counter(lengths)
    for row in rows:
        tail_lengths = [length for length in lengths if length >= row.n_tokens]
        assert (row.docs_at_least, row.tokens_at_least) == (
            len(tail_lengths),
            sum(tail_lengths),
        )
        assert (row.total_docs, row.total_tokens) == (50, sum(lengths))
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )
        assert (
            row.share_at_most == sum(length <= row.n_tokens for length in lengths) / 50
        )

    probabilities = [0, 0.14, 0.28, 0.5, 0.56, 0.98, 0.99, 1]
    expected = {
        p: lengths[max(math.ceil(Fraction(str(p)) * 50) - 1, 0)] for p in probabilities
    }
    assert dict(length_quantiles(histogram, probabilities).collect()) == expected

    limits = [*range(40), 1024, 10**10]
    excess_by_limit = {
        limit: [length - limit for length in lengths if length > limit]
        for limit in limits
    }
    assert to_sorted_tuples(
        truncation_totals(histogram, limits).collect()
    ) == to_sorted_tuples(
        (limit, len(excess), sum(excess), sum(lengths) - sum(excess))
        for limit, excess in excess_by_limit.items()
    )


def test_normalizing_tokenizer_encodes_full_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    histogram = length_histogram(
        corpus(spark, enumerate(EDGE_CASE_TEXTS)), path
    ).select("n_tokens", "n_docs")
    assert dict(histogram.collect()) == Counter(
        len(tokenizer.encode(t or "", add_special_tokens=False))
        for t in EDGE_CASE_TEXTS
    )


def test_empty_input_returns_no_rows(spark):
    histogram = length_histogram(corpus(spark, []))
    assert histogram.collect() == length_quantiles(histogram, [0.5]).collect() == []
    assert truncation_totals(histogram, [8]).collect() == []


def test_sample_corpus_matches_reference(
    spark, sample_dir, sample_documents, tokenizer
):
    expected = Counter(
        map(len, tokenizer.encode_batch([row["text"] for row in sample_documents]))
    )
    assert (
        dict(
            token_length_histogram(spark, sample_dir)
            .select("n_tokens", "n_docs")
            .collect()
        )
        == expected
    )
