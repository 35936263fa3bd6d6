import hashlib
import random
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_document_table,
    to_sorted_tuples,
    generate_text,
    words_of,
)
from tickloom.llm.queries import REPEATED_PASSAGES_SQL, repeated_passage_report
from tickloom.llm.substrings import remove_repeated_passages
from tickloom.llm.words import window_hashes


def reference_substring_dedup(rows, window):
    doc_words = [words_of(text) for _, text in rows]
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, doc_words, doc_ngrams, strict=True):
        removed = {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(window)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def make_overlapping_corpus(window):
    """Build documents with shared excerpts around the window length, plus documents with internal repetition."""
    rng = random.Random(window)
    passages = [generate_text(f"passage{n}", 4 * window).split() for n in range(12)]

    def sample_excerpt():
        start = rng.randrange(3 * window)
        length = rng.choice([window - 1, window, window + 1, 3 * window])
        return " ".join(rng.choice(passages)[start : start + length])

    overlapping = [
        "\n".join(
            f"{sample_excerpt()} {generate_text((n, part), rng.randrange(3))}"
            for part in range(3)
        )
        for n in range(25)
    ]
    periods = [(1, 0), (2, 2), (7, 1), (50, 2)]
    periodic = [
        f"{generate_text(period, period)} " * (window // period + extra)
        for period, extra in periods
    ]
    return list(
        enumerate(
            [
                *overlapping,
                *periodic,
                "z " * (window + 1),
                *(generate_text(n, 300, 2) for n in range(5)),
            ]
        )
    )


@pytest.mark.parametrize("window", [2, 9, 35])
def test_substring_dedup_matches_reference(spark, window):
    rows = make_overlapping_corpus(window)
    cleaned = remove_repeated_passages(corpus(spark, rows), window)
    assert to_sorted_tuples(cleaned.drop("spans").collect()) == to_sorted_tuples(
        reference_substring_dedup(rows, window)
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    def colliding_window_hashes(hashes, width):
        return window_hashes(hashes, width) % 101

    monkeypatch.setattr(
        "tickloom.llm.substrings.window_hashes", colliding_window_hashes
    )
    rows = make_overlapping_corpus(9)
    cleaned = remove_repeated_passages(corpus(spark, rows), 9)
    assert to_sorted_tuples(cleaned.drop("spans").collect()) == to_sorted_tuples(
        reference_substring_dedup(rows, 9)
    )


def test_handles_edge_cases_and_merges_long_passage_into_one_span(spark):
    passage = generate_text("long", 40_000)
    duplicate_row = (50, generate_text("twice", 35))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"a b {passage} c"),
        (None, f"d {passage}"),
        duplicate_row,
        duplicate_row,
        (50, generate_text(1, 60)),
    ]
    cleaned = remove_repeated_passages(
        corpus(spark, rows, "key", "row_no", "spans", "n_words")
    ).collect()
    assert to_sorted_tuples(row[:4] for row in cleaned) == to_sorted_tuples(
        reference_substring_dedup(rows, 35)
    )
    assert sorted(row.spans for row in cleaned if row.doc_id is None) == [
        [(1, 40_001)],
        [(2, 40_002)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(corpus(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, sample_dir, sample_documents):
    reference_rows = reference_substring_dedup(
        [(row["doc_id"], row["text"]) for row in sample_documents], 35
    )
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in reference_rows
    ]
    assert to_sorted_tuples(
        repeated_passage_report(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)


def test_report_matches_reference_sql(spark, sample_documents, tmp_path):
    rows = [(row["doc_id"], row["text"]) for row in sample_documents] + list(
        enumerate([*EDGE_CASE_TEXTS, "a " * 36], -9)
    )
    documents = make_document_table(rows)
    pq.write_table(documents, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        expected = (
            connection.register("documents", documents)
            .sql(REPEATED_PASSAGES_SQL)
            .fetchall()
        )
    assert to_sorted_tuples(
        repeated_passage_report(spark, str(tmp_path)).collect()
    ) == to_sorted_tuples(expected)
