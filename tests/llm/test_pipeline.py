from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_document_table,
    to_sorted_tuples,
    words_of,
)
from tests.llm.test_personal_data import find_always_redacted_spans
from tests.llm.test_simhash import reference_component_labels, reference_simhash
from tickloom.llm.tables import DOCUMENT_COLUMNS, stored


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, sample_documents, tokenizer
):
    rows = [tuple(row.values())[:4] for row in sample_documents]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS[:3] + ["404 ... 17"], 5000),
        rows[7],
        (None, rows[8][1]),
    ]
    docs = corpus(spark, rows + edge_case_rows, "score", "spans", "key", "ids")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert not stage_outputs or docs.columns == DOCUMENT_COLUMNS
        docs = stored(stage(spark, docs, sample_dir))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, redacted, mixed, packed = stage_outputs

    assert len(filtered) > 0.99 * len(rows) and not {5000, 5001, 5002, 5003} & {
        row.doc_id for row in filtered
    }
    rows_with_id = [row for row in filtered if row.doc_id is not None]
    component_labels = reference_component_labels(
        [reference_simhash(row.text) for row in rows_with_id],
        [row.doc_id for row in rows_with_id],
    )
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        set(component_labels)
    ) and set(deduplicated) < set(filtered)

    pii_free_rows = {
        row for row in deduplicated if not find_always_redacted_spans(row.text)
    }
    assert len(pii_free_rows) < len(deduplicated) == len(
        redacted
    ) and pii_free_rows < set(redacted)
    assert all(
        not find_always_redacted_spans(row.text) and row.n_chars == len(row.text)
        for row in redacted + mixed
    )

    words_before, words_after = (
        sum(len(words_of(row.text)) for row in output) for output in (redacted, mixed)
    )
    assert words_after == pytest.approx(words_before, abs=10)
    assert 1 < max(Counter(row.doc_id for row in mixed).values()) <= 3
    assert sum(piece.length for piece in packed) == sum(
        len(tokenizer.encode(row.text)) + 1 for row in mixed
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, sample_dir, tokenizer, name
):
    long_text = "some words " * 50_000
    duplicate_row = (3, "write to made.up@example.org", "en", None)
    rows = [
        (None, None, None, None),
        (1, "", "en", None),
        (2, long_text, None, None),
        duplicate_row,
        duplicate_row,
    ]
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(
        spark,
        corpus(spark, rows, "row", "key", "score", "spans", "size", "ids"),
        sample_dir,
    )
    if name == "packing":
        expected = sum(len(tokenizer.encode(row[1] or "")) + 1 for row in rows)
        assert sum(piece.length for piece in result_df.collect()) == expected
    else:
        expected = {
            "language_id": rows[2:],
            "simhash_near_dedup": rows[1:4],
            "pii": rows[:3] + [(3, "write to [EMAIL]", "en", None)] * 2,
            "source_mixing": rows[2:],
        }[name]
        assert result_df.columns == DOCUMENT_COLUMNS
        assert to_sorted_tuples(
            row[:4] for row in result_df.collect()
        ) == to_sorted_tuples(expected)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    pq.write_table(make_document_table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
