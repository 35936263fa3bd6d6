"""Invalid UTF-8 must not fail a job. The texts here are synthetic and deliberately corrupted."""

import pytest

from tests.llm.support import to_sorted_tuples
from tests.support import make_dataframe
from tickloom.llm.language import fit_language_model, identify_languages
from tickloom.llm.main_text import extract_main_text
from tickloom.llm.packing import pack_documents
from tickloom.llm.token_counts import length_histogram

CORRUPTED_TEXTS = [
    b"caf\xe9 au lait",
    b"<p>cut off \xe6\xbc",
    b"\xff\xfe",
    b"sound text",
]
OPERATORS = {
    "token counts": length_histogram,
    "language": lambda df: identify_languages(df, fit_language_model(df)).select(
        "doc_id", "lang_pred", "score"
    ),
    "main text": lambda df: extract_main_text(df).select("doc_id", "text"),
    "packing": pack_documents,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_utf8_is_treated_as_replacement_characters(spark, name):
    def run_operator(texts):
        df = make_dataframe(
            spark, enumerate(texts), "doc_id BIGINT, raw BINARY"
        ).selectExpr(
            "doc_id",
            "string(raw) AS text",
            "string(raw) AS html",
            "'xx' AS lang",
            "'http://a.example' AS url",
        )
        return to_sorted_tuples(OPERATORS[name](df).collect())

    assert run_operator(CORRUPTED_TEXTS) == run_operator(
        [text.decode(errors="replace").encode() for text in CORRUPTED_TEXTS]
    )
