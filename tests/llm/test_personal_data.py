"""Tests for PII detection and redaction. All addresses, card numbers and phone numbers here are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from tests.llm.support import EDGE_CASE_TEXTS, corpus
from tickloom.llm.pii.detector import (
    find_personal_data,
    fit_detector,
    redact_personal_data,
)
from tickloom.llm.pii.examples import generate_synthetic_examples
from tickloom.llm.queries import personal_data_report


def digits(value):
    return [int(char) for char in value if char in "0123456789"]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


ALWAYS_REDACTED_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def find_always_redacted_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in ALWAYS_REDACTED_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def redact_texts(spark, detector, texts):
    return [
        row.text
        for row in sorted(
            redact_personal_data(corpus(spark, enumerate(texts)), detector).collect()
        )
    ]


def test_rule_based_spans_match_regex_reference(spark, detector):
    rng = random.Random(0)
    fragments = [*"..@@  --+(_é😀\n٣", "a", "b.c", "x@y.z", "1", "25", "256", "0" * 12]
    fragments += ["1.2.3.4", "4111 1111", "+1 555", "0100"]
    texts = [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "4111 1111-1111 1111"]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    detections = find_personal_data(corpus(spark, enumerate(texts)), detector).collect()
    for row in detections:
        assert [
            span[:3] for span in row.spans if span.certain
        ] == find_always_redacted_spans(row.text)
    assert {
        span.kind for row in detections for span in row.spans if span.certain
    } == set(ALWAYS_REDACTED_RULES)


def test_model_detects_additional_spans_from_format_and_context(spark, detector):
    cases = {
        "😀 Write to jo.doe@example.org today": "😀 Write to [EMAIL] today",
        "or to zoë.müller@example.de.": "or to [EMAIL].",
        "I am pat [at] example [dot] com, hello": "I am [EMAIL], hello",
        "Seen from 2001:db8:85a3::8a2e:370:7334 twice": "Seen from [IP] twice",
        "Blocked 203[.]0[.]113[.]9 today": "Blocked [IP] today",
        "Paid with 3782 822463 10005.": "Paid with [CARD].",
        "Both 4111111111111111 5500005555555559 work": "Both [CARD] [CARD] work",
        "Visa card: 4111111111111112": "Visa card: [CARD]",
        "Ring (212) 555-0147 now": "Ring [PHONE] now",
        "Phone: 2125550147": "Phone: [PHONE]",
        "Try +1 (826) 555-0181 198.51.100.204": "Try [PHONE] [IP]",
        "Overlap 192.0.2.1@example.org end": "Overlap [EMAIL] end",
    }
    assert redact_texts(spark, detector, cases) == list(cases.values())


def test_hard_negatives_are_not_redacted(spark, detector):
    texts = [
        "Order 2125550147 has shipped",
        "Just 4111111111111112 and nothing else",
        "On 2024-03-11 at 10:45:12, and again on 11.03.2024",
        "From 1914-1918 (1939-1945) some 1 250 000 people",
        "ISBN 978-3-16-148410-0 costs $1234567.89",
        "Licensed under Version 2.0. Install left-pad@latest, or meet at noon.",
        "pi is 3.14159265358 and std::vector is a type",
        'token = "04dbebab91ab85687d33eeaaf9ac699e11881962"',
    ]
    assert redact_texts(spark, detector, texts) == texts


def test_held_out_precision_recall_and_calibration(spark, detector):
    held_out_df = generate_synthetic_examples(spark, per_recipe=36).subtract(
        generate_synthetic_examples(spark)
    )
    rows = find_personal_data(
        held_out_df.withColumn("truth", col("spans")), detector
    ).collect()
    predictions = [
        (span.chance, span[:3] in row.truth)
        for row in rows
        for span in row.spans
        if not span.certain
    ]
    detected_flags = [
        true_span in [span[:3] for span in row.spans]
        for row in rows
        for true_span in row.truth
    ]
    precision = sum(is_correct for _, is_correct in predictions) / len(predictions)
    assert precision > 0.95 and sum(detected_flags) > 0.9 * len(detected_flags)
    assert sum(probability for probability, _ in predictions) / len(
        predictions
    ) == pytest.approx(precision, abs=0.03)


def test_handles_long_character_runs_and_many_spans(spark, detector):
    runs = [
        "7" * 300_000,
        "1 " * 100_000,
        "a" * 300_000 + "@",
        "+1" + "(" * 100_000,
        "1:" * 100_000,
    ]
    texts = [*runs, "x@" + "a." * 100_000 + "b", "é a@b.cd " * 20_000]
    *_, long_email_result, many_emails_result = results = redact_texts(
        spark, detector, texts
    )
    assert [results[0], results[2], results[3]] == [runs[0], runs[2], runs[3]]
    assert (
        long_email_result == "[EMAIL]" and many_emails_result == "é [EMAIL] " * 20_000
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, detector):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    docs = corpus(spark, rows, "spans", "candidates", "row", "c", "s", "has_digit")
    assert redact_personal_data(docs, detector).collect() == docs.collect()
    detections_df = find_personal_data(docs, detector)
    assert detections_df.columns == docs.columns and [
        row.spans for row in detections_df.collect()
    ] == [[]] * len(rows)
    assert find_personal_data(corpus(spark, []), detector).collect() == []
    with pytest.raises(ValueError, match="too few examples"):
        fit_detector(generate_synthetic_examples(spark, per_recipe=0))


def test_sample_report_matches_reference_without_python_udfs_or_shuffles(
    spark, sample_dir, sample_documents
):
    report_df = personal_data_report(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )
    texts_by_id = {row["doc_id"]: row["text"] for row in sample_documents}
    for row in report_df.collect():
        spans = find_always_redacted_spans(texts_by_id.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in ALWAYS_REDACTED_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)
    assert not texts_by_id
