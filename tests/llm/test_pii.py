"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import random
from hashlib import sha256

import numpy as np
import pytest

from namesake.llm.pii import (
    estimate_reliabilities,
    detect_pii,
    fit_span_classifier,
    label_candidates,
)
from namesake.llm.pii_labelers import CERTAIN_KINDS
from namesake.llm.queries import personal_data
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, write_corpus
from tests.support.compare import assert_same_rows, get_physical_plan, read_table_rows

TEXT_FRAGMENTS = [
    *" .-+()@_a1🚗\n",
    *(
        "a@b.c",
        "1.2.3.4",
        "255",
        "256",
        "0001",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
    ),
]
PII_CASES = {
    "Please call me on (617) 555-0142.": ("phone", "(617) 555-0142"),
    "Her SSN is 078-05-1120.": ("national_id", "078-05-1120"),
    "Transfer it to DE89 3704 0044 0532 0130 00 today.": (
        "iban",
        "DE89 3704 0044 0532 0130 00",
    ),
    "Write to jane.doe [at] mail [dot] test soon.": (
        "email",
        "jane.doe [at] mail [dot] test",
    ),
    "She lives at 12 Maple Street, by the park.": ("address", "12 Maple Street"),
    "He was born on 03/04/1987.": ("birth_date", "03/04/1987"),
    "Dear Maria Garcia, welcome.": ("person", "Maria Garcia"),
    "We saw Dr. Ottoline Quarrel there.": ("person", "Ottoline Quarrel"),
    "My card, mistyped: 4111 1111 1111 1112.": ("card", "4111 1111 1111 1112"),
}
NON_PII_TEXTS = [
    "Order number 123-456-7890 has shipped.",
    "The digest is ab1234567890123456cd.",
    "It runs past Central Park to Boston University.",
    "The meeting of 03/04/2025 was short.",
    "Version 300.1.2.999 is out.",
    "She reads Modern Painting at night.",
    "The clock said 1736257200123 then.",
]


def test_high_confidence_spans_match_reference_patterns(spark, small_dir, tmp_path):
    rng = random.Random(0)
    texts = [
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(15)))
            for _ in range(1500)
        ),
        *(row["text"] for row in read_table_rows(small_dir, "documents")),
        "a@b.c_d@e.f",
        None,
    ]
    rows = personal_data(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = brute_force.find_high_confidence_pii(texts[row.doc_id])
        formatted_spans = brute_force.format_spans(spans)
        counts = [sum(span[0] == kind for span in spans) for kind in CERTAIN_KINDS]
        assert list(row[1:6]) == [
            *counts,
            sha256(formatted_spans.encode()).hexdigest(),
        ], texts[row.doc_id]
        assert set(formatted_spans.split(",")) <= {"", *row.spans.split(",")}


def test_classifier_detects_ambiguous_pii(spark):
    texts = [*PII_CASES, *NON_PII_TEXTS]
    docs = documents(spark, enumerate(texts))
    result_df = detect_pii(docs, fit_span_classifier(label_candidates(docs)))
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "Python" not in get_physical_plan(result_df)
    assert {
        texts[n]: [(span.kind, texts[n][span.start : span.end]) for span in spans]
        for n, spans in result_df.collect()
        if spans
    } == {text: [span] for text, span in PII_CASES.items()}


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_labels = rng.choice([-1, 1], (20_000, 1))
    reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    accuracy_draws, coverage_draws = rng.random((2, 20_000, 4))
    votes = np.where(accuracy_draws < reliabilities, true_labels, -true_labels) * (
        coverage_draws < 0.7
    )
    estimates, _ = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimates == pytest.approx(reliabilities, abs=0.02)


def test_handles_edge_case_rows_and_adversarial_texts(spark):
    adversarial_texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a@" + "b." * 100_000 + "c",
        "é a@b.c " * 5000,
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *enumerate(adversarial_texts, 20)])
    rows = detect_pii(docs).collect()
    expected = [
        *((row[0], 0) for row in EDGE_CASE_ROWS),
        (20, 0),
        (21, 0),
        (22, 1),
        (23, 5000),
    ]
    assert_same_rows([(row.doc_id, len(row.spans)) for row in rows], expected)
    assert dict(rows)[23][-1][:3] == ("email", 39_994, 39_999)
