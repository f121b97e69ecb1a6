"""Tests for span redaction. All addresses and passwords are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from namesake.llm.expressions import redact_spans
from namesake.llm.pii import redact_personal_data
from namesake.llm.secret_scan import redact_secrets
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support.compare import assert_same_rows, evaluate, get_physical_plan

TEXT_AND_SPANS_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)


def redact_per_character(text, spans):
    characters = list(text)
    for kind, start, _ in sorted(
        spans, key=lambda span: (-span[2], span[0]), reverse=True
    ):
        characters[start] = f"[{kind.upper()}]"
    for _, start, end in spans:
        characters[start + 1 : end] = [""] * (end - start - 1)
    return "".join(characters)


def test_redacting_unsorted_overlapping_spans_matches_reference(spark):
    rng = random.Random(0)
    cases = []
    for length in [1, 2, 10, 40, 1024, 1025, 5000] * 30:
        starts = rng.choices(range(length), k=rng.randrange(7))
        spans = [
            (rng.choice("ab"), n, min(n + rng.randint(1, 12), length)) for n in starts
        ]
        cases.append(("".join(rng.choices("xyé🚗 \n\r", k=length)), spans))
    actual = evaluate(
        spark, redact_spans(col("text"), col("spans")), cases, TEXT_AND_SPANS_SCHEMA
    )
    assert actual == [redact_per_character(*case) for case in cases]


@pytest.mark.parametrize(
    "redact, before, after",
    [
        (
            redact_personal_data,
            "🚗 10.1.2.3 or kim@mail.example, ",
            "🚗 [IP] or [EMAIL], ",
        ),
        (
            redact_secrets,
            f"🚗 token={'0f' * 12} or {'e1' * 12}, ",
            "🚗 [ASSIGN] or [HEX], ",
        ),
    ],
)
def test_redacts_only_detected_spans_without_shuffle_or_python_udf(
    spark, redact, before, after
):
    def make_docs(text):
        return documents(spark, [*EDGE_CASE_ROWS, (20, text), (None, text * 2000)])

    redacted_df = redact(make_docs(before))
    assert "Exchange" not in get_physical_plan(
        redacted_df
    ) and "Python" not in get_physical_plan(redacted_df)
    assert_same_rows(redacted_df, make_docs(after).collect())
    assert redact(documents(spark, [])).collect() == []
