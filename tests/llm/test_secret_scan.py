"""Tests for secret scanning. All keys and passwords are synthetic."""

import random
import string
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, size

from namesake.llm.queries import leaked_secrets
from namesake.llm.secret_scan import (
    CHARACTER_CLASSES,
    RULES,
    AllowList,
    max_window_entropy,
    scan_secrets,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, write_corpus
from tests.support.compare import (
    assert_same_rows,
    evaluate,
    get_physical_plan,
    read_table_rows,
)

TEXT_FRAGMENTS = [
    *" =:'\"\n🚗x",
    *(
        "token",
        "TOKEN",
        "toKen",
        "Api_Key",
        "passwd",
        "AKIA",
        "QWERTY12",
        "0123456789ab",
    ),
]
RANDOM_KEY = "q8Zr2LxV7mK4tYb9Wc3NfH6s"
NON_SECRET_TEXTS = [
    "internationalizationsandmore",
    "AbstractSingletonProxyFactoryBean",
    "see src/main/resources/Application-Config2",
    "id 3f2b8c1e-9d4a-4E7b-8a6c-5d1f0e9b7c2a",
    "key EXAMPLEq8Zr2LxV7mK4tYb9Wc3N",
    f"sha256: {RANDOM_KEY}",
    f"data:image/png;base64,{RANDOM_KEY}",
    "A1b" * 20,
]


def test_rule_based_spans_match_reference_patterns(spark, small_dir, tmp_path):
    rng = random.Random(0)
    texts = [
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25)))
            for _ in range(2000)
        ),
        *(row["text"] for row in read_table_rows(small_dir, "documents")),
        "token: token = abcdefgh",
        None,
    ]
    result_df = leaked_secrets(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "Python" not in get_physical_plan(result_df)
    rows = result_df.collect()
    assert len(rows) == len(texts) and all(
        any(row[f"n_{kind}"] for row in rows) for kind in RULES
    )
    for row in rows:
        spans = brute_force.find_rule_based_secrets(texts[row.doc_id])
        formatted_spans = brute_force.format_spans(spans)
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        assert list(row[1:5]) == [
            *counts,
            sha256(formatted_spans.encode()).hexdigest(),
        ], texts[row.doc_id]
        assert (
            ",".join(span for span in row.spans.split(",") if "entropy" not in span)
            == formatted_spans
        )


def test_sliding_window_entropy_matches_brute_force(spark):
    rng = random.Random(0)
    alphabets = (string.ascii_letters[: rng.randint(1, 52)] for _ in range(200))
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 80))) for alphabet in alphabets
    ]
    entropy = max_window_entropy(col("run"), string.ascii_letters, 12)
    actual = evaluate(spark, entropy, texts, "run string")
    assert actual == pytest.approx(
        [brute_force.peak_entropy(text, 12) for text in texts], abs=1e-9
    )


def test_detects_random_keys_of_every_character_class(spark):
    rng = random.Random(0)
    char_classes = CHARACTER_CLASSES * 100
    texts = [
        f"é use {''.join(rng.choices(char_class.alphabet, k=32))} here"
        for char_class in char_classes
    ]
    rows = scan_secrets(documents(spark, enumerate(texts))).collect()
    hits = [
        (f"entropy_{char_classes[n].name}", 6, 38) in (s[:3] for s in spans)
        for n, spans in rows
    ]
    assert sum(hits) >= 0.98 * len(texts)


def test_allow_list_suppresses_only_entropy_spans(spark):
    padded_key = "aB" * 100 + RANDOM_KEY + "aB" * 100
    texts = [
        *NON_SECRET_TEXTS,
        RANDOM_KEY,
        f"secret={RANDOM_KEY}",
        "secret=changeme",
        padded_key,
    ]
    result_df = scan_secrets(
        documents(spark, enumerate(texts)), AllowList(values=(RANDOM_KEY,))
    )
    assert {
        texts[n]: [span.kind for span in spans]
        for n, spans in result_df.collect()
        if spans
    } == {
        f"secret={RANDOM_KEY}": ["assign"],
        "secret=changeme": ["assign"],
        padded_key: ["entropy_base64"],
    }


def test_handles_edge_case_rows_and_adversarial_texts(spark):
    adversarial_texts = [
        "a" * 200_000,
        "token" + " " * 200_000,
        "token=abcdef " * 5000,
        RANDOM_KEY * 2000,
    ]
    result_df = scan_secrets(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(adversarial_texts, 20)])
    )
    expected = [
        *((row[0], 0) for row in EDGE_CASE_ROWS),
        (20, 1),
        (21, 0),
        (22, 5000),
        (23, 1),
    ]
    assert_same_rows(result_df.select("doc_id", size("spans")), expected)
