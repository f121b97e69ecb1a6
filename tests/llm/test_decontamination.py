"""Decontamination tests using copies, rewordings and near misses of synthetic benchmark items."""

import re

from namesake.llm import decontamination
from namesake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from namesake.llm.queries import benchmark_contamination
from tests.llm.corpora import EDGE_CASE_ROWS, LONG_TEXT, documents, prose
from tests.support.compare import assert_same_rows, frame, read_table_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = "{} walks {} {} to meet {}, and {} walks {} {} to meet {}. How far apart did {} and {} start?"
ORIGINAL = QUESTION_TEMPLATE.format(
    "Tom", 3, "km", "Ann", "Ann", 3, "km", "Tom", "Tom", "Ann"
)
REWORDED = QUESTION_TEMPLATE.format(
    "Zoë", "1,250.5", "miles", "Raj", "Raj", "two", "miles", "Zoë", "Zoë", "Raj"
)
REWORDED_WITH_FULL_NAMES = REWORDED.replace("Zoë", "Zoë Anne Park").replace(
    "Raj", "Raj Rao"
)
BENCHMARK = [
    (1, ORIGINAL),
    (9, ORIGINAL),
    (2, prose(2, 50)),
    (3, "Name the largest moon of Neptune."),
    (4, "True or false?"),
    (5, None),
    (6, "Which river runs through Port Saint Elm?"),
    (None, prose(5, 20)),
]
# Maps each text to (ID of the benchmark item it contains, whether its parameters differ).
CONTAMINATED_CASES = {
    ORIGINAL: (1, False),
    ORIGINAL.upper().replace(" ", " |\n"): (1, False),
    REWORDED: (1, True),
    REWORDED_WITH_FULL_NAMES: (1, True),
    "Tell me which river runs through Oakby, please.": (6, True),
    "which river runs through port saint elm": (6, False),
    "Which River Runs Through Port Saint Elm?": (6, False),
    f"{LONG_TEXT} {prose(2, 50)}": (2, False),
    " ".join(prose(2, 50).split()[20:35]): (2, False),
    "Now name the largest moon of Neptune!": (3, False),
    prose(5, 20): (None, False),
}
CLEAN_TEXTS = [
    QUESTION_TEMPLATE.format(
        "Zoë", 4, "miles", "Raj", "Eve", 5, "hours", "Max", "Ida", "Bob"
    ),
    QUESTION_TEMPLATE.format(
        *["Raj", 4, "miles", "Raj", "Raj", 5, "miles", "Raj", "Raj", "Raj"]
    ),
    QUESTION_TEMPLATE.format(
        "Zoë Park",
        4,
        "miles",
        "Raj Rao",
        "Raj Das",
        5,
        "miles",
        "Zoë Lim",
        "Ida",
        "Bob",
    ),
    " ".join(prose(2, 50).split()[20:29]),
    "True or false?",
    "Tom Ann 3 km " * 20,
]


def test_shared_instruction_is_aligned_once_per_item(spark):
    instruction = prose(1, 20)
    n_items = 40
    n_docs = 300
    items = [(n, f"{instruction} {prose(n, 30, 'br')}") for n in range(n_items)]
    # Each document has the instruction at a different offset, after names that fill one slot.
    texts = (
        f"{'Ann ' * (n % 3)}{prose(n, n + 1, 'ру')} {instruction}"
        for n in range(n_docs)
    )
    contamination = find_contamination(
        documents(spark, enumerate(texts)), frame(spark, items, BENCHMARK_SCHEMA)
    )
    assert contamination.items.count() == n_items
    pairs = contamination.documents.join(contamination.items, "evidence")
    expected = [
        (doc_id, item_id, 20) for doc_id in range(n_docs) for item_id in range(n_items)
    ]
    assert_same_rows(
        pairs.select("doc_key.doc_id", "item_id", "matched_tokens"), expected
    )


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_ADDRESS_BITS", 1)
    docs = documents(spark, enumerate([*CONTAMINATED_CASES, *CLEAN_TEXTS]))
    clean_df = drop_contaminated(docs, frame(spark, BENCHMARK, BENCHMARK_SCHEMA))
    assert_same_rows(clean_df.select("text"), [(text,) for text in CLEAN_TEXTS])


def test_contamination_matches_brute_force_ngram_overlap(spark, medium_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[n:] for n in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(row["text"])
            for row in read_table_rows(medium_dir, "benchmark")
        )
    )
    docs = read_table_rows(medium_dir, "documents")
    expected = [
        (row["doc_id"], bool(extract_ngrams(row["text"]) & benchmark_ngrams))
        for row in docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    actual_df = benchmark_contamination(spark, medium_dir)
    assert_same_rows(actual_df.select("doc_id", "contaminated"), expected)


def test_drops_only_contaminated_rows_for_duplicate_ids(spark, awkward_docs):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (7, ORIGINAL), (7, ORIGINAL), (None, ORIGINAL)]
    )
    clean_df = drop_contaminated(docs, frame(spark, BENCHMARK, BENCHMARK_SCHEMA))
    assert_same_rows(clean_df, awkward_docs.collect())


def test_empty_benchmark_flags_no_documents(spark, awkward_docs):
    flagged_df = flag_contaminated(awkward_docs, frame(spark, [], BENCHMARK_SCHEMA))
    expected = [(row[0], False) for row in EDGE_CASE_ROWS]
    assert_same_rows(flagged_df.select("doc_id", "contaminated"), expected)
