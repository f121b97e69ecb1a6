"""Tests for exact deduplication and the digest index."""

import re

import pyarrow.parquet as pq
import pytest

from namesake.llm.exact_dedup import DigestIndex, deduplicate_documents, find_duplicates
from namesake.llm.queries import exact_duplicates
from namesake.llm.queries_sql import EXACT_DUPLICATES
from tests.llm.corpora import EDGE_CASE_ROWS, documents, write_corpus
from tests.support.compare import (
    assert_same_rows,
    connect_duckdb,
    frame,
    get_physical_plan,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "an index"), n_buckets=3)


def test_matches_sql_on_sample_documents(spark, small_dir):
    expected = connect_duckdb(small_dir).sql(EXACT_DUPLICATES)
    result_df = exact_duplicates(spark, small_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def test_matches_sql_on_edge_cases_and_skewed_data(spark, tmp_path):
    text_variants = [
        "a b",
        "a \t\r\n\x0b\x0cb",
        "a\nb",
        " a b",
        "a b ",
        "A b",
        "a\xa0b",
        "ab",
    ]
    skewed_rows = [(n, "the same") for n in range(1000, 3000)]
    data_dir = write_corpus(
        tmp_path,
        documents=[*EDGE_CASE_ROWS, *enumerate(text_variants, 20), *skewed_rows],
    )
    expected = connect_duckdb(data_dir).sql(EXACT_DUPLICATES).fetchall()
    assert_same_rows(exact_duplicates(spark, data_dir), expected)


def test_index_persists_on_disk_without_catalog_table(spark, index, tmp_path):
    find_duplicates(documents(spark, [(5, "old"), (6, "old")]), index)
    assert not spark.catalog.listTables(pattern="digests_*")

    reopened = DigestIndex(spark, str(tmp_path / "an index"), n_buckets=99)
    batch_df = documents(spark, [(1, "old"), (9, "new"), (8, "new")])
    for _ in range(2):
        result_df = find_duplicates(batch_df, reopened).select(*RESULT_COLUMNS)
        assert_same_rows(
            result_df, [(1, 5, 1, False), (8, 8, 2, True), (9, 8, 2, False)]
        )
    assert reopened.n_buckets == 3 and reopened.read().count() == 2


def test_index_is_sorted_and_not_shuffled_on_join(spark, index, tmp_path):
    find_duplicates(
        documents(spark, [(n, f"text {n}") for n in range(200)]), index, loads=2
    )
    plan = get_physical_plan(
        index.join(frame(spark, [(b"new",)], "digest binary"), "anti")
    )
    assert re.search("SortMergeJoin.*LeftAnti", plan) and plan.count("Exchange") == 1

    compacted = index.compacted(str(tmp_path / "compacted"))
    assert_same_rows(compacted.read(), index.read().collect())
    for index_dir, n_files in (("an index", 6), ("compacted", 3)):
        digests_per_file = [
            pq.read_table(file)["digest"]
            for file in (tmp_path / index_dir).rglob("*.parquet")
        ]
        assert len(digests_per_file) == n_files and all(
            digests == digests.sort() for digests in digests_per_file
        )


def test_deduplication_keeps_one_original_row_per_text(spark, index):
    docs = documents(spark, [*EDGE_CASE_ROWS, (30, "a b"), (30, "a  b")])
    deduplicated_rows = deduplicate_documents(docs, index).collect()
    assert set(deduplicated_rows) <= set(docs.collect())
    expected = [-(2**63), 1, 3, 4, 5, 6, 7, 7, 30, None, None]
    assert_same_rows((row[:1] for row in deduplicated_rows), zip(expected))
