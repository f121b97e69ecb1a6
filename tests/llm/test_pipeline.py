"""Tests for the corpus pipeline and for every query on empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from namesake.llm import queries
from tests.llm.corpora import documents, prose, write_corpus
from tests.support.compare import assert_same_rows

QUESTION = prose(500, 40)
CLEAN_ROWS = [
    *((n, prose(n, lang=lang), lang) for n, lang in enumerate(["ka", "br"] * 30)),
    (60, prose(60, 3000), "ka"),
    (None, prose(61), None),
]
# Rows that should be filtered out, one group per stage before the final packing stage.
REJECTED_ROW_GROUPS = [
    [
        (100, None, "ka"),
        (101, "12 34", "ka"),
        (102, "Η γλώσσα αυτή είναι άγνωστη", None),
    ],
    [CLEAN_ROWS[2], *((n, prose(0).replace(" ", "\n"), "ka") for n in range(200, 260))],
    [(300, prose(60, 3000) + " kato", "ka"), (301, prose(4).upper(), "ka")],
    [(400, f"{prose(62)} {QUESTION}", "ka")],
]


def test_each_stage_handles_edge_case_rows_in_isolation(spark, awkward_docs, tmp_path):
    data_dir = write_corpus(tmp_path, benchmark=[(1, QUESTION)])
    input_rows = awkward_docs.collect()
    with ThreadPoolExecutor(5) as pool:
        *filter_outputs, chunks = pool.map(
            lambda stage: stage[1](spark, awkward_docs, data_dir).collect(),
            corpus_pipeline.STAGES,
        )
    assert all(rows and set(rows) <= set(input_rows) for rows in filter_outputs)
    assert [len(input_rows) - len(rows) for rows in filter_outputs[1:]] == [2, 3, 0]
    assert sum(chunk.start == 0 for chunk in chunks) == len(input_rows)


def test_pipeline_packs_exactly_the_clean_documents(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=sum(REJECTED_ROW_GROUPS, CLEAN_ROWS),
        benchmark=[(1, QUESTION)],
    )
    chunks = corpus_pipeline.run(spark, data_dir).collect()
    assert_same_rows(
        [row[:1] for row in chunks if row.start == 0], [row[:1] for row in CLEAN_ROWS]
    )
    assert all(len(row.ids) == 4 * row.length for row in chunks)


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    public_queries = [
        query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__ and not name.startswith("_")
    ]
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda run: run(spark, data_dir).collect(),
            [corpus_pipeline.run, *public_queries],
        )
        assert list(results) == [[]] * 11
