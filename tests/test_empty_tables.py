"""Tests that every query runs on empty input tables."""

from concurrent.futures import ThreadPoolExecutor

from namesake.queries.catalog import QUERIES
from namesake.sources.tables import INPUT_SCHEMAS
from tests.support.odd_tables import write_table

# These reports return a fixed set of rows even when the inputs are empty.
FIXED_ROW_COUNTS = {
    "mapping_run_counts": 12,
    "stopword_seed_merge": 25,
    "threshold_sweep": 51,
    "blend_tuning": 11,
}


def test_empty_inputs_produce_empty_results(spark, tmp_path):
    for table in INPUT_SCHEMAS:
        write_table(tmp_path / f"{table}.parquet", table, [])

    def count_rows(query):
        return len(query(spark, str(tmp_path)).collect())

    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(count_rows, query) for name, query in QUERIES.items()
        }
    outcomes = {
        name: future.exception() or future.result() for name, future in futures.items()
    }
    assert {
        name: outcome for name, outcome in outcomes.items() if outcome
    } == FIXED_ROW_COUNTS
