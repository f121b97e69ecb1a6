"""Tests for required and forbidden operators in physical plans, including staged writes."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from namesake.queries.catalog import QUERIES
from namesake.sources.tables import read_table
from tests.support.compare import get_physical_plan

SLOW_OPERATOR_PATTERN = "CartesianProduct|NestedLoop|EvalPython|MapIn"


@pytest.fixture
def plans_of(spark, small_dir, monkeypatch):
    """Return a function that runs a query and concatenates the plans of its result and writes."""
    write_plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        write_plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return lambda name: get_physical_plan(QUERIES[name](spark, small_dir)) + "".join(
        write_plans
    )


@pytest.mark.parametrize("name", ["address_as_of", "match_typo", "load_audit"])
def test_matching_avoids_nested_loop_joins_and_python_udfs(plans_of, name):
    assert not re.search(SLOW_OPERATOR_PATTERN, plans_of(name))


def test_link_first_match_avoids_aggregates_sorts_and_windows(plans_of):
    assert not re.search("Aggregate|Sort|Window", plans_of("link_first_match"))


def test_registry_clean_does_not_shuffle(plans_of):
    assert "Exchange" not in plans_of("registry_clean")


def test_registry_eligible_pushes_down_snapshot_filter(plans_of):
    assert "EqualTo(snapshot_dt," in plans_of("registry_eligible")
