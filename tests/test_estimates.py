"""Tests that approximate queries stay within their error bounds."""

import bisect

import pytest

from namesake.queries.cascade import approx_score_quantiles
from namesake.queries.mapping import approx_similar_names
from namesake.queries.mapping_sql import ALL_SIMILAR_KEYS
from tests.support.compare import connect_duckdb


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_similar_names_has_90_percent_recall_and_no_false_positives(
    spark, medium_dir
):
    true_pairs = set(connect_duckdb(medium_dir).sql(ALL_SIMILAR_KEYS).fetchall())
    actual = approx_similar_names(spark, medium_dir).collect()
    assert len(set(actual)) == len(actual) >= 0.9 * len(true_pairs)
    assert set(actual) <= true_pairs
