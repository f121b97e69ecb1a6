"""Tests that weak-match reports shuffle only weakly matched records. All rows are synthetic."""

import pytest

from namesake.operators import match_reports
from namesake.plans import joins
from namesake.plans.staging import stage
from tests.support.compare import assert_same_rows, frame


def test_score_quantiles_joins_only_fuzzy_matched_records(spark, monkeypatch):
    left_row_counts = []

    def count_and_join(left_df, *args):
        left_row_counts.append(left_df.count())
        return joins.balanced_join(left_df, *args)

    monkeypatch.setattr(match_reports, "balanced_join", count_and_join)
    records_df = spark.range(1_000).selectExpr(
        "id AS record_id", "string(id % 100) AS source_name"
    )
    matches = [("1", 0.5, "FUZZY"), ("2", 1.0, "EXACT_NORM")]
    best_matches_df = frame(
        spark, matches, "source_name string, score double, method string"
    )
    actual_df = match_reports.score_quantiles(best_matches_df, records_df, [50])
    assert_same_rows(actual_df, [("per_name", 50, 1, 0.5), ("per_record", 50, 10, 0.5)])
    assert left_row_counts == [10]


@pytest.mark.parametrize("room, others", [(1_000, []), (1, ["b", None])])
def test_prefilter_does_not_drop_or_duplicate_matching_rows(
    spark, monkeypatch, room, others
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", room)
    left_df = frame(spark, zip(["a", "a", "b", None]), "key string")
    staged_right = stage(frame(spark, zip(["a", "a", "c"]), "key string"))
    assert_same_rows(
        joins.prefilter_by_key(left_df, staged_right, "key"), zip(["a", "a", *others])
    )
