"""Tests for the data materialized by audit sampling, using a synthetic match."""

from namesake.operators import match_reports
from tests.support.compare import assert_same_rows, frame


def test_audit_sample_materializes_only_output_columns(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        match_reports, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    matches_df = frame(
        spark,
        [("Alder Co", "ALDER", "Alder", 1.0, "EXACT_NORM")],
        "source_name string, source_key string, registry_name string, score double, method string",
    )
    sample_df = match_reports.sample_for_audit(matches_df)
    assert_same_rows(sample_df, [("Alder Co", "EXACT_NORM", "Alder", 1.0, 1.0)])
    assert [df.columns for df in materialized_dfs] == [sample_df.columns[:-1]]
