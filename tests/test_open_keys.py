"""Tests for selecting unmatched keys for the fuzzy pass. All names are synthetic."""

from pyspark.sql import DataFrameWriter

from namesake.operators.cascade import Cascade
from tests.support.compare import assert_same_rows, frame, get_physical_plan
from tests.support.settings import session_settings


def test_key_sampling_does_not_shuffle_by_source_key(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    registry_df = frame(
        spark, [("Alder", "ALDER")], "registry_name string, registry_key string"
    )
    source_df = frame(
        spark, zip(["ALDER", "ALDER", "BIRCH", None]), "source_key string"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual_df = Cascade(registry_df).best_by_key(source_df, keep_weak=False).frame
    assert_same_rows(
        actual_df.select("source_key", "registry_name"), [("ALDER", "Alder")]
    )
    key_sample_plans = [
        plan for plan in plans if "Sample" in plan and "Generate" not in plan
    ]
    assert key_sample_plans
    assert not any("hashpartitioning(source_key" in plan for plan in key_sample_plans)
