"""Tests for table storage under failures and reruns."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from namesake.sources.stores import (
    BatchTable,
    DatePartitionedTable,
    UpsertTable,
    VersionedTable,
    conform_to_schema,
)
from tests.support.compare import assert_same_rows, frame


def test_conform_to_schema_adds_drops_reorders_and_casts_columns(spark):
    actual_df = conform_to_schema(
        frame(spark, [(1, "x")], "b int, extra string"), "a date, b string"
    )
    assert actual_df.dtypes == [("a", "date"), ("b", "string")]
    assert_same_rows(actual_df, [(None, "1")])


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert not table.exists() and table.read().isEmpty()
    table.replace(spark.range(2))

    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(100).selectExpr("IF(id = 99, raise_error('stopped'), id) AS id")
        )
    # Simulate a killed run, which leaves data files but no _SUCCESS marker.
    uncommitted_dir = tmp_path / "part=00000001_killed"
    spark.range(100).write.parquet(str(uncommitted_dir))
    (uncommitted_dir / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [(0,), (1,)])

    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert_same_rows(table.ensure(spark.range(5)), [(10,), (11,)])


def test_replace_overwrites_only_target_date_partitions(spark, tmp_path):
    schema = "n int, snapshot_dt date"
    dates = [date(2025, 1, n) for n in (1, 2, 3)]
    table = DatePartitionedTable(spark, str(tmp_path / "table"), schema)
    assert table.read().isEmpty()
    table.replace(frame(spark, enumerate(dates), schema))
    table.replace(frame(spark, [(9, dates[1])], schema), covering=dates[1:])
    assert_same_rows(table.read(), [(0, dates[0]), (9, dates[1])])


def test_batch_append_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 1, 1):
        table.append(batch_id, spark.range(batch_id, batch_id + 1))
    assert_same_rows(table.read(), [(0,), (1,)])


def test_upsert_is_consistent_across_compactions_and_replayed_batches(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    schema = "key string, n bigint"
    table = UpsertTable(spark, str(tmp_path), schema, sum_by_key, compact_every=2)
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.upsert(
            batch_id, frame(spark, [("all", 1), (f"only {batch_id % 2}", 10)], schema)
        )
    assert_same_rows(table.read(), [("all", 5), ("only 0", 30), ("only 1", 20)])
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
