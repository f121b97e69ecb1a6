"""Tests for joining verdicts to matches that are expensive to compute. Names are synthetic."""

from datetime import datetime

from pyspark.sql.functions import udf

from namesake.operators.keys import DEFAULT_STOPWORDS
from namesake.operators.match_reports import with_verdicts
from tests.support.compare import assert_same_rows, frame
from tests.support.settings import session_settings


def test_matches_are_computed_once_with_auto_broadcast_disabled(spark):
    evaluation_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda key: evaluation_count.add(1) or key)
    matches_df = frame(
        spark, [("ALDER", "Alder")], "source_key string, registry_name string"
    )
    labels_df = frame(
        spark,
        [(1, "Alder Co", "ALDER", True, datetime(2025, 1, 1))],
        "label_id bigint, source_name string, registry_name string, is_match boolean,"
        " reviewed_at timestamp",
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        instrumented_df = matches_df.withColumn(
            "source_key", counting_udf("source_key")
        )
        result_df = with_verdicts(instrumented_df, labels_df, DEFAULT_STOPWORDS)
        assert_same_rows(result_df, [("ALDER", "Alder", "confirmed", None)])
    assert evaluation_count.value == 1
