"""Streaming job that updates matches and the review queue from new records and review decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from namesake import schemas
from namesake.operators.cascade import MATCH_COLUMNS, OVERRIDE, Cascade, match_overrides
from namesake.operators.keys import Stopwords, distinct_names
from namesake.plans.joins import balanced_join
from namesake.plans.ranking import keep_first
from namesake.plans.staging import StagedTable, scratch_scope, stage
from namesake.sources.stores import UpsertTable, VersionedTable
from namesake.streaming.base import StreamJob

_SEEN_NAMES_SCHEMA = "source_name string, source_key string"
# A row with a null `method` is a tombstone that deletes its name from the table.
_VERSIONED_MATCHES_SCHEMA = f"{schemas.MATCHES}, version bigint"


class ReviewFeeder(StreamJob):
    """Runs the matching cascade on new names and appends them to `accepted` or `queue`.

    The `overrides` table is shared by request loading, review decisions and batch matching. On
    startup and before each batch, any new version of it is applied to the names seen so far. The
    registry and the stopwords must not change while the same `output_dir` is in use.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        cascade: Cascade,
        stopwords: Stopwords,
        overrides: VersionedTable,
    ):
        super().__init__(spark, inbox, output_dir)
        cascade.prepare()
        self._cascade = cascade
        self._stopwords = stopwords
        self._overrides = overrides
        self._applied_version: int | None = None
        self._seen = UpsertTable(
            spark, f"{output_dir}/seen", _SEEN_NAMES_SCHEMA, lambda df: df
        )
        self._accepted = UpsertTable(
            spark,
            f"{output_dir}/accepted",
            _VERSIONED_MATCHES_SCHEMA,
            _get_current_matches,
        )
        self._queue = UpsertTable(
            spark,
            f"{output_dir}/queue",
            _VERSIONED_MATCHES_SCHEMA,
            _get_current_matches,
        )

    def source(self) -> DataFrame:
        return self._arrivals(schemas.CARRIER_RECORDS).select("source_name")

    def start(self, interval: str | None = None) -> StreamingQuery:
        with scratch_scope(self.spark):
            self._apply_decisions()
        return super().start(interval)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._apply_decisions()
        # Stateful deduplication by name would send all records for a hot key to one task. Semi-join
        # the stored names to the batch's names first, so they are scanned but not shuffled.
        batch_names = stage(distinct_names(batch_df))
        seen_names = balanced_join(
            self._seen.read(), batch_names, "source_name", "semi"
        )
        unseen_names = batch_names.frame.join(seen_names, "source_name", "anti")
        new_names = stage(
            self._stopwords.with_key(unseen_names, "source_name", "source_key")
        )
        # Mark names as seen only after matching, so a failed batch is matched again on retry.
        self._judge(new_names)
        self._seen.append(batch_id, new_names.frame)

    def result(self) -> DataFrame:
        """Return the review queue."""
        return self._queue.read().drop("version")

    def accepted(self) -> DataFrame:
        """Return the accepted matches."""
        return self._accepted.read().drop("version")

    def statuses(self) -> DataFrame:
        """Return each seen name with its status (`matched`, `queued`, `unmatched`) and any match."""
        matched_df = self.accepted().withColumn("status", lit("matched"))
        status_df = matched_df.union(self.result().withColumn("status", lit("queued")))
        return (
            self._seen.read()
            .join(status_df, "source_name", "left")
            .select("source_name", "status", "registry_name", "score", "method")
            .fillna("unmatched", "status")
        )

    def _apply_decisions(self) -> None:
        """Rematch names whose stored match is out of sync with the current overrides."""
        version = self._overrides.last_number()
        if version != self._applied_version and self._seen.last_number() >= 0:
            seen_names = self._seen.read()
            expected_df = match_overrides(seen_names, self._overrides.read())
            stored_df = self.accepted().filter(col("method") == OVERRIDE)
            changed_df = (
                expected_df.union(stored_df)
                .groupBy(*MATCH_COLUMNS)
                .count()
                .filter("count = 1")
            )
            self._judge(stage(seen_names.join(changed_df, "source_name", "semi")))
        self._applied_version = version

    def _judge(self, names: StagedTable) -> None:
        if not names.n_rows:
            return
        best_matches = self._cascade.best_by_key(names.frame, self._overrides.read())
        match_results = balanced_join(names.frame, best_matches, "source_key", "left")

        def append_matches(table: UpsertTable, condition: Column) -> None:
            version = table.last_number() + 1
            updates = {
                "method": when(condition, col("method")),
                "version": lit(version),
            }
            table.append(version, match_results.withColumns(updates))

        # Write accepted matches last, since they indicate that a decision has been applied.
        append_matches(self._queue, ~self._cascade.is_accepted())
        append_matches(self._accepted, self._cascade.is_accepted())


def _get_current_matches(matches: DataFrame) -> DataFrame:
    return keep_first(matches, ["source_name"], [-col("version")]).dropna(
        subset="method"
    )
