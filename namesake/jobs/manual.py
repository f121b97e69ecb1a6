"""Jobs that maintain the manual mapping table and overlay it on the published mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from namesake import schemas
from namesake.jobs.mapping import MappingTable
from namesake.operators.manual import (
    edit_join_key,
    apply_edits,
    effective_edits,
    is_valid_edit,
    overlay_manual_mapping,
    filter_by_names,
)
from namesake.plans.joins import balanced_join
from namesake.plans.layout import run_concurrently
from namesake.plans.staging import materialize, stage
from namesake.sources.stores import BatchTable, UpsertTable, VersionedTable

# A row with `clears` set is a tombstone: it deletes all earlier versions of that name's rows.
_VERSIONED_ROWS_SCHEMA = f"{schemas.MANUAL_MAPPINGS}, version bigint, clears boolean"
_LOOKUP_SCHEMA = f"{schemas.MAPPING}, origin string, overrules boolean"


class ManualMappings:
    """The persisted manual mapping table, with its initial snapshot and edit log.

    Edits go to a write-ahead log, and each table version records the last log batch applied, so
    the next run can recover from a failure at any point. Names affected by a batch are rebuilt
    from the initial snapshot, which makes late or duplicate edits safe. Only the rows for those
    names are written. The table and log are compacted periodically; the log retains only the
    edits that can still affect the result.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, initial: DataFrame | None = None
    ):
        """Open the table at `base_path`, seeding it from `initial` if it does not exist yet."""
        self._original = VersionedTable(
            spark, f"{base_path}/original", schemas.MANUAL_MAPPINGS
        )
        self._log = UpsertTable(
            spark, f"{base_path}/edits", schemas.MANUAL_EDITS, effective_edits
        )
        self._rejected = BatchTable(
            spark, f"{base_path}/rejected", schemas.MANUAL_EDITS
        )
        self._table = UpsertTable(
            spark, f"{base_path}/table", _VERSIONED_ROWS_SCHEMA, _drop_cleared_rows
        )
        if initial is not None and not self.exists():
            self._original.replace(initial)

    def exists(self) -> bool:
        return self._original.exists() or self._table.last_number() >= 0

    def read(self) -> DataFrame:
        """Return the current manual mappings."""
        if self._table.last_number() < 0:
            return self._original.read()
        return self._table.read().drop("version", "clears")

    def rejected(self) -> DataFrame:
        """Return the distinct edits rejected for having an unknown edit type."""
        return self._rejected.read().distinct()

    def apply(self, edits: DataFrame) -> None:
        """Log valid edits, quarantine invalid ones, and upsert the resulting changes."""
        is_valid = is_valid_edit()
        batch_id = self._log.last_number() + 1
        run_concurrently(
            edits.sparkSession,
            lambda: self._rejected.append(
                self._rejected.last_number() + 1, edits.filter(~is_valid)
            ),
            lambda: self._log.append(batch_id, edits.filter(is_valid)),
        )

        last_applied_id = self._table.last_number()
        initial_rows = self._original.read()
        pending_edits = self._log.batches_after(last_applied_id)
        if last_applied_id < 0:
            snapshot = apply_edits(initial_rows, pending_edits)
            self._table.replace(batch_id, snapshot.withColumn("version", lit(batch_id)))
            return
        names = stage(
            pending_edits.groupBy(edit_join_key()).agg(
                expr("min(source_name) AS spelling")
            )
        )
        edit_history = materialize(
            self._log.read(only=lambda log: filter_by_names(log, names))
        )
        tombstones = names.frame.selectExpr("spelling AS source_name", "true AS clears")
        rebuilt_rows = apply_edits(filter_by_names(initial_rows, names), edit_history)
        changes = rebuilt_rows.unionByName(tombstones, allowMissingColumns=True)
        self._table.append(batch_id, changes.withColumn("version", lit(batch_id)))


def lookup_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned lookup table written by `publish_lookup`."""
    return VersionedTable(spark, path, _LOOKUP_SCHEMA)


def publish_lookup(
    records: DataFrame, published: MappingTable, manual: ManualMappings, path: str
) -> DataFrame:
    """Overwrite the lookup table used to populate forms, and return it read back from storage."""
    lookup = overlay_manual_mapping(records, published.read(), manual.read())
    return lookup_table(records.sparkSession, path).replace(lookup)


def _drop_cleared_rows(rows: DataFrame) -> DataFrame:
    tombstones = (
        rows.filter("clears")
        .groupBy(edit_join_key())
        .agg(F.max("version").alias("since"))
    )
    data_rows = rows.filter("clears IS NULL").select("*", edit_join_key())
    return balanced_join(data_rows, tombstones, "_name", "left").filter(
        "version >= nvl(since, version)"
    )
