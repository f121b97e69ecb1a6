"""Single-writer output tables stored as Parquet directories with fixed schemas.

Overwriting Parquet in place loses the table if the job fails mid-write. Instead, every write goes
to a new numbered directory, `part=00000007_...`, and is committed once Spark writes its `_SUCCESS`
marker. The classes differ only in which directories make up the table. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from namesake.sources.filesystem import Folder

# Default number of batches between compactions of an `UpsertTable`.
COMPACT_EVERY = 20


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select, order and cast the columns of `df` to match `schema`; missing columns are null."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
            f" AS `{field.name}`"
            for field in fields
        )
    )


class _Table:
    def __init__(
        self, spark: SparkSession, path: str, schema: str, dated_by: str | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self._dated_by = dated_by
        self._folder = Folder(spark, self.path)

    def last_number(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max(self._parts(), default=-1)

    def _parts(self) -> dict[int, str]:
        """Map each committed version to its directory, in ascending order."""
        part_dirs = (name for name, _ in self._folder.glob("part=*/_SUCCESS"))
        return {
            int(name.removeprefix("part=").split("_")[0]): name for name in part_dirs
        }

    @staticmethod
    def _new_part(version: int) -> str:
        return f"part={version:08d}_{uuid.uuid4().hex[:8]}"

    def _write(self, part_dir: str, df: DataFrame) -> None:
        df = conform_to_schema(df, self.schema)
        if self._dated_by:
            # Rebalance so small date partitions get one file and large ones span multiple tasks.
            df = df.hint("rebalance", self._dated_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            f"{self.path}/{part_dir}", mode="append", partitionBy=self._dated_by
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return conform_to_schema(self.spark.range(0).limit(0), self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        paths = (f"{self.path}/{name}" for name in folders)
        return reader.parquet(*paths).select(*self.schema.names)


class VersionedTable(_Table):
    """A table that is fully replaced on each write. Reads return the latest committed version."""

    def exists(self) -> bool:
        return bool(self._parts())

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if the table was never written."""
        return self._scan(list(self._parts().values())[-1:])

    def replace(self, df: DataFrame) -> DataFrame:
        """Write `df` as a new version and read it back. `df` may derive from the current one."""
        part_dir = self._new_part(self.last_number() + 1)
        self._write(part_dir, df)
        return self._scan([part_dir])

    def ensure(self, initial: DataFrame | None = None) -> DataFrame:
        """Create the table if it does not exist, empty or from `initial`; return its contents."""
        if self.exists():
            return self.read()
        return self.replace(self.read() if initial is None else initial)


class DatePartitionedTable(_Table):
    """A table partitioned by date. Each partition is read from its latest committed write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, dated_by: str = "snapshot_dt"
    ):
        super().__init__(spark, path, schema, dated_by)

    def folders(self) -> dict[date, str]:
        """Map each date to its current partition directory, relative to the table path."""
        committed_dirs = set(self._parts().values())
        return {
            date.fromisoformat(date_dir.partition("=")[2]): f"{part_dir}/{date_dir}"
            for part_dir, date_dir in self._folder.glob(f"part=*/{self._dated_by}=*")
            if part_dir in committed_dirs
        }

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read all partitions, or prune the scan to the given `dates`."""
        folders = self.folders()
        selected_dates = (
            folders.keys() if dates is None else folders.keys() & set(dates)
        )
        return self._scan([folders[day] for day in sorted(selected_dates)])

    def replace(self, df: DataFrame, covering: Iterable[date] = ()) -> None:
        """Atomically overwrite the partitions in `df`, clearing `covering` dates with no rows."""
        part_dir = self._new_part(self.last_number() + 1)
        for day in self.folders().keys() & set(covering):
            self._folder.touch(f"{part_dir}/{self._dated_by}={day}/_REPLACES")
        self._write(part_dir, df)


class BatchTable(_Table):
    """An append-only table of numbered batches. Appends are idempotent per batch ID."""

    def append(self, batch_id: int, df: DataFrame) -> None:
        if not self._folder.glob(f"part={batch_id:08d}_*/_SUCCESS"):
            self._write(self._new_part(batch_id), df)

    def read(
        self, predicate: Callable[[int], bool] = lambda batch_id: True
    ) -> DataFrame:
        """Read the committed batches whose ID satisfies `predicate` (all by default)."""
        return self._scan(
            [
                part_dir
                for batch_id, part_dir in self._parts().items()
                if predicate(batch_id)
            ]
        )


class UpsertTable:
    """A keyed merge-on-read table whose upsert cost scales with batch size, not table size.

    `merge` must reduce any rows of the schema to one per key, regardless of their order or
    grouping. Batches are appended as they arrive and merged on read. A compacted snapshot is also
    written every `compact_every` batches, which bounds the cost of a read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int | None = None,
    ):
        self._changes = BatchTable(spark, f"{path}/changes", schema)
        self._states = BatchTable(spark, f"{path}/states", schema)
        self._merge = merge
        self._compact_every = compact_every or COMPACT_EVERY

    def last_number(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max(self._changes.last_number(), self._states.last_number())

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Replace the table with the latest batch, whose rows must already be merged."""
        self._states.append(batch_id, df)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert the latest batch. Repeating a batch ID is a no-op."""
        self.append(batch_id, self._merge(df))

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Like `upsert`, but write rows unmerged, e.g. to keep tombstones that `merge` drops."""
        self._changes.append(batch_id, df)
        if batch_id - self._states.last_number() >= self._compact_every:
            self._states.append(batch_id, self.read())

    def batches_after(self, batch_id: int) -> DataFrame:
        """Read the change batches after `batch_id` without merging them."""
        return self._changes.read(lambda n: n > batch_id)

    def read(self, only: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
        """Read the merged table. `only` can filter by key first, to avoid merging other keys."""
        snapshot_id = self._states.last_number()
        snapshot_df = self._states.read(lambda n: n == snapshot_id)
        if self._changes.last_number() <= snapshot_id:
            return only(snapshot_df)
        unmerged_df = self.batches_after(snapshot_id).unionByName(snapshot_df)
        return conform_to_schema(self._merge(only(unmerged_df)), self._changes.schema)
