"""Materialization of intermediate results that are used more than once.

Results are written as Parquet under the cluster's shared `spark.checkpoint.dir`. Unlike a cache,
a staged table survives executor loss, truncates lineage and has a measured size.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import expr

from namesake.session import is_single_process
from namesake.sources.filesystem import TemporaryFolder

_FIXED_BYTES_PER_VALUE = 8

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


@dataclass(frozen=True)
class StagedTable:
    """A materialized intermediate table and the metrics collected while writing it."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    measures: dict[str, Any]

    def select(self, *columns: Column | str) -> StagedTable:
        """Select or rename columns. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.select(*columns))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only single-process sessions may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="namesake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that lasts until the application or `scratch_scope` ends."""
    folder = _scoped_folder.get()
    if folder is None:
        parent = get_shared_folder(spark)
        cache_key = (spark.sparkContext.applicationId, parent)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = TemporaryFolder(spark, parent)
        folder = _application_folders[cache_key]
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so streaming jobs do not accumulate files."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def stage(df: DataFrame, **measures: Column) -> StagedTable:
    """Materialize `df`, collecting its uncompressed size and any aggregates in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation,
            expr("count(*) AS n_rows"),
            expr(f"sum({_row_size_sql(df)}) AS n_bytes"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
    )
    metrics = observation.get
    return StagedTable(
        materialized, metrics.pop("n_rows"), metrics.pop("n_bytes") or 0, metrics
    )


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back, using the `reader` session if given."""
    spark = reader or df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows to the driver, or return None if there are more than `max_rows`."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def _row_size_sql(df: DataFrame) -> str:
    size_exprs = [f"{_FIXED_BYTES_PER_VALUE * (len(df.columns) + 1)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif "<" in dtype:
            size_exprs.append(f"coalesce(octet_length(CAST(`{name}` AS string)), 0)")
    return " + ".join(size_exprs)
