"""Replay stored tables through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, unix_seconds

from namesake.streaming.base import StreamJob


def replay(
    job: StreamJob,
    tables: DataFrame | Mapping[str, DataFrame],
    arrival_col: str,
    n_chunks: int = 3,
    midway: Callable[[], object] = lambda: None,
) -> DataFrame:
    """Write all rows unchanged to the job's inbox, chunked by equal time ranges of `arrival_col`.

    The job resumes from its checkpoint for each chunk and stops after processing it. For a job
    with several inputs, `tables` maps inbox subfolders to DataFrames. The `midway` callback runs
    before the middle chunk is written. Returns the job's result.
    """
    by_subfolder = {"": tables} if isinstance(tables, DataFrame) else tables
    chunks = {
        name: _split_by_arrival_time(df, arrival_col, n_chunks)
        for name, df in by_subfolder.items()
    }
    for chunk_idx in range(n_chunks):
        if chunk_idx == n_chunks // 2:
            midway()
        for subfolder, chunk_dfs in chunks.items():
            chunk_dfs[chunk_idx].write.parquet(
                f"{job.inbox}/{subfolder}", mode="append"
            )
        job.run()
    return job.result()


def _split_by_arrival_time(
    df: DataFrame, arrival_col: str, n_chunks: int
) -> list[DataFrame]:
    seconds = unix_seconds(col(arrival_col).cast("timestamp"))
    min_ts, max_ts = (
        value or 0 for value in df.agg(F.min(seconds), F.max(seconds)).first()
    )
    chunk_idx = coalesce(
        floor((seconds - min_ts) * n_chunks / (max_ts - min_ts + 1)), lit(0)
    )
    return [df.filter(chunk_idx == n) for n in range(n_chunks)]
