"""Stopping a job at a chosen write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter


class SimulatedCrash(Exception):
    """Stands for the loss of the application."""


@contextmanager
def stop_at_write(path_part: str, after: bool = False) -> Iterator[None]:
    """Raise just before, or just after, the first write to a path that contains `path_part`."""
    write = DataFrameWriter.parquet

    def write_or_stop(writer, path, *args, **options):
        if after or path_part not in path:
            write(writer, path, *args, **options)
        if path_part in path:
            raise SimulatedCrash(path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_or_stop)
        yield
