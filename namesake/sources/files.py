"""Read and write downloads as individual files in a shared folder."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, length, lit, unix_micros, when

from namesake.plans.layout import register_module_by_value
from namesake.sources.filesystem import Folder
from namesake.sources.stores import VersionedTable

register_module_by_value(__name__)

_MANIFEST_SCHEMA = "file_id bigint, url string, fetched_at timestamp, file_name string"


def write_files(files: DataFrame, folder: str) -> int:
    """Write each non-null `content` to its relative `file_name` and return the file count.

    Executors write to a temp file and rename it, so failed or retried tasks expose no partial file.
    """
    # Arrow supports only the s3 scheme, not Hadoop's s3a or s3n.
    uri = re.sub("^s3[an]:", "s3:", Folder(files.sparkSession, folder).uri)
    with_content = files.select("file_name", "content").dropna()
    counts = with_content.mapInArrow(partial(_write, uri), "n bigint")
    return counts.agg(F.sum("n")).first()[0] or 0


def land_downloads(downloads: DataFrame, folder: str) -> None:
    """Write each download's content to a file and its metadata to a manifest.

    Each batch lands in its own subfolder and is committed once its manifest is written. File names
    encode the download's ID and fetch time, so the content never has to be joined to the manifest.
    """
    batch_dir = f"{uuid.uuid4().hex}/"
    file_name = concat_ws(".", "file_id", unix_micros("fetched_at"), lit("download"))
    with_file_names = downloads.withColumn(
        "file_name", when(length("content") > 0, concat(lit(batch_dir), file_name))
    )
    write_files(with_file_names, f"{folder}/files")
    get_landing_manifest(downloads.sparkSession, folder).replace(with_file_names)


def read_landed_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest batch's `file_id`, `fetched_at` and `content` (null for empty downloads)."""
    manifest = get_landing_manifest(spark, folder).read()
    empty_downloads = manifest.filter("file_name IS NULL").selectExpr(
        "file_id", "fetched_at", "binary(NULL) AS content"
    )
    if (first_file := manifest.select("file_name").dropna().first()) is None:
        return empty_downloads
    return (
        spark.read.format("binaryFile")
        .load(
            f"{folder}/files/{posixpath.dirname(first_file.file_name)}",
            pathGlobFilter="*.download",
        )
        .selectExpr(
            "bigint(split_part(_metadata.file_name, '.', 1)) AS file_id",
            "timestamp_micros(try_cast(split_part(_metadata.file_name, '.', 2) AS bigint))"
            " AS fetched_at",
            "content",
        )
        .union(empty_downloads)
    )


def get_landing_manifest(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the manifest of the latest batch of downloads, with their URLs and file names."""
    return VersionedTable(spark, f"{folder}/manifest", _MANIFEST_SCHEMA)


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's non-empty files as downloads, keyed by path and timestamped by mtime."""
    return (
        spark.read.format("binaryFile")
        .load(folder, recursiveFileLookup=True)
        .selectExpr(
            "xxhash64(path) AS file_id",
            "path AS url",
            "modificationTime AS fetched_at",
            "content",
        )
    )


def _write(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder_uri)
    for batch in batches:
        for file_name, content in zip(*batch.columns):
            path = posixpath.join(root, file_name.as_py())
            parent = posixpath.dirname(path)
            temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}.partial")
            fs.create_dir(parent)
            with fs.open_output_stream(temp_path, compression=None) as file:
                file.write(content.as_buffer())
            fs.move(temp_path, path)
        yield pa.record_batch({"n": [batch.num_rows]})
