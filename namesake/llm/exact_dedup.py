"""Incremental exact deduplication backed by a persistent digest index.

Texts are read once and never shuffled; only their SHA-256 digests are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_replace, sha2, unhex, when

from namesake.llm.corpus import (
    doc_id,
    doc_key,
    keep_one_per_group,
    salted_lookup,
    text_or_empty,
)
from namesake.plans.staging import materialize, stage
from namesake.sources.filesystem import Folder

# Matches any whitespace run except a single space, the common case, which needs no replacement.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest after collapsing each ASCII whitespace run to one space."""
    return unhex(sha2(regexp_replace(text, _IRREGULAR_SPACE, " "), 256))


class DigestIndex:
    """Single-writer index mapping each `digest` to the `keep_id` of its canonical document.

    The Parquet files are bucketed and sorted by digest, so a join shuffles only the new data,
    regardless of index size. All state is stored in the directory, so any later session can reopen
    the index with its existing bucket count. For a new index, allow one bucket per five million
    expected documents; the default is the number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        self.spark = spark
        folder = Folder(spark, path)
        bucket_counts = [
            int(name.removeprefix("buckets-")) for (name,) in folder.glob("buckets-*")
        ]
        default_buckets = n_buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.n_buckets = bucket_counts[0] if bucket_counts else default_buckets
        name = f"buckets-{self.n_buckets}"
        if not bucket_counts:
            folder.touch(f"{name}/_CREATED")
        self._location = f"{folder.location}/{name}"

    def read(self) -> DataFrame:
        """Return the current index entries."""
        with self._as_table() as table:
            return self.spark.table(table)

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join rows with distinct digests to the index using a bucketed sort-merge join."""
        bucketed = df.repartition(self.n_buckets, "digest")
        return bucketed.join(self.read().hint("merge"), "digest", how)

    def add(self, digests: DataFrame) -> None:
        """Append each new `digest` with its smallest `doc_id`.

        This operation is idempotent, so an interrupted load can be retried safely.
        """
        # Materialize first, or Spark may join before aggregating and skew on a hot digest.
        deduplicated = materialize(
            digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
        )
        new_entries = self.join(deduplicated, "anti").repartition(
            self.n_buckets, "digest"
        )
        with self._as_table() as table:
            new_entries.write.insertInto(table)

    def compacted(self, path: str, n_buckets: int | None = None) -> DigestIndex:
        """Copy the index to a new path, with one sorted file per bucket instead of one per load."""
        compacted_index = DigestIndex(self.spark, path, n_buckets or self.n_buckets)
        compacted_index.add(self.read().withColumnRenamed("keep_id", "doc_id"))
        return compacted_index

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register the index as an external table and yield its name.

        Spark reads bucketing metadata only from its catalog. Dropping the table keeps the files.
        """
        table = f"digests_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table} (digest binary, keep_id bigint) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS"
            " LOCATION {location}",
            location=self._location,
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")


def find_duplicates(docs: DataFrame, index: DigestIndex, loads: int = 1) -> DataFrame:
    """Add `docs` to the index and identify the canonical document for each row.

    Returns `doc_id`, `doc_key`, `digest`, `keep_id`, `kept` and `group_size` (the number of rows in
    `docs` with that text). Texts are compared after collapsing whitespace runs, and null is treated
    as empty. Already indexed texts keep their canonical document; new texts use the smallest ID.
    Null IDs rank last, and rows with the same ID and text get the same result. Other columns are
    ignored, and empty input produces empty output.

    A large backfill can be split into several `loads`: ascending ID ranges, each written before
    the next starts. This gives the same result with smaller joins.
    """
    digests = stage(
        docs.select(doc_id(), doc_key(), text_digest(text_or_empty()).alias("digest")),
        lowest=F.min("doc_id"),
        highest=F.max("doc_id"),
    )
    load_col = _assign_load_number(
        digests.measures["lowest"] or 0, digests.measures["highest"] or 0, loads
    )
    for load_number in range(loads):
        index.add(digests.frame.filter(load_col == load_number))
    group_sizes = digests.frame.groupBy("digest").agg(count("*").alias("group_size"))
    return salted_lookup(
        digests.frame, index.join(group_sizes, "inner"), "digest"
    ).withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))


def deduplicate_documents(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the rows kept by `find_duplicates`, with all columns. Repeated rows appear once."""
    return keep_one_per_group(docs, materialize(find_duplicates(docs, index)), "digest")


def _assign_load_number(min_id: int, max_id: int, loads: int) -> Column:
    load_col = lit(loads - 1)
    for load_number in reversed(range(loads - 1)):
        upper_bound = min_id + (max_id - min_id) * (load_number + 1) // loads
        load_col = when(col("doc_id") <= upper_bound, load_number).otherwise(load_col)
    return load_col
