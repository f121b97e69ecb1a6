"""Corpus schemas, document keys and helpers for filtering documents by operator results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from namesake.plans.joins import balanced_join
from namesake.plans.layout import task_count
from namesake.plans.ranking import keep_first
from namesake.plans.staging import StagedTable, stage
from namesake.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `benchmark` or `labels` table from Parquet."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def doc_key() -> Column:
    """Build a document key that tolerates null or reused ids. Only duplicate rows share a key."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc_key"
    )


DOC_KEY_SCHEMA = "doc_key struct<doc_id: bigint, text_hash: bigint>"


def is_held_out() -> Column:
    """Return whether the document is in the 20% test split, or null if it has no id."""
    return (crc32(col("doc_id").cast("string")) % FOLDS == 0).alias("held_out")


def salted_lookup(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Join `df` to `lookup`, which has one row per key, using salting to handle skewed keys.

    Each lookup row is first replicated to the salts that its key occurs with in `df`, then joined
    on key and salt. Nothing is sampled or broadcast.
    """
    n_salts = task_count(df.sparkSession)
    salted = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(n_salts)))
    replicated = (
        salted.select(join_key, "_salt").distinct().join(lookup.hint("merge"), join_key)
    )
    return salted.join(replicated.hint("merge"), [join_key, "_salt"]).drop("_salt")


def exclude_documents(
    docs: DataFrame, excluded_keys: DataFrame | StagedTable
) -> DataFrame:
    """Anti-join `docs` against the distinct `doc_key`s in `excluded_keys`, keeping all columns."""
    return balanced_join(_key_documents(docs), excluded_keys, "doc_key", "anti").select(
        "document.*"
    )


def keep_one_per_group(
    docs: DataFrame, dedup_results: DataFrame, group_col: str
) -> DataFrame:
    """Return the rows of `docs` retained by deduplication, with all their columns.

    `dedup_results` has `doc_key`, `kept` and the `group_col` column for each row. If several rows
    in a group are marked as kept because they share an id, exactly one is retained. Only the keys
    of dropped rows are joined to the documents, so texts need no shuffle while those keys are few.
    """
    key_counts = dedup_results.groupBy(group_col, "doc_key", "kept").count()
    retained_keys = keep_first(key_counts.filter("kept"), [group_col], ["doc_key"])
    affected_keys = stage(
        key_counts.join(
            retained_keys.selectExpr("doc_key", "true AS stays"), "doc_key", "left"
        )
        .filter("stays IS NULL OR count > 1")
        .select("doc_key", "stays"),
        n_repeated=count("stays"),
    )
    unaffected_docs = exclude_documents(docs, affected_keys.select("doc_key"))
    if not affected_keys.measures["n_repeated"]:
        return unaffected_docs
    duplicates = balanced_join(
        _key_documents(docs), affected_keys.frame.filter("stays"), "doc_key", "semi"
    )
    deduplicated = keep_first(duplicates, ["doc_key"], [xxhash64(to_json("document"))])
    return unaffected_docs.union(deduplicated.select("document.*"))


def _key_documents(docs: DataFrame) -> DataFrame:
    return docs.select(doc_key(), struct("*").alias("document"))
