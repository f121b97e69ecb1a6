"""Deduplicate names, derive their match keys, and compute token frequencies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, posexplode

from namesake.functions.names import (
    BUILT_IN_STOPWORDS,
    canonicalize_name,
    strip_article,
    strip_suffixes,
    tokenize,
)
from namesake.plans.joins import balanced_join
from namesake.plans.layout import evaluate_once
from namesake.plans.staging import StagedTable, collect_if_small, stage

# Maximum number of stop terms to inline in the key expression; larger tables are joined instead.
MAX_INLINE_TERMS = 1_000


class Stopwords:
    """Name suffixes excluded from match keys: built-in terms plus those in an editable table."""

    def __init__(self, stop_terms: DataFrame | None = None):
        self._inline = set(BUILT_IN_STOPWORDS)
        self._table: StagedTable | None = None
        if stop_terms is not None:
            terms = stop_terms.dropna().selectExpr("upper(rtrim(term)) AS term")
            collected_terms = collect_if_small(terms, MAX_INLINE_TERMS)
            if collected_terms is None:
                self._table = stage(terms.distinct())
            else:
                self._inline.update(row.term for row in collected_terms)

    def with_key(self, df: DataFrame, name: str, output_col: str) -> DataFrame:
        """Add the match key for the column `name` as `output_col`."""
        return self.strip(df, strip_article(canonicalize_name(name)), output_col)

    def strip(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Add `text` without trailing stopwords as `output_col`, or null if no tokens remain."""
        if self._table is None:
            return df.withColumn(
                output_col, evaluate_once(strip_suffixes(text, sorted(self._inline)))
            )
        df = df.withColumn("_words", evaluate_once(text))
        terms = (
            df.select("_words")
            .distinct()
            .select("_words", posexplode(tokenize("_words")).alias("position", "term"))
            .filter(~col("term").isin(*self._inline))
        )
        stripped_names = (
            balanced_join(terms, self._table, "term", "anti")
            .groupBy("_words")
            .agg(
                expr("substring_index(_words, ' ', max(position) + 1)").alias(
                    output_col
                )
            )
        )
        return balanced_join(df, stripped_names, "_words", "left").drop("_words")


DEFAULT_STOPWORDS = Stopwords()


def distinct_names(df: DataFrame, column: str = "source_name") -> DataFrame:
    """Return the non-null values of `column`, deduplicated by exact match."""
    return df.select(column).dropna().distinct()


def record_counts(records: DataFrame) -> DataFrame:
    """Count distinct record IDs per non-null `source_name` as `n_records`."""
    named_records = records.dropna(subset="source_name")
    return named_records.groupBy("source_name").agg(
        expr("count(DISTINCT record_id) AS n_records")
    )


def source_names(
    records: DataFrame, stopwords: Stopwords = DEFAULT_STOPWORDS
) -> DataFrame:
    """Return each distinct `source_name` with its nullable `source_key`."""
    return stopwords.with_key(distinct_names(records), "source_name", "source_key")


def registry_names(
    df: DataFrame, stopwords: Stopwords = DEFAULT_STOPWORDS
) -> DataFrame:
    """Return each distinct company as `registry_name`, with its nullable `registry_key`."""
    names = distinct_names(df, "company").toDF("registry_name")
    return stopwords.with_key(names, "registry_name", "registry_key")


def distinct_keys(names: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of `column` as `key`."""
    return distinct_names(names, column).toDF("key")


def count_names_per_key(
    names: DataFrame, column: str, key: str, count: str
) -> DataFrame:
    """Count rows per non-null value of `column`; `key` and `count` name the output columns."""
    return names.dropna(subset=column).groupBy(column).count().toDF(key, count)


def union_sides(source: DataFrame, registry: DataFrame) -> DataFrame:
    """Union keyed source and registry names into the columns `side`, `name` and `match_key`."""
    return source.selectExpr(
        "'source' AS side", "source_name AS name", "source_key AS match_key"
    ).union(registry.selectExpr("'registry'", "registry_name", "registry_key"))


def select_side(combined_names: DataFrame, side: str) -> DataFrame:
    """Filter `union_sides` output to `source` or `registry`, restoring its column names."""
    names = combined_names.filter(col("side") == side).select("name", "match_key")
    return names.toDF(f"{side}_name", f"{side}_key")


def token_frequency(combined_names: DataFrame) -> DataFrame:
    """Per side and token, count names containing it, occurrences, and names starting with it."""
    return (
        combined_names.withColumn("words", tokenize("match_key"))
        .selectExpr("side", "words", "posexplode(words) AS (position, token)")
        .groupBy("side", "token")
        .agg(
            expr("count_if(array_position(words, token) = position + 1) AS n_names"),
            expr("count(*) AS n_uses"),
            expr("count_if(position = 0) AS n_first"),
        )
    )
