"""Prefix join: find pairs of keys where one starts with the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr, lit

from namesake.functions.scores import either_is_prefix
from namesake.plans.joins import balanced_join, fits_broadcast
from namesake.plans.layout import repartition_across_cores
from namesake.plans.staging import StagedTable, stage

# Generating every prefix of a key is quadratic in its length.
_MAX_DIRECT_PREFIXES = 2_000
# A prefix is hot if about this many keys start with it. Hot prefixes are detected from a sample
# expected to contain `_HOT_PREFIX_SAMPLES` such keys, up to `_MAX_HOT_PREFIX_LENGTH` characters.
CROWDED_PREFIX = 1_000
_HOT_PREFIX_SAMPLES = 4
_MAX_HOT_PREFIX_LENGTH = 256
# Caps the broadcast list of hot prefixes. Keys under an omitted hot prefix are compared pairwise.
_MAX_CROWDS = 200_000

_MAX_KEY_LENGTH_SQL = "coalesce(max(length(key)), 0)"


def prefix_pairs(source: DataFrame, registry: DataFrame) -> DataFrame:
    """Join rows where `source_key` and `registry_key` are equal or one is a prefix of the other.

    Using this as a join condition would force a nested loop join. Instead, each key's prefixes are
    looked up among the other side's full keys. If the keys are too large to broadcast, the lookup
    covers only those that are hot prefixes, and every other key is shuffled once, by its stem.
    """
    both_sides = _tag_side(source, "source").unionByName(
        _tag_side(registry, "registry"), allowMissingColumns=True
    )
    keys = stage(both_sides.dropna(subset="key"), longest=expr(_MAX_KEY_LENGTH_SQL))
    columns = [*source.columns, *registry.columns]
    longest = keys.measures["longest"]
    if fits_broadcast(keys) and longest <= _MAX_DIRECT_PREFIXES:
        prefixes = _explode_prefixes(
            repartition_across_cores(keys.frame, *both_sides.columns), longest
        )
        return _find_pairs_by_lookup(prefixes, keys).select(columns)

    staged_hot_prefixes = _find_hot_prefixes(keys.frame)
    hot_prefixes = broadcast(staged_hot_prefixes.frame)
    prefixes = _explode_prefixes(
        keys.frame, staged_hot_prefixes.measures["longest"] + 1
    )
    hot_keys = stage(keys.frame.join(hot_prefixes, "key", "semi"))
    join_keys = hot_keys.frame.selectExpr(
        "NOT is_source AS is_source", "key AS prefix"
    ).distinct()
    lookup_pairs = _find_pairs_by_lookup(
        prefixes.join(broadcast(join_keys), join_keys.columns, "semi"), hot_keys
    )
    stem_pairs = _find_pairs_by_stem(
        prefixes, hot_prefixes, source.columns, registry.columns
    )
    return lookup_pairs.select(columns).union(stem_pairs.select(columns))


def _tag_side(df: DataFrame, side: str) -> DataFrame:
    keys = df.withColumnRenamed(f"{side}_key", "key")
    return keys.withColumn("is_source", lit(side == "source"))


def _explode_prefixes(keys: DataFrame, longest: int) -> DataFrame:
    """Return one row per `prefix` of up to `longest` characters, with its length in `cut`."""
    lengths_sql = f"sequence(1, greatest(least(length(key), {longest}), 1))"
    return keys.selectExpr("*", f"explode({lengths_sql}) AS cut").selectExpr(
        "*", "left(key, cut) AS prefix"
    )


def _find_pairs_by_lookup(prefixes: DataFrame, shorter_keys: StagedTable) -> DataFrame:
    """Find the pairs whose shorter key is in `shorter_keys`."""
    payload_columns = [
        name for name in shorter_keys.frame.columns if name not in ("is_source", "key")
    ]
    lookup = shorter_keys.select(
        expr("NOT is_source AS is_source"),
        expr("key AS prefix"),
        *(col(name).alias(f"shorter_{name}") for name in payload_columns),
    )
    # Match equal keys from the source side only, to avoid duplicate pairs.
    prefixes = prefixes.filter("is_source OR prefix != key")
    return balanced_join(prefixes, lookup, ["is_source", "prefix"]).select(
        expr("IF(is_source, key, prefix) AS source_key"),
        expr("IF(is_source, prefix, key) AS registry_key"),
        *(coalesce(name, f"shorter_{name}").alias(name) for name in payload_columns),
    )


def _find_hot_prefixes(keys: DataFrame) -> StagedTable:
    """Return prefixes shared by many keys, as `key`. Any prefix of a hot prefix is also hot."""
    sample = keys.sample(min(_HOT_PREFIX_SAMPLES / CROWDED_PREFIX, 1.0), seed=0)
    hot_prefixes = (
        _explode_prefixes(sample, _MAX_HOT_PREFIX_LENGTH)
        .groupBy("prefix")
        .count()
        .filter(col("count") >= _HOT_PREFIX_SAMPLES)
        .orderBy(desc("count"), "prefix")
        .limit(_MAX_CROWDS)
        .selectExpr("prefix AS key")
    )
    return stage(hot_prefixes, longest=expr(_MAX_KEY_LENGTH_SQL))


def _find_pairs_by_stem(
    prefixes: DataFrame,
    hot_prefixes: DataFrame,
    source_columns: list[str],
    registry_columns: list[str],
) -> DataFrame:
    """Find the pairs whose shorter key is not in `hot_prefixes`.

    A key's stem is its shortest prefix that is not hot. Both keys of such a pair have the same
    stem and few other keys share it, so it makes a selective join key.
    """
    stems = (
        prefixes.withColumn("parent", expr("left(key, cut - 1)"))
        .join(
            hot_prefixes.selectExpr("key AS parent", "true AS from_crowd"),
            "parent",
            "left",
        )
        .filter("cut = 1 OR from_crowd")
        .join(hot_prefixes.toDF("prefix"), "prefix", "anti")
    )
    source = stems.filter("is_source").withColumnRenamed("key", "source_key")
    registry = stems.filter("NOT is_source").withColumnRenamed("key", "registry_key")
    return balanced_join(
        source.select("prefix", *source_columns),
        registry.select("prefix", *registry_columns),
        "prefix",
    ).filter(either_is_prefix("source_key", "registry_key"))
