"""Reports on manually maintained rules: aliases, overrides and stopwords."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    lit,
    substring_index,
    transform,
    when,
)

from namesake.functions.names import BUILT_IN_STOPWORDS, tokenize
from namesake.operators.aliases import Aliases
from namesake.operators.cascade import Cascade
from namesake.operators.keys import (
    DEFAULT_STOPWORDS,
    Stopwords,
    distinct_keys,
    count_names_per_key,
)
from namesake.plans.joins import balanced_join
from namesake.plans.staging import StagedTable, stage


def audit_aliases(names: DataFrame, registry: DataFrame, aliases: Aliases) -> DataFrame:
    """Count the distinct names each rule applies to, is selected for, and is actually used for.

    A rule is used only for names with no exact registry match. If its target is not found, it
    masks any match on the name's own key; `n_hidden` counts those names.
    """
    registry_keys = _stage_registry_keys(registry)
    exact_names = registry.selectExpr(
        "registry_name AS source_name", "true AS is_spelled"
    )
    resolved = (
        aliases.resolve(names)
        .dropna(subset="rule_id")
        .join(exact_names, "source_name", "left")
    )
    rule_stats = (
        balanced_join(
            DEFAULT_STOPWORDS.with_key(resolved, "source_name", "key"),
            registry_keys,
            "key",
            "left",
        )
        .groupBy("rule_id")
        .agg(
            expr("count(*) AS n_wins"),
            expr("count_if(is_spelled IS NULL) AS n_used"),
            expr("count_if(is_spelled IS NULL AND is_listed) AS n_matchable"),
        )
    )
    application_counts = aliases.applications(names).groupBy("rule_id").count()
    return (
        balanced_join(
            DEFAULT_STOPWORDS.with_key(aliases.rules, "target", "key"),
            registry_keys,
            "key",
            "left",
        )
        .join(application_counts, "rule_id", "left")
        .join(rule_stats, "rule_id", "left")
        .selectExpr(
            "rule_id",
            "count AS n_applies",
            "n_wins",
            "n_used",
            "is_listed IS NOT NULL AS target_found",
            "IF(is_listed, 0, n_matchable) AS n_hidden",
        )
        .fillna(0)
    )


def audit_overrides(
    overrides: DataFrame, source: DataFrame, cascade: Cascade, stopwords: Stopwords
) -> DataFrame:
    """Check each override for a stale key or missing target, and count the names it affects.

    `n_contradicted` counts the names whose accepted automatic match is a different company.
    """
    name_counts = count_names_per_key(source, "source_key", "source_key", "n_names")
    auto_matches = cascade.best(overrides.select("source_key"), keep_weak=False)
    keyed = stopwords.with_key(overrides, "source_name", "fresh_key")
    keyed = stopwords.with_key(keyed, "registry_name", "key")
    return (
        balanced_join(keyed, _stage_registry_keys(cascade.registry), "key", "left")
        .join(name_counts, "source_key", "left")
        .join(auto_matches.select("source_key", "registry_key"), "source_key", "left")
        .selectExpr(
            "source_key",
            "locked",
            "NOT fresh_key <=> source_key AS stale_key",
            "CASE WHEN registry_name IS NULL THEN 'none' WHEN is_listed THEN 'found'"
            " ELSE 'missing' END AS target_status",
            "n_names",
            "IF(registry_key IS NULL OR registry_key <=> key, 0, n_names) AS n_contradicted",
        )
        .fillna(0)
    )


def find_stopword_candidates(
    source: DataFrame, cascade: Cascade, stopwords: Stopwords, min_names: int = 2
) -> DataFrame:
    """Suggest the trailing tokens of unmatched keys as stopwords.

    `n_gained` counts the names that would match if the token were removed.
    """
    candidates = (
        cascade.without_equal_key(source)
        .filter("contains(source_key, ' ')")
        .withColumn("token", substring_index("source_key", " ", -1))
    )
    # Replace the candidate with a known stopword to find how many tokens would remain.
    substituted = transform(
        tokenize("source_key"),
        lambda word: when(word == col("token"), BUILT_IN_STOPWORDS[0]).otherwise(word),
    )
    stripped_keys = stopwords.strip(
        candidates, array_join(substituted, " "), "left_over"
    ).selectExpr(
        "token",
        "substring_index(source_key, ' ', array_size(split(left_over, ' '))) AS key",
    )
    return (
        balanced_join(
            stripped_keys, _stage_registry_keys(cascade.registry), "key", "left"
        )
        .groupBy("token")
        .agg(expr("count(*) AS n_names"), expr("count(is_listed) AS n_gained"))
        .filter(col("n_names") >= min_names)
    )


def measure_stopword_impact(source: DataFrame, registry: DataFrame) -> DataFrame:
    """Return names whose key or key match count differs between custom and built-in stopwords.

    `source` and `registry` must already be keyed with the custom stopword table.
    """
    names = DEFAULT_STOPWORDS.with_key(source, "source_name", "builtin_key")
    names = names.withColumnRenamed("source_key", "table_key")
    companies = DEFAULT_STOPWORDS.with_key(registry, "registry_name", "builtin_key")
    builtin_counts = count_names_per_key(
        companies, "builtin_key", "builtin_key", "n_builtin"
    )
    custom_counts = count_names_per_key(
        registry, "registry_key", "table_key", "n_table"
    )
    effect_sql = """
        CASE WHEN n_builtin = 0 AND n_table > 0 THEN 'gained'
             WHEN n_builtin > 0 AND n_table = 0 THEN 'lost'
             WHEN n_table > n_builtin THEN 'widened'
             ELSE 'key_only' END AS effect"""
    return (
        names.transform(balanced_join, builtin_counts, "builtin_key", "left")
        .transform(balanced_join, custom_counts, "table_key", "left")
        .fillna(0)
        .filter("NOT builtin_key <=> table_key OR n_builtin != n_table")
        .selectExpr(
            "source_name",
            "builtin_key",
            "table_key",
            "n_builtin",
            "n_table",
            effect_sql,
        )
    )


def _stage_registry_keys(registry: DataFrame) -> StagedTable:
    return stage(
        distinct_keys(registry, "registry_key").withColumn("is_listed", lit(True))
    )
