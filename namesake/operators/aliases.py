"""Alias rules that map a carrier name to the company name used for matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    lower,
    struct,
    substring,
    when,
)

from namesake.plans.joins import balanced_join
from namesake.plans.staging import collect_if_small

# Maximum number of tag rules to inline in one expression; larger rule sets use a join.
MAX_INLINE_TAGS = 100
# Length of the tag prefix used as the join key between names and tags.
_ANCHOR_LENGTH = 6


class Aliases:
    """A table of alias rules.

    An `exact` rule applies to the name that equals its pattern. A `tag` rule applies to names that
    contain its pattern, such as a servicer's `(Pool)`, ignoring case. Rules never chain.
    """

    def __init__(self, rules: DataFrame):
        self.rules = rules
        self._exact = rules.filter("kind = 'exact'").selectExpr(
            "pattern AS source_name", "struct(rule_id, target) AS rule"
        )
        self._tags = rules.filter("kind = 'tag'").selectExpr(
            "lower(pattern) AS tag", "struct(rule_id, target) AS rule"
        )
        self._inline_tags = collect_if_small(self._tags, MAX_INLINE_TAGS)

    def resolve(self, names: DataFrame) -> DataFrame:
        """Add the top-priority rule's `target` and `rule_id` to distinct rows with a `source_name`.

        Exact rules take precedence over tag rules, with ties broken by the highest ID. If no rule
        matches, the target is the name itself. `tagged` and `by_exact_rule` flag which kinds matched.
        """
        exact_rules = self._exact.groupBy("source_name").agg(
            F.max("rule").alias("exact")
        )
        return (
            self._with_tags(names)
            .join(exact_rules, "source_name", "left")
            .withColumn("winner", expr("coalesce(exact, array_max(tags))"))
            .selectExpr(
                *names.columns,
                "coalesce(winner.target, source_name) AS target",
                "winner.rule_id",
                "array_size(tags) > 0 AS tagged",
                "exact IS NOT NULL AS by_exact_rule",
            )
        )

    def applications(self, names: DataFrame) -> DataFrame:
        """Return the `rule_id` of every rule matching each distinct name, regardless of priority."""
        tag_matches = self._with_tags(names).selectExpr(
            "explode(tags.rule_id) AS rule_id"
        )
        return tag_matches.union(
            self._exact.join(names, "source_name").select("rule.rule_id")
        )

    def _with_tags(self, names: DataFrame) -> DataFrame:
        """Add a `tags` array column containing the matching tag rules."""
        names = names.withColumn("lowered", lower("source_name"))
        if self._inline_tags is None:
            return self._join_tags(names)
        match_exprs = (
            when(col("lowered").contains(tag), struct(*map(lit, rule)))
            for tag, rule in self._inline_tags
        )
        matched_rules = array(*match_exprs).cast(
            "array<struct<rule_id: bigint, target: string>>"
        )
        return names.withColumn("tags", array_compact(matched_rules))

    def _join_tags(self, names: DataFrame) -> DataFrame:
        tags = self._tags.withColumn("anchor", substring("tag", 1, _ANCHOR_LENGTH))
        anchor_lengths = tags.agg(collect_set(F.length("anchor"))).first()[0]
        substrings_sql = ", ".join(
            f"substr(lowered, start, {length})" for length in anchor_lengths
        )
        anchors_sql = f"transform(sequence(1, length(lowered) + 1), start -> array({substrings_sql}))"
        name_anchors = (
            names.select("lowered")
            .distinct()
            .selectExpr(
                "lowered", f"explode(array_distinct(flatten({anchors_sql}))) AS anchor"
            )
        )
        tag_matches = (
            balanced_join(name_anchors, tags, "anchor")
            .filter("contains(lowered, tag)")
            .groupBy("lowered")
            .agg(collect_list("rule").alias("tags"))
        )
        return balanced_join(names, tag_matches, "lowered", "left").withColumn(
            "tags", coalesce("tags", array())
        )
