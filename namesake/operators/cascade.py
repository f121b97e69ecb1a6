"""Scored matching cascade: exact, then prefix, then fuzzy matches; overrides take precedence.

Source tables have distinct `source_name` values with their `source_key`. Matches have
`source_name`, `registry_name`, `score` and `method`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    length,
    lit,
    pmod,
    upper,
    when,
    xxhash64,
)

from namesake.functions.scores import DEFAULT_SCORING, Scoring, round_score
from namesake.operators.keys import Stopwords, distinct_names
from namesake.plans.joins import balanced_join
from namesake.plans.layout import (
    evaluate_once,
    run_concurrently,
    repartition_across_cores,
)
from namesake.plans.ranking import keep_first, top_n_per_key, top_n_rows
from namesake.plans.staging import StagedTable, materialize, stage
from namesake.similarity.prefixes import prefix_pairs
from namesake.similarity.tokens import TokenIndex

# Possible values of the `method` column.
EXACT = "EXACT_NORM"
PREFIX = "STARTS_WITH"
FUZZY = "FUZZY"
OVERRIDE = "OVERRIDE"
MATCH_COLUMNS = ("source_name", "registry_name", "score", "method")
_LISTING_COLUMNS = ("file_id", "row_idx", "company", "address", "phone", "state")
# Approximate limit on the number of a key's name variants collected into one row.
_NAMES_PER_CHUNK = 32


class Cascade:
    """Matches names to distinct `registry_name` values with their `registry_key`.

    A name matched by one pass skips the later ones. When only the best matches are needed, the
    passes run on distinct keys, so name variants that share a key add no matching cost.
    """

    def __init__(self, registry: DataFrame, scoring: Scoring = DEFAULT_SCORING):
        self.registry = registry.select("registry_name", "registry_key").dropna()
        self.scoring = scoring
        self._index: TokenIndex | None = None

    def equal_pairs(self, source: DataFrame) -> DataFrame:
        """Return all pairs of names with the same key, with that key as `match_key`."""
        pairs = balanced_join(
            repartition_across_cores(source, "source_name").withColumnRenamed(
                "source_key", "match_key"
            ),
            self.registry.withColumnRenamed("registry_key", "match_key"),
            "match_key",
        )
        return _with_method(
            pairs.select("source_name", "registry_name", "match_key"), EXACT, 1.0
        )

    def without_equal_key(self, source: DataFrame) -> DataFrame:
        """Return the names whose key is non-null and has no exact match in the registry."""
        registry_keys = distinct_names(self.registry, "registry_key").toDF("source_key")
        return balanced_join(
            source.dropna(subset="source_key"), registry_keys, "source_key", "anti"
        )

    def prefix_pairs(self, source: DataFrame) -> DataFrame:
        """Return pairs where one key is a prefix of the other, for names with no exact match."""
        pairs = prefix_pairs(self.without_equal_key(source), self.registry)
        return _with_method(
            pairs.select("source_name", "registry_name"),
            PREFIX,
            self.scoring.prefix_score,
        )

    def open_names(self, source: DataFrame) -> DataFrame:
        """Return the input to the fuzzy pass: keyed names with no exact or prefix match."""
        prefix_matches = prefix_pairs(
            _distinct_source_keys(source), distinct_names(self.registry, "registry_key")
        )
        keyed = source.dropna(subset="source_key")
        return balanced_join(
            keyed, _distinct_source_keys(prefix_matches), "source_key", "anti"
        )

    def candidate_counts(self, source: DataFrame) -> DataFrame:
        """Return `open_names` with the number of candidate registry names as `n_candidates`.

        A candidate's key has the same initial and a similar length. Counts come from a histogram
        of key lengths, so the candidate pairs are never generated.
        """
        max_gap = self.scoring.max_length_gap
        counts_by_block = (
            self.registry.selectExpr("left(registry_key, 1) AS initial", "registry_key")
            .groupBy("initial", length("registry_key").alias("n"))
            .count()
            .selectExpr(
                "initial",
                "count",
                f"explode(sequence(n - {max_gap}, n + {max_gap})) AS length",
            )
            .groupBy("initial", "length")
            .agg(F.sum("count").alias("n_candidates"))
        )
        unmatched_names = self.open_names(source).selectExpr(
            "*", "left(source_key, 1) AS initial", "length(source_key) AS length"
        )
        with_counts = balanced_join(
            unmatched_names, counts_by_block, ["initial", "length"], "left"
        )
        return with_counts.select(*source.columns, "n_candidates").fillna(
            0, "n_candidates"
        )

    def candidate_preview(self, source: DataFrame, n: int = 5) -> DataFrame:
        """Return the first `n` candidate pairs, ordered by name.

        Only the first `n` source names that have candidates are joined.
        """
        max_gap = self.scoring.max_length_gap
        preview_names = (
            self.candidate_counts(source)
            .filter("n_candidates > 0")
            .orderBy("source_name")
            .limit(n)
            .selectExpr("*", "left(source_key, 1) AS initial")
        )
        registry = self.registry.selectExpr("*", "left(registry_key, 1) AS initial")
        return (
            registry.join(broadcast(preview_names), "initial")
            .filter(f"abs(length(source_key) - length(registry_key)) <= {max_gap}")
            .select("source_name", "registry_name", "source_key", "registry_key")
            .orderBy("source_name", "registry_name")
            .limit(n)
        )

    def fuzzy_pairs(self, source: DataFrame) -> DataFrame:
        """Return all scored pairs for `open_names`, without applying a score threshold.

        Name variants are collected per key, so they are scored together and no pair is shuffled.
        """
        name_chunks, index = run_concurrently(
            source.sparkSession,
            lambda: materialize(
                _chunk_names_by_key(materialize(self.open_names(source)), "source")
            ),
            lambda: TokenIndex(
                _chunk_names_by_key(self.registry, "registry"), self.scoring
            ),
        )
        pairs = (
            index.scored(name_chunks)
            .withColumn("source_name", explode("source_names"))
            .withColumn("registry_name", explode("registry_names"))
        )
        return _with_method(pairs, FUZZY).select(*MATCH_COLUMNS)

    def top_fuzzy_pairs(self, source: DataFrame, n: int = 100_000) -> DataFrame:
        """Return the `n` highest-scoring fuzzy pairs overall, with their rank in `place`."""
        unmatched_names, index = self._open_names_and_index(source, self.registry)
        name_cols = ("source_name", "registry_name")
        pairs = index.strongest(unmatched_names, n).select(
            *name_cols, evaluate_once(col("score")).alias("score")
        )
        with_sort_key = pairs.withColumn("standing", round_score("score"))
        return top_n_rows(with_sort_key, [desc("standing"), *name_cols], n).drop(
            "standing"
        )

    def leading_fuzzy_pairs(
        self, source: DataFrame, n: int, settled_from: float | None = None
    ) -> DataFrame:
        """Return the top `n` registry names per unmatched `source_key`, ranked in `place`.

        A key whose best score reaches `settled_from` may be omitted to skip its candidate search.
        """
        candidates = top_n_per_key(
            self.registry, ["registry_key"], _alphabetical_order(), n
        ).drop("place")
        unmatched_names, index = self._open_names_and_index(source, candidates)
        pairs = index.leading(_distinct_source_keys(unmatched_names), n, settled_from)
        return top_n_per_key(pairs, ["source_key"], _best_match_order(), n)

    def best(
        self,
        source: DataFrame,
        overrides: DataFrame | None = None,
        keep_weak: bool = True,
    ) -> DataFrame:
        """Inner join each row on `source_key` to its best match, including the `registry_key`.

        If `overrides` is given, a locked override takes precedence over every pass. Ties are broken
        alphabetically. Split the result with `is_accepted`, or set `keep_weak=False`, which is far
        cheaper because weak pairs are then never scored.
        """
        return balanced_join(
            source, self.best_by_key(source, overrides, keep_weak), "source_key"
        )

    def best_by_key(
        self,
        source: DataFrame,
        overrides: DataFrame | None = None,
        keep_weak: bool = True,
    ) -> StagedTable:
        """Stage the `best` match per `source_key`, plus any locked overrides for other keys."""
        rule_matches, index = run_concurrently(
            source.sparkSession,
            lambda: stage(self._settle(_distinct_source_keys(source), overrides)),
            self.prepare,
        )
        unmatched_keys = _get_unmatched_keys(source, rule_matches)
        if keep_weak:
            scored = index.leading(unmatched_keys, 1)
        else:
            scored = index.scored_at_least(unmatched_keys, self.scoring.threshold)
        matches = rule_matches.frame.unionByName(_select_best_fuzzy(scored))
        return stage(matches.filter(self.is_accepted() | keep_weak))

    def weak(self, source: DataFrame, accepted: StagedTable) -> DataFrame:
        """Return the review queue: the `best` match for rows whose key is not in `accepted`."""
        unmatched_keys = _get_unmatched_keys(source, accepted)
        if self.scoring.threshold > min(self.scoring.prefix_score, 1):
            # At this threshold, prefix or exact matches can also score too low to be accepted.
            return balanced_join(source, self.best_by_key(unmatched_keys), "source_key")
        best_matches = _select_best_fuzzy(self.prepare().leading(unmatched_keys, 1))
        return balanced_join(source, best_matches, "source_key")

    def is_accepted(self) -> Column:
        """Return a predicate for accepted matches. All others go to the review queue."""
        return (col("method") == OVERRIDE) | (
            round_score("score") >= self.scoring.threshold
        )

    def prepare(self) -> TokenIndex:
        """Stage and cache the index used by `best`. Call before entering any `scratch_scope`."""
        if self._index is None:
            self._index = TokenIndex(self._first_names(), self.scoring)
        return self._index

    def _first_names(self) -> DataFrame:
        return keep_first(self.registry, ["registry_key"], _alphabetical_order())

    def _settle(self, keys: DataFrame, overrides: DataFrame | None) -> DataFrame:
        """Return the best override, exact or prefix match per key, in that order of precedence."""
        is_exact = expr("source_key = registry_key")
        matches = prefix_pairs(keys, self._first_names()).withColumns(
            {
                "score": when(is_exact, 1.0).otherwise(self.scoring.prefix_score),
                "method": when(is_exact, EXACT).otherwise(PREFIX),
            }
        )
        if overrides is not None:
            matches = matches.unionByName(
                _get_locked_overrides(overrides), allowMissingColumns=True
            )
        precedence = array_position(lit([OVERRIDE, EXACT, PREFIX]), col("method"))
        return keep_first(matches, ["source_key"], [precedence, *_alphabetical_order()])

    def _open_names_and_index(
        self, source: DataFrame, registry: DataFrame
    ) -> tuple[DataFrame, TokenIndex]:
        unmatched_names, index = run_concurrently(
            source.sparkSession,
            lambda: self.open_names(source),
            lambda: TokenIndex(registry, self.scoring),
        )
        return unmatched_names, index


def match_overrides(source: DataFrame, overrides: DataFrame) -> DataFrame:
    """Match names to locked overrides by key. A target may be null or absent from the registry."""
    return balanced_join(source, _get_locked_overrides(overrides), "source_key").select(
        *MATCH_COLUMNS
    )


def exclude_overridden(source: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return the names whose key has no locked override."""
    return balanced_join(
        source,
        _get_locked_overrides(overrides).select("source_key"),
        "source_key",
        "anti",
    )


def listings_by_key(registry_rows: DataFrame, stopwords: Stopwords) -> StagedTable:
    """Stage cleaned registry rows with their company's `key`, for use in `with_listings`."""
    keyed = stopwords.with_key(
        registry_rows.select(*_LISTING_COLUMNS), "company", "key"
    )
    return stage(keyed.dropna(subset="key"))


def with_listings(
    matches: DataFrame, listings: StagedTable, stopwords: Stopwords
) -> DataFrame:
    """Left join each match to all registry rows that share the matched name's key."""
    keyed = stopwords.with_key(
        repartition_across_cores(matches, "source_name"), "registry_name", "key"
    )
    return balanced_join(keyed, listings, "key", "left").select(
        "source_name", *_LISTING_COLUMNS, "score", "method"
    )


def _get_locked_overrides(overrides: DataFrame) -> DataFrame:
    return _with_method(
        overrides.filter("locked").select("source_key", "registry_name"), OVERRIDE, 1.0
    )


def _distinct_source_keys(source: DataFrame) -> DataFrame:
    return distinct_names(source, "source_key")


def _get_unmatched_keys(source: DataFrame, matched: StagedTable) -> DataFrame:
    keys = source.select("source_key").dropna()
    return _distinct_source_keys(
        balanced_join(keys, matched.select("source_key"), "source_key", "anti")
    )


def _chunk_names_by_key(names: DataFrame, side: str) -> DataFrame:
    """Collect each key's names into an array, splitting skewed keys across several rows."""
    name_col, key_col = f"{side}_name", f"{side}_key"
    skewed_keys = names.groupBy(key_col).count().filter(col("count") > _NAMES_PER_CHUNK)
    chunk_id = pmod(xxhash64(name_col), ceil(col("count") / _NAMES_PER_CHUNK))
    return (
        balanced_join(names.select(name_col, key_col), skewed_keys, key_col, "left")
        .groupBy(key_col, chunk_id.alias("bundle"))
        .agg(collect_list(name_col).alias(f"{name_col}s"))
        .drop("bundle")
    )


def _select_best_fuzzy(scored: DataFrame) -> DataFrame:
    return _with_method(keep_first(scored, ["source_key"], _best_match_order()), FUZZY)


def _with_method(
    pairs: DataFrame, method: str, score: float | None = None
) -> DataFrame:
    fixed_score = {} if score is None else {"score": lit(score)}
    return pairs.withColumns({**fixed_score, "method": lit(method)})


def _alphabetical_order() -> list[Column]:
    return [upper("registry_name"), col("registry_name")]


def _best_match_order() -> list[Column]:
    return [-round_score("score"), *_alphabetical_order()]
