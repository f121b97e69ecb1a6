"""Fuzzy search for keys with the same first character, similar length and a shared token."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    arrays_overlap,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from namesake.functions.bounds import (
    is_edit_bound_exact,
    char_histogram,
    edit_distance_lower_bound,
    encode_char_classes,
    char_position_masks,
    min_missing_words_bloom,
    filter_by_edit_bound,
    word_bloom_filter,
)
from namesake.functions.names import token_set, tokenize
from namesake.functions.scores import (
    DEFAULT_SCORING,
    TOLERANCE,
    Scoring,
    round_score,
    edit_similarity_from_distance,
    edit_similarity,
    jaccard_from_sizes,
)
from namesake.plans.joins import (
    balanced_join,
    fits_broadcast,
    shuffle_join,
    stage_for_join,
)
from namesake.plans.layout import evaluate_once, repartition_across_cores
from namesake.plans.staging import StagedTable, materialize, stage

# If no block has more keys than this, scoring every pair is cheaper than pruning.
SMALL_BLOCK_SIZE = 256
# Number of seed candidates scored up front per requested match, to set a pruning threshold.
_NUM_SEEDS = 3
# Seeds come from a sample of about `_SEED_BAND` keys per block and length band, where each band
# spans `_BAND_LENGTHS` lengths. The full search still covers all keys.
_SEED_BAND, _BAND_LENGTHS = 32, 8
# Thresholds that the global top-n search tries in order. The larger the input, the sooner one of
# them yields enough pairs.
_DESCENDING_THRESHOLDS = (0.85, 0.78, 0.7, 0.6, 0.45, 0.35)
_SCORE_BINS = 10_000

_BLOCK_KEYS = ["initial", "token"]
# The columns that a join needs from each side to bound a pair's score.
_PROBE_SIGNATURE_COLUMNS = [
    *_BLOCK_KEYS,
    "source_length",
    "n_tokens",
    "n_later",
    "later_words",
    "source_letters",
]
_INDEX_SIGNATURE_COLUMNS = [
    *_BLOCK_KEYS,
    "registry_length",
    "registry_n_tokens",
    "registry_words",
    "registry_letters",
]
_NUMERIC_COLUMNS = {*_PROBE_SIGNATURE_COLUMNS, *_INDEX_SIGNATURE_COLUMNS} - {
    *_BLOCK_KEYS
}


class TokenIndex:
    """An inverted index of rows with a `registry_key`, blocked by first character and token.

    Searches take distinct rows with a `source_key` and return all columns of both sides. A pair
    that shares several tokens is kept only in the first token's block, so pairs never need
    deduplicating. A search with a threshold bounds each pair's score inside the join, using bit
    signatures of its tokens and characters. Only keys are shuffled, once per token, and only the
    pairs that pass are compared as strings.
    """

    def __init__(self, registry: DataFrame, scoring: Scoring = DEFAULT_SCORING):
        self._scoring = scoring
        self._columns = registry.columns
        entries = _with_key_features(
            repartition_across_cores(registry, "registry_key"), "registry"
        ).withColumns(
            {
                "entry": monotonically_increasing_id(),
                "registry_n_tokens": array_size("registry_tokens"),
                "registry_words": word_bloom_filter("registry_tokens"),
                "registry_letters": char_histogram("registry_key"),
            }
        )
        self._postings = stage(entries.withColumn("token", explode("registry_tokens")))
        blocks = self._postings.frame.groupBy(*_BLOCK_KEYS).agg(
            expr("count(*) AS count"), expr("collect_set(registry_length) AS lengths")
        )
        self._blocks = stage(blocks, largest=F.max("count"))
        self._has_large_blocks = (
            self._blocks.measures["largest"] or 0
        ) > SMALL_BLOCK_SIZE

    def candidates(
        self, source: DataFrame, prefilter: Column | None = None
    ) -> DataFrame:
        """Return all candidate pairs, unscored, with `source_tokens` and `registry_tokens`.

        `prefilter` is a cheap predicate on both sides' columns that prunes pairs inside the join.
        """
        pairs = self._pairs(source, lit(True) if prefilter is None else prefilter)
        return pairs.select(
            *source.columns, *self._columns, "source_tokens", "registry_tokens"
        )

    def scored(self, source: DataFrame) -> DataFrame:
        """Return every pair with its `score`. Output grows with the product of the input sizes."""
        if self._has_large_blocks:
            pairs = self._aligned_pairs(source)
            exact_distance = levenshtein("source_key", "registry_key")
            score = self._score(
                when(_is_distance_exact(), col("fewest_edits")).otherwise(
                    exact_distance
                )
            )
        else:
            pairs = _with_jaccard(self._pairs(source, lit(True)))
            score = self._score()
        return pairs.select(*source.columns, *self._columns, score.alias("score"))

    def scored_at_least(self, source: DataFrame, threshold: float) -> DataFrame:
        """Return pairs scoring at least `threshold`. High values probe only the rarest tokens."""
        if not self._has_large_blocks:
            return self._at_least(
                _with_letter_counts(_with_source_features(source)),
                threshold,
                source.columns,
            )
        return self._at_least(self._rarest_first(source), threshold, source.columns)

    def leading(
        self, source: DataFrame, n: int, settled_from: float | None = None
    ) -> DataFrame:
        """Return scored pairs that include the top `n` for each source row, plus ties.

        The n-th best score among a few seed candidates is a lower bound for the true top n. The
        full search then prunes only pairs provably below it. For a key with poor matches the bound
        is too low for character counts to prune much, so bit-parallel alignment filters the rest.

        A source row whose best score is at least `settled_from` may be omitted entirely.
        """
        if not self._has_large_blocks:
            return self.scored(source)
        keys = self._rarest_first(source)
        seeded = shuffle_join(
            keys, self._seeds(keys, _NUM_SEEDS * n), ["source_id"], "left"
        )
        seed_scores = sort_array(transform("seeds", self._seed_score), asc=False)
        keys = materialize(
            seeded.withColumn("scores", F.slice(seed_scores, 1, n)).drop("seeds")
        )
        if settled_from is not None:
            keys = keys.filter(
                isnull("scores") | (round_score(get("scores", 0)) < settled_from)
            )
        keys = keys.withColumn("floor", get("scores", n - 1)).drop("scores")
        probes = self._hopeful_probes(
            keys.withColumn("places", char_position_masks("source_key"))
        )
        probe_struct = struct(
            *source.columns, "source_length", "n_tokens", "earlier_tokens", "floor"
        )
        registry_struct = struct(*self._columns, "registry_length", "registry_n_tokens")
        pairs = self._hopeful(
            probes.select(
                *_PROBE_SIGNATURE_COLUMNS,
                "floor",
                "places",
                probe_struct.alias("probe"),
            ),
            self._with_kinds().select(
                *_INDEX_SIGNATURE_COLUMNS, "kinds", registry_struct.alias("listed")
            ),
        )
        max_edits = self._scoring.most_edits(
            *_key_lengths(), _jaccard_upper_bound(), col("floor")
        )
        # Few pairs pass the alignment filter, so keep each side's columns in a struct until then.
        packed = pairs.select(
            "probe",
            "listed",
            "places",
            "kinds",
            _length_difference().alias("surplus"),
            max_edits.alias("most"),
        )
        candidates = filter_by_edit_bound(
            packed, "places", "kinds", col("surplus"), col("most")
        )
        candidates = candidates.select("probe.*", "listed.*", "fewest_edits", "detour")
        return self._reaching_floor(
            candidates, source.columns, col("fewest_edits"), _is_distance_exact()
        )

    def strongest(self, source: DataFrame, n: int) -> DataFrame:
        """Return scored pairs that include the global top `n`, plus ties."""
        if self._has_large_blocks:
            keys = self._rarest_first(source)
            for threshold in _DESCENDING_THRESHOLDS:
                matches = stage(self._at_least(keys, threshold, source.columns))
                if matches.n_rows >= n:
                    return _filter_top_score_bins(matches.frame, n)
        return self.scored(source)

    def keys_with_candidates(self, source: DataFrame) -> DataFrame:
        """Return the distinct `source_key` values that have a candidate, without building pairs."""
        max_gap = self._scoring.max_length_gap
        return (
            balanced_join(
                _build_probes(_with_source_features(source)), self._blocks, _BLOCK_KEYS
            )
            .filter(f"exists(lengths, n -> abs(n - source_length) <= {max_gap})")
            .select("source_key")
            .distinct()
        )

    def _rarest_first(self, source: DataFrame) -> DataFrame:
        """Stage source rows with `source_tokens` limited to indexed tokens, rarest first."""
        with_ids = materialize(
            source.withColumn("source_id", monotonically_increasing_id())
        )
        # Any token order yields the same pairs, so hash collisions between blocks are harmless.
        block_hash = F.hash(*_BLOCK_KEYS).alias("block")
        tokens = (
            _with_key_features(with_ids, "source")
            .selectExpr(
                "source_id", "initial", "posexplode(source_tokens) AS (position, token)"
            )
            .select("source_id", "position", block_hash)
        )
        token_order = (
            repartition_across_cores(
                balanced_join(
                    tokens, self._blocks.select(block_hash, "count"), "block"
                ),
                "source_id",
            )
            .groupBy("source_id")
            .agg(
                expr(
                    "sort_array(collect_list(struct(count, position))).position AS positions"
                )
            )
        )
        sorted_tokens = expr(
            "transform(array_distinct(positions), n -> source_tokens[n])"
        )
        keys = _with_key_features(
            shuffle_join(with_ids, token_order, ["source_id"]), "source"
        ).withColumns(
            {"n_tokens": array_size("source_tokens"), "source_tokens": sorted_tokens}
        )
        return materialize(_with_letter_counts(keys.drop("positions")))

    def _at_least(
        self, keys: DataFrame, threshold: float, source_columns: list[str]
    ) -> DataFrame:
        probes = self._hopeful_probes(keys.withColumn("floor", lit(threshold)))
        pairs = self._hopeful(
            probes.select(
                *source_columns, *_PROBE_SIGNATURE_COLUMNS, "earlier_tokens", "floor"
            ),
            self._postings.select(*self._columns, *_INDEX_SIGNATURE_COLUMNS),
        )
        scored = self._reaching_floor(
            pairs, source_columns, _edit_distance_lower_bound(), lit(False)
        )
        return scored.filter(round_score("score") >= threshold)

    def _seeds(self, keys: DataFrame, n: int) -> DataFrame:
        """Collect up to `n` distinct candidates per `source_id` into a `seeds` column.

        The registry is hashed into `n` buckets, and each contributes the candidate with the best
        estimated score. A numeric aggregate finds these in one pass, whereas ranking needs a sort.
        """
        probes = self._dealt_probes(keys).select(
            "source_id", *_PROBE_SIGNATURE_COLUMNS, *_token_context_lengths("source")
        )
        seed_ids = (
            self._join(
                probes,
                self._thinned().select(
                    "entry",
                    *_INDEX_SIGNATURE_COLUMNS,
                    *_token_context_lengths("registry"),
                ),
            )
            .withColumn("promise", self._at_most(_likely_edits()))
            .groupBy("source_id", pmod(F.hash("entry"), lit(n)))
            .agg(max_by("entry", "promise").alias("entry"))
            .select("source_id", "entry")
        )
        entries = stage(
            self._entries().select("entry", "registry_key", "registry_n_tokens")
        )
        return (
            repartition_across_cores(
                balanced_join(stage_for_join(seed_ids, entries), entries, "entry"),
                "source_id",
            )
            .groupBy("source_id")
            .agg(expr("collect_list(struct(registry_key, registry_n_tokens)) AS seeds"))
        )

    def _thinned(self) -> StagedTable:
        """Sample the postings, stratified by length band so keys of rare lengths also get seeds."""
        band_keys = [*_BLOCK_KEYS, "band"]
        length_band = expr(f"registry_length DIV {_BAND_LENGTHS}")
        banded = self._postings.frame.withColumn("band", length_band)
        large_bands = (
            banded.groupBy(band_keys).count().filter(col("count") > _SEED_BAND)
        )
        with_counts = balanced_join(banded, large_bands, band_keys, "left")
        is_sampled = (
            f"count IS NULL OR pmod(xxhash64(entry, token), count) < {_SEED_BAND}"
        )
        return replace(self._postings, frame=with_counts.filter(is_sampled))

    def _entries(self) -> DataFrame:
        """Return one posting per registry row."""
        return self._postings.frame.filter("token = registry_tokens[0]")

    def _with_kinds(self) -> StagedTable:
        """Return the postings with `kinds` from `encode_char_classes`, computed once per key."""
        entries = self._entries().withColumn(
            "kinds", encode_char_classes("registry_key")
        )
        postings = entries.withColumn("token", explode("registry_tokens"))
        return replace(self._postings, frame=postings)

    def _seed_score(self, seed: Column) -> Column:
        n_shared = array_size(
            array_intersect("source_tokens", tokenize(seed.registry_key))
        )
        jaccard = jaccard_from_sizes(n_shared, col("n_tokens"), seed.registry_n_tokens)
        return self._scoring.blend(
            jaccard, edit_similarity("source_key", seed.registry_key)
        )

    def _dealt_probes(self, keys: DataFrame) -> DataFrame:
        """Build probes, repartitioning across cores unless the join will shuffle them anyway."""
        return _build_probes(
            _repartition_source(keys) if fits_broadcast(self._postings) else keys
        )

    def _join(self, probes: DataFrame, postings: StagedTable) -> DataFrame:
        """Join keys of similar length, producing one row per probed token that they share."""
        is_similar_length = F.abs(_length_difference()) <= self._scoring.max_length_gap
        (left, left_exprs), (right, right_exprs) = _flatten_signatures(
            probes
        ), _flatten_signatures(postings.frame)
        pairs = balanced_join(left, replace(postings, frame=right), _BLOCK_KEYS)
        return pairs.selectExpr(*(left_exprs | right_exprs).values()).filter(
            is_similar_length
        )

    def _pairs(self, source: DataFrame, prefilter: Column) -> DataFrame:
        """Return pairs that pass `prefilter`, a cheap predicate applied before comparing tokens."""
        pairs = self._join(_build_probes(_with_source_features(source)), self._postings)
        return pairs.filter(prefilter & _is_first_shared_token())

    def _aligned_pairs(self, source: DataFrame) -> DataFrame:
        """Return every pair with its `jaccard` and the bit-parallel edit bound `fewest_edits`."""
        keys = _with_source_features(source).withColumn(
            "places", char_position_masks("source_key")
        )
        pairs = self._join(_build_probes(keys), self._with_kinds()).filter(
            _is_first_shared_token()
        )
        length_columns = "source_length", "registry_length"
        pairs = _with_jaccard(pairs).select(
            *source.columns,
            *self._columns,
            *length_columns,
            "jaccard",
            "places",
            "kinds",
        )
        return filter_by_edit_bound(
            pairs, "places", "kinds", _length_difference(), greatest(*length_columns)
        )

    def _hopeful_probes(self, keys: DataFrame) -> DataFrame:
        """Return the probes with enough remaining tokens to meet their key's `floor` threshold."""
        max_jaccard = expr("(n_later + 1) / n_tokens")
        max_score = self._scoring.blend(max_jaccard, lit(1.0))
        return self._dealt_probes(keys).filter(_meets_threshold(max_score))

    def _hopeful(self, probes: DataFrame, postings: StagedTable) -> DataFrame:
        """Return joined rows whose score upper bound meets `floor`. A null `floor` keeps all."""
        return self._join(probes, postings).filter(
            _meets_threshold(self._at_most(_edit_distance_lower_bound()))
        )

    def _reaching_floor(
        self,
        candidates: DataFrame,
        source_columns: list[str],
        min_edits: Column,
        is_exact: Column,
    ) -> DataFrame:
        """Deduplicate and score `candidates`, keeping the pairs that meet their key's `floor`.

        `is_exact` marks the pairs for which the lower bound `min_edits` is the exact edit distance.
        """
        n_shared = array_size(
            array_intersect("registry_tokens", tokenize("source_key"))
        )
        bounded_distance = self._scoring.edits_within_reach(
            "source_key", "registry_key", col("jaccard"), col("floor")
        )
        return (
            candidates.withColumn(
                "registry_tokens", evaluate_once(tokenize("registry_key"))
            )
            .filter(_is_first_shared_token())
            .withColumn("jaccard", evaluate_once(_token_jaccard(n_shared)))
            .filter(_meets_threshold(self._score(min_edits)))
            .withColumn(
                "edits",
                evaluate_once(when(is_exact, min_edits).otherwise(bounded_distance)),
            )
            .withColumn("score", self._score(col("edits")))
            .filter((col("edits") >= 0) & _meets_threshold(col("score")))
            .select(*source_columns, *self._columns, "score")
        )

    def _at_most(self, min_edits: Column) -> Column:
        return self._scoring.blend(
            _jaccard_upper_bound(), _similarity_from_distance(min_edits)
        )

    def _score(self, distance: Column | None = None) -> Column:
        if distance is None:
            distance = levenshtein("source_key", "registry_key")
        return self._scoring.blend(col("jaccard"), _similarity_from_distance(distance))


def _flatten_signatures(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return `df` with flat, non-null signature columns, and the SQL to restore each column.

    Otherwise the join would unpack and null-check every struct for every candidate pair.
    """
    flat_exprs, restore_exprs = [], {}
    for field in df.schema:
        name = field.name
        restore_exprs[name] = f"`{name}`"
        if name not in _NUMERIC_COLUMNS:
            flat_exprs.append(f"`{name}`")
        elif isinstance(field.dataType, StructType):
            subfields = field.dataType.names
            flat_exprs += [
                f"coalesce({name}.{subfield}, 0) AS {name}_{subfield}"
                for subfield in subfields
            ]
            fields_sql = ", ".join(
                f"{name}_{subfield} AS {subfield}" for subfield in subfields
            )
            restore_exprs[name] = f"struct({fields_sql}) AS {name}"
        else:
            flat_exprs.append(f"coalesce({name}, 0) AS {name}")
    return df.selectExpr(*flat_exprs), restore_exprs


def _meets_threshold(score: Column) -> Column:
    return isnull("floor") | (score >= col("floor") - TOLERANCE)


def _is_first_shared_token() -> Column:
    return ~arrays_overlap("earlier_tokens", "registry_tokens")


def _is_distance_exact() -> Column:
    return is_edit_bound_exact("source_key", "registry_key")


def _as_double(column_name: str) -> Column:
    """Cast a count to double. Integer overflow checks would otherwise dominate the join's time."""
    return col(column_name).cast("double")


def _key_lengths() -> tuple[Column, Column]:
    return _as_double("source_length"), _as_double("registry_length")


def _length_difference() -> Column:
    return _as_double("source_length") - _as_double("registry_length")


def _edit_distance_lower_bound() -> Column:
    return edit_distance_lower_bound(
        "source_letters", "registry_letters", _length_difference()
    )


def _token_context_lengths(side: str) -> list[Column]:
    """Count the characters of a key before and after its `token`."""
    before_sql = f"(instr(concat(' ', {side}_key, ' '), concat(' ', token, ' ')) - 1)"
    after_sql = f"{side}_length - {before_sql} - length(token)"
    return [
        expr(f"{before_sql} AS {side}_before"),
        expr(f"{after_sql} AS {side}_after"),
    ]


def _likely_edits() -> Column:
    """Estimate edit distance from its lower bound and the text lengths around the shared token."""
    chars_before = greatest("source_before", "registry_before")
    chars_after = greatest("source_after", "registry_after")
    return 0.25 * _edit_distance_lower_bound() + 0.5 * chars_before + 0.5 * chars_after


def _shared_tokens_upper_bound() -> Column:
    """Bound the shared token count: only the first shared token and later ones can match."""
    max_later_shared = _as_double("n_later") - min_missing_words_bloom(
        "later_words", "registry_words"
    )
    return least(max_later_shared + 1, "registry_n_tokens")


def _jaccard_upper_bound() -> Column:
    """Compute `_token_jaccard` of `_shared_tokens_upper_bound`, evaluating the bound only once."""
    total_tokens = _as_double("n_tokens") + _as_double("registry_n_tokens")
    return try_divide(total_tokens, total_tokens - _shared_tokens_upper_bound()) - 1


def _token_jaccard(n_shared: Column) -> Column:
    return jaccard_from_sizes(n_shared, col("n_tokens"), col("registry_n_tokens"))


def _similarity_from_distance(distance: Column) -> Column:
    return edit_similarity_from_distance(distance, *_key_lengths())


def _with_jaccard(pairs: DataFrame) -> DataFrame:
    n_shared = expr("1 + array_size(array_intersect(registry_tokens, later_tokens))")
    n_shared = when(_shared_tokens_upper_bound() > 1, n_shared).otherwise(1)
    return pairs.withColumn("jaccard", evaluate_once(_token_jaccard(n_shared)))


def _filter_top_score_bins(pairs: DataFrame, n: int) -> DataFrame:
    """Keep the highest bins of a score histogram that together hold at least `n` pairs."""
    score_bin = floor(round_score("score") * _SCORE_BINS)
    remaining = n
    for lowest_bin, count in sorted(
        pairs.groupBy(score_bin).count().collect(), reverse=True
    ):
        remaining -= count
        if remaining <= 0:
            return pairs.filter(score_bin >= lowest_bin)
    return pairs


def _with_key_features(df: DataFrame, side: str) -> DataFrame:
    key_column = f"{side}_key"
    return df.withColumns(
        {
            "initial": substring(key_column, 1, 1),
            f"{side}_length": length(key_column),
            f"{side}_tokens": token_set(key_column),
        }
    )


def _repartition_source(source: DataFrame) -> DataFrame:
    return repartition_across_cores(
        source, "source_name" if "source_name" in source.columns else "source_key"
    )


def _with_source_features(source: DataFrame) -> DataFrame:
    with_features = _with_key_features(_repartition_source(source), "source")
    return with_features.withColumn("n_tokens", array_size("source_tokens"))


def _with_letter_counts(keys: DataFrame) -> DataFrame:
    return keys.withColumn("source_letters", char_histogram("source_key"))


def _build_probes(keys: DataFrame) -> DataFrame:
    """Explode `source_tokens` into one row per token, with the tokens before and after it."""
    return (
        keys.selectExpr("*", "posexplode(source_tokens) AS (rank, token)")
        .selectExpr(
            "*",
            "slice(source_tokens, 1, rank) AS earlier_tokens",
            "slice(source_tokens, rank + 2, array_size(source_tokens)) AS later_tokens",
            "array_size(source_tokens) - rank - 1 AS n_later",
        )
        .withColumn("later_words", word_bloom_filter("later_tokens"))
    )
