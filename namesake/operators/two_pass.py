"""Two-pass matching: first on the exact name, then on the key of the name's alias target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr, isnull, lit, min_by, stack, struct

from namesake.functions.names import name_key
from namesake.operators.aliases import Aliases
from namesake.operators.keys import distinct_names
from namesake.operators.registry import CATEGORY, eligible, in_category
from namesake.plans.joins import balanced_join, stage_for_join
from namesake.plans.ranking import keep_first
from namesake.plans.staging import stage
from namesake.schemas import COMPANY_FIELDS, CONTACT_FIELDS, MAPPED_FIELDS, SHEET_ORDER


class TwoPassMatcher:
    """Matches names against one registry. Build it once and reuse it across batches.

    The registry is deduplicated to its first row per exact name and per key before any join, which
    avoids fan-out on shared keys. `per` lists registry columns, such as `snapshot_dt`, whose values
    are matched separately; `passthrough_columns` lists extra columns to return from the selected
    row.
    """

    def __init__(
        self,
        registry: DataFrame,
        aliases: Aliases,
        per: Sequence[str] = (),
        passthrough_columns: Sequence[str] = (),
    ):
        self._aliases = aliases
        self._per = list(per)
        first_row = min_by(
            struct(*COMPANY_FIELDS, *passthrough_columns), struct(*SHEET_ORDER)
        )
        self._listings = stage(
            _explode_by_pass(registry, "company", "company")
            .groupBy(*per, "match_pass", "text")
            .agg(first_row.alias("listing"), expr("count(*) AS n_listings"))
        )

    @property
    def is_empty(self) -> bool:
        """Whether the registry has no company to match."""
        return not self._listings.n_rows

    def match(self, names: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        """Add the matched company and its contact fields to distinct rows with a `source_name`.

        Also adds `match_pass` (1 or 2), `n_listings` (the number of registry rows matched in that
        pass) and the columns from `Aliases.resolve`. If the input lacks the `per` columns, each
        row is matched once for each of their values.
        """
        probes = _explode_by_pass(self._aliases.resolve(names), "source_name", "target")
        probes = stage_for_join(probes, self._listings)
        join_keys = [
            *(name for name in self._per if name in names.columns),
            "match_pass",
            "text",
        ]
        candidates = balanced_join(
            probes, self._listings, join_keys, "left" if keep_unmatched else "inner"
        )
        order_by = [isnull("listing"), "match_pass"]
        return (
            keep_first(candidates.drop("text"), ["source_name", *self._per], order_by)
            .withColumn("match_pass", expr("IF(listing IS NULL, NULL, match_pass)"))
            .select("*", "listing.*")
            .drop("listing")
        )

    def mapping(self, names: DataFrame) -> DataFrame:
        """Return the matched names with their published fields."""
        return select_published_fields(self.match(names), *self._per)

    def unmatched(self, names: DataFrame) -> DataFrame:
        """Return the rows of `names` that neither pass matches."""
        return (
            self.match(names, True).filter("match_pass IS NULL").select(*names.columns)
        )


def select_published_fields(matches: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the name and contact fields of each match.

    Tagged rows keep their source name but use the servicer's address.
    """
    display_name_sql = "IF(tagged, source_name, company) AS registry_name"
    return matches.selectExpr(
        "source_name", display_name_sql, *CONTACT_FIELDS, *extra_columns
    )


def pass_count_aggregates() -> dict[str, Column]:
    """Return aggregates that count matches per pass and those relabelled with their source name."""
    return {
        "by_exact_name": expr("count_if(match_pass = 1)"),
        "by_key": expr("count_if(match_pass = 2)"),
        "relabelled": expr("count_if(tagged)"),
    }


def find_exact_pairs(names: DataFrame, registry: DataFrame) -> DataFrame:
    """Join each distinct name to every registry row with exactly that company name."""
    return balanced_join(
        registry.withColumnRenamed("company", "source_name"), names, "source_name"
    )


def with_addresses(
    records: DataFrame, matcher: TwoPassMatcher, deliveries: DataFrame | None = None
) -> DataFrame:
    """Add `matched` and the mapped fields to `records` without dropping or duplicating rows.

    If `records` was deduplicated from `deliveries`, names are read from `deliveries` instead.
    """
    mapping = matcher.mapping(
        distinct_names(records if deliveries is None else deliveries)
    )
    return balanced_join(
        records, mapping, "source_name", "left", left_like=deliveries
    ).selectExpr(
        *records.columns, "registry_name IS NOT NULL AS matched", *MAPPED_FIELDS
    )


def enrich_records(records: DataFrame, matcher: TwoPassMatcher) -> DataFrame:
    """Return one row per `record_id` with its name and, if matched, its address."""
    deduplicated = records.select("record_id", "source_name").distinct()
    return with_addresses(deduplicated, matcher, deliveries=records)


def compute_run_counts(
    records: DataFrame, snapshot: DataFrame, aliases: Aliases, category: str = CATEGORY
) -> DataFrame:
    """Count the rows at each stage of matching to one cleaned snapshot, as `measure` and `n`."""
    names = records.dropna(subset="source_name").groupBy("source_name").count()
    matches = TwoPassMatcher(eligible(snapshot, category), aliases).match(names, True)
    no_exact_match = "match_pass IS DISTINCT FROM 1"
    name_measures = {
        "source_rows": "sum(count)",
        "source_names": "count(*)",
        "pass1_pairs": "sum(n_listings) FILTER (WHERE match_pass = 1)",
        "pass1_names": "count_if(match_pass = 1)",
        "remaining": f"count_if({no_exact_match})",
        "remaining_tagged": f"count_if({no_exact_match} AND tagged)",
        "remaining_exact_alias": f"count_if({no_exact_match} AND by_exact_rule)",
        "pass2_pairs": "sum(n_listings) FILTER (WHERE match_pass = 2)",
        "mapped": "count(match_pass)",
        "relabelled": "count_if(match_pass IS NOT NULL AND tagged)",
    }
    name_counts = matches.selectExpr(
        *(f"{sql} AS {name}" for name, sql in name_measures.items())
    )
    registry_counts = snapshot.agg(
        expr("count(*) AS registry_loaded"),
        count_if(in_category(category)).alias("registry_kept"),
    )
    counts = registry_counts.unpivot([], None, "measure", "n")
    return counts.union(name_counts.unpivot([], None, "measure", "n")).fillna(0)


def _explode_by_pass(
    df: DataFrame, exact_column: str, key_source_column: str
) -> DataFrame:
    """Emit each row once per `match_pass`, with the non-null join key for that pass in `text`."""
    stacked = stack(lit(2), lit(1), exact_column, lit(2), name_key(key_source_column))
    return df.select("*", stacked.alias("match_pass", "text")).dropna(subset="text")
