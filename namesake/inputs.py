"""Access to the input tables and the derived views shared by most jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from namesake.operators import keys, registry
from namesake.operators.aliases import Aliases
from namesake.operators.cascade import Cascade
from namesake.operators.two_pass import TwoPassMatcher
from namesake.plans.layout import repartition_scan_if_needed
from namesake.plans.staging import materialize
from namesake.sources.filesystem import Folder
from namesake.sources.tables import read_table, table_path


@dataclass
class Inputs:
    """The input tables in `data_dir`. Each view is built lazily on first access and then reused."""

    spark: SparkSession
    data_dir: str
    category: str = registry.CATEGORY
    # Cleaned rows to match against instead of the latest snapshot in `registry_rows`.
    current_registry: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def optional_table(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        exists = Folder(self.spark, table_path(self.data_dir, name)).exists()
        return self.table(name) if exists else None

    def spread_table(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning it if it has few input splits."""
        return repartition_scan_if_needed(self.table(name))

    @cached_property
    def records(self) -> DataFrame:
        return self.table("carrier_records")

    @cached_property
    def names(self) -> DataFrame:
        """The distinct carrier names."""
        return keys.distinct_names(self.records)

    @cached_property
    def overrides(self) -> DataFrame:
        return self.table("name_overrides")

    @cached_property
    def raw_registry(self) -> DataFrame:
        return self.table("registry_rows")

    @cached_property
    def load_dates(self) -> list[date]:
        return registry.snapshot_dates(self.raw_registry)

    @cached_property
    def all_loads(self) -> DataFrame:
        """The cleaned registry rows from all snapshots."""
        return registry.clean_registry(self.spread_table("registry_rows"))

    @cached_property
    def latest_load(self) -> DataFrame:
        """The cleaned registry rows from the latest snapshot, across all categories."""
        if self.current_registry is not None:
            return self.current_registry
        return registry.clean_registry(registry.latest_snapshot(self.raw_registry))

    @cached_property
    def eligible_in_all_loads(self) -> DataFrame:
        """The cleaned rows whose type contains the category, across all snapshots."""
        return registry.eligible(self.all_loads, self.category)

    @cached_property
    def eligible(self) -> DataFrame:
        """The current rows whose type contains the category. Used by the two-pass mapping."""
        return registry.eligible(self.latest_load, self.category)

    @cached_property
    def strictly_eligible(self) -> DataFrame:
        """The current rows whose type matches the category exactly. Used by the cascade."""
        return self.eligible.filter("is_exact")

    @cached_property
    def aliases(self) -> Aliases:
        return Aliases(self.table("alias_rules"))

    @cached_property
    def two_pass(self) -> TwoPassMatcher:
        return TwoPassMatcher(self.eligible, self.aliases)

    @cached_property
    def stopwords(self) -> keys.Stopwords:
        return keys.Stopwords(self.table("stop_terms"))

    @cached_property
    def source(self) -> DataFrame:
        """The distinct carrier names, with match keys built using the configured stopwords."""
        return keys.select_side(self._keyed_names, "source")

    @cached_property
    def cascade(self) -> Cascade:
        return Cascade(keys.select_side(self._keyed_names, "registry"))

    @cached_property
    def companies(self) -> DataFrame:
        """The distinct strictly eligible names, with keys built using the configured stopwords."""
        return keys.registry_names(self.strictly_eligible, self.stopwords)

    @cached_property
    def _keyed_names(self) -> DataFrame:
        source = keys.source_names(self.records, self.stopwords)
        return materialize(keys.union_sides(source, self.companies))
