"""Queries for the two-pass mapping and the names it leaves unmapped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesake.functions.dates import utc_date
from namesake.inputs import Inputs
from namesake.jobs import mapping as jobs
from namesake.jobs.daily import NameSource, run_daily_mapping
from namesake.jobs.database import publish_to_database
from namesake.jobs.manual import ManualMappings, publish_lookup
from namesake.operators import extra_passes, keys, two_pass
from namesake.operators.history import join_addresses_as_of
from namesake.operators.match_reports import find_frequent_names
from namesake.operators.registry import filter_by_snapshot_date
from namesake.plans.layout import run_concurrently
from namesake.plans.staging import materialize, new_scratch_path
from namesake.queries import RUN_DATE
from namesake.similarity.minhash import find_similar_keys_lsh
from namesake.sources.database import Database


def alias_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each carrier name to its match target using servicer tags and exact aliases."""
    inputs = Inputs(spark, data_dir)
    return inputs.aliases.resolve(inputs.names).drop("by_exact_rule")


def match_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join carrier names to all eligible registry rows with exactly the same name."""
    inputs = Inputs(spark, data_dir)
    pairs = two_pass.find_exact_pairs(inputs.names, inputs.eligible)
    return pairs.select("source_name", "file_id", "row_idx", "naic", "address")


def mapping_two_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one address per carrier name, matching by exact name and then by normalized key."""
    inputs = Inputs(spark, data_dir)
    target_path = new_scratch_path(spark, "mapping")
    return jobs.publish_mapping(
        inputs.records, inputs.eligible, inputs.aliases, target_path, RUN_DATE
    )


def mapping_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mapping directly from each publisher's latest readable workbook."""
    inputs = Inputs(spark, data_dir)
    return jobs.publish_mapping_from_workbooks(
        inputs.table("workbook_files"),
        inputs.records,
        inputs.aliases,
        archive_folder=new_scratch_path(spark, "archive"),
        quarantine=new_scratch_path(spark, "quarantine"),
        target=new_scratch_path(spark, "mapping"),
        run_date=RUN_DATE,
    )


def mapping_database_publish(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the mapping to a database table with a fixed schema and read it back."""
    quarantine_path = new_scratch_path(spark, "too_wide")
    mapping = mapping_two_pass(spark, data_dir)
    return publish_to_database(mapping, "carrier_mapping", quarantine_path, database)


def mapping_daily_run(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Run the full daily job: read listing pages and database names, write the mapping back."""
    inputs = Inputs(spark, data_dir)
    database = database or Database.embedded(spark)
    source = NameSource(database, "carrier_names_copy", split_by="record_id")
    database.load(inputs.records.select("record_id", "source_name"), source.table)
    return run_daily_mapping(
        inputs.table("listing_pages"),
        inputs.table("workbook_files"),
        inputs.aliases,
        source,
        table="carrier_mapping",
        archive_folder=new_scratch_path(spark, "archive"),
        quarantine=new_scratch_path(spark, "quarantine"),
        run_date=RUN_DATE,
    )


def form_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table that populates forms; manual mappings override published ones."""
    inputs = Inputs(spark, data_dir)
    target_path = new_scratch_path(spark, "mapping")
    manual_mappings = ManualMappings(
        spark, new_scratch_path(spark, "manual"), inputs.table("manual_mappings")
    )
    records = inputs.records
    run_concurrently(
        spark,
        lambda: jobs.publish_mapping(
            records, inputs.eligible, inputs.aliases, target_path, RUN_DATE
        ),
        lambda: manual_mappings.apply(inputs.table("manual_edits")),
    )
    mapping_table = jobs.MappingTable(spark, target_path)
    return publish_lookup(
        records, mapping_table, manual_mappings, new_scratch_path(spark, "lookup")
    )


def mapping_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each stage of a two-pass run for its audit trail."""
    inputs = Inputs(spark, data_dir)
    return two_pass.compute_run_counts(
        inputs.records, inputs.latest_load, inputs.aliases
    )


def record_address_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each carrier record with its mapped company and address."""
    inputs = Inputs(spark, data_dir)
    return two_pass.enrich_records(inputs.records, inputs.two_pass)


def address_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each carrier record to its registry address as of the date it was reported."""
    inputs = Inputs(spark, data_dir)
    matcher = two_pass.TwoPassMatcher(
        inputs.eligible_in_all_loads, inputs.aliases, ["snapshot_dt"]
    )
    return join_addresses_as_of(inputs.records, matcher, inputs.load_dates)


def mapping_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mapping for the previous snapshot, then merge in the latest changes."""
    inputs = Inputs(spark, data_dir)
    target_path = new_scratch_path(spark, "mapping")
    if len(inputs.load_dates) > 1:
        previous_date, latest_date = inputs.load_dates[-2:]
        previous_records = inputs.records.filter(utc_date("received_at") < latest_date)
        previous_snapshot = filter_by_snapshot_date(
            inputs.eligible_in_all_loads, previous_date
        )
        jobs.publish_mapping(
            previous_records,
            previous_snapshot,
            inputs.aliases,
            target_path,
            previous_date,
        )
    return jobs.merge_into_mapping(
        inputs.records, inputs.eligible, inputs.aliases, target_path, RUN_DATE
    )


def mapping_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the validity periods of each carrier name's mapped address."""
    inputs = Inputs(spark, data_dir)
    target_path = new_scratch_path(spark, "mapping_history")
    return jobs.store_mapping_history(
        inputs.records,
        inputs.eligible_in_all_loads,
        inputs.aliases,
        inputs.load_dates,
        target_path,
    )


def match_trigram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unmapped name to the company with the highest trigram similarity."""
    return extra_passes.match_by_trigrams(
        *_load_unmapped_and_companies(spark, data_dir)
    )


def match_typo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unmapped name to the closest company within an edit distance of two."""
    return extra_passes.match_by_typos(*_load_unmapped_and_companies(spark, data_dir))


def match_token_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unmapped name to the company with the highest IDF-weighted token overlap."""
    return extra_passes.match_by_rare_words(
        *_load_unmapped_and_companies(spark, data_dir)
    )


def approx_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair unequal source and registry keys with trigram similarity >= 0.6; LSH may miss a few."""
    inputs = Inputs(spark, data_dir)
    pairs = find_similar_keys_lsh(
        keys.distinct_keys(keys.source_names(inputs.records), "source_key"),
        keys.distinct_keys(keys.registry_names(inputs.eligible), "registry_key"),
        threshold=0.6,
    )
    return pairs.filter("left_key != right_key").toDF(
        "source_key", "registry_key", "similarity"
    )


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unmapped names with the highest record counts, to prioritize fixes."""
    inputs = Inputs(spark, data_dir)
    return find_frequent_names(
        inputs.two_pass.unmatched(keys.record_counts(inputs.records))
    )


def _load_unmapped_and_companies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    unmapped = keys.source_names(inputs.two_pass.unmatched(inputs.names))
    return materialize(unmapped), keys.registry_names(inputs.eligible)
