"""Command-line interface with one subcommand per job. Failures are logged and exit with code 1."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from namesake.functions.dates import DateReader, make_free_text_date_reader, parse_date
from namesake.functions.scores import DEFAULT_SCORING, Scoring
from namesake.functions.urls import WORKBOOK_NAME
from namesake.inputs import Inputs
from namesake.jobs import archive, cascade, daily, database, mapping, registry, rules
from namesake.jobs.manual import ManualMappings, publish_lookup
from namesake.learning.classifiers import MatchModel, rank_for_review
from namesake.operators.cascade import Cascade
from namesake.operators.keys import Stopwords, record_counts, registry_names
from namesake.operators.registry import CATEGORY
from namesake.plans.staging import materialize
from namesake.queries.catalog import QUERIES
from namesake.session import build_session
from namesake.sources.database import Database
from namesake.sources.files import read_workbook_folder
from namesake.sources.stores import VersionedTable
from namesake.sources.workbooks import ALL_FORMATS
from namesake.streaming.downloads import MissingDownloadMonitor
from namesake.streaming.manual import ManualEditJob
from namesake.streaming.records import MatchRateMonitor, NameTracker, RecordEnricher
from namesake.streaming.registry import LatestListingsJob, WorkbookLoader
from namesake.streaming.review import ReviewFeeder

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]

_CLI_ARGUMENTS = {
    "name": dict(choices=QUERIES, metavar="name", help="a query that `list` shows"),
    "--data": dict(required=True, help="folder of the input tables"),
    "--target": dict(
        required=True, help="folder of the table or tables that the job keeps"
    ),
    "--output": dict(
        help="new folder for the result; without it, the first rows are shown"
    ),
    "--archive": dict(required=True, help="folder of the archive of raw downloads"),
    "--quarantine": dict(required=True, help="folder for rejected input"),
    "--rules": dict(required=True, help="folder of the stopword and override tables"),
    "--files": dict(required=True, help="folder of workbook files"),
    "--registry": dict(
        help="a loaded registry, whose newest date replaces registry_rows"
    ),
    "--mapping": dict(required=True, help="folder of a published mapping table"),
    "--manual": dict(required=True, help="folder of the hand-kept mapping table"),
    "--cascade": dict(required=True, help="folder that `match` wrote"),
    "--model": dict(required=True, help="folder that `train` wrote"),
    "--add": dict(nargs="+", default=(), metavar="TERM", help="stopwords to add"),
    "--remove": dict(nargs="+", default=(), metavar="TERM", help="stopwords to remove"),
    "--run-date": dict(
        type=date.fromisoformat, help="YYYY-MM-DD; today in UTC by default"
    ),
    "--dates": dict(
        type=date.fromisoformat, nargs="+", required=True, help="YYYY-MM-DD"
    ),
    "--reload": dict(
        type=date.fromisoformat, nargs="+", default=(), help="finished dates to redo"
    ),
    "--formats": dict(
        choices=ALL_FORMATS, nargs="+", default=ALL_FORMATS, help="both by default"
    ),
    "--free-dates": dict(action="store_true", help="read a list's date in any wording"),
    "--link": dict(
        default=WORKBOOK_NAME, help="text of the workbook's link (%(default)s)"
    ),
    "--category": dict(
        default=CATEGORY, help="company type to match against (%(default)s)"
    ),
    "--threshold": dict(
        type=float, default=DEFAULT_SCORING.threshold, help="least score accepted"
    ),
    "--url": dict(required=True, help="JDBC url"),
    "--properties": dict(
        type=Path, help="JSON file of JDBC properties, such as the login"
    ),
    "--table": dict(required=True, help="database table"),
    "--text-type": dict(
        default="VARCHAR", help="type of text columns, such as NVARCHAR"
    ),
    "--source-url": dict(help="JDBC url of the names, if it is not --url"),
    "--source-properties": dict(
        type=Path, help="JSON file of JDBC properties for --source-url"
    ),
    "--source-table": dict(required=True, help="database table of the names"),
    "--column": dict(default="source_name", help="column of the names (%(default)s)"),
    "--split-by": dict(help="integer column by which to read in parallel"),
    "--inbox": dict(required=True, help="folder in which Parquet files land"),
    "--interval": dict(
        help="such as '1 minute'; without it, stop after the files that are there"
    ),
}
_MATCHING_OPTIONS = ("--data", "--registry", "--category")
_DATABASE_OPTIONS = ("--url", "--properties", "--table", "--text-type")
_NAME_SOURCE_OPTIONS = (
    "--source-url",
    "--source-properties",
    "--source-table",
    "--column",
    "--split-by",
)
_WORKBOOK_OPTIONS = ("--formats", "--free-dates")
_STREAM_OPTIONS = ("--inbox", "--target", "--interval")
_COMMANDS: dict[Command, Sequence[str]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query_fn in QUERIES.items():
            print(f"{name:28} {query_fn.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("namesake").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except Exception:
        log.exception("The run failed.")
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "namesake", description="Clean a registry and match names to it."
    )
    today = datetime.now(timezone.utc).date()
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Show the ready-made queries.").set_defaults(
        command=None
    )
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in options:
            subparser.add_argument(option, **_CLI_ARGUMENTS[option])
        subparser.set_defaults(command=command, run_date=today, category=CATEGORY)
    return parser


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = options
        return command

    return register


@_register_command("name", "--data", "--output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    _write_or_show(QUERIES[args.name](spark, args.data), args.output)


@_register_command(
    "--data", "--archive", "--target", "--output", *_WORKBOOK_OPTIONS, "--link"
)
def daily_load(spark: SparkSession, args: Namespace) -> None:
    """Archive and load the workbook linked from each listing page, and report per-page status."""
    pages, downloads = map(
        Inputs(spark, args.data).table, ("listing_pages", "workbook_files")
    )
    report = registry.daily_load(
        pages,
        downloads,
        args.archive,
        args.target,
        args.formats,
        args.link,
        _get_date_reader(args),
    )
    _write_or_show(report, args.output)


@_register_command("--files", "--target", "--quarantine", *_WORKBOOK_OPTIONS)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of workbook files into the date-partitioned registry."""
    downloads = read_workbook_folder(spark, args.files)
    date_reader = _get_date_reader(args)
    registry.ingest_workbooks(
        downloads, args.target, args.quarantine, args.formats, date_reader
    )


@_register_command("--archive", "--dates", "--target")
def export_archive(spark: SparkSession, args: Namespace) -> None:
    """Export archived downloads as files with date-stamped names."""
    table = archive.archive_table(spark, args.archive)
    log.info("Wrote %d files.", archive.export_archive(table, args.dates, args.target))


@_register_command("--data", "--target", "--reload")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a cleaned registry snapshot for each load date that is missing one."""
    registry.backfill_snapshots(
        Inputs(spark, args.data).raw_registry, args.target, reload=args.reload
    )


@_register_command("--data", "--target", "--reload")
def history(spark: SparkSession, args: Namespace) -> None:
    """Update each insurer's history from the registry loads."""
    registry.update_history(
        Inputs(spark, args.data).raw_registry, args.target, args.reload
    )


@_register_command("--data", "--target", "--category")
def audit(spark: SparkSession, args: Namespace) -> None:
    """Write one audit row per publisher and load, including any alert."""
    inputs = Inputs(spark, args.data)
    registry.record_load_audit(
        inputs.raw_registry, inputs.records, args.target, args.category
    )


@_register_command(*_MATCHING_OPTIONS, "--target", "--run-date")
def map_names(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the name-to-address table, matching by exact name and then by key."""
    inputs = _load_matching_inputs(spark, args)
    mapping.publish_mapping(
        inputs.records, inputs.eligible, inputs.aliases, args.target, args.run_date
    )


@_register_command(
    "--data",
    "--archive",
    "--quarantine",
    "--target",
    "--run-date",
    "--formats",
    "--category",
)
def map_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the name-to-address table from the raw downloads."""
    inputs = Inputs(spark, args.data)
    mapping.publish_mapping_from_workbooks(
        inputs.table("workbook_files"),
        inputs.records,
        inputs.aliases,
        archive_folder=args.archive,
        quarantine=args.quarantine,
        target=args.target,
        run_date=args.run_date,
        formats=args.formats,
        category=args.category,
    )


@_register_command(*_MATCHING_OPTIONS, "--target", "--run-date")
def merge_mapping(spark: SparkSession, args: Namespace) -> None:
    """Merge today's matches into the published mapping, keeping the dates of unchanged rows."""
    inputs = _load_matching_inputs(spark, args)
    mapping.merge_into_mapping(
        inputs.records, inputs.eligible, inputs.aliases, args.target, args.run_date
    )


@_register_command(
    "--data",
    "--archive",
    "--quarantine",
    "--run-date",
    "--link",
    "--category",
    *_DATABASE_OPTIONS,
    *_NAME_SOURCE_OPTIONS,
)
def daily_run(spark: SparkSession, args: Namespace) -> None:
    """Build the database mapping table from listing pages and a source database of names."""
    inputs = Inputs(spark, args.data)
    target_db = _get_database(spark, args)
    source_db = target_db
    if args.source_url:
        source_db = Database(
            spark, args.source_url, _load_properties(args.source_properties)
        )
    daily.run_daily_mapping(
        inputs.table("listing_pages"),
        inputs.table("workbook_files"),
        inputs.aliases,
        daily.NameSource(source_db, args.source_table, args.column, args.split_by),
        table=args.table,
        archive_folder=args.archive,
        quarantine=args.quarantine,
        run_date=args.run_date,
        target=target_db,
        category=args.category,
        workbook_name=args.link,
    )


@_register_command("--data", "--mapping", "--manual", "--target")
def form_lookup(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the form lookup table; manual mappings take precedence over published ones."""
    manual_mappings = ManualMappings(spark, args.manual)
    if not manual_mappings.exists():
        raise FileNotFoundError(f"No hand-kept table is stored in {args.manual}.")
    publish_lookup(
        Inputs(spark, args.data).records,
        _get_published_mapping(spark, args),
        manual_mappings,
        args.target,
    )


@_register_command(*_MATCHING_OPTIONS, "--rules", "--target", "--threshold")
def match(spark: SparkSession, args: Namespace) -> None:
    """Run the scored matching cascade and write its matches and review queue."""
    inputs = _load_matching_inputs(spark, args)
    cascade.run_cascade(
        inputs.records,
        inputs.strictly_eligible,
        rules_folder=args.rules,
        output_folder=args.target,
        scoring=Scoring(threshold=args.threshold),
        initial_stop_terms=inputs.optional_table("stop_terms"),
        initial_overrides=inputs.optional_table("name_overrides"),
    )


@_register_command("--mapping", "--quarantine", *_DATABASE_OPTIONS)
def publish_database(spark: SparkSession, args: Namespace) -> None:
    """Recreate a database table from a published mapping."""
    mapping_df = _get_published_mapping(spark, args).read()
    database.publish_to_database(
        mapping_df, args.table, args.quarantine, _get_database(spark, args)
    )


@_register_command("--data", "--registry", "--run-date", *_DATABASE_OPTIONS)
def publish_registry(spark: SparkSession, args: Namespace) -> None:
    """Recreate a database table, suffixed with the run date, from the latest cleaned load."""
    latest_df = _load_matching_inputs(spark, args).latest_load
    database.publish_registry_to_database(
        latest_df, args.table, args.run_date, _get_database(spark, args)
    )


@_register_command(*_DATABASE_OPTIONS, "--column", "--split-by", "--output")
def extract_names(spark: SparkSession, args: Namespace) -> None:
    """Extract the distinct carrier names from a database table."""
    names = database.extract_names(
        _get_database(spark, args), args.table, args.column, args.split_by
    )
    _write_or_show(names, args.output)


@_register_command("--data", "--rules", "--quarantine")
def load_overrides(spark: SparkSession, args: Namespace) -> None:
    """Insert valid override requests into the override table."""
    inputs = Inputs(spark, args.data)
    requests = inputs.table("override_requests")
    table = _overrides(inputs, args)
    rules.load_override_requests(
        requests, table, args.quarantine, datetime.now(timezone.utc)
    )


@_register_command("--data", "--rules")
def apply_verdicts(spark: SparkSession, args: Namespace) -> None:
    """Upsert confirmed matches into the override table."""
    inputs = Inputs(spark, args.data)
    labels = inputs.table("review_labels")
    rules.upsert_verdicts(labels, _overrides(inputs, args), _stopwords(inputs, args))


@_register_command("--data", "--rules", "--add", "--remove")
def edit_stopwords(spark: SparkSession, args: Namespace) -> None:
    """Add or remove name suffixes ignored during matching; run rekey-overrides afterwards."""
    table = rules.stopword_table(spark, args.rules)
    table.ensure(Inputs(spark, args.data).optional_table("stop_terms"))
    rules.edit_stopwords(table, args.add, args.remove)


@_register_command("--data", "--rules", "--output")
def rekey_overrides(spark: SparkSession, args: Namespace) -> None:
    """Recompute override keys using the current stopwords."""
    inputs = Inputs(spark, args.data)
    _overrides(inputs, args)
    _write_or_show(
        rules.rekey_overrides(spark, args.rules, _stopwords(inputs, args)), args.output
    )


@_register_command("--data", "--target")
def edit_manual(spark: SparkSession, args: Namespace) -> None:
    """Apply a change log of inserts, updates and deletes to the manual mapping table."""
    inputs = Inputs(spark, args.data)
    table = ManualMappings(spark, args.target, inputs.optional_table("manual_mappings"))
    table.apply(inputs.table("manual_edits"))


@_register_command("--data", "--target")
def train(spark: SparkSession, args: Namespace) -> None:
    """Train the match model on all review labels and save it."""
    MatchModel.train(Inputs(spark, args.data).table("review_labels"), args.target)


@_register_command("--data", "--rules", "--cascade", "--model", "--output")
def rank_review(spark: SparkSession, args: Namespace) -> None:
    """Rank a stored review queue for active learning using a saved match model."""
    inputs = Inputs(spark, args.data)
    review_table = cascade.review_table(spark, args.cascade)
    if not review_table.exists():
        raise FileNotFoundError(f"No review queue is stored in {args.cascade}.")
    keyed_df = _stopwords(inputs, args).with_key(
        review_table.read(), "source_name", "source_key"
    )
    queue_df = keyed_df.drop("method").join(
        record_counts(inputs.records), "source_name"
    )
    _write_or_show(rank_for_review(queue_df, MatchModel.load(args.model)), args.output)


@_register_command(*_STREAM_OPTIONS, *_WORKBOOK_OPTIONS)
def stream_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Load downloads into the registry as they arrive."""
    job = WorkbookLoader(
        spark, args.inbox, args.target, args.formats, _get_date_reader(args)
    )
    job.run(args.interval)


@_register_command(*_STREAM_OPTIONS)
def stream_listings(spark: SparkSession, args: Namespace) -> None:
    """Track each insurer's latest address as registry rows arrive."""
    LatestListingsJob(spark, args.inbox, args.target).run(args.interval)


@_register_command(*_STREAM_OPTIONS)
def stream_downloads(spark: SparkSession, args: Namespace) -> None:
    """Maintain alerts for listing pages whose workbook was not downloaded."""
    MissingDownloadMonitor(spark, args.inbox, args.target).run(args.interval)


@_register_command(*_STREAM_OPTIONS)
def stream_names(spark: SparkSession, args: Namespace) -> None:
    """Track distinct carrier names as records arrive."""
    NameTracker(spark, args.inbox, args.target).run(args.interval)


@_register_command(*_STREAM_OPTIONS, *_MATCHING_OPTIONS)
def stream_addresses(spark: SparkSession, args: Namespace) -> None:
    """Enrich incoming records with addresses."""
    matcher = _load_matching_inputs(spark, args).two_pass
    RecordEnricher(spark, args.inbox, args.target, matcher).run(args.interval)


@_register_command(*_STREAM_OPTIONS, *_MATCHING_OPTIONS)
def stream_match_rate(spark: SparkSession, args: Namespace) -> None:
    """Track the daily record match rate per office."""
    matcher = _load_matching_inputs(spark, args).two_pass
    MatchRateMonitor(spark, args.inbox, args.target, matcher).run(args.interval)


@_register_command(*_STREAM_OPTIONS, *_MATCHING_OPTIONS, "--rules", "--threshold")
def stream_review(spark: SparkSession, args: Namespace) -> None:
    """Update matches and the review queue as records arrive and overrides change."""
    inputs = _load_matching_inputs(spark, args)
    stopwords = _stopwords(inputs, args)
    overrides = _overrides(inputs, args)
    companies = materialize(registry_names(inputs.strictly_eligible, stopwords))
    matcher = Cascade(companies, Scoring(threshold=args.threshold))
    ReviewFeeder(spark, args.inbox, args.target, matcher, stopwords, overrides).run(
        args.interval
    )


@_register_command(*_STREAM_OPTIONS, "--data")
def stream_edits(spark: SparkSession, args: Namespace) -> None:
    """Apply edits to the manual mapping table as they arrive."""
    initial_mappings = Inputs(spark, args.data).optional_table("manual_mappings")
    ManualEditJob(spark, args.inbox, args.target, initial_mappings).run(args.interval)


def _load_matching_inputs(spark: SparkSession, args: Namespace) -> Inputs:
    if not args.registry:
        return Inputs(spark, args.data, args.category)
    table = registry.registry_table(spark, args.registry)
    if not (dates := table.folders()):
        raise FileNotFoundError(f"No registry is loaded in {args.registry}.")
    return Inputs(spark, args.data, args.category, table.read([max(dates)]))


def _stopwords(inputs: Inputs, args: Namespace) -> Stopwords:
    return rules.load_stopwords(
        inputs.spark, args.rules, inputs.optional_table("stop_terms")
    )


def _overrides(inputs: Inputs, args: Namespace) -> VersionedTable:
    """Return the override table, seeding it from the `name_overrides` input on first use."""
    table = rules.override_table(inputs.spark, args.rules)
    table.ensure(inputs.optional_table("name_overrides"))
    return table


def _get_published_mapping(
    spark: SparkSession, args: Namespace
) -> mapping.MappingTable:
    table = mapping.MappingTable(spark, args.mapping)
    if not table.exists():
        raise FileNotFoundError(f"No mapping is published in {args.mapping}.")
    return table


def _get_date_reader(args: Namespace) -> DateReader:
    return make_free_text_date_reader(args.run_date) if args.free_dates else parse_date


def _get_database(spark: SparkSession, args: Namespace) -> Database:
    return Database(
        spark, args.url, _load_properties(args.properties), text_type=args.text_type
    )


def _load_properties(path: Path | None) -> dict[str, str]:
    return json.loads(path.read_text()) if path else {}


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)
