"""Command-line interface. Each command prints its result and exits with status 1 if the job or its checks fail."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.ingest.landing import take_inventory
from tallyhouse.ingest.load import LoadError, load_extracts
from tallyhouse.ingest.parts import load_parts
from tallyhouse.ingest.typing_report import build_staging
from tallyhouse.ingest.validation import validate_load
from tallyhouse.ledger.close import run_month_end_close
from tallyhouse.ledger.publishing import audited_ledger_publish
from tallyhouse.ledger.rebuild import MonthlyLedger
from tallyhouse.periods import Calendar
from tallyhouse.plans import catalog
from tallyhouse.plans.build import BuildError, build_warehouse
from tallyhouse.plans.warehouse import STAGING_TABLES, ValidationError, Warehouse
from tallyhouse.quality.agreement import run_assertions
from tallyhouse.quality.declarations import ERROR_EXPECTATIONS
from tallyhouse.quality.gate import GATE_VERDICT, SOURCE_QUALITY_GATE
from tallyhouse.quality.suite import run_suite
from tallyhouse.serving import dashboard, exports
from tallyhouse.serving.folders import list_superseded_exports
from tallyhouse.serving.sql_catalog import publish_catalog, register_warehouse
from tallyhouse.session import create_session
from tallyhouse.sources.extracts import ALLOCATIONS, EVENTS, EXTRACTS, INVOICES, LEDGER
from tallyhouse.sources.scratch import temporary_scratch
from tallyhouse.sources.staging import MissingColumnError
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.balances import RunningBalances
from tallyhouse.streaming.event_intake import EventIntake
from tallyhouse.streaming.journal_monitor import JournalMonitor
from tallyhouse.streaming.settlement import InvoiceSettlement
from tallyhouse.streaming.subscription_state import SubscriptionStates

Command = Callable[[SparkSession, Namespace], DataFrame | None]

# Maps each stream name to its job class and input extracts.
STREAMS = {
    "events": (EventIntake, [EVENTS]),
    "settlement": (InvoiceSettlement, [INVOICES, ALLOCATIONS]),
    "journals": (JournalMonitor, [LEDGER]),
}
INCREMENTAL_TABLE_CLASSES = {
    "balances": RunningBalances,
    "subscriptions": SubscriptionStates,
    "ledger": MonthlyLedger,
}
EXTRACTS_BY_NAME = {extract.name: extract for extract in EXTRACTS}

OPTIONS = {
    "--landing": {"required": True, "help": "folder tree of CSV extracts"},
    "--source": {
        "required": True,
        "help": "folder of raw tables, or of <extract>.parquet files",
    },
    "--target": {"required": True, "help": "folder in which tables are published"},
    "--output": {"required": True, "help": "folder for the exported files"},
    "--built": {
        "metavar": "FOLDER",
        "help": "read the tables of this built warehouse instead of computing them",
    },
    "--continue-on-error": {
        "action": "store_true",
        "help": "load the other extracts after one fails",
    },
    "--single-line": {
        "nargs": "+",
        "default": (),
        "metavar": "TABLE",
        "help": "extracts whose files may be split",
    },
    "--training-half-years": {
        "type": int,
        "help": "how much history the prediction models learn from; by default all",
    },
    "--format": {"choices": [*exports.FORMATS, "both"], "default": "both"},
    "--run-id": {
        "default": "",
        "help": "name of the run; repeating it resumes after the last published table",
    },
    "--tables": {
        "nargs": "+",
        "type": catalog.named,
        "default": list(catalog.LAYER_BY_TABLE),
        "metavar": "NAME",
    },
    "--extract-date": {"type": date.fromisoformat, "default": Calendar.extract_date},
    "--cutover-month": {
        "type": date.fromisoformat,
        "default": Calendar.cutover_month,
        "help": "last closed month",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, as in '1 minute'; by default stop once caught up",
    },
    "--arrivals": {
        "required": True,
        "help": "folder in which each extract's files arrive in a subfolder of its name",
    },
    "--batch": {
        "required": True,
        "type": int,
        "help": "number of the batch that the source folder holds",
    },
    "--strict": {
        "action": "store_true",
        "help": "also refuse a table with a row that fails a required test",
    },
    "--buckets": {
        "type": int,
        "help": "of the billing facts; by default as many as a shuffle has tasks",
    },
    "extract": {"choices": EXTRACTS_BY_NAME},
    "statement": {"help": "SQL over the schemas silver and gold"},
    "table": {"type": catalog.named},
    "stream": {"choices": STREAMS},
    "into": {"choices": INCREMENTAL_TABLE_CLASSES},
}
DATE_OPTIONS = ("--extract-date", "--cutover-month")


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    half_years = getattr(options, "training_half_years", None)
    calendar = Calendar(
        options.extract_date,
        options.cutover_month.replace(day=1),
        training_half_years=half_years,
    )
    built_dir = getattr(options, "built", None)
    target_dir = getattr(options, "target", built_dir)
    warehouse = Warehouse(
        spark, options.source, target_dir, calendar, getattr(options, "run_id", "")
    )
    if built_dir:
        warehouse.attach([*STAGING_TABLES.values(), *catalog.LAYER_BY_TABLE])
    return warehouse


def inventory(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the extracts in the landing directory with their status."""
    return take_inventory(spark, options.landing)


def load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the extracts in the landing directory into raw tables."""
    return load_extracts(
        spark,
        options.landing,
        options.target,
        options.continue_on_error,
        options.single_line,
    )


def parts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load one extract from all part files under the landing directory, and list the files that did not pass."""
    extract = EXTRACTS_BY_NAME[options.extract]
    audit_df = load_parts(
        spark, options.landing, options.target, extract.raw_table, list(extract.columns)
    )
    return audit_df.filter("status <> 'PASS'").select("source_file", "status", "error")


def validate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate the raw tables against the latest load."""
    return validate_load(spark, options.landing, options.target)


def stage(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the extracts to typed staging tables and report parse failures."""
    return build_staging(spark, options.source, options.target)


def build(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build all dimensions, facts and marts, or only the selected tables and their dependencies."""
    return build_warehouse(
        _create_warehouse(spark, options),
        options.tables,
        ERROR_EXPECTATIONS if options.strict else None,
    )


def dictionary(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the warehouse for SQL users, with billing facts bucketed for joins, and publish its data dictionary."""
    return publish_catalog(_create_warehouse(spark, options), options.buckets)


def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a SQL statement against the staging tables and the tables of a built warehouse."""
    register_warehouse(Warehouse(spark, options.source, options.target))
    return spark.sql(options.statement)


def release(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the ledger months that pass their audit and reject the rest."""
    return audited_ledger_publish(spark, options.source, options.target).orderBy(
        "period"
    )


def publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compute, validate and publish one table or report, with its companion tables."""
    return _create_warehouse(spark, options).publish(
        options.table, *catalog.REPORTS.get(options.table, ())
    )


def close(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the month-end close from the subledgers."""
    return run_month_end_close(_create_warehouse(spark, options))


def test(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the data quality suite on a warehouse and list the tests that did not pass."""
    return (
        run_suite(_create_warehouse(spark, options))
        .filter("status <> 'PASS'")
        .orderBy("status", "table_name")
    )


def agree(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run cross-table reconciliation checks and list the months with mismatches."""
    return (
        run_assertions(_create_warehouse(spark, options))
        .filter("status <> 'PASS'")
        .orderBy("assertion", "period")
    )


def gate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the source quality gate for a release."""
    return _create_warehouse(spark, options).publish(SOURCE_QUALITY_GATE, GATE_VERDICT)


def export(spark: SparkSession, options: Namespace) -> DataFrame:
    """Export the dimensions and marts for reporting tools."""
    formats = exports.FORMATS if options.format == "both" else [options.format]
    tables_by_format = dict.fromkeys(formats, exports.REPORTING_TABLES)
    return exports.export_tables(
        _create_warehouse(spark, options), options.output, tables_by_format
    )


def refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh the dashboard's slice files."""
    return exports.refresh_slices(_create_warehouse(spark, options), options.output)


def pack(spark: SparkSession, options: Namespace) -> DataFrame:
    """Export the dashboard's datasets and publish precomputed results for all its queries."""
    return dashboard.build_query_pack(_create_warehouse(spark, options), options.output)


def follow(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on incoming files, resuming from its last checkpoint."""
    job_class, extracts = STREAMS[options.stream]
    input_dirs = (f"{options.arrivals}/{extract.name}" for extract in extracts)
    job_class(spark, options.target).start(
        *input_dirs, every=options.every
    ).awaitTermination()


def merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge one batch into an incremental table. Reapplying an already merged batch number is a no-op."""
    table = INCREMENTAL_TABLE_CLASSES[options.into](spark, options.target)
    table.apply(Warehouse(spark, options.source).frame(table.reads), options.batch)
    return table.current()


def superseded(spark: SparkSession, options: Namespace) -> None:
    """Print the directories of superseded table versions and exports, for use by a retention job."""
    store = TableStore(spark, options.target)
    version_paths = [
        path for table in store.tables() for path in store.superseded_paths(table)
    ]
    for path in [*version_paths, *list_superseded_exports(spark, options.target)]:
        print(path)


COMMANDS: dict[Command, Sequence[str]] = {
    inventory: ["--landing"],
    load: ["--landing", "--target", "--continue-on-error", "--single-line"],
    parts: ["extract", "--landing", "--target"],
    validate: ["--landing", "--target"],
    stage: ["--source", "--target"],
    build: ["--source", "--target", "--tables", "--run-id", "--strict", *DATE_OPTIONS],
    dictionary: ["--source", "--target", "--buckets", *DATE_OPTIONS],
    sql: ["statement", "--source", "--target"],
    release: ["--source", "--target"],
    publish: ["table", "--source", "--target", "--training-half-years", *DATE_OPTIONS],
    close: ["--source", "--target", "--run-id", *DATE_OPTIONS],
    test: ["--source", "--target", *DATE_OPTIONS],
    agree: ["--source", "--target", *DATE_OPTIONS],
    gate: ["--source", "--target", *DATE_OPTIONS],
    export: ["--source", "--built", "--output", "--format", *DATE_OPTIONS],
    refresh: ["--source", "--built", "--output", *DATE_OPTIONS],
    pack: ["--source", "--built", "--output", *DATE_OPTIONS],
    follow: ["stream", "--arrivals", "--target", "--every"],
    merge: ["into", "--source", "--target", "--batch"],
    superseded: ["--target"],
}

# Commands that return check results. Any failed check makes the command exit with status 1.
VALIDATION_COMMANDS = (inventory, parts, validate, release, test, agree, gate)


def parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=100, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True)
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv)


def run(spark: SparkSession, options: Namespace) -> int:
    try:
        result = options.command(spark, options)
    except (
        BuildError,
        LoadError,
        ValidationError,
        MissingColumnError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(options.rows, truncate=60)
    return int(
        options.command in VALIDATION_COMMANDS
        and not result.filter("status IN ('FAIL', 'REFUSED')").isEmpty()
    )


def main(argv: Sequence[str] | None = None) -> int:
    options = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = create_session()
    with temporary_scratch(spark):
        return run(spark, options)
