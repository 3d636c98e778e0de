"""Load, validate, back up and report on hiring records with Apache Spark."""

import inspect
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirehouse.errors import HirehouseError
from hirehouse.operators import charts, load, pushdown, reports
from hirehouse.operators.backups import BackupManager
from hirehouse.operators.ingest import Ingestion
from hirehouse.operators.recovery import create_consistent_reader
from hirehouse.operators.validate import MAX_BATCH_RECORDS, is_accepted
from hirehouse.plans.registry import discover_plans
from hirehouse.schemas import (
    DEPARTMENTS,
    HIRES,
    JOBS,
    read_schema_folder,
    get_table_schema,
)
from hirehouse.sources import files
from hirehouse.sources.extracts import Extracts
from hirehouse.sources.jdbc import DEFAULT_CONNECTIONS, Database
from hirehouse.sources.ledger import Ledger
from hirehouse.sources.local_rows import create_local_df
from hirehouse.sources.parquet import ParquetStore
from hirehouse.sources.requests import REQUEST_FORMATS, read_requests
from hirehouse.sources.tables import Store
from hirehouse.streaming.ingest import start_ingest
from hirehouse.streaming.runner import StreamRunner

Command = Callable[[SparkSession, Namespace], DataFrame | None]

SCHEMAS_HELP = "folder of schema_<table>.json files"

# Maps each report name to its function and input tables.
REPORTS = {
    "quarterly": (reports.quarterly, (HIRES, DEPARTMENTS, JOBS)),
    "quarterly-wide": (reports.quarterly_wide, (HIRES, DEPARTMENTS, JOBS)),
    "above-average": (reports.departments_above_average, (HIRES, DEPARTMENTS)),
    "year-over-year": (reports.year_over_year, (HIRES, DEPARTMENTS)),
    "matrix": (charts.quarter_matrix, (HIRES, DEPARTMENTS, JOBS)),
    "stacked": (charts.stacked_series, (HIRES, DEPARTMENTS, JOBS)),
    "shares": (charts.department_shares, (HIRES, DEPARTMENTS)),
}
# With a JDBC store, these reports push the join down to the database.
DATABASE_REPORTS = {
    "quarterly": pushdown.quarterly,
    "above-average": pushdown.departments_above_average,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    # Spark's default timestamp encoding has no statistics, so year filters could not skip any data.
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    try:
        _output_result(args.command(spark, args), args)
    except HirehouseError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _migrate_tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load <table>.csv into the hires, departments and jobs tables."""
    return load.migrate(spark, args.schemas, args.csv_folder, _store(spark, args))


def _load_extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load one CSV extract into a table; without --schemas, all columns are strings."""
    schema = _schema(spark, args) if args.schemas else None
    table = _store(spark, args).table(args.table)
    summary = load.load_extract(Extracts(spark, args.path), table, schema)
    return create_local_df(spark, [summary], load.LOAD_SUMMARY)


def _load_new_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally load files not yet recorded in <table>_files; safe to rerun."""
    store = _store(spark, args)
    ledger = Ledger(store.table(f"{args.table}_files"), store.table(args.table))
    load.load_new_files(
        Extracts(spark, args.path), _schema(spark, args), ledger, args.max_files
    )
    return load.loaded_files(ledger)


def _quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load one CSV extract, writing invalid lines to <table>_quarantine."""
    store = _store(spark, args)
    lines = load.numbered_lines(Extracts(spark, args.path))
    quarantine = store.table(f"{args.table}_quarantine")
    load.load_with_quarantine(
        lines, _schema(spark, args), store.table(args.table), quarantine
    )
    return quarantine.read()


def _ingest_batches(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate posted batches, append the accepted ones, and report each batch's status."""
    requests = read_requests(spark.read, args.path, args.format)
    return (
        _create_ingestion(spark, args)
        .run(requests, args.token)
        .orderBy(is_accepted(), "batch_id")
    )


def _watch_folder(spark: SparkSession, args: Namespace) -> None:
    """Ingest the batches that arrive in a folder, each exactly once."""
    requests = read_requests(
        files.create_stream_reader(spark, args.trigger_bytes), args.path, args.format
    )
    runner = StreamRunner(args.checkpoint, args.interval)
    start_ingest(requests, _create_ingestion(spark, args), runner).awaitTermination()


def _backup(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the declared tables as Avro; fails at the end if any backup failed."""
    store = _store(spark, args)
    read_table = (
        create_consistent_reader(store)
        if isinstance(store, ParquetStore)
        else store.read
    )
    _output_run_report(
        _create_backup_manager(spark, args).back_up_all(
            read_table, only=args.tables or None
        ),
        args,
    )


def _list_snapshots(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a table's snapshots, oldest first."""
    manager = _create_backup_manager(spark, args)
    if args.adopt:
        manager.adopt(args.table)
    return create_local_df(
        spark, zip(manager.snapshot_ids(args.table)), "snapshot_id string"
    )


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table with the contents of a snapshot."""
    _create_backup_manager(spark, args).restore(
        _store(spark, args).table(args.table), args.snapshot_id
    )


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Restore every declared table from its latest snapshot; fails at the end if any has none."""
    manager = _create_backup_manager(spark, args)
    for table in manager.tables:
        manager.adopt(table)
    _output_run_report(manager.restore_all(_store(spark, args)), args)


def _compute_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute a hiring report or chart series for a year."""
    report_fn, tables = REPORTS[args.report]
    store = _store(spark, args)
    if isinstance(store, Database) and args.report in DATABASE_REPORTS:
        return DATABASE_REPORTS[args.report](*map(store.table, tables), args.year)
    return report_fn(*map(store.read, tables), args.year)


def _list_jobs(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the jobs available to the run command."""
    jobs = [
        (name, inspect.getdoc(plan).splitlines()[0])
        for name, plan in discover_plans().items()
    ]
    return create_local_df(spark, jobs, "job string, purpose string")


def _run_job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a job over a dataset folder without modifying it."""
    return discover_plans()[args.job](spark, args.data_dir)


def _store(spark: SparkSession, args: Namespace) -> Store:
    if not args.store.startswith("jdbc:"):
        return ParquetStore(spark, args.store)
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return Database(spark, args.store, properties, args.connections)


def _schema(spark: SparkSession, args: Namespace) -> StructType:
    return get_table_schema(read_schema_folder(spark, args.schemas), args.table)


def _create_ingestion(spark: SparkSession, args: Namespace) -> Ingestion:
    schemas = read_schema_folder(spark, args.schemas)
    return Ingestion(
        schemas, _store(spark, args), strict=args.strict, max_records=args.max_records
    )


def _create_backup_manager(spark: SparkSession, args: Namespace) -> BackupManager:
    return BackupManager(spark, args.backups, read_schema_folder(spark, args.schemas))


def _output_result(result_df: DataFrame | None, args: Namespace) -> None:
    if result_df is None:
        return
    if args.output:
        result_df.write.save(args.output, args.output_format)
    else:
        result_df.show(args.show, truncate=False)


def _output_run_report(report_df: DataFrame, args: Namespace) -> None:
    _output_result(report_df, args)
    if failed_count := report_df.filter(F.col("error").isNotNull()).count():
        raise HirehouseError(f"{failed_count} table(s) failed")


def _build_parser() -> ArgumentParser:
    parent_parsers = (ArgumentParser(add_help=False) for _ in range(6))
    output, store, schemas, backups, extract, ingest = parent_parsers
    output.add_argument("--output", help="write the whole result into this new folder")
    output.add_argument(
        "--output-format", default="parquet", choices=["parquet", "json"]
    )
    output.add_argument(
        "--show", type=int, default=100, help="rows to print without --output"
    )
    store.add_argument(
        "--store", required=True, help="folder of Parquet tables, or a JDBC URL"
    )
    store.add_argument(
        "--jdbc-properties", type=Path, help="JSON file with the login and options"
    )
    store.add_argument("--connections", type=int, default=DEFAULT_CONNECTIONS)
    schemas.add_argument("--schemas", required=True, help=SCHEMAS_HELP)
    backups.add_argument(
        "--backups", required=True, help="folder that holds the snapshots"
    )
    extract.add_argument("table")
    extract.add_argument("path", help="a CSV file or a folder of them")
    ingest.add_argument("path", help="files of requests")
    ingest.add_argument("--format", default="parquet", choices=REQUEST_FORMATS)
    ingest.add_argument(
        "--strict", action="store_true", help="let no null into a required column"
    )
    ingest.add_argument("--max-records", type=int, default=MAX_BATCH_RECORDS)

    parser = ArgumentParser(prog="hirehouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        doc = handler.__doc__
        subparser = commands.add_parser(
            name, help=doc, description=doc, parents=[*parents, output]
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("migrate", _migrate_tables, store, schemas).add_argument("csv_folder")
    add_command("load", _load_extract, store, extract).add_argument(
        "--schemas", help=SCHEMAS_HELP
    )
    add_command("quarantine", _quarantine, store, schemas, extract)

    command = add_command("load-new", _load_new_files, store, schemas, extract)
    command.add_argument(
        "--max-files", type=int, help="leave further files for the next run"
    )

    command = add_command("ingest", _ingest_batches, store, schemas, ingest)
    command.add_argument(
        "--token", help="name of this run; repeating it appends nothing twice"
    )

    command = add_command("watch", _watch_folder, store, schemas, ingest)
    command.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    command.add_argument(
        "--interval", help='such as "1 minute"; without it, stop when idle'
    )
    command.add_argument(
        "--trigger-bytes",
        type=int,
        default=files.TRIGGER_BYTES,
        help="input per micro-batch",
    )

    add_command("backup", _backup, store, schemas, backups).add_argument(
        "tables", nargs="*"
    )

    command = add_command("snapshots", _list_snapshots, schemas, backups)
    command.add_argument("table")
    command.add_argument(
        "--adopt", action="store_true", help="first catalog unlisted folders"
    )

    command = add_command("restore", _restore, store, schemas, backups)
    command.add_argument("table")
    command.add_argument("snapshot_id")

    add_command("recover", _recover, store, schemas, backups)

    command = add_command("report", _compute_report, store)
    command.add_argument("report", choices=REPORTS)
    command.add_argument("--year", type=int, default=reports.DEFAULT_YEAR)

    add_command("jobs", _list_jobs)

    command = add_command("run", _run_job)
    command.add_argument("job", choices=discover_plans(), metavar="job")
    command.add_argument("data_dir", help="folder with one <table>.parquet per table")
    return parser
