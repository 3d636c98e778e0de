"""Jobs that create, restore and audit backups."""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirehouse.errors import UnknownSnapshotError
from hirehouse.functions.snapshot_ids import format_snapshot_id
from hirehouse.operators import backup_listing, history, recovery
from hirehouse.operators.incremental import IncrementalBackup
from hirehouse.operators.validate import extract_accepted_hires
from hirehouse.plans.dataset import Dataset
from hirehouse.plans.workspace import Workspace
from hirehouse.schemas import HIRE_SCHEMA, HIRES
from hirehouse.sources.local_rows import create_local_df

log = logging.getLogger(__name__)

BACKUP_TIME = datetime(2023, 1, 2, 3, 4, 5, tzinfo=UTC)
DRILL_START = datetime(2023, 1, 1, tzinfo=UTC)
RECOVERY_TARGET = datetime(2022, 7, 1, tzinfo=UTC)
YEAR_END_SNAPSHOT = "20220101T020000Z"
DRILL_REPORT = "step int, status string, table_rows bigint, snapshots string"


def backup_table(
    spark: SparkSession, data_dir: str, at: datetime = BACKUP_TIME
) -> DataFrame:
    """Write an Avro snapshot of the hires table and read it back."""
    backups = Workspace(spark).backups()
    snapshot_id = format_snapshot_id(at)
    backups.save(HIRES, snapshot_id, Dataset(spark, data_dir).hires())
    return backups.read(HIRES, snapshot_id).select(
        F.lit(snapshot_id).alias("snapshot_id"), "*"
    )


def backup_all_tables(
    spark: SparkSession, data_dir: str, at: datetime = BACKUP_TIME
) -> DataFrame:
    """Snapshot every declared table, reporting success or failure for each."""
    dataset = Dataset(spark, data_dir)
    return (
        Workspace(spark)
        .backups(dataset.schemas())
        .back_up_all(dataset.stored_table, at)
    )


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all existing hire snapshots into a new backup store and return its catalog."""
    backups = Workspace(spark).backups()
    backups.save_history(HIRES, Dataset(spark, data_dir).history())
    return backups.catalog().drop("data_files").orderBy("table_name", "snapshot_id")


def restore_snapshot(
    spark: SparkSession, data_dir: str, snapshot_id: str = YEAR_END_SNAPSHOT
) -> DataFrame:
    """Roll a copy of the hires table back to a snapshot. An unknown id leaves it unchanged."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    table = workspace.working_copy(HIRES, dataset.hires())
    backups = workspace.backups()
    snapshot_rows = history.rows_of_snapshot(dataset.history(), snapshot_id)
    if not snapshot_rows.isEmpty():
        backups.save(HIRES, snapshot_id, snapshot_rows)
    try:
        backups.restore(table, snapshot_id)
    except UnknownSnapshotError as exc:
        log.warning("restore refused: %s", exc)
    return table.read()


def backup_restore_cycle(
    spark: SparkSession, data_dir: str, start: datetime = DRILL_START
) -> DataFrame:
    """Run a recovery drill on a copy of the hires, reporting table and catalog state per step.

    The steps are: back up, ingest, back up again, roll back, try to restore a nonexistent
    snapshot, and roll forward.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    table = workspace.working_copy(HIRES, dataset.hires())
    backups = workspace.backups()
    first_ts, second_ts, unknown_ts = (
        start + timedelta(days=days) for days in range(3)
    )
    steps = (
        lambda: backups.back_up(table, first_ts),
        lambda: table.append(extract_accepted_hires(dataset.requests())),
        lambda: backups.back_up(table, second_ts),
        lambda: backups.restore(table, format_snapshot_id(first_ts)),
        lambda: backups.restore(table, format_snapshot_id(unknown_ts)),
        lambda: backups.restore(table, format_snapshot_id(second_ts)),
    )
    report = []
    for step_no, step in enumerate(steps, start=1):
        try:
            step()
            status = "success"
        except UnknownSnapshotError:
            status = "error"
        report.append(
            (
                step_no,
                status,
                table.read().count(),
                ",".join(backups.snapshot_ids(HIRES)),
            )
        )
    return create_local_df(spark, report, DRILL_REPORT)


def restore_and_replay(
    spark: SparkSession, data_dir: str, target: datetime = RECOVERY_TARGET
) -> DataFrame:
    """Recover the hires to a point in time: restore the preceding snapshot, then replay batches."""
    dataset = Dataset(spark, data_dir)
    table = Workspace(spark).table(HIRES)
    recovery.recover_to(
        table, HIRE_SCHEMA, dataset.history(), dataset.requests(), target
    )
    return table.read()


def restore_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hires that restoring the latest snapshot would remove or recover."""
    dataset = Dataset(spark, data_dir)
    snapshots = dataset.history()
    latest_snapshot = history.rows_of_snapshot(
        snapshots, history.newest_snapshot_id(snapshots)
    )
    return recovery.preview_restore(dataset.hires(), latest_snapshot)


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees inserted, deleted and updated between consecutive snapshots."""
    return history.change_feed(Dataset(spark, data_dir).history())


def snapshot_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 table with the snapshot range in which each hire version was valid."""
    table = Workspace(spark).table("hire_history")
    table.replace(history.row_history(Dataset(spark, data_dir).history()))
    return table.read()


def incremental_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the snapshots as a base plus deltas, and verify that each can be rebuilt."""
    snapshots = Dataset(spark, data_dir).history()
    backup = IncrementalBackup(spark, Workspace(spark).path("incremental"))
    backup.write(snapshots)
    return backup.verify(snapshots)


def list_snapshots(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """List the snapshots of all declared tables, or only of ``table``, oldest first.

    If ``table`` is given, it must have at least one snapshot.
    """
    dataset = Dataset(spark, data_dir)
    folders = backup_listing.summarise_snapshot_folders(dataset.backup_inventory())
    if table is None:
        return backup_listing.list_snapshots(folders, dataset.schemas())
    return backup_listing.list_table_snapshots(folders, dataset.schemas(), table)


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's retention decision and storage size."""
    inventory = Dataset(spark, data_dir).backup_inventory()
    return backup_listing.plan_retention(
        backup_listing.summarise_snapshot_folders(inventory)
    )


def backup_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ingested records first covered by each backup, and those not yet backed up."""
    dataset = Dataset(spark, data_dir)
    folders = backup_listing.summarise_snapshot_folders(dataset.backup_inventory())
    return backup_listing.compute_backup_exposure(
        dataset.requests(), dataset.schemas(), folders
    )
