"""Snapshot listing, retention and exposure reports based on a backup file inventory.

The inventory is a table ``[file_path, size_bytes]``, as published by object stores, with paths of
the form ``<base>/<table>/<snapshot id>/<file>``. No directories are listed and nothing is deleted.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirehouse.errors import UnknownSnapshotError, UnknownTableError
from hirehouse.functions import utc
from hirehouse.functions.snapshot_ids import snapshot_time
from hirehouse.operators import validate
from hirehouse.operators.skew import broadcast_if_small
from hirehouse.schemas import Schemas
from hirehouse.sources.files import SUCCESS_MARKER

DEFAULT_BASE = "backups"
RECENT_SNAPSHOTS = 7


def summarise_snapshot_folders(
    inventory: DataFrame, base_path: str = DEFAULT_BASE
) -> DataFrame:
    """Aggregate the inventory to one row per non-empty snapshot folder.

    ``taken_at`` is null if the folder name is not a timestamp. ``finished``, ``data_files`` and
    ``data_bytes`` cover only top-level files, while ``total_bytes`` includes subfolders.
    """
    prefix = base_path.rstrip("/") + "/"
    path_parts = F.split(F.substr("file_path", F.lit(len(prefix) + 1)), "/", 3)
    relative_path = F.col("parts")[2]
    is_data_file = relative_path.endswith(".avro") & ~relative_path.contains("/")
    return (
        inventory.filter(F.col("file_path").startswith(prefix))
        .withColumn("parts", path_parts)
        .filter(F.size("parts") == 3)
        .groupBy(
            F.get("parts", 0).alias("table_name"),
            F.get("parts", 1).alias("snapshot_id"),
        )
        .agg(
            F.bool_or(relative_path == SUCCESS_MARKER).alias("finished"),
            F.count_if(is_data_file).alias("data_files"),
            F.sum(F.when(is_data_file, F.col("size_bytes")).otherwise(0)).alias(
                "data_bytes"
            ),
            F.sum("size_bytes").alias("total_bytes"),
        )
        .withColumn("taken_at", snapshot_time(F.col("snapshot_id")))
    )


def get_latest_finished_snapshots(
    folders: DataFrame, tables: Collection[str]
) -> DataFrame:
    """Return ``[table_name, snapshot_id]`` for each declared table's latest restorable snapshot."""
    is_restorable = F.col("finished") & F.col("taken_at").isNotNull()
    candidates = folders.filter(is_restorable & F.col("table_name").isin(list(tables)))
    return candidates.groupBy("table_name").agg(
        F.max("snapshot_id").alias("snapshot_id")
    )


def list_snapshots(folders: DataFrame, tables: Collection[str]) -> DataFrame:
    """List the snapshot folders of the declared tables, numbered per table, oldest first."""
    snapshot_window = Window.partitionBy("table_name").orderBy("snapshot_id")
    return (
        folders.filter(F.col("table_name").isin(list(tables)))
        .select(
            "table_name",
            "snapshot_id",
            F.row_number().over(snapshot_window).alias("snapshot_no"),
            "taken_at",
            "finished",
            "data_files",
            "data_bytes",
        )
        .orderBy("table_name", "snapshot_id")
    )


def list_table_snapshots(
    folders: DataFrame, tables: Collection[str], table: str
) -> DataFrame:
    """List one table's snapshots. Raise if the table is undeclared or was never backed up."""
    if table not in tables:
        raise UnknownTableError(f"table {table!r} is not one of {sorted(tables)}")
    snapshots = list_snapshots(folders, [table])
    if snapshots.isEmpty():
        raise UnknownSnapshotError(f"table {table!r} has never been backed up")
    return snapshots


def plan_retention(folders: DataFrame, num_recent: int = RECENT_SNAPSHOTS) -> DataFrame:
    """Return the retention ``decision`` and ``total_bytes`` for each timestamped snapshot.

    Per table, the latest finished snapshots are ``keep_recent`` and the last finished one of each
    month is ``keep_monthly``. An unfinished snapshot with no newer finished one may still be in
    progress, so it is ``keep_running``. The rest are marked ``expire``.
    """
    newest_first_window = Window.partitionBy("table_name").orderBy(
        F.desc("snapshot_id")
    )
    newer_window = newest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    is_finished = F.col("finished")
    month = F.trunc(utc.date("taken_at"), "month")
    newer_finished_count = F.count_if(is_finished).over(newer_window)
    next_finished_month = F.min(F.when(is_finished, month)).over(newer_window)
    decision = (
        F.when(is_finished & (newer_finished_count < num_recent), "keep_recent")
        .when(is_finished & ~next_finished_month.eqNullSafe(month), "keep_monthly")
        .when(~is_finished & (newer_finished_count == 0), "keep_running")
        .otherwise("expire")
    )
    return folders.filter(F.col("taken_at").isNotNull()).select(
        "table_name", "snapshot_id", decision.alias("decision"), "total_bytes"
    )


def compute_backup_exposure(
    requests: DataFrame, schemas: Schemas, folders: DataFrame
) -> DataFrame:
    """Return accepted batch and record counts and the earliest arrival per covering snapshot.

    A batch is covered by its table's first finished snapshot at or after its arrival; batches not
    yet backed up get a null ``snapshot_id``. This as-of join runs as an equi-join on table and day,
    so each batch is compared only with the one or two snapshots that can cover it.
    """
    batches = validate.validate_batches(requests, schemas).filter(
        validate.is_accepted()
    )
    snapshots = folders.filter(F.col("finished") & F.col("taken_at").isNotNull())
    oldest_snapshots = snapshots.groupBy("table_name").agg(
        F.min("snapshot_id").alias("oldest_id"), F.min("taken_at").alias("oldest_at")
    )
    snapshot_window = Window.partitionBy("table_name").orderBy("taken_at")
    days = F.sequence(utc.epoch_day("previous_at"), utc.epoch_day("taken_at"))
    periods = snapshots.select(
        F.col("table_name").alias("covered_table"),
        "snapshot_id",
        "taken_at",
        F.lag("taken_at").over(snapshot_window).alias("previous_at"),
    ).withColumn("day", F.explode(days))
    received_at = F.col("received_at")
    join_condition = (
        (F.col("table_name") == F.col("covered_table"))
        & (utc.epoch_day(received_at) == F.col("day"))
        & (received_at > F.col("previous_at"))
        & (received_at <= F.col("taken_at"))
    )
    snapshot_id = F.coalesce(
        F.when(received_at <= F.col("oldest_at"), F.col("oldest_id")), "snapshot_id"
    )
    return (
        batches.join(broadcast_if_small(periods), join_condition, "left")
        .join(broadcast_if_small(oldest_snapshots), "table_name", "left")
        .groupBy("table_name", snapshot_id.alias("snapshot_id"))
        .agg(
            F.count("*").alias("batches"),
            F.sum("ingested").alias("records"),
            F.min(received_at).alias("waiting_since"),
        )
    )
