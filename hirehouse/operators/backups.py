"""Create, list and restore full Avro snapshots of tables."""

import logging
from collections.abc import Collection, Iterable
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirehouse.errors import (
    SnapshotExistsError,
    UnknownSnapshotError,
    UnknownTableError,
    VerificationError,
)
from hirehouse.functions.snapshot_ids import format_snapshot_id, snapshot_time
from hirehouse.sources import files
from hirehouse.sources.avro import read_avro, write_avro
from hirehouse.sources.local_rows import create_local_df
from hirehouse.sources.parquet import ParquetStore
from hirehouse.sources.tables import Store, Table, TableReader

log = logging.getLogger(__name__)

CATALOG_TABLE = "_catalog"
CATALOG_SCHEMA = "table_name string, snapshot_id string, path string, row_count bigint, data_files int"
RUN_REPORT_SCHEMA = (
    "table_name string, status string, snapshot_id string, path string, row_count bigint, "
    "error string"
)


class Snapshot(NamedTuple):
    """A catalog entry. ``path`` is relative to the backup folder."""

    table_name: str
    snapshot_id: str
    path: str
    row_count: int
    data_files: int


class BackupManager:
    """Manage snapshots of the declared ``tables`` under ``<folder>/<table>/<snapshot id>/``.

    A snapshot is added to the catalog only after its files have been written and read back, and
    only cataloged snapshots are listed or restored. Snapshots are immutable and never deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: Collection[str]):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.tables = sorted(tables)
        self._catalog = ParquetStore(spark, self.folder).table(CATALOG_TABLE)

    def back_up(self, table: Table, taken_at: datetime | None = None) -> Snapshot:
        """Snapshot a table. The id comes from ``taken_at`` (default: now) and must be unused."""
        self._require_declared(table.name)
        return self.save(
            table.name, format_snapshot_id(taken_at or datetime.now(UTC)), table.read()
        )

    def back_up_all(
        self,
        read_table: TableReader,
        taken_at: datetime | None = None,
        only: Iterable[str] | None = None,
    ) -> DataFrame:
        """Snapshot all declared tables, or those in ``only``, under one id, continuing on failure.

        Returns ``[table_name, status, snapshot_id, path, row_count, error]``.
        """
        snapshot_id = format_snapshot_id(taken_at or datetime.now(UTC))
        report = []
        for name in only or self.tables:
            try:
                entry = self.save(name, snapshot_id, read_table(name))
            except Exception as error:
                report.append(_report_failure("backup", name, error))
            else:
                report.append(
                    (name, "success", snapshot_id, entry.path, entry.row_count, None)
                )
        return create_local_df(self.spark, report, RUN_REPORT_SCHEMA)

    def save(self, table: str, snapshot_id: str, rows: DataFrame) -> Snapshot:
        """Write ``rows`` as a new snapshot. The id must not already exist for this table."""
        self._require_declared(table)
        write_avro(rows, self._unused_folder(table, snapshot_id))
        return self._register(table, [snapshot_id])[0]

    def save_history(self, table: str, history: DataFrame) -> list[Snapshot]:
        """Save one snapshot per ``snapshot_id``, using one data write and one catalog append."""
        self._require_declared(table)
        staging_path = files.build_child_path(self.folder, f"_incoming-{uuid4().hex}")
        # Hex-encode the ids so that any value round-trips through a partition folder name.
        encoded_history = history.withColumn(
            "snapshot_id", F.concat(F.lit("x"), F.hex("snapshot_id"))
        )
        num_snapshots = history.select("snapshot_id").distinct().count()
        write_avro(
            encoded_history,
            staging_path,
            partition_by="snapshot_id",
            subfolders=num_snapshots,
        )
        partition_stats = (
            read_avro(self.spark, staging_path, encoded_history.schema)
            .groupBy("snapshot_id")
            .agg(F.count("*"), F.count_distinct("_metadata.file_path"))
        )
        entries = {}
        for encoded_id, row_count, data_files in sorted(partition_stats.collect()):
            snapshot_id = bytes.fromhex(encoded_id[1:]).decode()
            path = self._unused_folder(table, snapshot_id).removeprefix(
                f"{self.folder}/"
            )
            entries[encoded_id] = Snapshot(
                table, snapshot_id, path, row_count, data_files
            )
        for encoded_id, entry in entries.items():
            files.write_text(
                self.spark,
                f"{staging_path}/snapshot_id={encoded_id}/{files.SUCCESS_MARKER}",
                "",
            )
            files.move(
                self.spark,
                f"{staging_path}/snapshot_id={encoded_id}",
                f"{self.folder}/{entry.path}",
            )
        self._catalog.append(
            create_local_df(self.spark, entries.values(), CATALOG_SCHEMA)
        )
        return list(entries.values())

    def adopt(self, table: str) -> list[Snapshot]:
        """Register finished, uncataloged snapshots left by another tool or an interrupted run."""
        entries = self._entries(table)
        paths = files.list_paths(self.spark, files.build_child_path(self.folder, table))
        finished_ids = {
            files.decode_child_name(path)
            for path in paths
            if files.is_write_complete(self.spark, path)
        }
        return self._register(table, sorted(finished_ids.difference(entries)))

    def catalog(self) -> DataFrame:
        """Return the catalog of finished snapshots, with one column per ``Snapshot`` field."""
        if self._catalog.exists():
            return self._catalog.read()
        return create_local_df(self.spark, [], CATALOG_SCHEMA)

    def snapshot_ids(self, table: str) -> list[str]:
        """Return the table's snapshot ids, oldest first. Raise if there are none."""
        if entries := self._entries(table):
            return sorted(entries)
        raise UnknownSnapshotError(f"table {table!r} has never been backed up")

    def read(self, table: str, snapshot_id: str) -> DataFrame:
        """Read the snapshot with exactly this id, using the schema embedded in its files."""
        entry = self._newest(table, F.col("snapshot_id") == snapshot_id)
        if entry is None:
            raise UnknownSnapshotError(
                f"table {table!r} has no snapshot {snapshot_id!r}"
            )
        return self._open(entry)

    def history(self, table: str) -> DataFrame:
        """Return the union of the table's snapshots, with ``snapshot_id`` as the first column."""
        entries = self._entries(table)
        snapshots = (
            self._open(entries[snapshot_id]).select(
                F.lit(snapshot_id).alias("snapshot_id"), "*"
            )
            for snapshot_id in self.snapshot_ids(table)
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), snapshots
        )

    def restore(self, table: Table, snapshot_id: str) -> None:
        """Overwrite the table from a snapshot. An unknown table or id raises before any write."""
        table.replace(self.read(table.name, snapshot_id))

    def restore_all(self, store: Store) -> DataFrame:
        """Restore every declared table from its latest timestamped snapshot. This is idempotent.

        Tables without one are left unchanged, and a failure does not stop the remaining tables.
        Returns the same columns as ``back_up_all``, with ``row_count`` from the restored table.
        """
        report = []
        for name in self.tables:
            try:
                entry = self._newest(
                    name, snapshot_time(F.col("snapshot_id")).isNotNull()
                )
                if entry is None:
                    raise UnknownSnapshotError(
                        f"table {name!r} has no finished snapshot"
                    )
                store.table(name).replace(self._open(entry))
            except Exception as error:
                report.append(_report_failure("restore", name, error))
            else:
                row_count = store.table(name).count()
                report.append(
                    (name, "success", entry.snapshot_id, entry.path, row_count, None)
                )
        return create_local_df(self.spark, report, RUN_REPORT_SCHEMA)

    def _register(self, table: str, snapshot_ids: Iterable[str]) -> list[Snapshot]:
        entries = []
        for snapshot_id in snapshot_ids:
            folder = self._folder_of(table, snapshot_id)
            path = folder.removeprefix(f"{self.folder}/")
            rows = read_avro(self.spark, folder)
            entries.append(
                Snapshot(table, snapshot_id, path, rows.count(), len(rows.inputFiles()))
            )
        if entries:
            self._catalog.append(create_local_df(self.spark, entries, CATALOG_SCHEMA))
        return entries

    def _entries(self, table: str) -> dict[str, Snapshot]:
        self._require_declared(table)
        rows = self.catalog().filter(F.col("table_name") == table).collect()
        return {row.snapshot_id: Snapshot(*row) for row in rows}

    def _newest(self, table: str, condition: Column) -> Snapshot | None:
        self._require_declared(table)
        candidates = self.catalog().filter((F.col("table_name") == table) & condition)
        row = candidates.orderBy(F.desc("snapshot_id")).first()
        return row and Snapshot(*row)

    def _open(self, entry: Snapshot) -> DataFrame:
        """Read a snapshot and verify its file count to prevent a silent partial restore."""
        rows = read_avro(self.spark, f"{self.folder}/{entry.path}")
        if (file_count := len(rows.inputFiles())) != entry.data_files:
            raise VerificationError(
                f"{entry.path} has {file_count} files, not {entry.data_files}"
            )
        return rows

    def _unused_folder(self, table: str, snapshot_id: str) -> str:
        folder = self._folder_of(table, snapshot_id)
        if files.exists(self.spark, folder):
            raise SnapshotExistsError(
                f"snapshot {snapshot_id!r} of {table!r} exists already"
            )
        return folder

    def _folder_of(self, table: str, snapshot_id: str) -> str:
        return files.build_child_path(
            files.build_child_path(self.folder, table), snapshot_id
        )

    def _require_declared(self, table: str) -> None:
        if table not in self.tables:
            raise UnknownTableError(f"table {table!r} is not one of {self.tables}")


def _report_failure(action: str, table: str, error: Exception) -> tuple:
    log.warning("%s of %s failed: %s", action, table, error)
    return table, "error", None, None, None, f"{type(error).__name__}: {error}"
