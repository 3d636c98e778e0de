"""Store a series of full snapshots as a base snapshot plus incremental changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirehouse.errors import UnknownSnapshotError, VerificationError
from hirehouse.functions.columns import named, sum_where
from hirehouse.operators.history import (
    BLOCK_SIZE,
    SLOTS,
    block_of,
    row_changes,
    snapshot_order,
    table_columns,
    unfold,
)
from hirehouse.sources.avro import read_avro, write_avro
from hirehouse.sources.scratch import checkpoint

# Heavily duplicated rows are exploded in chunks of this size to spread the work across tasks.
COPIES_PER_CHUNK = 10_000


class IncrementalBackup:
    """A backup with a ``changes/snapshot_no=<n>/`` partition per snapshot and an id ``manifest``.

    Each change holds a ``row`` and ``copies``, the signed delta in its occurrence count. The first
    snapshot is diffed against an empty table. The manifest is written last, and also lists
    snapshots with no changes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._changes_folder = f"{folder}/changes"
        self._manifest_folder = f"{folder}/manifest"

    def write(self, history: DataFrame) -> None:
        """Write the history's changes and manifest as Avro files. The folder must be new."""
        ordered_snapshots = snapshot_order(history)
        count_delta = (F.col("after") - F.col("before")).alias("copies")
        changes = row_changes(history, ordered_snapshots).select(
            "row", count_delta, "snapshot_no"
        )
        num_snapshots = ordered_snapshots.count()
        # An empty partitioned write produces no data files, which would lose the schema.
        write_avro(
            changes,
            self._changes_folder,
            "snapshot_no" if num_snapshots else None,
            num_snapshots,
        )
        write_avro(
            ordered_snapshots.select("snapshot_id", "snapshot_no"),
            self._manifest_folder,
        )

    def rebuild(self, snapshot_id: str) -> DataFrame:
        """Rebuild a snapshot by applying all changes up to and including it."""
        entry = self._manifest().filter(F.col("snapshot_id") == snapshot_id).first()
        if entry is None:
            raise UnknownSnapshotError(f"there is no snapshot {snapshot_id!r}")
        copies = F.col("copies")
        chunk_starts = F.sequence(F.lit(1), copies, F.lit(COPIES_PER_CHUNK))
        copy_indices = F.sequence(
            "start", F.least(F.col("start") + COPIES_PER_CHUNK - 1, copies)
        )
        return (
            self._changes()
            .filter(F.col("snapshot_no") <= entry.snapshot_no)
            .groupBy("row")
            .agg(F.sum("copies").alias("copies"))
            .filter(copies > 0)
            .withColumn("start", F.explode(chunk_starts))
            .repartition("row", "start")
            .withColumn("copy", F.explode(copy_indices))
            .select("row.*")
        )

    def verify(self, history: DataFrame) -> DataFrame:
        """Rebuild each snapshot from the backup files alone; raise if any differs from ``history``.

        Returns ``[snapshot_id, rows_added, rows_removed, rows_rebuilt]``.
        """
        manifest = self._manifest()
        missing_ids = (
            history.select("snapshot_id")
            .distinct()
            .join(manifest, "snapshot_id", "anti")
        )
        if missing := missing_ids.first():
            raise VerificationError(f"snapshot {missing.snapshot_id!r} was not stored")
        comparison = _compare_with_history(self._changes(), history, manifest)
        summary = checkpoint(comparison.join(manifest, "snapshot_no"))
        if mismatch := summary.filter("differs").first():
            raise VerificationError(
                f"snapshot {mismatch.snapshot_id!r} does not rebuild to its rows"
            )
        return summary.select(
            "snapshot_id", "rows_added", "rows_removed", "rows_rebuilt"
        )

    def _changes(self) -> DataFrame:
        return read_avro(self.spark, self._changes_folder)

    def _manifest(self) -> DataFrame:
        return read_avro(self.spark, self._manifest_folder)


def _compare_with_history(
    changes: DataFrame, history: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Return added, removed and rebuilt row counts and a ``differs`` flag per ``snapshot_no``.

    Each change is counted in its own slot, and in slot 0 of every later block as part of that
    block's initial state. Full snapshot rows are counted in their snapshot's slot, so a single
    aggregation aligns the two for comparison.
    """
    snapshot_no = F.col("snapshot_no")
    slot = F.greatest(snapshot_no - F.col("_block") * BLOCK_SIZE, F.lit(0)).alias(
        "_slot"
    )
    blocks = F.explode(
        F.sequence(block_of(snapshot_no), block_of(F.lit(manifest.count())))
    )
    block_changes = changes.withColumn("_block", blocks).select(
        "row.*",
        "_block",
        slot,
        F.col("copies").alias("_change"),
        F.lit(0).alias("_full"),
    )
    snapshot_slots = manifest.withColumn("_block", block_of(snapshot_no)).select(
        "snapshot_id",
        "_block",
        slot,
        F.lit(0).alias("_change"),
        F.lit(1).alias("_full"),
    )
    slot_totals = (
        F.array(*(sum_where(name, F.col("_slot") == n) for n in SLOTS)).alias(name)
        for name in ("_change", "_full")
    )
    block_counts = (
        block_changes.unionByName(
            history.join(snapshot_slots, "snapshot_id").drop("snapshot_id")
        )
        .groupBy("_block", *map(named, table_columns(history)))
        .agg(*slot_totals)
        .select(F.col("_block").alias("block"), "_change", "_full")
    )
    snapshot_counts = unfold(
        block_counts,
        change=lambda n: F.get("_change", n),
        rebuilt=lambda n: sum(F.get("_change", i) for i in range(n + 1)),
        full=lambda n: F.get("_full", n),
    )
    return snapshot_counts.groupBy("snapshot_no").agg(
        F.sum(F.greatest("change", F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("rows_removed"),
        F.sum("rebuilt").alias("rows_rebuilt"),
        F.bool_or(F.col("rebuilt") != F.col("full")).alias("differs"),
    )
