"""Restore previews, point-in-time recovery and consistent reads during ingestion."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirehouse.functions.snapshot_ids import snapshot_time
from hirehouse.functions.utc import as_utc
from hirehouse.operators.bags import compare_row_counts
from hirehouse.operators.history import rows_of_snapshot, snapshot_order
from hirehouse.operators.ingest import OUTCOME_LOG, TOKEN_PREFIX
from hirehouse.operators.validate import extract_accepted_records
from hirehouse.sources.parquet import ParquetStore
from hirehouse.sources.tables import Table, TableReader


def preview_restore(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the rows a restore would change, with their counts in the table and the snapshot.

    ``effect`` is ``lost`` if the table has more copies than the snapshot, otherwise ``regained``.
    """
    table_count = F.col("table_copies")
    snapshot_count = F.col("snapshot_copies")
    return (
        compare_row_counts(current, snapshot, "table_copies", "snapshot_copies")
        .filter(table_count != snapshot_count)
        .withColumn(
            "effect", F.when(table_count > snapshot_count, "lost").otherwise("regained")
        )
    )


def recover_to(
    table: Table,
    schema: StructType,
    history: DataFrame,
    requests: DataFrame,
    target_time: datetime,
) -> str | None:
    """Restore the latest snapshot at or before ``target_time`` and replay batches up to that time.

    Manually named snapshots have no timestamp and are skipped. If no snapshot qualifies, batches
    are replayed from the beginning into an empty table. Returns the snapshot id used, if any.
    """
    cutoff = F.lit(as_utc(target_time))
    received_at = F.col("received_at")
    snapshot_id = F.col("snapshot_id")
    eligible_id = F.when(snapshot_time(snapshot_id) <= cutoff, snapshot_id)
    base_snapshot_id = snapshot_order(history).agg(F.max(eligible_id)).first()[0]
    to_replay = requests.filter(received_at <= cutoff)
    if base_snapshot_id is not None:
        to_replay = to_replay.filter(
            received_at > snapshot_time(F.lit(base_snapshot_id))
        )
    table.replace(rows_of_snapshot(history, base_snapshot_id))
    table.append(
        extract_accepted_records(to_replay, table.name, schema).select("record.*")
    )
    return base_snapshot_id


def create_consistent_reader(store: ParquetStore) -> TableReader:
    """Return a reader that pins all tables to the latest completed ingest run or micro-batch.

    Ingestion writes its outcome log last, so any token in that log is committed in all tables.
    Subsequent ingest writes are never visible to the reader. Pass it to
    ``BackupManager.back_up_all`` to take a backup without pausing the stream.
    """
    committed_tokens = store.table(OUTCOME_LOG).tokens_so_far()
    return lambda name: store.table(name).read_as_of(committed_tokens, TOKEN_PREFIX)
