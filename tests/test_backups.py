"""Tests for backups, restores and snapshot history."""

import random
from collections import Counter
from pathlib import Path

import pytest

from hirehouse.errors import (
    SnapshotExistsError,
    UnknownSnapshotError,
    UnknownTableError,
    VerificationError,
)
from hirehouse.operators import quality, recovery
from hirehouse.operators.backups import BackupManager
from hirehouse.plans.backups import list_snapshots, restore_snapshot
from hirehouse.schemas import HIRE_SCHEMA
from hirehouse.sources.avro import write_avro
from hirehouse.sources.local_rows import create_local_df
from hirehouse.sources.requests import REQUEST_DDL
from tests.edge_dataset import HIRES
from tests.support import (
    at,
    collect_row_counts,
    body,
    with_injected_failure,
    make_hires_df,
    record,
    rows_of,
)

TABLE = "hired_employees"
FIRST = "20210101T000000Z"
SECOND = "20210102T000000Z"


@pytest.fixture
def backups(spark, tmp_path):
    return BackupManager(
        spark, str(tmp_path / "backups"), ["departments", TABLE, "jobs"]
    )


def test_invalid_requests_are_rejected_before_writing(spark, store, backups):
    table = store.table("jobs")
    table.append(spark.range(3))
    with pytest.raises(UnknownSnapshotError):
        backups.snapshot_ids("jobs")
    backups.save("jobs", FIRST, spark.range(1))
    with pytest.raises(SnapshotExistsError):
        backups.back_up(table, at("2021-01-01 00:00:00.9"))
    for invalid_id in (SECOND, FIRST.lower(), f"../jobs/{FIRST}", "*"):
        with pytest.raises(UnknownSnapshotError):
            backups.restore(table, invalid_id)
    with pytest.raises(UnknownTableError):
        backups.restore(store.table("offers"), FIRST)
    assert (table.read().count(), backups.read("jobs", FIRST).count()) == (3, 1)


def test_failed_table_backup_is_isolated_and_excluded_from_catalog(
    spark, store, backups
):
    store.table("jobs").append(spark.range(3))

    def read_table(name):
        return (
            with_injected_failure(spark.range(3))
            if name == "departments"
            else store.read(name)
        )

    report_df = backups.back_up_all(read_table, at("2021-01-01"))
    assert rows_of(report_df.select("table_name", "status", "row_count")) == [
        ("departments", "error", None),
        (TABLE, "error", None),
        ("jobs", "success", 3),
    ]
    assert backups.adopt("departments") == []
    assert rows_of(backups.catalog().drop("data_files")) == [
        ("jobs", FIRST, f"jobs/{FIRST}", 3)
    ]


def test_restore_rejects_snapshot_with_modified_files(spark, store, backups):
    backups.save("jobs", FIRST, spark.range(4))
    snapshot_dir = Path(backups.folder, "jobs", FIRST)
    (snapshot_dir / "stray.avro").write_bytes(
        next(snapshot_dir.glob("*.avro")).read_bytes()
    )
    with pytest.raises(VerificationError):
        backups.restore(store.table("jobs"), FIRST)
    assert not store.table("jobs").exists()


def test_external_snapshots_can_be_registered(spark, backups):
    write_avro(spark.range(4), f"{backups.folder}/jobs/{FIRST}")
    assert [entry.row_count for entry in backups.adopt("jobs")] == [4]
    assert backups.adopt("jobs") == []
    assert backups.snapshot_ids("jobs") == [FIRST]


def test_list_snapshots_requires_declared_table_with_backups(spark, edge_dir):
    assert list_snapshots(spark, edge_dir, TABLE).count() == 5
    with pytest.raises(UnknownTableError):
        list_snapshots(spark, edge_dir, "interviews")
    with pytest.raises(UnknownSnapshotError):
        list_snapshots(spark, edge_dir, "offers")


def test_restore_job_leaves_table_unchanged_for_unknown_snapshot_id(spark, edge_dir):
    assert collect_row_counts(restore_snapshot(spark, edge_dir, FIRST)) == Counter(
        HIRES
    )


@pytest.mark.parametrize(
    "target, base, ids",
    [
        ("2020-12-31", None, [10]),
        ("2021-01-01", FIRST, [1]),
        ("2021-01-01 12:00", FIRST, [1, 12]),
    ],
)
def test_point_in_time_recovery_replays_requests_after_snapshot(
    spark, store, backups, target, base, ids
):
    for snapshot_id, rows in (
        (FIRST, HIRES[:1]),
        (SECOND, HIRES),
        ("1_by_hand", HIRES),
    ):
        backups.save(TABLE, snapshot_id, make_hires_df(spark, rows))
    timestamps = ["2020-12-31", "2021-01-01", "2021-01-01 12:00", "2021-01-01 12:01"]
    request_rows = [
        (n, at(ts), "ana", body(record(n))) for n, ts in enumerate(timestamps, 10)
    ]
    table = store.table(TABLE)
    requests_df = create_local_df(spark, request_rows, REQUEST_DDL)
    restored_snapshot_id = recovery.recover_to(
        table, HIRE_SCHEMA, backups.history(TABLE), requests_df, at(target)
    )
    assert (restored_snapshot_id, sorted(row.id for row in table.read().collect())) == (
        base,
        ids,
    )


def test_deduplication_is_reversible_and_leaves_no_duplicates(spark, store, backups):
    table = store.table(TABLE)
    table.append(make_hires_df(spark, HIRES))
    snapshot, deduped_df = quality.deduplicate(table, backups)
    assert collect_row_counts(backups.read(TABLE, snapshot.snapshot_id)) == Counter(
        HIRES
    )
    assert collect_row_counts(table.read()) == collect_row_counts(
        deduped_df.drop("merged_rows")
    )
    assert {
        row.merged_rows
        for row in quality.select_best_row_per_id(table.read()).collect()
    } == {1}


def test_save_history_uses_single_catalog_write(spark, backups):
    snapshot_ids = [FIRST, FIRST, SECOND, "007", "by hand/é"]
    history_df = create_local_df(
        spark,
        [(snapshot_id, n) for n, snapshot_id in enumerate(snapshot_ids)],
        "snapshot_id string, n int",
    )
    backups.save_history(TABLE, history_df)
    assert backups._catalog._log.length() == 1
    assert collect_row_counts(backups.history(TABLE)) == collect_row_counts(history_df)
    with pytest.raises(SnapshotExistsError):
        backups.save_history(TABLE, history_df)
