"""Test streaming failure recovery, micro-batch replay and late-arriving data."""

from collections import Counter
from pathlib import Path

import pytest

from hirehouse.operators.backups import BackupManager
from hirehouse.plans.shared_sql import VALIDATED_BATCHES
from hirehouse.plans.streams import backup_during_ingest
from hirehouse.schemas import HIRE_SCHEMA, HIRES, HIRING_SCHEMAS
from hirehouse.sources.local_rows import create_local_df
from hirehouse.sources.requests import REQUEST_DDL
from hirehouse.streaming import ingest, reports, sessions
from hirehouse.streaming.runner import (
    STATE_STORE_SETTING,
    StreamRunner,
    read_parquet_stream,
)
from tests.support import (
    at,
    collect_row_counts,
    body,
    fail_after_next_write,
    raises_injected_failure,
    make_hires_df,
    record,
    make_requests_df,
    rows_of,
    fetch_sql_rows,
)


@pytest.fixture
def run(tmp_path):
    return StreamRunner(str(tmp_path / "progress"))


@pytest.fixture
def land(spark, tmp_path):
    def append_to_landing(df):
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        return read_parquet_stream(spark, str(tmp_path / "landing"), df.schema)

    return append_to_landing


def job(job_id, name="Cook"):
    return body({"id": job_id, "job": name}, table="jobs")


def test_backup_during_ingest_is_point_in_time_consistent(spark, data_dir, monkeypatch):
    original_back_up_all = BackupManager.back_up_all

    def back_up_after_more_appends(*args):
        (query,) = spark.streams.active
        query.processAllAvailable()
        return original_back_up_all(*args)

    monkeypatch.setattr(BackupManager, "back_up_all", back_up_after_more_appends)
    sql = f"WITH {VALIDATED_BATCHES} SELECT table_name, count(*) FROM accepted GROUP BY ALL"
    accepted_counts = Counter(dict(fetch_sql_rows(sql, data_dir)))
    report = backup_during_ingest(spark, data_dir).collect()
    assert len(report) == 4
    for row in report:
        assert row.status == "success"
        assert row.row_count == row.stored_rows + row.records
        assert row.records + row.later_records == accepted_counts[row.table_name]
    assert 0 < sum(row.records for row in report) < accepted_counts.total()


def test_deduplication_state_persists_across_micro_batch_replay(
    spark, store, land, run
):
    table = store.table(HIRES)
    stream_df = land(
        make_requests_df(spark, [body(record(1), record(1), record(None))])
    )
    with raises_injected_failure(), fail_after_next_write(table):
        ingest.start_ingest_once(stream_df, HIRE_SCHEMA, table, run).awaitTermination()
    land(
        make_requests_df(
            spark, [body(record(None), record("1"), record(1, name="x"))], first_id=2
        )
    )
    ingest.start_ingest_once(stream_df, HIRE_SCHEMA, table, run).awaitTermination()
    row_counts = collect_row_counts(table.read().select("id", "name"))
    assert row_counts == Counter([(1, "Person 1"), (1, "x"), (None, "Person None")])
    assert any(Path(run.checkpoint).rglob("*.zip"))
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_department_is_removed_from_report_when_it_falls_below_average(
    spark, store, land, run
):
    departments_df = create_local_df(
        spark, [(1, "Sales"), (2, "Legal")], "id bigint, department string"
    )
    report_table = store.table("above_average")
    for department_ids, expected in (
        ([1, 1, 2], (1, "Sales", 2)),
        ([2, 2], (2, "Legal", 3)),
    ):
        stream_df = land(
            make_hires_df(
                spark, [(1, "x", at("2021-01-01"), n, 1) for n in department_ids]
            )
        )
        reports.start_above_average(
            stream_df, departments_df, report_table, run
        ).awaitTermination()
        assert rows_of(report_table.read()) == [(2021, *expected)]


def test_late_arriving_upsert_does_not_overwrite_newer_name(spark, store, land, run):
    current_tables = {"jobs": store.table("current_jobs")}
    seed_df = create_local_df(
        spark, [(1, "Cook"), (2, "Clerk"), (2, "Aide")], "id bigint, job string"
    )
    for batch_id, (day, name) in enumerate(
        [("2022-02-02", "Chef"), ("2022-01-01", "Head Cook")]
    ):
        ingest.seed_current_names(seed_df, "job", current_tables["jobs"])
        stream_df = land(
            create_local_df(
                spark, [(batch_id, at(day), "ana", job(1, name))], REQUEST_DDL
            )
        )
        ingest.start_dimension_upsert(
            stream_df, HIRING_SCHEMAS, current_tables, run
        ).awaitTermination()
    assert sorted(rows_of(current_tables["jobs"].read().select("id", "job"))) == [
        (1, "Chef"),
        (2, "Aide"),
    ]


def test_late_arriving_request_merges_sessions_after_compaction(
    spark, store, land, run
):
    spans_table = store.table("spans")
    for times, expected_count in (
        (["09:00:00", "10:00:00", "10:30:00.000001"], 3),
        (["09:30:00"], 2),
    ):
        requests = [(1, at(f"2022-01-01 {time}"), "ana", "é") for time in times]
        stream_df = land(create_local_df(spark, requests, REQUEST_DDL))
        sessions.start_span_log(stream_df, spans_table, run).awaitTermination()
        spans_table.replace(sessions.sessionize(spans_table.read()))
        assert spans_table.read().count() == expected_count
    merged_session = ("ana", at("2022-01-01 09:00"), at("2022-01-01 10:00"), 3, 6)
    assert min(rows_of(spans_table.read())) == merged_session
