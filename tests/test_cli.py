"""End-to-end CLI tests covering raw extract loading, reporting, backup and restore."""

import pytest

from hirehouse.cli import main
from tests.support import body, record, rows_of, write_files

EXTRACTS = {
    "hired_employees.csv": "1,Ana,2021-01-05T10:00:00Z,1,1\n2,,2021-01-06T10:00:00Z,1,1\n",
    "departments.csv": "1,Sales\n",
    "jobs.csv": "1,Analyst\n",
}


@pytest.mark.parametrize("location", ["{}/tables", "jdbc:derby:{}/db;create=true"])
def test_migrate_backup_ingest_report_and_restore(
    spark, schema_folder, tmp_path, location
):
    store_args = ["--store", location.format(tmp_path)]
    schema_args = ["--schemas", schema_folder]
    backup_args = ["--backups", str(tmp_path / "backups")]

    def run_and_collect(output_name, *args):
        assert main([*args, "--output", str(tmp_path / output_name)]) == 0
        return rows_of(spark.read.parquet(str(tmp_path / output_name)))

    assert (
        main(
            [
                "migrate",
                write_files(tmp_path / "csv", EXTRACTS),
                *store_args,
                *schema_args,
            ]
        )
        == 0
    )
    assert main(["backup", *store_args, *schema_args, *backup_args]) == 0
    ((snapshot_id,),) = run_and_collect(
        "listed", "snapshots", "hired_employees", *schema_args, *backup_args
    )
    ingest_args = [
        write_files(tmp_path / "ana", {"1.json": body(record()), "2.json": "{"})
    ]
    ingest_args += ["--format", "body", *store_args, *schema_args]
    assert main(["ingest", *ingest_args]) == 0
    assert (
        main(["watch", *ingest_args, "--checkpoint", str(tmp_path / "progress")]) == 0
    )
    assert run_and_collect("grown", "report", "quarterly", *store_args) == [
        ("Sales", "Analyst", 1, 3)
    ]
    assert (
        main(
            [
                "restore",
                "hired_employees",
                "latest",
                *store_args,
                *schema_args,
                *backup_args,
            ]
        )
        == 1
    )
    assert (
        main(
            [
                "restore",
                "hired_employees",
                snapshot_id,
                *store_args,
                *schema_args,
                *backup_args,
            ]
        )
        == 0
    )
    assert run_and_collect("restored", "report", "quarterly", *store_args) == [
        ("Sales", "Analyst", 1, 1)
    ]
    new_store_args = ["--store", location.format(tmp_path / "elsewhere")]
    assert main(["recover", *new_store_args, *schema_args, *backup_args]) == 0
    assert run_and_collect("rebuilt", "report", "quarterly", *new_store_args) == [
        ("Sales", "Analyst", 1, 1)
    ]


def test_backup_exits_nonzero_when_any_table_fails(
    spark, schema_folder, tmp_path, capsys
):
    common_args = ["--store", str(tmp_path / "tables"), "--schemas", schema_folder]
    assert (
        main(
            [
                "load",
                "jobs",
                write_files(tmp_path / "csv", {"j.csv": "1,Cook"}),
                *common_args,
            ]
        )
        == 0
    )
    assert main(["backup", *common_args, "--backups", str(tmp_path / "backups")]) == 1
    assert "2 table(s)" in capsys.readouterr().err


def test_quarantine_captures_invalid_rows_and_load_new_is_idempotent(
    spark, store, schema_folder, tmp_path
):
    csv_dir = write_files(tmp_path / "csv", {"names.csv": "1,Cook\n\nx,Clerk"})
    common_args = [csv_dir, "--store", store.folder, "--schemas", schema_folder]
    assert main(["quarantine", "jobs", *common_args]) == 0
    quarantined_rows = rows_of(store.read("jobs_quarantine"))
    assert quarantined_rows == [("names.csv", 3, "x,Clerk", "id", "unparsable")]
    for _ in range(2):
        assert main(["load-new", "departments", *common_args]) == 0
    assert rows_of(store.read("departments")) == [("names.csv", 1, "Cook")]


def test_jobs_can_be_listed_and_run_by_name(spark, edge_dir, capsys):
    assert main(["jobs"]) == 0
    assert "orphan_key_audit" in capsys.readouterr().out
    assert main(["run", "orphan_key_audit", edge_dir]) == 0
    assert "department_id" in capsys.readouterr().out
