"""Test the table contract shared by the Parquet and database backends."""

import json
import sqlite3
from contextlib import closing
from pathlib import Path
from unittest.mock import patch

import pytest
from hypothesis import strategies as st
from py4j.java_gateway import JavaMember
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from hirehouse.errors import SchemaMismatchError
from hirehouse.sources import commit_log
from hirehouse.sources.parquet import ParquetStore
from tests.support import at, collect_row_counts, rows_of


def test_parquet_replace_preserves_reader_snapshot_and_old_files(spark, store):
    table = store.table("numbers")
    table.append(spark.range(3))
    snapshot_df = table.read()
    table.replace(spark.range(1))
    assert snapshot_df.count() == 3
    assert ParquetStore(spark, store.folder).read("numbers").count() == 1
    (unused_dir,) = table.unused_folders()
    assert spark.read.parquet(unused_dir).count() == 3


def test_table_without_commit_log_preserves_rows_and_tokens(spark, store):
    table_dir = Path(store.folder) / "numbers"
    dir_names = [
        "00000001-append-0a-old",
        "00000002-replace-0b",
        "00000004-append-0d-run-1%2Fa",
    ]
    for i, dir_name in enumerate(dir_names):
        spark.range(i, i + 1).write.parquet(str(table_dir / dir_name))
    (table_dir / "00000003-append-0c-failed").mkdir()

    table = store.table("numbers")
    assert table.tokens() == {"old", "run-1/a"}
    table.append(spark.range(2, 3), "run-1/a")
    table.append(spark.range(3, 4))
    assert collect_row_counts(
        ParquetStore(spark, store.folder).read("numbers")
    ) == collect_row_counts(spark.range(1, 4))
    unused_dirs = [Path(path).name for path in table.unused_folders()]
    assert unused_dirs == [dir_names[0], "00000003-append-0c-failed"]


def test_table_does_not_exist_after_failed_first_commit(spark, store):
    with patch.object(
        commit_log.CommitLog, "commit", side_effect=OSError
    ), pytest.raises(OSError):
        store.table("numbers").append(spark.range(1), "first")
    assert not ParquetStore(spark, store.folder).table("numbers").exists()


def test_parquet_append_rejects_schema_mismatch(spark, store):
    store.table("numbers").append(spark.range(1))
    with pytest.raises(SchemaMismatchError):
        store.table("numbers").append(spark.range(1).select(F.col("id").cast("string")))


def test_store_prevents_path_traversal_in_table_names(spark, store):
    store.table("../out*").append(spark.range(1))
    assert store.read("../out*").count() == 1
    assert [path.name for path in Path(store.folder).parent.iterdir()] == ["tables"]


def test_append_jvm_calls_do_not_grow_with_commit_count(spark, store):
    df = spark.range(1)
    log = store.table("numbers")._log
    store.table("numbers").append(df)

    def count_append_jvm_calls(num_commits):
        # Write the intermediate log entries directly, which is much faster than using Spark.
        writes = sorted(log.writes())
        for commit_number in range(len(writes) + 1, num_commits + 1):
            writes.append(writes[0]._replace(number=commit_number))
            page = writes[
                (commit_number - 1) // commit_log.PAGE_WRITES * commit_log.PAGE_WRITES :
            ]
            Path(log._entry(commit_number)).write_text(json.dumps(page))
        reopened_table = ParquetStore(spark, store.folder).table("numbers")
        original_call = JavaMember.__call__
        with patch.object(
            JavaMember, "__call__", autospec=True, side_effect=original_call
        ) as call_spy:
            reopened_table.append(df, f"after-{num_commits}")
        return call_spy.call_count

    assert count_append_jvm_calls(10) >= count_append_jvm_calls(1000) > 0
    assert [write.number for write in log.writes()] == list(range(1001, 0, -1))
    assert log.number_of("after-10") == 11


def test_compacted_table_reads_only_last_commit_log_page(spark, store, monkeypatch):
    monkeypatch.setattr(commit_log, "PAGE_WRITES", 2)
    table = store.table("numbers")
    for i in range(4):
        table.append(spark.range(i, i + 1))
    table.replace(table.read())
    with patch.object(table._log, "_page", wraps=table._log._page) as page_spy:
        assert collect_row_counts(table.read()) == collect_row_counts(spark.range(4))
    assert page_spy.call_count == 1


def test_uncommitted_token_is_not_attributed_to_next_write(spark, store):
    table = store.table("numbers")
    with pytest.raises(OSError), patch.object(
        commit_log.files, "move", side_effect=OSError
    ):
        table.append(spark.range(5), "died")
    table.append(spark.range(1), "next")
    assert (table.has_token("died"), table.count(), len(table.unused_folders())) == (
        False,
        1,
        1,
    )


KEY_PAIRS = st.lists(
    st.tuples(st.sampled_from([None, *"aAbBcd"]), st.none() | st.integers(0, 4))
)


@pytest.fixture
def jvm_in_new_york(spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("America/New_York"))
    yield
    timezone_cls.setDefault(original_timezone)
