"""Test helpers for building small inputs and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hirehouse.sources.local_rows import create_local_df
from hirehouse.sources.requests import REQUEST_DDL

HIRE_DDL = (
    "id bigint, name string, datetime timestamp, department_id bigint, job_id bigint"
)
LINE_DDL = "file_name string, line_no bigint, line string"
INJECTED_FAILURE_MESSAGE = "made to fail"
JSON_COLUMNS = ("body", "payload")


def at(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_hires_df(spark, rows):
    return create_local_df(spark, rows, HIRE_DDL)


def make_lines_df(spark, lines, file_name="hires.csv"):
    return create_local_df(
        spark, [(file_name, n, line) for n, line in enumerate(lines, 1)], LINE_DDL
    )


def record(number=1, without=None, **changes):
    """Build a hire record from valid defaults, applying `changes` and omitting the `without` key."""
    defaults = {
        "id": number,
        "name": f"Person {number}",
        "datetime": "2021-02-03 04:05:06",
        "department_id": 1,
        "job_id": 1,
    }
    return {key: value for key, value in (defaults | changes).items() if key != without}


def body(*records, table="hired_employees"):
    return json.dumps({"table": table, "rows": records})


def make_requests_df(spark, bodies, first_id=1):
    """Build a DataFrame with one request per body, all with the same sender and timestamp."""
    rows = [
        (n, at("2022-01-01"), "ana", text) for n, text in enumerate(bodies, first_id)
    ]
    return create_local_df(spark, rows, REQUEST_DDL)


def rows_of(df):
    """Collect rows as tuples, preserving order and returning timestamps in UTC."""
    return _to_tuples(df.toArrow())


def collect_row_counts(df):
    return Counter(rows_of(df))


def write_files(folder, contents_by_name):
    folder.mkdir(exist_ok=True)
    for name, text in contents_by_name.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def with_injected_failure(df):
    """Return a DataFrame with the same schema that fails when any row is evaluated."""
    return df.filter(
        F.assert_true(F.spark_partition_id() < 0, INJECTED_FAILURE_MESSAGE).isNull()
    )


def raises_injected_failure():
    return pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE)


def fail_next_write(table):
    """Return a context manager that injects a task failure into writes to the table."""
    original_write = table._write
    return patch.object(
        table,
        "_write",
        lambda df, *a, **k: original_write(with_injected_failure(df), *a, **k),
    )


def fail_after_next_write(table):
    """Return a context manager that fails the job just after a write to the table completes."""
    original_write = table._write

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    return patch.object(table, "_write", write_then_fail)


def get_final_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def task_metrics(spark, folder):
    """Yield a list that is populated on exit with the metrics of every task run in the block."""
    sc, jvm, metrics = spark._jsc.sc(), spark._jvm, []
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    metrics.extend(event["Task Metrics"] for event in events if "Task Metrics" in event)


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql, data_dir):
    return _to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(df, sql, data_dir, ordered=False):
    """Assert schema and rows match the SQL result, comparing JSON by value and floats within 1e-9."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_schema_signature(actual) == _get_schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        _normalize_rows(table, ordered) for table in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows, strict=True)
        if not all(map(_is_close, a, b))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _get_schema_signature(table):
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _normalize_rows(table, ordered):
    def normalize_value(column_name, value):
        if column_name in JSON_COLUMNS and value is not None:
            return json.dumps(json.loads(value), sort_keys=True)
        return value

    def sort_key(row):
        floats = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    rows = [
        tuple(map(normalize_value, table.column_names, row))
        for row in _to_tuples(table)
    ]
    return rows if ordered else sorted(rows, key=sort_key)


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
