"""Test reports and their materialized tables on a star schema small enough to verify by hand."""

from collections import Counter
from pathlib import Path

import pytest

from hirehouse.operators import charts, daily, reports
from hirehouse.operators.mart import HiringMart, flatten
from hirehouse.operators.refresh import MaterializedReport
from hirehouse.plans.reports import (
    quarter_department_columns,
    quarter_department_matrix,
)
from hirehouse.sources.local_rows import create_local_df
from tests.support import (
    at,
    collect_row_counts,
    body,
    fail_next_write,
    raises_injected_failure,
    make_hires_df,
    record,
    make_requests_df,
    rows_of,
)

DEPARTMENTS = [
    (1, "Sales"),
    (2, "Legal"),
    (3, "Support"),
    (4, "Training"),
    (5, "Sales"),
]
JOBS = [(1, "Analyst"), (2, "Engineer")]
# (timestamp, department_id, job_id). Key 99 has no match in either dimension table.
HIRES = [
    ("2021-01-01 00:00:00", 1, 1),
    ("2021-03-31 23:59:59", 1, 1),
    ("2021-04-01 00:00:00", 1, 2),
    ("2021-12-31 23:59:59", 1, 2),
    ("2021-02-10 09:00:00", 2, 1),
    ("2021-05-10 09:00:00", 2, 99),
    ("2021-11-10 09:00:00", 2, 2),
    ("2021-02-11 09:00:00", 5, 1),
    ("2021-02-12 09:00:00", 3, 1),
    ("2021-10-12 09:00:00", 3, 1),
    ("2021-06-01 09:00:00", 99, 1),
    ("2020-12-31 23:59:59", 1, 1),
    ("2022-01-01 00:00:00", 2, 1),
    (None, 1, 1),
]


@pytest.fixture(scope="module")
def star(spark):
    hires = [
        (n, "x", timestamp and at(timestamp), *keys)
        for n, (timestamp, *keys) in enumerate(HIRES)
    ]
    return (
        make_hires_df(spark, hires),
        create_local_df(spark, DEPARTMENTS, "id bigint, department string"),
        create_local_df(spark, JOBS, "id bigint, job string"),
    )


def test_quarterly_report_groups_by_name_and_drops_unmatched_keys(star):
    assert rows_of(reports.quarterly(*star, 2021)) == [
        ("Legal", "Analyst", 1, 1),
        ("Legal", "Engineer", 4, 1),
        ("Sales", "Analyst", 1, 3),
        ("Sales", "Engineer", 2, 1),
        ("Sales", "Engineer", 4, 1),
        ("Support", "Analyst", 1, 1),
        ("Support", "Analyst", 4, 1),
    ]


def test_mean_ignores_jobs_and_departments_without_hires(star):
    shares_df = charts.department_shares(*star[:2]).drop("share_pct")
    assert rows_of(shares_df) == [(1, "Sales", 4, "57.1%"), (2, "Legal", 3, "42.9%")]


def test_single_department_is_not_above_average(star):
    assert reports.departments_above_average(*star[:2], 2020).isEmpty()


def test_charts_zero_fill_counts_but_omit_quarters_without_hires(star):
    pivoted_df = charts.pivot_by_department(charts.quarter_matrix(*star))
    assert pivoted_df.columns == ["quarter", "Legal", "Sales", "Support"]
    assert rows_of(pivoted_df) == [(1, 1, 3, 1), (2, 0, 1, 0), (4, 1, 1, 1)]
    stack_bottoms = [row.stack_bottom for row in charts.stacked_series(*star).collect()]
    assert stack_bottoms == [0, 1, 4, 0, 0, 1, 0, 1, 2]


def test_year_without_hires_returns_empty_results(star):
    assert reports.quarterly(*star, 2019).isEmpty()
    assert charts.department_shares(*star[:2], 2019).isEmpty()
    assert charts.stacked_series(*star, 2019).isEmpty()
    assert charts.pivot_by_department(charts.quarter_matrix(*star, 2019)).columns == [
        "quarter"
    ]


def test_pivot_supports_arbitrary_department_names(spark, edge_dir):
    matrix = quarter_department_matrix(spark, edge_dir).collect()
    pivoted_df = quarter_department_columns(spark, edge_dir)
    column_names = [name.removesuffix(" (2)") for name in pivoted_df.columns]
    assert column_names == ["quarter", *matrix[0].departments]
    assert rows_of(pivoted_df) == [(row.quarter, *row.counts) for row in matrix]


def test_pivot_resolves_case_insensitive_column_name_collisions(
    spark, sample_dir, tmp_path
):
    names = ["Quarter", "SALES", "Sales", "sales", "sales (2)"]
    ddl = "quarter int, departments array<string>, counts array<bigint>"
    pivoted_df = charts.pivot_by_department(
        create_local_df(spark, [(1, names, [1] * 5)], ddl)
    )
    assert pivoted_df.columns[1:] == [
        "Quarter (2)",
        "SALES",
        "Sales (3)",
        "sales (4)",
        "sales (2)",
    ]
    quarter_department_columns(spark, sample_dir).write.parquet(
        str(tmp_path / "matrix")
    )
    assert spark.read.parquet(str(tmp_path / "matrix")).count() == 4


def test_daily_series_covers_leap_year(star):
    series = rows_of(daily.running_totals(star[0], 2020).orderBy("hire_date"))
    assert len(series) == 366
    assert series[-1][2:] == (1, 1, 1)


def test_mart_year_rebuild_leaves_other_partitions_unchanged(spark, star, tmp_path):
    hires_df, *dimensions = star
    mart = HiringMart(spark, str(tmp_path))
    mart.publish(*star)
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("*/year=*/*.parquet")
    }
    assert len({Path(path).parent.name for path in original_mtimes}) == 4
    updated_df = hires_df.filter("id < 4").replace("x", "y", "name")
    for year in (2021, 2022):
        mart.rebuild_year(updated_df, *dimensions, year)
    unchanged_df = flatten(*star).filter("year = 2020 OR year IS NULL")
    assert collect_row_counts(mart.read()) == collect_row_counts(
        unchanged_df
    ) + collect_row_counts(flatten(updated_df, *dimensions))
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes


def test_refresh_counts_each_batch_once_across_retries_and_failures(spark, store, star):
    hires_df, *dimensions = star
    report = MaterializedReport(store, *dimensions)
    report.create(hires_df)
    payloads = [
        body(record()),
        body(record(), record()),
        body(record(datetime="2019-08-01 00:00:00")),
    ]
    report.refresh(make_requests_df(spark, payloads[1:2], first_id=2))
    with raises_injected_failure(), fail_next_write(store.table("quarterly_report")):
        report.refresh(make_requests_df(spark, payloads))
    for _ in range(2):
        restarted_report = MaterializedReport(store, *dimensions)
        restarted_report.create(hires_df)
        restarted_report.refresh(make_requests_df(spark, payloads))
    assert collect_row_counts(report.read().filter("added > 0")) == Counter(
        [(2021, 1, "Sales", "Analyst", 6, 3), (2019, 3, "Sales", "Analyst", 1, 1)]
    )
