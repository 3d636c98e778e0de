"""Hiring reports, chart series and published reporting tables."""

from pyspark.sql import DataFrame, SparkSession

from hirehouse.operators import charts, daily, reports
from hirehouse.operators.history import rows_of_snapshot
from hirehouse.operators.mart import HiringMart
from hirehouse.operators.refresh import MaterializedReport
from hirehouse.operators.reports import DEFAULT_YEAR
from hirehouse.plans.backups import YEAR_END_SNAPSHOT
from hirehouse.plans.dataset import Dataset
from hirehouse.plans.workspace import Workspace


def hiring_quarterly(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count hires in ``year`` by department, job and quarter."""
    return reports.quarterly(*Dataset(spark, data_dir).star(), year)


def hiring_quarterly_wide(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count hires in ``year`` by department and job, with one column per quarter."""
    return reports.quarterly_wide(*Dataset(spark, data_dir).star(), year)


def departments_above_average(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return departments whose hire count in ``year`` exceeds the mean of those with hires."""
    dataset = Dataset(spark, data_dir)
    return reports.departments_above_average(
        dataset.hires(), dataset.departments(), year
    )


def quarter_department_matrix(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return a year's hire counts as a zero-filled quarter-by-department matrix of arrays."""
    return charts.quarter_matrix(*Dataset(spark, data_dir).star(), year)


def quarter_department_columns(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Pivot the quarter-by-department matrix to one column per department name."""
    return charts.pivot_by_department(quarter_department_matrix(spark, data_dir, year))


def hiring_stacked_series(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the stacked bar chart segments for ``year``, each with its bottom offset."""
    return charts.stacked_series(*Dataset(spark, data_dir).star(), year)


def department_shares(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute pie chart shares for the departments with above-average hiring in ``year``."""
    dataset = Dataset(spark, data_dir)
    return charts.department_shares(dataset.hires(), dataset.departments(), year)


def hiring_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly report for all years, with subtotals at every level."""
    return reports.rollup(*Dataset(spark, data_dir).star())


def above_average_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's above-average departments with their consecutive-year streaks."""
    dataset = Dataset(spark, data_dir)
    return reports.above_average_streaks(dataset.hires(), dataset.departments())


def jobs_above_department_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs whose hire count exceeds the per-job mean for their department and year."""
    return reports.jobs_above_average(Dataset(spark, data_dir).hires())


def top_jobs_per_department(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top ``places`` jobs by hire count for each department and year."""
    return reports.top_jobs(*Dataset(spark, data_dir).star(), places)


def hiring_year_over_year(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compare each department's quarterly hires with the same quarters of the previous year."""
    dataset = Dataset(spark, data_dir)
    return reports.year_over_year(dataset.hires(), dataset.departments(), year)


def hiring_daily_running(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count hires per department for every day of ``year``, with running and trailing totals."""
    return daily.running_totals(Dataset(spark, data_dir).hires(), year)


def hiring_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a department's hire count far exceeds its trailing baseline."""
    return daily.find_spike_days(Dataset(spark, data_dir).hires())


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile yearly report totals with the number of stored hires."""
    return reports.compute_join_coverage(*Dataset(spark, data_dir).star())


def report_restatement(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    snapshot_id: str = YEAR_END_SNAPSHOT,
) -> DataFrame:
    """Return the changes to a closed year's quarterly report since the given snapshot."""
    dataset = Dataset(spark, data_dir)
    return reports.diff_quarterly_reports(
        rows_of_snapshot(dataset.history(), snapshot_id), *dataset.star(), year
    )


def hiring_mart(
    spark: SparkSession, data_dir: str, rebuilt_year: int = DEFAULT_YEAR
) -> DataFrame:
    """Publish denormalized hires partitioned by year, rebuild one year, and return the table."""
    star_tables = Dataset(spark, data_dir).star()
    mart = HiringMart(spark, Workspace(spark).path("mart"))
    mart.publish(*star_tables)
    mart.rebuild_year(*star_tables, rebuilt_year)
    return mart.read()


def quarterly_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the report for all years, merge in the posted hires, and return the result."""
    dataset = Dataset(spark, data_dir)
    report = MaterializedReport(
        Workspace(spark).store, dataset.departments(), dataset.jobs()
    )
    report.create(dataset.hires())
    report.refresh(dataset.requests())
    return report.read()
