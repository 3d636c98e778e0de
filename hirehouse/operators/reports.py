"""Hiring reports over hires, departments and jobs.

The stored tables do not enforce key constraints. Dimensions are inner joined, so a null or
unmatched foreign key drops a hire and a duplicate dimension id causes fan-out. Names are compared
exactly, and null names form their own group.

Hires are pre-aggregated by dimension id before any join, so only counts are shuffled and large
departments do not cause skew. Spark's size threshold decides whether a dimension is broadcast.
Window functions run over the joined counts, whose cardinality is bounded by the dimensions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirehouse.functions import utc
from hirehouse.functions.columns import percent, sum_where

DEFAULT_YEAR = 2021
QUARTERS = (1, 2, 3, 4)
REPORT_KEY = ("year", "quarter", "department", "job")


def hires_in(hires: DataFrame, year: int) -> DataFrame:
    """Filter hires to the given year."""
    return hires.filter(utc.in_year("datetime", year))


def with_period(hires: DataFrame) -> DataFrame:
    """Add ``year`` and ``quarter`` columns, which are null when ``datetime`` is null."""
    return hires.withColumns(
        {"year": utc.year("datetime"), "quarter": utc.quarter("datetime")}
    )


def count_hires(hires: DataFrame, *keys: str) -> DataFrame:
    """Count hires that have a timestamp by ``keys``, which may include ``year`` and ``quarter``."""
    return (
        with_period(hires.filter(F.col("datetime").isNotNull())).groupBy(*keys).count()
    )


def total(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum the ``count`` column, grouped by ``keys``."""
    return counts.groupBy(*keys).agg(F.sum("count").alias("count"))


def join_departments(df: DataFrame, departments: DataFrame) -> DataFrame:
    """Add the ``department`` name with an inner join on ``department_id``."""
    department_lookup = departments.select(
        F.col("id").alias("department_id"), "department"
    )
    return df.join(department_lookup, "department_id")


def join_dimensions(
    df: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Add the ``department`` and ``job`` names with inner joins on their ids."""
    job_lookup = jobs.select(F.col("id").alias("job_id"), "job")
    return join_departments(df, departments).join(job_lookup, "job_id")


def count_by_dimensions(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, *keys: str
) -> DataFrame:
    """Count joined hires by ``keys``: ``department``, ``job``, period or hire columns."""
    fact_keys = [key for key in keys if key not in ("department", "job")]
    counts = count_hires(hires, *fact_keys, "department_id", "job_id")
    return total(join_dimensions(counts, departments, jobs), *keys)


def quarterly(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int
) -> DataFrame:
    """Return sorted ``[department, job, quarter, count]`` rows for a year, omitting zero counts."""
    keys = ("department", "job", "quarter")
    return count_by_dimensions(hires_in(hires, year), departments, jobs, *keys).orderBy(
        *keys
    )


def quarterly_wide(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int
) -> DataFrame:
    """Pivot a year's hire counts to ``[department, job, q1, q2, q3, q4, total]``, in name order."""
    counts = count_hires(hires_in(hires, year), "quarter", "department_id", "job_id")
    quarter_cols = [
        sum_where("count", F.col("quarter") == q).alias(f"q{q}") for q in QUARTERS
    ]
    return (
        join_dimensions(counts, departments, jobs)
        .groupBy("department", "job")
        .agg(*quarter_cols, F.sum("count").alias("total"))
        .orderBy("department", "job")
    )


def rollup(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return hire counts for all years with subtotals and each row's ``share_pct`` of its parent.

    ``depth`` is the number of grouping columns in use (year, quarter, department, job), which
    distinguishes a subtotal from a null name. Depth 0 is the grand total.
    """
    depth, count = F.col("depth"), F.col("count")
    parent_keys = [
        F.when(depth > i, F.col(name)) for i, name in enumerate(REPORT_KEY, start=1)
    ]
    parent_window = Window.partitionBy(depth, *parent_keys)
    share = F.when(depth > 0, percent(count, F.sum(count).over(parent_window)))
    counts = count_hires(hires, "year", "quarter", "department_id", "job_id")
    return (
        join_dimensions(counts, departments, jobs)
        .rollup(*REPORT_KEY)
        .agg(
            (len(REPORT_KEY) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum(count).alias("count"),
        )
        .select(depth, *REPORT_KEY, count, share.alias("share_pct"))
    )


def top_jobs(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top jobs by hire count per department and year, breaking ties by job name."""
    rank_window = Window.partitionBy("year", "department").orderBy(
        F.desc("count"), F.asc_nulls_last("job")
    )
    return (
        count_by_dimensions(hires, departments, jobs, "year", "department", "job")
        .select(
            "year",
            "department",
            F.row_number().over(rank_window).alias("place"),
            "job",
            "count",
        )
        .filter(F.col("place") <= top_n)
    )


def filter_above_mean(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Keep rows whose ``count`` is strictly above their group's ``mean_count``."""
    mean = F.avg("count").over(Window.partitionBy(*group_cols))
    return counts.withColumn("mean_count", mean).filter(
        F.col("count") > F.col("mean_count")
    )


def above_average_by_year(id_counts: DataFrame, departments: DataFrame) -> DataFrame:
    """``[year, id, department, count, mean_count]`` from ``[year, department_id, count]``.

    The mean covers only departments that hired in the year, and jobs play no part.
    """
    enriched = join_departments(id_counts, departments).withColumnRenamed(
        "department_id", "id"
    )
    return filter_above_mean(total(enriched, "year", "id", "department"), "year")


def departments_above_average(
    hires: DataFrame, departments: DataFrame, year: int
) -> DataFrame:
    """``[id, department, count]`` for departments above the year's mean, most hires first."""
    counts = count_hires(hires_in(hires, year), "year", "department_id")
    return (
        above_average_by_year(counts, departments)
        .select("id", "department", "count")
        .orderBy(F.desc("count"), "id", "department")
    )


def above_average_streaks(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Return above-average departments per year with a running ``streak`` of consecutive years."""
    above_average = above_average_by_year(
        count_hires(hires, "year", "department_id"), departments
    )
    year = F.col("year")
    department_window = Window.partitionBy("id", "department").orderBy(year)
    is_consecutive = F.lag(year).over(department_window).eqNullSafe(year - 1)
    return (
        above_average.withColumn("start", F.when(~is_consecutive, year))
        .withColumn("streak", year - F.max("start").over(department_window) + 1)
        .drop("start")
    )


def jobs_above_average(hires: DataFrame) -> DataFrame:
    """Find job ids whose hire count exceeds their department's mean for the year.

    ``share_pct`` is relative to the above-average jobs in the same department and year.
    """
    group_cols = ("year", "department_id")
    counts = count_hires(
        hires.dropna(subset=["department_id", "job_id"]), *group_cols, "job_id"
    )
    share = percent(
        F.col("count"), F.sum("count").over(Window.partitionBy(*group_cols))
    )
    return filter_above_mean(counts, *group_cols).withColumn("share_pct", share)


def year_over_year(hires: DataFrame, departments: DataFrame, year: int) -> DataFrame:
    """Compare each department's quarterly hires with the same quarter of the previous year.

    Returns ``[id, department, quarter, count, previous_count, growth_pct]``.
    """
    both_years = hires.filter(utc.in_years("datetime", year - 1, year))
    current_count = F.col("count")
    previous_count = F.col("previous_count")
    return (
        join_departments(
            count_hires(both_years, "year", "quarter", "department_id"), departments
        )
        .groupBy(F.col("department_id").alias("id"), "department", "quarter")
        .agg(
            sum_where("count", F.col("year") == year).alias("count"),
            sum_where("count", F.col("year") < year).alias("previous_count"),
        )
        .withColumn(
            "growth_pct", percent(current_count - previous_count, previous_count)
        )
    )


def diff_quarterly_reports(
    old_hires: DataFrame,
    new_hires: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    year: int,
) -> DataFrame:
    """Return the rows of a year's quarterly report that differ between two versions of hires."""
    versions = old_hires.withColumn("is_now", F.lit(False)).unionByName(
        new_hires.withColumn("is_now", F.lit(True))
    )
    counts = count_hires(
        hires_in(versions, year), "is_now", "quarter", "department_id", "job_id"
    )
    return (
        join_dimensions(counts, departments, jobs)
        .groupBy("department", "job", "quarter")
        .agg(
            sum_where("count", ~F.col("is_now")).alias("count_then"),
            sum_where("count", F.col("is_now")).alias("count_now"),
        )
        .withColumn("difference", F.col("count_now") - F.col("count_then"))
        .filter(F.col("difference") != 0)
    )


def compute_join_coverage(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Count hires dropped or duplicated by the dimension joins per year, with post-join totals.

    ``department_total`` is the input total for the above-average report, and ``quarterly_total``
    is the sum of the quarterly report. Hires without a timestamp are grouped under a null year.
    """
    counts = with_period(hires).groupBy("year", "department_id", "job_id").count()
    for key, dimension in (("department_id", departments), ("job_id", jobs)):
        matches = dimension.groupBy(F.col("id").alias(key)).agg(
            F.count("*").alias(f"{key}_rows")
        )
        counts = counts.join(matches, key, "left")
    dept_matches = F.zeroifnull("department_id_rows")
    job_matches = F.zeroifnull("job_id_rows")
    return counts.groupBy("year").agg(
        F.sum("count").alias("hires"),
        sum_where("count", dept_matches == 0).alias("no_department"),
        sum_where("count", (dept_matches > 0) & (job_matches == 0)).alias("no_job"),
        sum_where("count", dept_matches * job_matches > 1).alias("multiplied"),
        F.sum(F.col("count") * dept_matches).alias("department_total"),
        F.sum(F.col("count") * dept_matches * job_matches).alias("quarterly_total"),
    )
