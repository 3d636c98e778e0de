"""Hiring aggregates for the quarterly stacked bar chart and the department pie chart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirehouse.errors import HirehouseError
from hirehouse.functions.columns import percent, format_percent, sum_where
from hirehouse.operators import reports


def stacked_series(
    hires: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    year: int = reports.DEFAULT_YEAR,
) -> DataFrame:
    """Return ``[quarter, department, count, stack_bottom]``: each bar segment and its offset."""
    preceding_window = (
        Window.partitionBy("quarter")
        .orderBy("department")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _build_quarter_grid(hires, departments, jobs, year)
        .withColumn("stack_bottom", F.zeroifnull(F.sum("count").over(preceding_window)))
        .orderBy("quarter", "department")
    )


def quarter_matrix(
    hires: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    year: int = reports.DEFAULT_YEAR,
) -> DataFrame:
    """Return ``[quarter, departments, counts]`` with the year's sorted names and hire counts.

    The arrays have one element per department name, regardless of the number of hires.
    """
    cells = F.sort_array(F.collect_list(F.struct("department", "count")))
    return (
        _build_quarter_grid(hires, departments, jobs, year)
        .groupBy("quarter")
        .agg(cells["department"].alias("departments"), cells["count"].alias("counts"))
        .orderBy("quarter")
    )


def pivot_by_department(matrix: DataFrame) -> DataFrame:
    """Pivot a ``quarter_matrix`` to one column per department name, enforcing Spark's pivot limit.

    Spark column names are case-insensitive, so a name that collides with an earlier column gets a
    numeric suffix: ``Sales``, ``sales (2)``.
    """
    first_row = matrix.select("departments").first()
    names = first_row.departments if first_row else []
    limit = int(matrix.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    if len(names) > limit:
        raise HirehouseError(
            f"{len(names)} departments exceed spark.sql.pivotMaxValues ({limit})"
        )
    counts = (F.col("counts")[index] for index in range(len(names)))
    return matrix.select("quarter", *counts).toDF(
        *_disambiguate_column_names(["quarter", *names])
    )


def department_shares(
    hires: DataFrame, departments: DataFrame, year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    """Return departments with above-average hire counts.

    ``share_pct`` and ``share_label`` are relative to the combined hires of these departments.
    """
    counts = reports.count_hires(reports.hires_in(hires, year), "year", "department_id")
    count = F.col("count")
    total = F.sum("count").over(Window.partitionBy("year"))
    return (
        reports.above_average_by_year(counts, departments)
        .select(
            "id",
            "department",
            count,
            percent(count, total).alias("share_pct"),
            format_percent(count, total).alias("share_label"),
        )
        .orderBy(F.desc("count"), "id", "department")
    )


def _build_quarter_grid(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int
) -> DataFrame:
    """Return ``[quarter, department, count]`` for every quarter and named department with hires.

    Exploding four quarters per department zero-fills missing combinations without a cross join.
    """
    year_hires = reports.hires_in(hires, year)
    counts = reports.count_hires(year_hires, "quarter", "department_id", "job_id")
    totals = {q: sum_where("count", F.col("quarter") == q) for q in reports.QUARTERS}
    cells = [
        F.struct(F.lit(q).alias("quarter"), n.alias("count")) for q, n in totals.items()
    ]
    return (
        reports.join_dimensions(counts, departments.dropna(subset="department"), jobs)
        .groupBy("department")
        .agg(F.array(*cells).alias("cells"))
        .select("department", F.inline("cells"))
        .withColumn("quarter_total", F.sum("count").over(Window.partitionBy("quarter")))
        .filter(F.col("quarter_total") > 0)
        .select("quarter", "department", "count")
    )


def _disambiguate_column_names(names: list[str]) -> list[str]:
    reserved = {name.casefold() for name in names}
    unique_names = {}
    for name in names:
        alias, suffix = name, 1
        while alias.casefold() in unique_names or (
            suffix > 1 and alias.casefold() in reserved
        ):
            suffix += 1
            alias = f"{name} ({suffix})"
        unique_names[alias.casefold()] = alias
    return list(unique_names.values())
