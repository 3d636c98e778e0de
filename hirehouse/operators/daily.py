"""Daily hiring time series per department id. Window functions run on daily aggregates only."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirehouse.functions import utc
from hirehouse.functions.columns import sum_where
from hirehouse.operators.skew import broadcast_if_small

TRAILING_DAYS = 28
DAY_KEY = ["department_id", "hire_date"]


def running_totals(hires: DataFrame, year: int) -> DataFrame:
    """Compute zero-filled daily counts and running totals for departments with hires in ``year``.

    Returns ``[department_id, hire_date, count, year_to_date, trailing_28]``. The trailing total
    includes the current day and can extend into the previous year.
    """
    start = datetime(year, 1, 1, tzinfo=UTC) - timedelta(days=TRAILING_DAYS - 1)
    hired_at = F.col("datetime")
    period_hires = hires.filter(
        (hired_at >= F.lit(start)) & (hired_at < utc.start_of_year(year + 1))
    )
    in_year = F.year("hire_date") == year
    date_spine = F.sequence(F.lit(start.date()), F.lit(date(year, 12, 31)))
    daily_window = Window.partitionBy("department_id").orderBy("hire_date")
    cumulative_window = daily_window.rowsBetween(Window.unboundedPreceding, 0)
    trailing_window = daily_window.rowsBetween(1 - TRAILING_DAYS, 0)
    return (
        _with_hire_date(period_hires)
        .groupBy(DAY_KEY)
        .count()
        .groupBy("department_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hire_date", "count"))).alias(
                "counts"
            ),
            F.bool_or(in_year).alias("hired"),
        )
        .filter("hired")
        .withColumn("hire_date", F.explode(date_spine))
        .select(
            *DAY_KEY,
            F.zeroifnull(F.try_element_at("counts", "hire_date")).alias("count")
        )
        .withColumn("year_to_date", sum_where("count", in_year).over(cumulative_window))
        .withColumn("trailing_28", F.sum("count").over(trailing_window))
        .filter(in_year)
    )


def find_spike_days(
    hires: DataFrame, min_hires: int = 5, factor: float = 5
) -> DataFrame:
    """Find days with at least ``min_hires`` and over ``factor`` times the prior 28-day mean.

    Returns ``[department_id, hire_date, count, baseline, distinct_ids]``. Far fewer ids than rows
    suggest a duplicate load rather than bulk hiring. Distinct ids are counted in a second scan, for
    the flagged days only, to avoid shuffling the remaining hires.
    """
    dated_hires = _with_hire_date(hires)
    baseline_window = (
        Window.partitionBy("department_id")
        .orderBy(F.unix_date("hire_date"))
        .rangeBetween(-TRAILING_DAYS, -1)
    )
    count = F.col("count")
    prior_total = F.col("earlier")
    spikes = (
        dated_hires.groupBy(DAY_KEY)
        .count()
        .withColumn("earlier", F.zeroifnull(F.sum(count).over(baseline_window)))
        .filter((count >= min_hires) & (count * TRAILING_DAYS > prior_total * factor))
        .select(*DAY_KEY, count, (prior_total / TRAILING_DAYS).alias("baseline"))
    )
    return (
        dated_hires.join(broadcast_if_small(spikes), DAY_KEY)
        .groupBy(spikes.columns)
        .agg(F.count_distinct("id").alias("distinct_ids"))
    )


def _with_hire_date(hires: DataFrame) -> DataFrame:
    valid_hires = hires.filter(
        F.col("datetime").isNotNull() & F.col("department_id").isNotNull()
    )
    return valid_hires.withColumn("hire_date", utc.date("datetime"))
