"""Least-squares trends and forecasts of each department's quarterly hires.

All departments share a time axis, so each regression has a closed-form solution based on a few
sums. Quarters without hires contribute zero to those sums, so no gap filling is needed. All
departments are fitted in a single aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirehouse.functions import utc
from hirehouse.functions.columns import sum_where
from hirehouse.operators.reports import QUARTERS, count_hires


def fit_trends(hires: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Fit a linear trend to each department's quarterly hire counts over the given years.

    Returns ``[department_id, hires, slope, intercept, r_squared]``. Quarters are indexed from 0.
    ``r_squared`` is null if the counts have zero variance.
    """
    n = len(QUARTERS) * (last_year - first_year + 1)
    mean_x = (n - 1) / 2
    sum_squares_x = n * (n * n - 1) / 12
    y = F.col("count").cast("decimal(18,0)")
    sum_squares_y = (n * F.sum(y * y) - F.sum(y) * F.sum(y)).cast("double") / n
    slope = F.sum((F.col("x") - mean_x) * F.col("count")) / sum_squares_x
    return (
        _build_quarterly_series(hires, first_year, last_year)
        .groupBy("department_id")
        .agg(
            F.sum("count").alias("hires"),
            slope.alias("slope"),
            (F.sum("count") / n - slope * mean_x).alias("intercept"),
            F.try_divide(slope * slope * sum_squares_x, sum_squares_y).alias(
                "r_squared"
            ),
        )
    )


def forecast_next_year(hires: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Return ``[department_id, quarter, actual, forecast]`` for the year after ``last_year``.

    The model is a linear trend with additive quarterly seasonality, fitted only on the given years.
    Forecasts are floored at 0. ``actual`` is the observed hire count in the forecast year.
    """
    n_years = last_year - first_year + 1
    if n_years < 2:
        raise ValueError("telling trend from season takes at least two years")
    mean_year = (first_year + last_year) / 2
    sum_squares_x = n_years * (n_years * n_years - 1) / 12
    is_training = F.col("year") <= last_year
    sum_products = F.sum(
        F.when(is_training, (F.col("year") - mean_year) * F.col("count"))
    )
    growth_per_year = sum_products / (len(QUARTERS) * sum_squares_x)
    forecast_rows = []
    for quarter in QUARTERS:
        in_quarter = F.col("quarter") == quarter
        seasonal_mean = sum_where("count", is_training & in_quarter) / n_years
        forecast = seasonal_mean + growth_per_year * (last_year + 1 - mean_year)
        row = F.struct(
            F.lit(quarter).alias("quarter"),
            sum_where("count", ~is_training & in_quarter).alias("actual"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast"),
        )
        forecast_rows.append(row)
    return (
        _build_quarterly_series(hires, first_year, last_year + 1)
        .groupBy("department_id")
        .agg(
            F.array(*forecast_rows).alias("quarters"),
            F.bool_or(is_training).alias("trained"),
        )
        .filter("trained")
        .select("department_id", F.inline("quarters"))
    )


def _build_quarterly_series(
    hires: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    filtered = hires.filter(
        utc.in_years("datetime", first_year, last_year)
        & F.col("department_id").isNotNull()
    )
    quarter_index = (F.col("year") - first_year) * len(QUARTERS) + F.col("quarter") - 1
    return count_hires(filtered, "department_id", "year", "quarter").withColumn(
        "x", quarter_index
    )
