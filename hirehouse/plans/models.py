"""Approximate aggregations and statistical models for hiring data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirehouse.functions import utc
from hirehouse.operators import clusters, sketches, suggest, trends
from hirehouse.operators.validate import extract_accepted_records
from hirehouse.plans.dataset import Dataset
from hirehouse.plans.workspace import Workspace
from hirehouse.schemas import HIRE_SCHEMA, HIRES

FIRST_YEAR = 2017
LATEST_YEAR = 2022


def approx_distinct_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per year and department, then estimate distinct employee counts from them."""
    sketch_table = Workspace(spark).table("employee_sketches")
    sketch_table.append(sketches.summarise_employees(Dataset(spark, data_dir).hires()))
    return sketches.estimate_employees(sketch_table.read())


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hire-to-ingestion lag, which indicates when a quarterly report is final."""
    requests = Dataset(spark, data_dir).requests()
    return sketches.arrival_lag(extract_accepted_records(requests, HIRES, HIRE_SCHEMA))


def approx_placeholder_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely placeholder names by their high frequency, using bounded memory."""
    return sketches.frequent_values(Dataset(spark, data_dir).hires(), "name")


def hiring_trend_fit(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LATEST_YEAR,
) -> DataFrame:
    """Fit a linear trend to each department's quarterly hire counts."""
    return trends.fit_trends(Dataset(spark, data_dir).hires(), first_year, last_year)


def hiring_forecast(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    year: int = LATEST_YEAR,
) -> DataFrame:
    """Forecast a year's quarterly hires per department from prior years, alongside actuals."""
    return trends.forecast_next_year(
        Dataset(spark, data_dir).hires(), first_year, year - 1
    )


def suggest_missing_department(
    spark: SparkSession, data_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Train on labeled hires before ``year`` and predict a department for the remaining hires.

    Predictions cover hires with no department, as well as later or undated hires whose known
    departments can be used for evaluation.
    """
    hires = (
        Dataset(spark, data_dir)
        .hires()
        .select("id", "datetime", "job_id", "department_id")
    )
    is_train = F.col("department_id").isNotNull() & (
        F.col("datetime") < utc.start_of_year(year)
    )
    model = suggest.fit_department_model(hires.filter(is_train))
    return suggest.suggest_departments(hires.filter(~is_train.eqNullSafe(True)), model)


def department_job_mix_clusters(
    spark: SparkSession, data_dir: str, groups: int = 8
) -> DataFrame:
    """Cluster departments by their distribution of hires across jobs."""
    return clusters.cluster_by_job_mix(Dataset(spark, data_dir).hires(), groups)
