"""Test approximations and models against exact results computed with NumPy or plain Python."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirehouse.operators import clusters, identity, sketches
from hirehouse.plans import models
from hirehouse.plans.shared_sql import POSTED_HIRES, build_dated_hires_cte
from hirehouse.sources.local_rows import create_local_df
from tests.support import rows_of, fetch_sql_rows

PAIR_DDL = "department_id bigint, job_id bigint"


def test_approx_distinct_employees_is_within_tolerance(spark, data_dir):
    exact = fetch_sql_rows(
        f"""WITH {build_dated_hires_cte()}
        SELECT year, department_id, count(*), count(DISTINCT id) FROM dated
        WHERE id IS NOT NULL AND department_id IS NOT NULL GROUP BY ROLLUP (year, department_id)""",
        data_dir,
    )
    actual = rows_of(models.approx_distinct_employees(spark, data_dir))
    estimates = {row[:3]: row[3] for row in actual}
    assert estimates == {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact
    }


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = fetch_sql_rows(
        f"""WITH {POSTED_HIRES}
        SELECT year(received_at), quarter(received_at),
            list_sort(list((epoch_us(received_at) - epoch_us(datetime)) / 3.6e9))
        FROM posted WHERE datetime IS NOT NULL GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    actual = sorted(rows_of(models.approx_arrival_lag(spark, data_dir)))
    for (*period, lags), row in zip(exact, actual, strict=True):
        n = len(lags)
        assert row[:3] == (*period, n)
        for q, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n), n)
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]


def assert_frequent_names(actual, exact_counts):
    total = exact_counts.total()
    assert {name for name, n in exact_counts.items() if n >= total / 1000} <= {
        row[0] for row in actual
    }
    for name, estimate, reported_total in actual:
        assert reported_total == total
        assert exact_counts[name] >= total / 2000 >= abs(estimate - exact_counts[name])


def test_detects_placeholder_names(spark, data_dir):
    names = fetch_sql_rows(
        "SELECT name FROM hired_employees WHERE name IS NOT NULL", data_dir
    )
    actual = rows_of(models.approx_placeholder_names(spark, data_dir))
    assert_frequent_names(actual, Counter(name for (name,) in names))


def test_frequent_values_detects_names_at_threshold_with_high_cardinality(spark):
    name_expr = "CASE WHEN id % 1000 = 0 THEN '' WHEN id % 2500 = 1 THEN 'rare' ELSE string(id) END"
    names_df = spark.range(0, 200_000, numPartitions=5).select(
        F.expr(name_expr).alias("name")
    )
    actual = rows_of(sketches.frequent_values(names_df, "name"))
    assert_frequent_names(actual, Counter(name for (name,) in rows_of(names_df)))
    assert (
        sketches.frequent_values(names_df.filter("name = 'nobody'"), "name").collect()
        == []
    )


def test_forecast_matches_least_squares_and_outperforms_mean_baseline(
    spark, sample_dir
):
    series = defaultdict(lambda: np.zeros(24))
    for department, quarter_index, count in fetch_sql_rows(
        f"""WITH {build_dated_hires_cte()} SELECT department_id, 4 * (year - 2017) + quarter - 1, count(*)
        FROM dated WHERE year BETWEEN 2017 AND 2022 GROUP BY ALL""",
        sample_dir,
    ):
        series[department][quarter_index] = count
    design_matrix = np.column_stack([np.arange(24), np.tile(np.eye(4), (6, 1))])
    forecast_error = baseline_error = 0
    for department, quarter, actual, forecast in rows_of(
        models.hiring_forecast(spark, sample_dir)
    ):
        train_counts = series[department][:20]
        fitted = (
            design_matrix[19 + quarter]
            @ np.linalg.lstsq(design_matrix[:20], train_counts)[0]
        )
        assert forecast == pytest.approx(max(fitted, 0), abs=1e-9)
        forecast_error += abs(forecast - actual)
        baseline_error += abs(train_counts.mean() - actual)
    assert forecast_error < baseline_error


def test_department_suggestions_outperform_majority_baseline_on_holdout_year(
    spark, sample_dir
):
    suggestions_df = models.suggest_missing_department(spark, sample_dir)
    holdout_rows = suggestions_df.filter(F.col("department_id").isNotNull()).collect()
    num_correct = sum(row.suggested_id == row.department_id for row in holdout_rows)
    assert num_correct > 2 * max(
        Counter(row.department_id for row in holdout_rows).values()
    )


def assert_clusters_converged(actual, pairs, wanted):
    departments, jobs = (sorted(set(column)) for column in zip(*pairs, strict=True))
    counts = np.zeros((len(departments), len(jobs)))
    for (department, job), count in Counter(pairs).items():
        counts[departments.index(department), jobs.index(job)] = count
    profiles = counts / counts.sum(axis=1, keepdims=True)
    ids, hires, labels, distances = map(np.array, zip(*sorted(actual), strict=True))
    assert list(ids) == departments and list(hires) == list(counts.sum(axis=1))
    assert len(set(labels)) == min(wanted, len(np.unique(profiles, axis=0)))
    for label in set(labels):
        in_cluster = labels == label
        centroid_distances = np.linalg.norm(
            profiles - profiles[in_cluster].mean(axis=0), axis=1
        )
        assert label == ids[in_cluster].min()
        assert distances[in_cluster] == pytest.approx(
            centroid_distances[in_cluster], abs=1e-9
        )
        assert all(centroid_distances >= distances - 1e-9)


def test_departments_are_assigned_to_nearest_centroid(spark, data_dir):
    sql = "FROM (SELECT department_id, job_id FROM hired_employees) WHERE COLUMNS(*) IS NOT NULL"
    actual = rows_of(models.department_job_mix_clusters(spark, data_dir))
    assert_clusters_converged(actual, fetch_sql_rows(sql, data_dir), wanted=8)


def test_identical_profiles_share_cluster_regardless_of_row_order(spark):
    pairs = [(1, 1), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2), (3, 3), (4, 3), (5, 1)]
    forward_result, reversed_result = (
        sorted(
            rows_of(clusters.cluster_by_job_mix(create_local_df(spark, rows, PAIR_DDL)))
        )
        for rows in (pairs, pairs[::-1])
    )
    assert forward_result == reversed_result
    assert_clusters_converged(forward_result, pairs, wanted=8)


def test_empty_cluster_is_reseeded(spark, monkeypatch):
    pairs = [(1, 1), (2, 1), (2, 2), (3, 2), (4, 3)]
    monkeypatch.setattr(clusters, "_seeds", lambda cells, wanted: [1, 2, 404])
    actual = rows_of(
        clusters.cluster_by_job_mix(create_local_df(spark, pairs, PAIR_DDL), 3)
    )
    assert_clusters_converged(actual, pairs, wanted=3)


def test_connected_components_converge_in_few_iterations_on_long_chains(
    spark, monkeypatch
):
    ascending_ids = list(range(1000))
    shuffled_ids = random.Random(3).sample(range(1000, 2000), 1000)
    edges = [
        sorted(pair, reverse=True)
        for chain in (ascending_ids, shuffled_ids)
        for pair in pairwise(chain)
    ]
    checkpoint_calls = []
    original_checkpoint = identity.checkpoint_and_measure

    def checkpoint_spy(df, **metrics):
        checkpoint_calls.append(df)
        return original_checkpoint(df, **metrics)

    monkeypatch.setattr(identity, "checkpoint_and_measure", checkpoint_spy)
    components_df = identity.find_connected_components(
        create_local_df(spark, edges, "high bigint, low bigint")
    )
    assert sorted(rows_of(components_df)) == [
        (n, n // 1000 * 1000) for n in range(2000) if n % 1000
    ]
    assert len(checkpoint_calls) <= 25
