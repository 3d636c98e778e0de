"""Compare every plan expressible in SQL with its reference query, on typical and edge-case data."""

from importlib import import_module

import pytest

from hirehouse.plans.registry import discover_plans
from tests.support import assert_matches_sql

PLANS = discover_plans()
REFERENCE_SQL = {
    name: getattr(import_module(f"{plan.__module__}_sql"), name.upper(), None)
    for name, plan in PLANS.items()
}
TESTED_WITHOUT_SQL = {
    "approx_arrival_lag",
    "approx_distinct_employees",
    "approx_placeholder_names",
    "backup_during_ingest",
    "department_job_mix_clusters",
    "quarter_department_columns",
}
ORDERED_PLANS = {
    "department_shares",
    "departments_above_average",
    "hiring_quarterly",
    "hiring_quarterly_wide",
    "hiring_stacked_series",
    "list_snapshots",
    "quarter_department_matrix",
    "snapshot_catalog",
}


@pytest.mark.parametrize("name", sorted(set(PLANS) - TESTED_WITHOUT_SQL))
def test_plan_matches_reference_sql(spark, request, dataset, name):
    data_dir = request.getfixturevalue(dataset)
    assert_matches_sql(
        PLANS[name](spark, data_dir),
        REFERENCE_SQL[name],
        data_dir,
        ordered=name in ORDERED_PLANS,
    )
