"""Test physical plans for predicate pushdown, column pruning, shuffles and skew handling."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hirehouse.operators import request_audits, skew, validate
from hirehouse.operators.backups import BackupManager
from hirehouse.operators.incremental import IncrementalBackup
from hirehouse.operators.refresh import MaterializedReport
from hirehouse.plans import backups_sql, quality_sql, reports_sql
from hirehouse.plans.dataset import Dataset
from hirehouse.plans.registry import discover_plans
from hirehouse.sources.settings import settings
from tests.support import (
    assert_matches_sql,
    collect_row_counts,
    get_final_plan,
    task_metrics,
)

NO_BROADCAST = {
    skew.BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_interleaved_history(spark, num_snapshots):
    """Build a history with 50 rows per snapshot, interleaved across two partitions."""
    df = spark.range(50 * num_snapshots, numPartitions=2)
    return df.select(
        F.format_string("s%02d", df.id % num_snapshots).alias("snapshot_id"), "id"
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(60_000).withColumn("key", F.expr("IF(id % 3 = 0, 0, id % 1000)"))


def test_year_filter_is_pushed_down_and_columns_are_pruned(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            discover_plans()["hiring_quarterly"](spark, sample_dir)
        )
    assert "GreaterThanOrEqual(datetime," in plan and "LessThan(datetime," in plan
    assert "struct<datetime:timestamp,department_id:bigint,job_id:bigint>" in plan


def test_filters_do_not_reparse_request_bodies(spark, sample_dir):
    plan = get_physical_plan(
        validate.extract_accepted_hires(
            Dataset(spark, sample_dir).read("ingest_requests")
        )
    )
    assert plan.count("StructField(department_id,StringType") == 1
    assert "Exchange" not in plan


def test_strict_mode_impact_parses_each_batch_once(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    plan = get_physical_plan(
        request_audits.measure_strict_mode_impact(
            dataset.request_log(), dataset.schemas()
        )
    )
    assert plan.count("StructField(department_id,StringType") == 1


def test_refresh_does_not_shuffle_request_bodies_with_broadcast_disabled(
    spark, sample_dir, store, monkeypatch
):
    dataset = Dataset(spark, sample_dir)
    table = store.table("quarterly_report")
    plans = []
    report = MaterializedReport(store, dataset.departments(), dataset.jobs())
    original_replace = table.replace
    report.create(dataset.hires())

    def explain_and_replace(df, token):
        execution = df._jdf.queryExecution()
        plans.append(spark._jvm.PythonSQLUtils.explainString(execution, "formatted"))
        original_replace(df, token)

    monkeypatch.setattr(table, "replace", explain_and_replace)
    with settings(spark, NO_BROADCAST):
        report.refresh(dataset.request_log().where("batch_id % 2 = 0"))
        report.refresh(dataset.request_log())
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    assert shuffle_inputs and not any("body" in columns for columns in shuffle_inputs)
    assert ["LeftSemi" in plan for plan in plans] == [False, True]
    assert_matches_sql(report.read(), reports_sql.QUARTERLY_REPORT_REFRESH, sample_dir)


@pytest.mark.parametrize(
    "name",
    [
        "backup_exposure",
        "hiring_daily_running",
        "hiring_forecast",
        "hiring_stacked_series",
        "ingest_key_drift",
        "suggest_missing_department",
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, edge_dir, name):
    plan = get_physical_plan(discover_plans()[name](spark, edge_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)


@pytest.mark.parametrize(
    "name, sql",
    [
        ("employee_identity_groups", quality_sql.EMPLOYEE_IDENTITY_GROUPS),
        ("hiring_spike_days", reports_sql.HIRING_SPIKE_DAYS),
        ("snapshot_change_feed", backups_sql.SNAPSHOT_CHANGE_FEED),
    ],
    ids=["identity", "spikes", "feed"],
)
def test_results_match_sql_with_broadcast_disabled(spark, edge_dir, name, sql):
    with settings(spark, NO_BROADCAST):
        assert_matches_sql(discover_plans()[name](spark, edge_dir), sql, edge_dir)


def test_broadcast_depends_on_byte_size_not_row_count(spark, skewed):
    with settings(spark, NO_BROADCAST | {skew.BROADCAST_SETTING: "10000"}):
        for length, expect_broadcast in ((10, True), (10_000, False)):
            lookup_df = spark.range(1, 3).select(
                "id", F.repeat(F.lit("x"), length).alias("text")
            )
            plan = get_physical_plan(
                skewed.join(skew.broadcast_if_small(lookup_df), "id")
            )
            assert ("BroadcastHashJoin" in plan) == expect_broadcast


@pytest.mark.parametrize(
    "prepare",
    [skew.broadcast_if_small, lambda lookup_df: skew.broadcast_if_few(lookup_df, 1000)],
)
def test_skew_join_splits_hot_key_above_broadcast_threshold(spark, skewed, prepare):
    with settings(spark, NO_BROADCAST | LOW_SKEW_THRESHOLDS):
        joined_df = skewed.join(prepare(skewed.groupBy("key").count()), "key")
        assert "skew=true" in get_final_plan(joined_df)


def test_hot_key_row_numbers_are_correct_across_range_partitions(skewed, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 7_500)
    partitioned_df = skew.partition_by_range(skewed, ["key", "id"])
    assert (
        partitioned_df.groupBy(skew.SLICE).count().agg(F.max("count")).first()[0]
        < 15_000
    )
    key_window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.select(
        "id", F.row_number().over(key_window), F.first("id").over(key_window)
    )
    numbered_df = skew.with_row_numbers(partitioned_df, ["key"], ["id"]).select(
        "id", "position", "first.id"
    )
    assert collect_row_counts(
        numbered_df.toDF("id", "position", "first")
    ) == collect_row_counts(expected_df)


@pytest.mark.parametrize("snapshots", [5, 40])
def test_save_history_does_not_buffer_rows_in_memory(spark, tmp_path, snapshots):
    backups = BackupManager(spark, str(tmp_path / "backups"), ["jobs"])
    original_conf = spark.conf.getAll
    with settings(spark, NO_COALESCING), task_metrics(spark, tmp_path) as tasks:
        saved_entries = backups.save_history(
            "jobs", make_interleaved_history(spark, snapshots)
        )
    write_tasks = [task for task in tasks if task["Output Metrics"]["Records Written"]]
    assert {task["Peak Execution Memory"] for task in write_tasks} == {0}
    assert [entry.row_count for entry in saved_entries] == [50] * snapshots
    assert collect_row_counts(backups.read("jobs", "s03")) == collect_row_counts(
        spark.range(3, 50 * snapshots, snapshots)
    )
    assert spark.conf.getAll == original_conf


def test_incremental_backup_writes_one_change_file_per_snapshot(spark, tmp_path):
    backup = IncrementalBackup(spark, str(tmp_path))
    with settings(spark, NO_COALESCING):
        backup.write(make_interleaved_history(spark, 40))
    assert len(list(tmp_path.glob("changes/*/*.avro"))) == 40
    assert collect_row_counts(backup.rebuild("s39")) == collect_row_counts(
        spark.range(39, 2000, 40)
    )
