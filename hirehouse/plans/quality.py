"""Data quality audits and cleanup jobs for the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from hirehouse.operators import identity, quality
from hirehouse.plans.dataset import Dataset
from hirehouse.plans.workspace import Workspace
from hirehouse.schemas import HIRES


def null_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in the stored tables' non-nullable columns."""
    dataset = Dataset(spark, data_dir)
    return quality.count_null_violations(dataset.stored_tables(), dataset.schemas())


def duplicate_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in each table and classify them as exact duplicates or conflicts."""
    return quality.find_duplicate_ids(Dataset(spark, data_dir).stored_tables())


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find department and job ids referenced by hires but missing from the dimension tables."""
    dataset = Dataset(spark, data_dir)
    return quality.find_orphan_keys(dataset.hires(), dataset.dimensions())


def hires_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot a working copy of the hires table, then deduplicate it by employee id."""
    workspace = Workspace(spark)
    table = workspace.working_copy(HIRES, Dataset(spark, data_dir).hires())
    _, deduplicated_hires = quality.deduplicate(table, workspace.backups())
    return deduplicated_hires


def employee_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employee id to a person id by transitively linking duplicate entries."""
    return identity.resolve_identities(Dataset(spark, data_dir).hires())
