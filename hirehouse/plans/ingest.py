"""Jobs that ingest and audit the request log."""

from pyspark.sql import DataFrame, SparkSession

from hirehouse.operators import ingest, request_audits
from hirehouse.operators.ingest import OUTCOME_LOG, REJECT_LOG, Ingestion
from hirehouse.plans.dataset import Dataset
from hirehouse.plans.workspace import Workspace
from hirehouse.schemas import HIRE_FOREIGN_KEYS, HIRE_SCHEMA, HIRES

OFFERS = "offers"


def ingest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every posted batch into new tables, and return the outcome of each."""
    dataset = Dataset(spark, data_dir)
    store = Workspace(spark).store
    Ingestion(dataset.schemas(), store).run(dataset.requests())
    return store.read(OUTCOME_LOG).select(
        "batch_id", "table_name", "status", "ingested"
    )


def ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only batches that satisfy NOT NULL constraints, and return every batch's outcome."""
    dataset = Dataset(spark, data_dir)
    store = Workspace(spark).store
    Ingestion(dataset.schemas(), store, strict=True).run(dataset.requests())
    return store.read(OUTCOME_LOG).select(
        "batch_id", "status", "bad_records", "ingested"
    )


def strict_mode_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per sender, what would be rejected if strict mode were enabled."""
    dataset = Dataset(spark, data_dir)
    return request_audits.measure_strict_mode_impact(
        dataset.requests(), dataset.schemas()
    )


def ingest_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all violations in rejected batches to the reject log, and read it back."""
    dataset = Dataset(spark, data_dir)
    log_table = Workspace(spark).table(REJECT_LOG)
    log_table.append(ingest.reject_log(dataset.requests(), dataset.schemas()))
    return log_table.read()


def ingest_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the accepted hire batches to a copy of the hires table."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    table = workspace.working_copy(HIRES, dataset.hires())
    Ingestion(dataset.schemas(), workspace.store, tables=[HIRES]).run(
        dataset.requests()
    )
    return table.read()


def ingest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the declared offers table from its accepted batches."""
    dataset = Dataset(spark, data_dir)
    store = Workspace(spark).store
    Ingestion(dataset.schemas(), store, keep_origin=True, tables=[OFFERS]).run(
        dataset.requests()
    )
    return store.read(OFFERS)


def ingest_upsert_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert posted hires by id into a copy of the hires table, so corrections replace rows."""
    dataset = Dataset(spark, data_dir)
    table = Workspace(spark).working_copy(HIRES, dataset.hires())
    ingest.upsert(dataset.requests(), HIRE_SCHEMA, table)
    return table.read()


def ingest_salvage_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the valid records from rejected hire batches, and quarantine the rest."""
    requests = Dataset(spark, data_dir).requests()
    workspace = Workspace(spark)
    recovered = workspace.table("recovered_hires")
    ingest.salvage(
        requests, HIRES, HIRE_SCHEMA, recovered, workspace.table("quarantine")
    )
    return recovered.read()


def ingest_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the keys and JSON types posted per table, and when first seen."""
    dataset = Dataset(spark, data_dir)
    return request_audits.audit_schema_drift(dataset.requests(), dataset.schemas())


def ingest_retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retries of earlier requests, which would append duplicate rows."""
    return request_audits.find_retries(Dataset(spark, data_dir).request_log())


def ingest_conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted hire values that become null when cast, per sender and field."""
    return request_audits.count_conversion_losses(
        Dataset(spark, data_dir).requests(), HIRES, HIRE_SCHEMA
    )


def ingest_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posted hires whose department or job is missing from the dimension tables.

    Also report whether the referenced record was posted in time.
    """
    dataset = Dataset(spark, data_dir)
    return request_audits.find_unresolved_keys(
        dataset.requests(),
        dataset.schemas(),
        HIRES,
        HIRE_FOREIGN_KEYS,
        dataset.dimensions(),
    )
