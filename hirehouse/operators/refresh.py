"""A materialized quarterly report, refreshed incrementally without rescanning existing hires."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirehouse.operators.reports import (
    REPORT_KEY,
    count_hires,
    count_by_dimensions,
    total,
    join_dimensions,
)
from hirehouse.operators.skew import fits_broadcast
from hirehouse.operators.validate import (
    extract_accepted_hires,
    extract_accepted_records,
)
from hirehouse.schemas import HIRE_SCHEMA, HIRES
from hirehouse.sources.ledger import Ledger
from hirehouse.sources.scratch import checkpoint_and_measure
from hirehouse.sources.tables import Store


class MaterializedReport:
    """Hire counts for all years, stored as ``[year, quarter, department, job, count, added]``.

    ``added`` is the portion of ``count`` contributed by refreshes. Batch ids are committed to a
    ledger with each refresh, so a batch is counted exactly once, even if replayed or out of order.
    """

    def __init__(
        self,
        store: Store,
        departments: DataFrame,
        jobs: DataFrame,
        name: str = "quarterly_report",
    ):
        self._table = store.table(name)
        self._ledger = Ledger(store.table(f"{name}_batches"), self._table)
        self._dimensions = departments, jobs

    def create(self, hires: DataFrame) -> None:
        """Build the report from the stored hires if it does not already exist."""
        if not self._table.exists():
            self._table.replace(
                self._counts(hires).withColumn("added", F.lit(0).cast("long"))
            )

    def refresh(self, requests: DataFrame) -> None:
        """Merge accepted hires from unprocessed batches into the report."""
        pending = self._ledger.pending(requests.select("batch_id"))
        batch_ids, metrics = checkpoint_and_measure(pending, count=F.count("*"))
        if not metrics["count"]:
            return
        new_counts = self._added_counts(requests, batch_ids, metrics["count"])
        merged = (
            self.read()
            .unionByName(new_counts.withColumn("added", F.col("count")))
            .groupBy(*REPORT_KEY)
            .agg(F.sum("count").alias("count"), F.sum("added").alias("added"))
        )
        self._table.replace(merged, self._ledger.begin(batch_ids))

    def read(self) -> DataFrame:
        """Return the current report."""
        return self._table.read()

    def _added_counts(
        self, requests: DataFrame, batch_ids: DataFrame, n_batches: int
    ) -> DataFrame:
        """Count hires in the pending batches without shuffling request bodies.

        A small set of batch ids is broadcast to avoid parsing already processed bodies. A larger
        set is joined to the per-batch counts instead.
        """
        if not self._ledger.log.exists():
            return self._counts(extract_accepted_hires(requests))
        if fits_broadcast(batch_ids, n_batches):
            new_requests = requests.join(F.broadcast(batch_ids), "batch_id", "semi")
            return self._counts(extract_accepted_hires(new_requests))
        hires = extract_accepted_records(requests, HIRES, HIRE_SCHEMA).select(
            "batch_id", "record.*"
        )
        per_batch = count_hires(
            hires, "batch_id", "year", "quarter", "department_id", "job_id"
        )
        enriched = join_dimensions(
            per_batch.join(batch_ids, "batch_id", "semi"), *self._dimensions
        )
        return total(enriched, *REPORT_KEY)

    def _counts(self, hires: DataFrame) -> DataFrame:
        return count_by_dimensions(hires, *self._dimensions, *REPORT_KEY)
