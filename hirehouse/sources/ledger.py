"""Durable tracking of the inputs that have been loaded into a table."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirehouse.sources.tables import Table


class Ledger:
    """A write-ahead log of inputs, such as file names or batch ids, loaded into a target table.

    Entries are logged first with a new idempotency token, then the target is written with the same
    token. The target write commits both, so a failure at any point cannot lose or duplicate an input.
    """

    def __init__(self, log: Table, target: Table):
        self.log = log
        self.target = target

    def begin(self, entries_df: DataFrame) -> str:
        """Log the entries and return the token that the target write must use."""
        token = uuid4().hex
        self.log.append(entries_df.withColumn("token", F.lit(token)), token)
        return token

    def entries(self) -> DataFrame:
        """Return the entries whose target write was committed."""
        log_df = self.log.read()
        uncommitted_tokens = self.log.tokens() - self.target.tokens()
        return log_df.filter(~F.col("token").isin(sorted(uncommitted_tokens))).drop(
            "token"
        )

    def pending(self, candidates_df: DataFrame) -> DataFrame:
        """Return the candidates with no committed entry, using all their columns as the join key."""
        if not self.log.exists():
            return candidates_df
        return candidates_df.join(self.entries(), candidates_df.columns, "left_anti")
