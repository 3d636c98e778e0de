"""Storage-agnostic table and store interfaces."""

from collections.abc import Callable, Mapping
from typing import Protocol

from pyspark.sql import DataFrame

TableReader = Callable[[str], DataFrame]


class Table(Protocol):
    """A named table that is modified only by appends and full overwrites.

    Writes are atomic. A write may include an idempotency ``token``; later writes with the same
    token are skipped, which makes job retries and micro-batch replays safe.
    A table supports a single writer and concurrent readers.
    """

    name: str

    def exists(self) -> bool:
        """Return whether the table exists."""

    def read(self) -> DataFrame:
        """Read the current rows. Raises ``UnknownTableError`` if the table does not exist."""

    def count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""
        return self.read().count() if self.exists() else 0

    def append(self, df: DataFrame, token: str | None = None) -> None:
        """Append rows without deduplicating, creating the table if it does not exist."""

    def replace(self, df: DataFrame, token: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""

    def tokens(self) -> set[str]:
        """Return the idempotency tokens of all committed writes."""

    def has_token(self, token: str) -> bool:
        """Return whether a write with this token has been committed."""


class Store(Protocol):
    """A collection of tables backed by a directory or a database."""

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""

    def read(self, name: str) -> DataFrame:
        """Read the current rows of the named table."""
        return self.table(name).read()

    def append_all(
        self, dfs_by_table: Mapping[str, DataFrame], token: str | None = None
    ) -> None:
        """Append to multiple tables. Not atomic: if one append fails, others may have committed."""
        for name, df in dfs_by_table.items():
            self.table(name).append(df, token)
