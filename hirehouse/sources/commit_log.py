"""Commit log for a Parquet table, with a bounded cost per commit.

Entry ``n`` is a small file published by a single rename when write ``n`` completes. It includes the
earlier commits in its page, so a reader opens one entry per page and a writer only the latest.
The log never lists a directory whose size grows with the number of commits.
"""

import json
from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from hirehouse.sources import files

PAGE_WRITES = 256
NUMBER_BITS = 32


class Commit(NamedTuple):
    """A committed ``append`` or ``replace``, numbered from 1, with the name of its data directory."""

    number: int
    kind: str
    token: str
    folder: str


class CommitLog:
    """A commit log stored in a directory. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._last_seen = 0

    def length(self) -> int:
        """Return the number of commits. Entries are contiguous, so binary search finds the last."""
        length = self._last_seen
        if self._has(length + 1):
            for bit in reversed(range(NUMBER_BITS)):
                length += 2**bit * self._has(length + 2**bit)
            self._last_seen = length
        return length

    def writes(self) -> Iterator[Commit]:
        """Yield commits from newest to oldest, reading pages lazily."""
        number = self.length()
        while number:
            page = self._page(number)
            yield from reversed(page)
            number -= len(page)

    def number_of(self, token: str) -> int | None:
        """Return the commit number for an idempotency token, or ``None`` if it is not committed.

        Token markers are written before the commit, so each must be verified against the log.
        """
        marker_paths = files.list_paths(self.spark, self._claims(token))
        numbers = (
            int(files.base_name(path).partition("-")[0]) for path in marker_paths
        )
        return next(
            (n for n in numbers if self._has(n) and self._page(n)[-1].token == token),
            None,
        )

    def commit(self, commit: Commit) -> None:
        """Append a commit to the log. Fails if its number is already in use."""
        attempt_id = f"{commit.number}-{uuid4().hex}"
        if commit.token:
            files.write_text(
                self.spark, f"{self._claims(commit.token)}/{attempt_id}", ""
            )
        prior_commits = (
            self._page(commit.number - 1) if (commit.number - 1) % PAGE_WRITES else []
        )
        staging_path = f"{self.folder}/draft-{attempt_id}"
        files.write_text(self.spark, staging_path, json.dumps([*prior_commits, commit]))
        files.move(self.spark, staging_path, self._entry(commit.number))
        self._last_seen = commit.number

    def _page(self, number: int) -> list[Commit]:
        raw_commits = json.loads(files.read_text(self.spark, self._entry(number)))
        return [Commit(*fields) for fields in raw_commits]

    def _has(self, number: int) -> bool:
        return files.exists(self.spark, self._entry(number))

    def _entry(self, number: int) -> str:
        return f"{self.folder}/{number:010d}.json"

    def _claims(self, token: str) -> str:
        return files.build_child_path(self.folder, f"token-{token}")
