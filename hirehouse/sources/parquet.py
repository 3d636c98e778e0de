"""Tables stored as directories of Parquet files.

Each write is a regular Spark write to a new numbered subdirectory and becomes visible once it is in
the commit log. The current snapshot is the latest replace plus all later appends. Data files are
never renamed or deleted, so a failed write has no effect, and an existing DataFrame keeps reading
its snapshot after later commits.

Version 0.1 had no commit log: a write was committed by its ``_SUCCESS`` marker, and its token was
the suffix of the directory name. These legacy tables are migrated on first use.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import cached_property
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirehouse.errors import SchemaMismatchError, UnknownTableError
from hirehouse.functions.columns import named
from hirehouse.sources import files
from hirehouse.sources.commit_log import CommitLog, Commit
from hirehouse.sources.tables import Store, Table

CONCURRENT_WRITES = 8
LOG_FOLDER = "_log"
COMMIT_FOLDER_PATTERN = re.compile(
    r"(?P<number>\d+)-(?P<kind>append|replace)-[0-9a-f]+-?(?P<token>.*)"
)


class ParquetTable(Table):
    """A table backed by a directory of Parquet files and a commit log."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.folder = folder
        self.name = name
        self._known_schema: tuple[str, StructType] | None = None

    def exists(self) -> bool:
        return self._log.length() > 0

    def read(self) -> DataFrame:
        return self._scan(self._log.writes())

    def read_as_of(
        self, is_complete: Callable[[str], bool], token_prefix: str
    ) -> DataFrame:
        """Read the table as of the last complete write by the writer that uses ``token_prefix``.

        That writer's commits after its latest token satisfying ``is_complete`` are excluded.
        Commits from other writers are not filtered.
        """

        def iter_visible_commits(commits: Iterator[Commit]) -> Iterator[Commit]:
            for commit in commits:
                if not commit.token.startswith(token_prefix):
                    yield commit
                elif is_complete(commit.token):
                    yield commit
                    yield from commits

        return self._scan(iter_visible_commits(self._log.writes()))

    def append(self, df: DataFrame, token: str | None = None) -> None:
        if latest_commit := next(self._log.writes(), None):
            schema = self._schema(latest_commit)
            expected_dtypes = {
                field.name: field.dataType.simpleString() for field in schema
            }
            if dict(df.dtypes) != expected_dtypes:
                raise SchemaMismatchError(
                    f"{self.name!r} has {expected_dtypes}, not {dict(df.dtypes)}"
                )
            df = df.select(*map(named, schema.names))
        self._write(df, "append", token)

    def replace(self, df: DataFrame, token: str | None = None) -> None:
        self._write(df, "replace", token)

    def tokens(self) -> set[str]:
        return {commit.token for commit in self._log.writes() if commit.token}

    def has_token(self, token: str) -> bool:
        return self._log.number_of(token) is not None

    def tokens_so_far(self) -> Callable[[str], bool]:
        """Return a predicate matching the tokens committed so far, unaffected by later commits."""
        committed_numbers = range(1, self._log.length() + 1)
        return lambda token: (self._log.number_of(token) or 0) in committed_numbers

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and failed writes, which are eligible for cleanup."""
        commit_count = self._log.length()
        active_dirs = {
            commit.folder for commit in _iter_active_commits(self._log.writes())
        }
        return [
            path
            for path, match in self._write_folders()
            if int(match["number"]) <= commit_count and match.string not in active_dirs
        ]

    @cached_property
    def _log(self) -> CommitLog:
        log_dir = files.build_child_path(self.folder, LOG_FOLDER)
        if not files.exists(self.spark, log_dir):
            self._adopt_unlogged_writes(log_dir)
        return CommitLog(self.spark, log_dir)

    def _adopt_unlogged_writes(self, log_dir: str) -> None:
        """Backfill the commit log of a version 0.1 table and publish it with a single rename.

        If several callers migrate concurrently, the first rename wins.
        """
        write_dirs = self._write_folders()
        staging_log = CommitLog(self.spark, f"{log_dir}-{uuid4().hex}")
        completed_writes = [
            match
            for path, match in write_dirs
            if files.is_write_complete(self.spark, path)
        ]
        for number, match in enumerate(completed_writes, 1):
            staging_log.commit(
                Commit(number, match["kind"], match["token"], match.string)
            )
        if completed_writes:
            with suppress(FileExistsError):
                files.move(self.spark, staging_log.folder, log_dir)

    def _write_folders(self) -> Iterator[tuple[str, re.Match]]:
        """Yield the path and parsed directory name of every attempted write, oldest first."""
        for path in files.list_paths(self.spark, self.folder):
            if match := COMMIT_FOLDER_PATTERN.fullmatch(files.decode_child_name(path)):
                yield path, match

    def _write(self, df: DataFrame, kind: str, token: str | None) -> None:
        if token and self.has_token(token):
            return
        number = self._log.length() + 1
        if number == 1:
            # Create an empty log so an uncommitted first write is not migrated as a legacy write.
            files.make_folder(self.spark, self._log.folder)
        commit = Commit(
            number, kind, token or "", f"{number:08d}-{kind}-{uuid4().hex[:8]}"
        )
        df.write.parquet(files.build_child_path(self.folder, commit.folder))
        self._log.commit(commit)
        self._known_schema = commit.folder, df.schema

    def _scan(self, commits: Iterable[Commit]) -> DataFrame:
        active_commits = list(_iter_active_commits(commits))
        if not active_commits:
            raise UnknownTableError(f"table {self.name!r} does not exist")
        return self.spark.read.schema(self._schema(active_commits[0])).parquet(
            *map(self._path, active_commits)
        )

    def _schema(self, commit: Commit) -> StructType:
        cache_entry = self._known_schema
        if cache_entry is None or cache_entry[0] != commit.folder:
            cache_entry = (
                commit.folder,
                self.spark.read.parquet(self._path(commit)).schema,
            )
            self._known_schema = cache_entry
        return cache_entry[1]

    def _path(self, commit: Commit) -> str:
        return files.literal(files.build_child_path(self.folder, commit.folder))


class ParquetStore(Store):
    """A store with one subdirectory per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, ParquetTable] = {}

    def table(self, name: str) -> ParquetTable:
        if name not in self._tables:
            self._tables[name] = ParquetTable(
                self.spark, files.build_child_path(self.folder, name), name
            )
        return self._tables[name]

    def append_all(
        self, dfs_by_table: Mapping[str, DataFrame], token: str | None = None
    ) -> None:
        """Append to multiple tables concurrently, so large writes do not block small ones."""
        with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
            futures = []
            for name, df in dfs_by_table.items():
                # Wrap each call separately so every thread gets its own copy of the job properties.
                append = inheritable_thread_target(self.spark)(self.table(name).append)
                futures.append(pool.submit(append, df, token))
        for future in futures:
            future.result()


def _iter_active_commits(commits: Iterable[Commit]) -> Iterator[Commit]:
    """Yield commits up to and including the latest replace. Expects newest-first input."""
    for commit in commits:
        yield commit
        if commit.kind == "replace":
            return
