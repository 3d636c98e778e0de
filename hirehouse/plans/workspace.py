"""An isolated directory in shared storage where a job can write without modifying its input dataset."""

from collections.abc import Callable, Collection, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirehouse.operators.backups import BackupManager
from hirehouse.schemas import HIRING_SCHEMAS, Schemas
from hirehouse.sources import files, scratch
from hirehouse.sources.extracts import Extracts
from hirehouse.sources.parquet import ParquetStore, ParquetTable
from hirehouse.streaming.runner import StreamRunner, read_parquet_stream


class Workspace:
    """Tables, backups, landing directories and streaming checkpoints for a single run."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = scratch.new_scratch_path(spark)
        self.store = ParquetStore(spark, self.path("tables"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the workspace."""
        return files.build_child_path(self.folder, name)

    def table(self, name: str) -> ParquetTable:
        """Return a handle to a workspace table. The table is created on first write."""
        return self.store.table(name)

    def working_copy(self, name: str, df: DataFrame) -> ParquetTable:
        """Return a workspace table initialized with the rows of ``df``."""
        self.table(name).replace(df)
        return self.table(name)

    def backups(self, tables: Collection[str] = tuple(HIRING_SCHEMAS)) -> BackupManager:
        """Return the workspace's backup manager for the given tables."""
        return BackupManager(self.spark, self.path("backups"), tables)

    def write_schemas(self, schemas: Schemas) -> str:
        """Write one JSON schema file per table and return the directory path."""
        schema_dir = self.path("schemas")
        for table_name, schema in schemas.items():
            files.write_text(
                self.spark,
                files.build_child_path(schema_dir, f"schema_{table_name}.json"),
                schema.json(),
            )
        return schema_dir

    def land_extracts(self, lines_df: DataFrame) -> Extracts:
        """Append lines to the CSV landing directory, partitioned by ``file_name``."""
        return Extracts.write(lines_df, self.path("extracts"))

    def land(self, df: DataFrame) -> DataFrame:
        """Append rows to the landing directory and return a streaming DataFrame that reads it."""
        df.write.mode("append").parquet(self.path("landing"))
        return read_parquet_stream(self.spark, self.path("landing"), df.schema)

    def run(self, interval: str | None = None) -> StreamRunner:
        """Return a stream runner with the workspace's checkpoint and the given trigger interval."""
        return StreamRunner(self.path("progress"), interval)

    def replay(
        self,
        df: DataFrame,
        start_query: Callable[[DataFrame, StreamRunner], StreamingQuery],
    ) -> None:
        """Replay a static DataFrame through a streaming job, restarting the query for each batch."""
        for batch_df in split_into_batches(df, df.columns[0]):
            start_query(self.land(batch_df), self.run()).awaitTermination()


def split_into_batches(df: DataFrame, key_col: str) -> Iterator[DataFrame]:
    """Split the rows into two batches by key hash, so they arrive out of event-time order."""
    in_first_batch = F.xxhash64(key_col) < 0
    yield df.filter(in_first_batch)
    yield df.filter(~in_first_batch)
