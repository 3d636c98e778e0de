"""Read directories as streams and write streams to tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hirehouse.sources import files
from hirehouse.sources.scratch import is_single_process
from hirehouse.sources.settings import settings
from hirehouse.sources.tables import Table

QUERY_ID_PROPERTY = "sql.streaming.queryId"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Writes one micro-batch. The idempotency token is stable across replays of that micro-batch.
Sink = Callable[[DataFrame, str], None]


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    trigger_bytes: int = files.TRIGGER_BYTES,
) -> DataFrame:
    """Stream Parquet files from a directory in micro-batches of bounded size."""
    return files.create_stream_reader(spark, trigger_bytes).schema(schema).parquet(path)


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries with a given checkpoint location and trigger.

    With an ``interval`` such as ``"1 minute"``, a query runs until stopped. Without one, it processes
    all available data and terminates. Restarting with the same ``checkpoint`` resumes the query.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream_df: DataFrame, sink: Sink, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start the query, passing each micro-batch and its idempotency token to ``sink``."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                QUERY_ID_PROPERTY
            )
            sink(batch_df, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(write_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def start_stateful(
        self,
        stream_df: DataFrame,
        output_mode: str,
        target: Table,
        sink: Sink,
        growing: bool = False,
    ) -> StreamingQuery:
        """Start a stateful aggregation query whose sink writes to ``target``.

        State is updated only when a micro-batch is fully evaluated, so the sink must consume every
        row. A replayed micro-batch already committed to the target is evaluated with a no-op write.
        Set ``growing`` if state grows with the input rows rather than being a set of counters.
        """

        def write_or_drain(batch_df: DataFrame, token: str) -> None:
            if target.has_token(token):
                batch_df.write.format("noop").mode("append").save()
            else:
                sink(batch_df, token)

        with settings(
            stream_df.sparkSession, _get_state_settings(stream_df.sparkSession, growing)
        ):
            return self.start(stream_df, write_or_drain, output_mode)


def _get_state_settings(spark: SparkSession, growing: bool) -> dict[str, str]:
    """Return the state store and shuffle partition settings for a stateful query.

    Every state partition writes files in every micro-batch, so partitions are capped at one per core.
    Growing state uses RocksDB unless the session configures a provider. On a cluster it also keeps
    the session's partition count, which cannot change once the query has started.
    """
    overrides = {}
    if growing:
        overrides[STATE_STORE_SETTING] = spark.conf.get(
            STATE_STORE_SETTING, ROCKSDB_STATE_STORE
        )
    if not growing or is_single_process(spark):
        shuffle_partitions = int(spark.conf.get(PARTITIONS_SETTING))
        overrides[PARTITIONS_SETTING] = str(
            min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        )
    return overrides
