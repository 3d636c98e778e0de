"""Join, partitioning and window utilities that preserve parallelism on skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from hirehouse.functions.columns import named
from hirehouse.sources.scratch import checkpoint, checkpoint_and_measure

BROADCAST_SETTING = "spark.hirehouse.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
FIELD_BYTES = 16
SLICE = "slice"
ROWS_PER_SLICE = 2_000_000


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and broadcast it if it is within the size threshold.

    The threshold is the session setting ``spark.hirehouse.maxBroadcastBytes``. Larger inputs use a
    shuffle join. Checkpointing gives each side its own shuffle, which adaptive query execution
    (AQE) needs to split a skewed partition. AQE cannot do this when the join reads directly from
    an aggregation on the same key.
    """
    row_bytes = F.lit(FIELD_BYTES * len(lookup.columns)).cast("long")
    for field in lookup.schema:
        value = named(field.name)
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(value))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += F.zeroifnull(F.octet_length(F.to_json(value)))
    checkpointed, metrics = checkpoint_and_measure(
        lookup, size=F.zeroifnull(F.sum(row_bytes))
    )
    return (
        F.broadcast(checkpointed)
        if metrics["size"] <= _broadcast_limit(lookup)
        else checkpointed
    )


def broadcast_if_few(lookup: DataFrame, at_most: int) -> DataFrame:
    """Broadcast or rebalance a numeric lookup based on its max row count, without checkpointing."""
    return (
        F.broadcast(lookup)
        if fits_broadcast(lookup, at_most)
        else lookup.hint("rebalance")
    )


def fits_broadcast(lookup: DataFrame, at_most: int) -> bool:
    """Return whether ``at_most`` rows of a numeric lookup fit within the broadcast threshold."""
    return at_most * FIELD_BYTES * len(lookup.columns) <= _broadcast_limit(lookup)


def repartition_small_scan(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a file scan before expensive parsing if it would leave most cores idle.

    Text compresses so well that a few splits can take minutes to process. Large inputs already
    have enough splits and are returned without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *unique_key)
        if 2 * df.rdd.getNumPartitions() < n_cores
        else df
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values per key, treating nulls as lowest.

    Uses an aggregation instead of a window so hot keys are partially aggregated before the shuffle.
    """
    payload = F.struct(*(named(name) for name in rows.columns if name not in keys))
    latest = rows.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*order_cols)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*map(named, rows.columns))


def partition_by_range(rows: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Split rows into roughly equal range partitions and add the partition id as ``slice``.

    The input is checkpointed so that sampling for range boundaries does not recompute it. The
    result is checkpointed so that retried tasks see the same slices.
    """
    input_df, metrics = checkpoint_and_measure(rows, count=F.count("*"))
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    partitioned = input_df.repartitionByRange(
        max(n_cores, metrics["count"] // ROWS_PER_SLICE), *order_cols
    )
    return checkpoint(partitioned.withColumn(SLICE, F.spark_partition_id()))


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Assign row numbers per key without shuffling all of a key's rows to a single task.

    Adds a 1-based ``position`` and ``first``, the ``order_cols`` values of the key's first row.
    Requires non-null keys and a ``slice`` column that is non-decreasing by ``order_cols`` within
    each key. Rows are numbered within their slice and offset by the row counts of preceding slices.
    """
    slice_keys = [*keys, SLICE]
    sort_key = F.struct(*order_cols)
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*slice_keys)
        .agg(F.count("*").alias("rows"), F.min(sort_key).alias("least"))
        .select(
            *slice_keys,
            F.sum("rows").over(preceding).alias("rows_before"),
            F.min("least").over(preceding).alias("first_before"),
        )
        .filter(F.col("rows_before").isNotNull())
    )
    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.join(offsets, slice_keys, "left").select(
        *(named(name) for name in df.columns if name != SLICE),
        (F.zeroifnull("rows_before") + F.row_number().over(slice_window)).alias(
            "position"
        ),
        F.coalesce("first_before", F.first(sort_key).over(slice_window)).alias("first"),
    )


def _broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
