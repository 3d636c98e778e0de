"""Read ingest requests from files as ``[batch_id, received_at, sender, body]`` rows."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

REQUEST_DDL = "batch_id bigint, received_at timestamp, sender string, body string"
BODY_FORMAT = "body"
REQUEST_FORMATS = ("parquet", "json", BODY_FORMAT)


def read_requests(
    reader: DataFrameReader | DataStreamReader, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read requests in batch with ``spark.read``, or as a stream with ``files.create_stream_reader``.

    ``parquet`` and ``json`` files contain request log rows. With the ``body`` format, each file is
    one raw request body: ``batch_id`` is a hash of its path, ``sender`` is its parent directory
    name, and ``received_at`` is its modification time.
    """
    if file_format != BODY_FORMAT:
        return (
            reader.schema(REQUEST_DDL)
            .option("timeZone", "UTC")
            .format(file_format)
            .load(path)
        )
    file_path = F.col("_metadata.file_path")
    return reader.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64(file_path).alias("batch_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.element_at(F.split(file_path, "/"), -2).alias("sender"),
        F.col("value").alias("body"),
    )
