"""Read and write Avro, the format used for all backups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirehouse.sources.files import MARK_SUCCESS, literal
from hirehouse.sources.settings import settings

# The short name "avro" needs an extra package; the class ships with Spark itself.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
DEFAULT_MAX_FILE_WRITERS = 32


def write_avro(
    df: DataFrame, path: str, partition_by: str | None = None, subfolders: int = 0
) -> None:
    """Write a DataFrame as Avro to a new directory. Fails if the directory exists.

    With ``partition_by``, each task uses concurrent writers, one per partition value, to avoid
    Spark's in-memory sort before the write. ``subfolders`` is the expected number of partition
    values. If it reaches the concurrent writer limit, the data is first rebalanced on the
    partition column into partitions of bounded size.
    """
    if partition_by is None:
        df.write.save(path, AVRO_FORMAT, **MARK_SUCCESS)
        return
    max_writers = (
        int(df.sparkSession.conf.get(MAX_FILE_WRITERS_SETTING))
        or DEFAULT_MAX_FILE_WRITERS
    )
    if subfolders >= max_writers:
        df = df.hint("rebalance", partition_by)
    with settings(df.sparkSession, {MAX_FILE_WRITERS_SETTING: str(max_writers)}):
        df.write.save(path, AVRO_FORMAT, partitionBy=partition_by, **MARK_SUCCESS)


def read_avro(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a directory of Avro files, using their embedded schema by default."""
    return spark.read.load(literal(path), AVRO_FORMAT, schema)
