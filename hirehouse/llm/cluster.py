"""Helpers to ship code to executors and limit the disk and memory usage of multi-step jobs."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hirehouse.sources import files
from hirehouse.sources.scratch import checkpoint, new_scratch_path
from hirehouse.sources.settings import settings

WORKER_ARCHIVE_NAME = "hirehouse-workers.zip"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_ARROW_BATCH_SIZE = "2m"

# These steps pre-aggregate within each batch before shuffling, so they use larger batches.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    ARROW_BATCH_SETTING: "8m",
}


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and set a small Arrow batch size if none is set.

    Executors hold several off-heap copies of each batch. The setting is left on the session
    because an operator's result is evaluated lazily, after the operator has returned.
    """
    _ship_library(spark)
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, DEFAULT_ARROW_BATCH_SIZE)


def _ship_library(spark: SparkSession) -> None:
    """Ship this package once per SparkContext so workers can import it without installing it."""
    context = spark.sparkContext
    if any(path.endswith(WORKER_ARCHIVE_NAME) for path in context.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        # Imported from an archive, which spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark)}/{WORKER_ARCHIVE_NAME}"
    files.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(files.qualify_path(spark, path))


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and have Spark delete its upstream shuffle files immediately.

    Shuffle files otherwise remain until garbage collection and accumulate across a job's steps.
    Arrow batch size is capped during the checkpoint, as the JVM and Python both hold them off-heap.
    """
    with settings(df.sparkSession, STEP_SETTINGS):
        # The cleanup setting is read when a DataFrame is created, so a new one is needed here.
        return checkpoint(df.select("*"))
