"""Utilities for any Hadoop-compatible file system. Nothing here deletes or overwrites data."""

import re
from contextlib import closing
from urllib.parse import quote, unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

SUCCESS_MARKER = "_SUCCESS"
TRIGGER_BYTES = 4 * 1024**3

# Write option that forces the _SUCCESS marker even if the cluster has disabled it.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def build_child_path(folder: str, name: str) -> str:
    """Join ``folder`` and ``name``, percent-encoding the name to prevent path traversal."""
    if name in ("", ".", ".."):
        raise ValueError(f"{name!r} cannot name a file or folder")
    return f"{folder.rstrip('/')}/{quote(name, safe='')}"


def decode_child_name(path: str) -> str:
    """Recover the original name from a path built by ``build_child_path``."""
    return unquote(base_name(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_paths(spark: SparkSession, path: str) -> list[str]:
    """List a directory's immediate children in sorted order.

    Returns just the path itself for a file, and an empty list if the path does not exist.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().toString() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def base_name(path: str) -> str:
    """Return the last segment of a path."""
    return path.rpartition("/")[2]


def literal(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents. Does nothing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if the path already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file. Fails if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def move(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or directory to its final path. Fails if the destination exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(path)


def create_stream_reader(
    spark: SparkSession, trigger_bytes: int = TRIGGER_BYTES
) -> DataStreamReader:
    """Create a stream reader that limits each micro-batch to roughly ``trigger_bytes`` of files."""
    return spark.readStream.option("maxBytesPerTrigger", trigger_bytes)


def source_file_name() -> Column:
    """Return the name of each row's source file."""
    return _decode_uri(F.col("_metadata.file_name"))


def source_file_path(without: str) -> Column:
    """Return the path of each row's source file, with matches of the regex ``without`` removed."""
    return _decode_uri(F.regexp_replace("_metadata.file_path", without, ""))


def _decode_uri(uri: Column) -> Column:
    """Decode a URI-encoded path from Spark without converting plus signs to spaces."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
