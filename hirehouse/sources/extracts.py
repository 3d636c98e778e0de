"""Read and write headerless CSV extracts.

Extracts are read as raw lines and parsed into fields afterwards, so rejected lines can still be
counted and preserved verbatim. Large files are split across tasks.

Lines end with LF or CRLF; a lone CR is treated as data. A byte-order mark at the start of a line
is stripped.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hirehouse.functions.columns import is_blank
from hirehouse.sources import files

BYTE_ORDER_MARK = "\ufeff"

# The parentheses stop Spark from hiding names that are empty or look like an in-progress copy.
PARTITION_PATH_PATTERN = re.compile(r"file_name=\((.*)\)/[^/]+", re.DOTALL)


def content(line: Column | str) -> Column:
    """Strip leading byte-order marks and trailing carriage returns from a line."""
    return F.rtrim(F.ltrim(line, F.lit(BYTE_ORDER_MARK)), F.lit("\r"))


@dataclass(frozen=True)
class Extracts:
    """A single extract file or a directory tree of extracts, each named by its relative path.

    With ``in_parts``, each extract is a ``file_name=(<name>)`` partition directory of part files,
    which lets multiple tasks write one large extract in parallel.
    """

    spark: SparkSession
    path: str
    in_parts: bool = False

    @classmethod
    def write(cls, lines_df: DataFrame, path: str) -> "Extracts":
        """Append ``[file_name, line]`` rows to a directory as extracts, preserving line order."""
        partition_col = F.concat(F.lit("("), "file_name", F.lit(")")).alias("file_name")
        indexed_df = lines_df.select(
            partition_col, "line", F.monotonically_increasing_id().alias("place")
        )
        sorted_df = indexed_df.sortWithinPartitions("file_name", "place").drop("place")
        sorted_df.write.mode("append").partitionBy("file_name").text(path)
        return cls(lines_df.sparkSession, path, in_parts=True)

    def paths(self) -> dict[str, list[str]]:
        """Map each extract name to its file paths, with both sorted in code point order."""
        root_pattern = re.compile(self._root())
        paths_by_name = defaultdict(list)
        for uri in self.lines().inputFiles():
            name = unquote(root_pattern.sub("", uri))
            name = (
                unquote(PARTITION_PATH_PATTERN.fullmatch(name)[1])
                if self.in_parts
                else name
            )
            paths_by_name[name].append(unquote(uri))
        return {name: sorted(paths_by_name[name]) for name in sorted(paths_by_name)}

    def lines(self, only: Sequence[str] | None = None) -> DataFrame:
        """Read ``[file_name, line]`` rows, including blank lines. ``only`` limits the files read."""
        return self._scan(self.spark.read, only=only)

    def placed_lines(self) -> DataFrame:
        """Return ``lines`` with each row's input ``split`` and a ``counter`` consecutive within it.

        Sorting an extract's splits puts them in the original line order.
        """
        split_col = F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
            "split"
        )
        return self._scan(
            self.spark.read, split_col, F.monotonically_increasing_id().alias("counter")
        )

    def stream(self, trigger_bytes: int = files.TRIGGER_BYTES) -> DataFrame:
        """Read ``[file_name, line]`` rows as a stream that picks up files as they arrive."""
        return self._scan(files.create_stream_reader(self.spark, trigger_bytes))

    def first_line(self) -> str | None:
        """Return the first non-blank line, scanning extracts and their part files in name order."""
        for part_paths in self.paths().values():
            for part_path in part_paths:
                if (
                    first_row := self.lines([part_path])
                    .filter(~is_blank("line"))
                    .first()
                ):
                    return first_row.line
        return None

    def _root(self) -> str:
        """Build a regex matching the URI prefix above all extracts."""
        segments = filter(None, files.qualify_path(self.spark, self.path).split("/"))
        literal_segments = list(
            takewhile(lambda segment: files.literal(segment) == segment, segments)
        )
        return f"^(?:[^/]+/+){{1,{len(literal_segments)}}}"

    def _scan(
        self,
        reader: DataFrameReader | DataStreamReader,
        *extra_cols: Column,
        only: Sequence[str] | None = None,
    ) -> DataFrame:
        if self.in_parts:
            reader = reader.schema("line string, file_name string").option(
                "basePath", self.path
            )
            name_col = F.substr("file_name", F.lit(2), F.length("file_name") - 2)
        else:
            reader = reader.schema("line string").option("recursiveFileLookup", True)
            name_col = files.source_file_path(without=self._root())
        lines_df = reader.text(
            list(map(files.literal, only)) if only else self.path, lineSep="\n"
        )
        lines_df = lines_df.select(
            name_col.alias("file_name"), content("line").alias("line"), *extra_cols
        )
        return lines_df if only is None or only else lines_df.limit(0)
