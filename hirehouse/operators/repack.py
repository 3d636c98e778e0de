"""Convert a bulk extract into JSON request bodies for ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirehouse.operators.load import parse_lines
from hirehouse.operators.skew import SLICE, with_row_numbers
from hirehouse.operators.validate import MAX_BATCH_RECORDS
from hirehouse.sources.scratch import checkpoint

LINES_PER_SLICE = 100_000
BODY_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC"}


def repack_as_bodies(
    lines: DataFrame,
    table_name: str,
    schema: StructType,
    batch_size: int = MAX_BATCH_RECORDS,
    lines_per_slice: int = LINES_PER_SLICE,
) -> DataFrame:
    """Batch each file's complete records in line order. The last batch may be partial.

    Takes ``[file_name, line_no, line]`` and returns ``[file_name, batch_no, records, first_line_no,
    last_line_no, body]``. Row numbers are computed per slice to spread large files across tasks.
    """
    records = checkpoint(
        parse_lines(lines, schema)
        .filter("complete")
        .select("file_name", "line_no", "record")
        .withColumn(SLICE, F.floor(F.col("line_no") / lines_per_slice))
    )
    batch_no = F.ceil(F.col("position") / batch_size).cast("int")
    sorted_records = F.sort_array(F.collect_list(F.struct("line_no", "record")))[
        "record"
    ]
    body = F.struct(F.lit(table_name).alias("table"), sorted_records.alias("rows"))
    return (
        with_row_numbers(records, ["file_name"], ["line_no"])
        .groupBy("file_name", batch_no.alias("batch_no"))
        .agg(
            F.count("*").alias("records"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.to_json(body, BODY_OPTIONS).alias("body"),
        )
    )


def write_bodies(batches: DataFrame, output_dir: str) -> DataFrame:
    """Write one request body per line to a new directory and return the written batches."""
    checkpointed = checkpoint(batches)
    checkpointed.select("body").write.text(output_dir)
    return checkpointed
