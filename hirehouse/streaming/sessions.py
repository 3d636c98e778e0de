"""Sessionize uploads: group each sender's requests into sessions separated by an inactivity gap.

A late request can merge two sessions at any time, so sessions are never final. The stream stores
spans (intervals known to lie within one session), which are merged into sessions. Pre-aggregating
to at most one span per sender and gap-sized time bucket avoids skew from high-volume senders.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirehouse.functions.utc import MICROSECOND
from hirehouse.sources.tables import Table
from hirehouse.streaming.runner import StreamRunner

DEFAULT_GAP = timedelta(minutes=30)
SPAN_COLUMNS = ("sender", "first_post", "last_post", "batches", "body_bytes")


def start_span_log(
    requests_df: DataFrame,
    spans_table: Table,
    runner: StreamRunner,
    gap: timedelta = DEFAULT_GAP,
) -> StreamingQuery:
    """Start a stream that appends each micro-batch's spans. Cost is independent of table size."""
    request_spans_df = requests_df.select(
        "sender",
        F.col("received_at").alias("first_post"),
        F.col("received_at").alias("last_post"),
        F.lit(1).alias("batches"),
        F.zeroifnull(F.octet_length("body")).alias("body_bytes"),
    )
    return runner.start(
        request_spans_df,
        lambda batch_df, token: spans_table.append(
            _merge_spans_by_time_bucket(batch_df, gap), token
        ),
    )


def sessionize(spans_df: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """Return one ``[sender, first_post, last_post, batches, body_bytes]`` row per session.

    Sessions are also valid spans, so overwriting the span table with the result compacts it.
    """
    sender_window = Window.partitionBy("sender").orderBy("first_post")
    preceding_window = sender_window.rowsBetween(Window.unboundedPreceding, -1)
    max_previous_end = F.max(F.unix_micros("last_post")).over(preceding_window)
    return _aggregate_spans(
        _merge_spans_by_time_bucket(spans_df, gap)
        .withColumn(
            "after_pause",
            F.unix_micros("first_post") - max_previous_end > gap // MICROSECOND,
        )
        .withColumn("session", F.count_if("after_pause").over(sender_window))
        .groupBy("sender", "session")
    )


def _merge_spans_by_time_bucket(spans_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each sender's spans that start in the same gap-sized time bucket.

    These spans are less than ``gap`` apart, so they always belong to the same session.
    """
    start_micros = F.unix_micros("first_post")
    return _aggregate_spans(
        spans_df.groupBy(
            "sender", start_micros - F.pmod(start_micros, F.lit(gap // MICROSECOND))
        )
    )


def _aggregate_spans(grouped_spans: GroupedData) -> DataFrame:
    return grouped_spans.agg(
        F.min("first_post").alias("first_post"),
        F.max("last_post").alias("last_post"),
        F.sum("batches").alias("batches"),
        F.sum("body_bytes").alias("body_bytes"),
    ).select(*SPAN_COLUMNS)
