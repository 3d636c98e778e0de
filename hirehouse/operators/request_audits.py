"""Audits of sender behavior and data quality based on the request log."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from hirehouse.functions import bodies, utc
from hirehouse.functions.columns import let, evaluate_once, sum_where
from hirehouse.functions.convert import cast_posted_value
from hirehouse.operators import validate
from hirehouse.operators.quality import get_reference_ids
from hirehouse.operators.skew import (
    broadcast_if_small,
    with_row_numbers,
    partition_by_range,
)
from hirehouse.schemas import Schemas
from hirehouse.sources.scratch import checkpoint


def audit_schema_drift(requests: DataFrame, schemas: Schemas) -> DataFrame:
    """Profile the fields and JSON types received for each declared table.

    Includes all well-formed batches, accepted or not. Duplicate JSON keys use the last value.
    Returns ``[table_name, field, json_kind, declared, records, batches, first_seen, last_seen]``.
    """
    batches = (
        requests.select(
            "*", evaluate_once(bodies.parse_marked(F.col("body"))).alias("parsed")
        )
        .withColumn("table_name", bodies.unmark(F.col("parsed.table")))
        .filter(
            F.col("table_name").isin(list(schemas))
            & F.forall("parsed.rows", F.isnotnull)
        )
    )
    records = batches.select("*", F.explode("parsed.rows").alias("posted"))
    entries = records.select("*", F.inline(_deduplicate_entries(F.col("posted"))))
    per_batch = entries.groupBy(
        "batch_id",
        "received_at",
        "table_name",
        bodies.unmark(F.col("key")).alias("field"),
        bodies.json_kind(F.col("value")).alias("json_kind"),
    ).count()
    is_declared = F.lit(False)
    for name, schema in schemas.items():
        is_declared |= (F.col("table_name") == name) & F.col("field").isin(schema.names)
    return per_batch.groupBy("table_name", "field", "json_kind").agg(
        is_declared.alias("declared"),
        F.sum("count").alias("records"),
        F.count("*").alias("batches"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def find_retries(requests: DataFrame) -> DataFrame:
    """Find requests whose body exactly matches an earlier request from the same sender.

    Returns ``[batch_id, sender, first_batch_id, attempt, delay_seconds]``. Bodies are hashed with
    SHA-256 at scan time, and heavily retried requests are numbered across tasks to avoid skew.
    """
    dedup_keys = ["digest", "sender"]
    order_cols = ["received_at", "batch_id"]
    digests = requests.filter(F.col("body").isNotNull()).select(
        F.unhex(F.sha2("body", 256)).alias("digest"), "sender", *order_cols
    )
    partitioned = partition_by_range(digests, dedup_keys + order_cols)
    return (
        with_row_numbers(partitioned, dedup_keys, order_cols)
        .filter(F.col("position") > 1)
        .select(
            "batch_id",
            "sender",
            F.col("first.batch_id").alias("first_batch_id"),
            F.col("position").cast("int").alias("attempt"),
            utc.elapsed("first.received_at", "received_at").alias("delay_seconds"),
        )
    )


def count_conversion_losses(
    requests: DataFrame, table_name: str, schema: StructType
) -> DataFrame:
    """Count accepted values that were sent as null or cast to null, per sender and field.

    Returns ``[sender, field, records, sent_null, lost, first_lost_at]``.
    """
    records = validate.extract_accepted_records(requests, table_name, schema)
    field_stats = []
    for name in schema.names:
        is_raw_null = bodies.get_record_value(F.col("posted"), name).isNull()
        is_stored_null = F.col("record")[name].isNull()
        cast_failed = is_stored_null & ~is_raw_null
        stats = F.struct(
            F.lit(name).alias("field"),
            F.count("*").alias("records"),
            F.count_if(is_stored_null & is_raw_null).alias("sent_null"),
            F.count_if(cast_failed).alias("lost"),
            F.min(F.when(cast_failed, F.col("received_at"))).alias("first_lost_at"),
        )
        field_stats.append(stats)
    per_sender = records.groupBy("sender").agg(F.array(*field_stats).alias("tallies"))
    return per_sender.select("sender", F.inline("tallies"))


def measure_strict_mode_impact(requests: DataFrame, schemas: Schemas) -> DataFrame:
    """Count accepted batches and records that strict mode would reject, per sender and table.

    Returns ``[sender, table_name, batches, records, rejected_batches, rejected_records,
    bad_records]``. One invalid record rejects its entire batch, so ``rejected_records`` can be
    much larger than ``bad_records``.
    """
    accepted = validate.validate_batches(requests, schemas).filter(
        validate.is_accepted()
    )
    batches_with_size = accepted.withColumn("size", F.col("ingested"))
    is_rejected = ~validate.is_accepted()
    return (
        validate.revalidate_strict(batches_with_size, schemas)
        .groupBy("sender", "table_name")
        .agg(
            F.count("*").alias("batches"),
            F.sum("size").alias("records"),
            F.count_if(is_rejected).alias("rejected_batches"),
            sum_where("size", is_rejected).alias("rejected_records"),
            F.sum("bad_records").alias("bad_records"),
        )
    )


def find_unresolved_keys(
    requests: DataFrame,
    schemas: Schemas,
    table_name: str,
    foreign_keys: Mapping[str, str],
    dimensions: Mapping[str, DataFrame],
) -> DataFrame:
    """Find foreign keys in accepted records that have no match in the stored dimensions.

    ``foreign_keys`` maps a field of ``table_name`` to the dimension whose ``id`` it references, and
    ``dimensions`` maps each dimension to its stored rows. Returns ``[batch_id, row_no, field,
    ref_id, posted_at, status]``. The status is ``posted_in_time`` or ``posted_later`` if the id
    appears in an accepted batch for the dimension, otherwise ``unknown``.
    """
    raw_record = F.col("posted")
    is_fact = F.col("table_name") == table_name
    key_refs = []
    for field, dimension in foreign_keys.items():
        raw_id = F.when(is_fact, bodies.get_record_value(raw_record, field)).when(
            F.col("table_name") == dimension, bodies.get_record_value(raw_record, "id")
        )
        ref_id = cast_posted_value(raw_id, LongType())
        key_refs.append(F.struct(F.lit(field).alias("field"), ref_id.alias("ref_id")))
    join_keys = ["field", "ref_id"]
    accepted = validate.validate_batches(requests, schemas).filter(
        validate.is_accepted()
    )
    unmatched = checkpoint(
        validate.with_row_numbers(accepted, "records", "posted")
        .select(
            "batch_id",
            "row_no",
            "received_at",
            "table_name",
            F.inline(F.array(*key_refs)),
        )
        .filter(F.col("ref_id").isNotNull())
        .join(get_reference_ids(foreign_keys, dimensions), join_keys, "left_anti")
    )
    fact_rows = unmatched.filter(is_fact)
    dimension_rows = unmatched.filter(~is_fact)
    first_arrivals = dimension_rows.groupBy(join_keys).agg(
        F.min("received_at").alias("posted_at")
    )
    status = (
        F.when(F.col("posted_at").isNull(), "unknown")
        .when(F.col("posted_at") > F.col("received_at"), "posted_later")
        .otherwise("posted_in_time")
    )
    return fact_rows.join(broadcast_if_small(first_arrivals), join_keys, "left").select(
        "batch_id", "row_no", *join_keys, "posted_at", status.alias("status")
    )


def _deduplicate_entries(record: Column) -> Column:
    """Keep the last entry for each key. Only records with duplicate keys are sorted."""
    entries = bodies.entries(record)

    def keep_last_per_key(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda e, i: ~F.get(ordered, i + 1)["key"].eqNullSafe(e["key"])
        )

    indexed = F.transform(
        entries,
        lambda e, i: F.struct(e["key"].alias("key"), i.alias("at"), e.alias("entry")),
    )
    has_duplicates = F.size(F.array_distinct(F.map_keys(record))) < F.size(record)
    return F.when(
        has_duplicates, let(F.sort_array(indexed), keep_last_per_key)["entry"]
    ).otherwise(entries)
