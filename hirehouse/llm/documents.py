"""Shared helpers for the text operators: document keys, word counts and evaluation folds.

A document is identified by its ``doc_id`` and text together. Rows that match on both are the same
document and get the same result; rows that share only the ID are different documents. Null IDs
sort last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["doc_order", "text_hash"]
NULL_ID_ORDER = 2**63 - 1
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def key_columns() -> list[Column]:
    """Return the two non-null numeric ``DOC_KEY`` columns that identify and order a document."""
    doc_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_ORDER))
    return [doc_order.alias("doc_order"), F.xxhash64("text").alias("text_hash")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``[*DOC_KEY, text]``, casting ``text`` to string."""
    return docs.select(*key_columns(), F.col("text").cast("string").alias("text"))


def nest_columns(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with working columns."""
    return docs.select(*extra_cols, F.struct("*").alias("row"))


def unnest_columns(nested_df: DataFrame, **results: Column) -> DataFrame:
    """Reverse ``nest_columns`` and add ``results``, replacing any columns of the same name."""
    columns = {
        name.lower() if name.lower() in results else name: F.col("row")[name]
        for name in nested_df.schema["row"].dataType.names
    }
    return nested_df.select(
        *(value.alias(name) for name, value in (columns | results).items())
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Return whether the document is in the held-out evaluation fold (false for a null ID)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))
