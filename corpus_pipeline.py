"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the ``documents`` columns and
pass through any extra columns, regardless of name. No stage truncates its input text, and every
stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirehouse.llm import jaccard, language, mixing, packing, plans, substrings
from hirehouse.sources.scratch import new_scratch_path


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts that match no language.

    Null texts and texts without letters are dropped. Rows with a null ``lang`` are excluded from
    training but still classified, so an unlabelled corpus yields no rows. Duplicate rows are kept
    or dropped together.
    """
    return language.keep_known_languages(docs, language.fit_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at a Jaccard similarity threshold of 0.8 over five-word shingles.

    Each cluster keeps its lowest id, with nulls last and ties broken by text hash. Exact duplicate
    rows collapse to one. Null and blank texts never match other documents.
    """
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen substrings of 20 or more words, dropping documents this leaves empty.

    Null, empty and shorter texts are unchanged. Duplicate rows get the same edits and are not
    matched against each other, and null ids sort last. ``n_chars`` is recomputed from the result.
    """
    deduped_df = substrings.deduplicate_substrings(docs, window=20)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to match the source weights, in shuffled order.

    A null source is treated as a separate source. Null and blank texts are never sampled, and
    duplicate rows are sampled together.
    """
    return mixing.mix_documents(docs, plans.default_recipe())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into 1,024-token sequences, one row per segment.

    A null or empty text yields only the end token. A document sampled twice is packed twice.
    """
    return packing.pack_documents(docs, plans.default_tokenizer())


STAGES = [
    ("language_id", keep_identified),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = plans.read_table(spark, sf_dir)
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
