"""End-to-end jobs over a corpus directory containing one ``<table>.parquet`` per table.

- ``documents``: ``[doc_id, text, lang, source, n_chars]``
- ``labels``: ``[doc_id, toxic]`` for a subset of the documents
- ``embeddings``: ``[vec_id, embedding]``
- ``conversations``: ``[conv_id, turn, role, text]``
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirehouse.errors import HirehouseError
from hirehouse.llm import (
    jaccard,
    language,
    licenses,
    mixing,
    neighbours,
    packing,
    substrings,
    toxicity,
)
from hirehouse.llm.documents import is_held_out

TOKENIZER_NAME = "byte_bpe_50k.json"

# License phrases that the report always counts, mapped to their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path of the byte-level tokenizer under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise HirehouseError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def default_recipe() -> mixing.Recipe:
    """Return the default data mixing recipe.

    Source weights cycle through 3, 1, 2. The budget is 150% of the corpus word count, with at most
    two epochs per source.
    """
    return mixing.Recipe(mixing.cyclic_weights([3, 1, 2]), budget=1.5, max_epochs=2)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece with a checksum."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir), tokenizer_file or default_tokenizer()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, query_stride: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is a multiple of ``query_stride``."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_stride == 0)
    return neighbours.search(neighbours.build_index(vectors), queries)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on an 80% split and predict the language of every document."""
    docs = read_table(spark, data_dir)
    held_out = is_held_out(F.col("doc_id"))
    predictions = language.identify_language(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and assigned shards under the default recipe."""
    report = mixing.mix_report(read_table(spark, data_dir), default_recipe())
    return report.withColumn(
        "shards", F.array_join(F.col("shards").cast("array<string>"), ",")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in an 80% split and score every document."""
    docs = read_table(spark, data_dir)
    held_out = is_held_out(F.col("doc_id"))
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, train_labels), train_labels
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    return jaccard.find_similarity_groups(
        read_table(spark, data_dir), width=3, threshold=0.9
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions and the positions of the most common notices."""
    matches = licenses.scan_licenses(read_table(spark, data_dir), BASE_PHRASES)
    label_columns = [
        F.array_join(name, ",").alias(name) for name in ("base_labels", "labels")
    ]
    return matches.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        *label_columns,
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 20 or more words.

    Returns each document's total and removed word counts, and a hash of the remaining text.
    """
    deduplicated = substrings.remove_repeated_spans(
        read_table(spark, data_dir).select("doc_id", "text"), 20
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )
