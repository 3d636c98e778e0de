"""Helpers that build small synthetic corpora for testing the text operators."""

import random
import re

from pyspark.sql import functions as F

from hirehouse.sources.local_rows import create_local_df

DOCUMENT_DDL = "doc_id long, text string"
PYTHON_NODE_PATTERN = re.compile("Python|Pandas|Arrow")


def make_docs_df(spark, rows, ddl=DOCUMENT_DDL):
    """Create a multi-partition DataFrame so that duplicate texts usually go to different tasks."""
    return create_local_df(spark, rows, ddl).repartition(3)


def with_conflicting_columns(docs_df, *column_names):
    """Add dummy columns whose names collide with those an operator uses."""
    return docs_df.withColumns(
        {name: F.lit("clutter") for name in ("row", "text_hash", *column_names)}
    )


def generate_text(n_words, seed, vocabulary=100_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text, n_edits, seed):
    """Replace ``n_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "ru", "te"],
    "bb": ["sch", "ung", "ei", "ß", "ö", "pf"],
    "cc": ["жи", "ло", "ну", "да", "ст", "ры"],
}


def generate_language_text(language, n_words, seed):
    """Generate random text from the syllables of a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
