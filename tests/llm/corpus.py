"""Small corpora made up for the tests."""

import random

from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCS = StructType([
    StructField("doc_id", LongType()), StructField("text", StringType()), StructField("lang", StringType()),
    StructField("source", StringType()), StructField("n_chars", LongType()),
    # Columns of a caller that sound like an operator's own.
    StructField("fingerprint", StringType()), StructField("kept", StringType()), StructField("_row", StringType()), StructField("_text", StringType()),
])


def docs_frame(spark, texts):
    """Rows of (doc_id, text); the other columns are filled in."""
    return spark.createDataFrame([(i, t, "en", f"s{k % 3}", len(t or ""), "f", "k", "r", "t") for k, (i, t) in enumerate(texts)], DOCS)


def prose(n, seed=0, words=400):
    """n invented words from a fixed vocabulary."""
    rng = random.Random(seed)
    return " ".join(f"{'abcdefgh'[rng.randrange(8)]}{rng.randrange(words)}" for _ in range(n))


def odd_texts():
    """Nulls, empties, ties, repeated rows and a very long text."""
    long = prose(30_000, 1)
    return [
        (1, "Same Text, twice"), (2, "same text, TWICE"), (3, None), (4, ""), (5, "   "), (6, long), (7, long), (7, long),
        (None, "no identifier"), (8, "ÄÖ é 日本語"), (9, "äÖ é 日本語"), (10, prose(80, 2)), (11, prose(80, 2) + " more"), (None, "Same text, twice"),
    ]
