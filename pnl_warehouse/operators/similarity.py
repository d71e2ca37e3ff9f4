"""Pairs of texts within a given edit distance, without comparing all pairs.

With at most k edits between two texts, one of k + 1 groups of neighbouring
letters into which the shorter one is cut must be in the other one unchanged,
and nearly at the same place.  So each text is entered under its own groups and
looked up under every group that a partner of each possible length could have.
Only texts that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _group(length: Column, number: Column, k: int) -> tuple[Column, Column]:
    """Start (from 0) and size of the given group in a text of `length` letters; the last groups may be one longer."""
    size, longer = F.floor(length / (k + 1)), length % (k + 1)
    from_ = F.greatest(F.lit(0), number - (k + 1 - longer))
    return (number * size + from_).cast("int"), (size + (number >= k + 1 - longer).cast("int")).cast("int")


def similar_texts(texts: DataFrame, column: str, k: int) -> DataFrame:
    """All pairs of different texts with an edit distance of at most `k`: text_a < text_b (by code point), distance.

    An edit inserts, deletes or replaces one code point.  NULLs are left out,
    and repeated texts count once.  A text of up to `k` letters is compared with all of up to twice as many.
    """
    texts = texts.select(F.col(column).alias("text")).where("text is not null").distinct()
    length = F.char_length("text")
    numbered = texts.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(k))))
    start, size = _group(length, F.col("number"), k)
    entered = numbered.select(length.alias("length"), "number", F.substring("text", start + 1, size).alias("group"), F.col("text").alias("shorter"))

    # A partner may be up to k letters shorter, and its groups lie up to k places aside.
    asked = numbered.withColumn("less", F.explode(F.sequence(F.lit(0), F.lit(k)))).withColumn("length", length - F.col("less")).where("length >= 0")
    asked = asked.withColumn("aside", F.explode(F.sequence(F.lit(-k), F.lit(k))))
    start, size = _group(F.col("length"), F.col("number"), k)
    place = start + F.col("aside")
    # Some unchanged group has at most as many edits before it as there are groups, and the rest after it.
    possible = (F.abs("aside") <= F.col("number")) & (F.abs(F.col("aside") - F.col("less")) <= k - F.col("number"))
    asked = asked.where(possible & (place >= 0) & (place + size <= length)).select(
        "length", "number", F.substring("text", place + 1, size).alias("group"), F.col("text").alias("longer")
    )
    distance = F.levenshtein("shorter", "longer", k)
    once = (F.char_length("longer") > F.col("length")) | (F.col("shorter") < F.col("longer"))
    met = entered.join(asked, ["length", "number", "group"]).where(once & distance.between(1, k))
    return met.select(F.least("shorter", "longer").alias("text_a"), F.greatest("shorter", "longer").alias("text_b"), distance.alias("distance")).distinct()
