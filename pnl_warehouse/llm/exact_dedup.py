"""Exact de-duplication by merging sorted runs of text digests up a tree.

Every input partition is a leaf of the tree.  It yields one run: its distinct
digests in order, each with the row to keep and the number of rows.  In each
round the runs of `fan_in` neighbours are exchanged by digest and merged, so
after ``log(partitions)`` rounds one run is left, spread over the cluster by
digest.  The outcome then goes back down: to the leaves' digests first, and
from there to the rows of the same leaf.

A group of copies, however large, is therefore one row per partition after the
first step and never meets in one task, in either direction.  Only digests
travel, no texts.  Everything runs on built-in functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

# Two texts are the same when all three agree.
DIGEST = ["_sha256", "_bytes", "_check"]


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digests(text: Column) -> list[Column]:
    """SHA-256, length and a second hash of the normalised text; a null text counts as empty."""
    plain = ascii_lower(F.coalesce(text, F.lit("")))
    return [
        F.unhex(F.sha2(plain, 256)).alias("_sha256"),
        F.octet_length(plain).alias("_bytes"),
        F.xxhash64(plain).alias("_check"),
    ]


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", fan_in: int = 8
) -> DataFrame:
    """One row per row of `docs`: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  Of each group the row with the smallest identifier is kept, or with
    ``keep="largest"`` the one with the largest.  A row without identifier is
    kept only if no row of its group has one.  Of rows that share text and
    identifier exactly one is kept.  An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    unnamed = F.col("doc_id").isNull() if keep == "smallest" else F.col("doc_id").isNotNull()

    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        *digests(F.col(text_col)),
        F.spark_partition_id().alias("_run"),
        F.monotonically_increasing_id().alias("_row"),
    )
    rows = stored(rows, "digests")
    rank = F.struct(unnamed.alias("unnamed"), F.col("doc_id").alias("id"), F.col("_row").alias("row"))

    leaves = rows.groupBy("_run", *DIGEST).agg(best(rank).alias("_best"), F.count("*").alias("_size"))
    merged = leaves
    runs = (rows.agg(F.max("_run")).first()[0] or 0) + 1
    while runs > 1:
        merged = (
            merged.withColumn("_run", F.floor(F.col("_run") / fan_in).cast("int"))
            .repartition("_run", "_sha256")
            .sortWithinPartitions("_run", *DIGEST)
            .groupBy("_run", *DIGEST)
            .agg(best("_best").alias("_best"), F.sum("_size").alias("_size"))
        )
        runs = -(-runs // fan_in)

    outcome = leaves.select("_run", *DIGEST).join(merged.drop("_run"), DIGEST)
    return rows.join(outcome, ["_run", *DIGEST]).select(
        "doc_id",
        F.col("_best.id").alias("keep_id"),
        F.col("_size").alias("group_size"),
        (F.col("_row") == F.col("_best.row")).alias("kept"),
        F.lower(F.hex("_sha256")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of `docs` that `duplicate_groups` keeps, with all their columns."""
    from pyspark.sql import Window

    kept = (
        duplicate_groups(docs, id_col, text_col, keep)
        .where("kept")
        .select(F.col("doc_id").alias("_id"), F.unhex("text_sha256").alias("_digest"))
    )
    whole = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"),
        F.col(id_col).alias("_doc_id"),
        digests(F.col(text_col))[0],
    )
    # Rows alike in identifier and text lie together after the join; the first one stays.
    same = Window.partitionBy("_doc_id", "_sha256").orderBy("_doc_id")
    return (
        whole.join(kept, F.col("_doc_id").eqNullSafe(F.col("_id")) & (F.col("_sha256") == F.col("_digest")), "left_semi")
        .withColumn("_copy", F.row_number().over(same))
        .where("_copy = 1")
        .select("_doc.*")
    )
