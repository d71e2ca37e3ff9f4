"""Surrogate keys without funnelling a table through one task.

Dense keys 1..n are usually made with ``row_number()`` over an unpartitioned
window, which moves every row into a single task.  ``dense_keys`` instead
orders rows by a 64-bit hash of their values, cuts the hash range into
``2**bucket_bits`` contiguous buckets, numbers rows inside each bucket in
parallel and adds the count of all earlier buckets.  Only the per-bucket counts
(at most ``2**bucket_bits`` rows) are combined in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.catalog import materialize


def dense_keys(
    df: DataFrame,
    key: str,
    order_cols: list[str] | None = None,
    bucket_bits: int = 10,
) -> DataFrame:
    """Add `key`: distinct integers 1..n over the n rows, the key first.

    The assignment is a deterministic function of the row values (ties between
    identical rows are broken arbitrarily), so recomputing a lost partition
    gives the same keys.
    """
    # The input is read twice (bucket counts, then numbering): materialize it once.
    df = materialize(df)
    cols = order_cols or df.columns
    shift = 64 - bucket_bits
    hashed = df.withColumn("_h", F.xxhash64(*cols)).withColumn(
        # Arithmetic shift maps the signed hash onto buckets that follow hash order.
        "_b", F.shiftright(F.col("_h"), shift) + (1 << (bucket_bits - 1))
    )
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_b",
        (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_offset"),
    )
    within = Window.partitionBy("_b").orderBy("_h", *cols)
    keyed = hashed.join(F.broadcast(offsets), "_b").withColumn(
        key, (F.col("_offset") + F.row_number().over(within)).cast("int")
    )
    return keyed.select(key, *df.columns)


def sparse_row_ids(df: DataFrame, key: str, base: int = 1) -> DataFrame:
    """Add `key`: a unique bigint per row (gaps allowed), computed per partition."""
    return df.select((F.monotonically_increasing_id() + F.lit(base)).alias(key), *df.columns)
