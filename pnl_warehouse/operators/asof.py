"""As-of join: each row meets the latest row of another table that is not later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(left: DataFrame, right: DataFrame, keys: list[str], at: str, since: str) -> DataFrame:
    """Every row of `left` once, with the columns of the `right` row that applied at its time.

    That is the one with the same `keys` and the greatest `since` up to `at`;
    its other columns are NULL where there is none.  NULL keys are equal, and a
    NULL `at` meets nothing.  `right` should have each key and `since` once.

    Both tables are put in one order of time per key, and the last right row is
    carried forward.  This takes one sort, however many rows lie between them,
    and never doubles a row.  Reduce `left` first where a key may have very many rows.
    """
    extra = [c for c in right.columns if c not in keys]
    events = left.select(*keys, F.col(at).alias("_time"), F.lit(1).alias("_kind"), F.struct(*left.columns).alias("_left"), F.lit(None).alias("_right")).unionByName(
        right.select(*keys, F.col(since).alias("_time"), F.lit(0).alias("_kind"), F.lit(None).alias("_left"), F.struct(*extra).alias("_right"))
    )
    carried = F.last("_right", ignorenulls=True).over(Window.partitionBy(*keys).orderBy("_time", "_kind").rowsBetween(Window.unboundedPreceding, 0))
    return events.withColumn("_right", F.when(F.col("_time").isNotNull(), carried)).where("_kind = 1").select("_left.*", *(F.col(f"_right.{c}").alias(c) for c in extra))
