"""Running totals and ranks over a global order, computed in parallel.

A cumulative sum over a whole table is normally written as a window with no
partitioning, which sends every row to one task.  `running_total` instead puts
the rows into range partitions of that order, as many as the session's shuffles
have, computes each partition's running sums in its own task and adds the totals
of all earlier ones.  Only one row per partition is ever combined in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.catalog import materialize


def running_total(
    df: DataFrame,
    value: str,
    order: list[Column],
    *,
    total_col: str = "_total",
    running_col: str = "_running",
    position_col: str = "_position",
) -> DataFrame:
    """Add the running sum of `value`, the 1-based position and the grand total.

    `order` must tell all rows apart; rows with an equal leading value may then
    be in several partitions.
    """
    ranged = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sums = ranged.groupBy("_range").agg(F.sum(value).alias("_range_sum"), F.count(F.lit(1)).alias("_range_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "_range",
        F.coalesce(F.sum("_range_sum").over(earlier), F.lit(0)).alias("_sum_before"),
        F.coalesce(F.sum("_range_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_range_sum").over(Window.partitionBy()).alias(total_col),
    )
    within = Window.partitionBy("_range").orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # `offsets` has one row per partition, so broadcasting it is bounded.
    return ranged.join(F.broadcast(offsets), "_range").select(
        *df.columns,
        (F.col("_sum_before") + F.sum(value).over(running)).alias(running_col),
        (F.col("_rows_before") + F.row_number().over(within)).alias(position_col),
        F.col(total_col),
    )
