"""Shards that follow a Hilbert curve through several metadata dimensions.

Each dimension is quantised by its own quantiles, the cell's place on the
Hilbert curve through all of them becomes the sort key, and the sorted rows are
cut into runs of equal length.  Neighbours on the curve are neighbours in every
dimension, so each shard covers a small box and a reader that filters on any of
the dimensions skips most files by their minimum and maximum.

Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .storage import stored


def text_cuts(df: DataFrame, dim: str, parts: int) -> list[str]:
    """The values of a text column at which `parts` runs of equally many rows meet; a frequent value is there repeatedly.

    Whole values are ranked, each with its number of rows.  The ranks are added
    up within range partitions, and then the partitions' sizes.
    """
    counts = df.where(F.col(dim).isNotNull()).groupBy(F.col(dim).alias("value")).agg(F.count("*").alias("_n"))
    counts = stored(counts.repartitionByRange("value").withColumn("_part", F.spark_partition_id()), "values")
    sizes = counts.groupBy("_part").agg(F.sum("_n").alias("_n"))
    total = sizes.agg(F.sum("_n")).first()[0]
    if not total:
        return []
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy("_part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.join(F.broadcast(sizes.select("_part", before.alias("_before"))), "_part").select("value", "_n", upto.alias("_upto"))
    # Cut i is the first value up to which there are at least i / parts of the rows.
    passed = [F.least(F.floor(rows * parts / total), F.lit(parts - 1)) for rows in (F.col("_upto") - F.col("_n"), F.col("_upto"))]
    found = ranked.select("value", (passed[1] - passed[0]).alias("times")).where("times > 0").collect()
    return [r.value for r in found for _ in range(r.times)]


def cells(df: DataFrame, dims: list[str], bits: int) -> list[Column]:
    """Each dimension's cell number (0 to 2**bits - 1), cut at its quantiles; null is in the first cell.

    A frequent value spans several quantiles and moves those after it on by as
    many cells, so dimensions of few values use the whole range too.
    """
    parts = 1 << bits
    text = [isinstance(df.schema[d].dataType, StringType) for d in dims]
    values = [F.col(d) if is_text else F.col(d).cast("double") for d, is_text in zip(dims, text)]
    steps = [i / parts for i in range(1, parts)]
    numbers = [F.percentile_approx(v, steps, 10_000).alias(f"c{k}") for k, v in enumerate(values) if not text[k]]
    found = df.agg(*numbers).first() if numbers else {}
    cuts = [text_cuts(df, d, parts) if text[k] else found[f"c{k}"] for k, d in enumerate(dims)]

    def cell(value: Column, cuts: list | None) -> Column:
        if not cuts:  # no row has a value
            return F.lit(0)
        return F.when(value.isNull(), 0).otherwise(F.size(F.filter(F.lit(sorted(cuts)), lambda c: c <= value)))

    return [cell(v, c) for v, c in zip(values, cuts)]


def hilbert_index(cell: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a point with `bits` bits in each dimension.

    The classic transposition: from the highest bit down, each dimension with a
    set bit flips the lower bits of the first one, each other one swaps them
    with it; a Gray code then orders the corners.
    """
    n = len(cell)
    start = F.array(*(c.cast("int") for c in cell))

    def turn(x: Column, i: Column, high: Column, low: Column) -> Column:
        mine = F.element_at(x, i + 1)
        swap = x[0].bitwiseXOR(mine).bitwiseAND(low)
        flip = mine.bitwiseAND(high) != 0
        return F.transform(
            x,
            lambda v, k: F.when(flip, F.when(k == 0, v.bitwiseXOR(low)).otherwise(v))
            .when((k == 0) | (k == i), v.bitwiseXOR(swap))
            .otherwise(v),
        )

    def level(x: Column, high: Column) -> Column:
        low = high - 1
        return F.aggregate(F.sequence(F.lit(0), F.lit(n - 1)), x, lambda x, i: turn(x, i, high, low))

    highs = F.array(*(F.lit(1 << b) for b in range(bits - 1, 0, -1)))
    turned = F.aggregate(highs, start, level) if bits > 1 else start

    def gray(x: Column) -> Column:
        coded = [x[0]]
        for i in range(1, n):
            coded.append(coded[-1].bitwiseXOR(x[i]))
        fix = F.aggregate(
            highs, F.lit(0), lambda t, high: F.when(coded[-1].bitwiseAND(high) != 0, t.bitwiseXOR(high - 1)).otherwise(t)
        ) if bits > 1 else F.lit(0)
        return F.array(*(c.bitwiseXOR(fix) for c in coded))

    def interleave(x: Column) -> Column:
        out = F.lit(0).cast("long")
        for b in range(bits - 1, -1, -1):
            for i in range(n):
                bit = F.shiftright(x[i], b).bitwiseAND(1).cast("long")
                out = out.bitwiseOR(F.shiftleft(bit, b * n + n - 1 - i))
        return out

    return F.transform(F.transform(F.array(turned), gray), interleave)[0]


def curve_order(df: DataFrame, dims: list[str], ties: list[str], bits: int = 5) -> DataFrame:
    """`df` with its place on the curve as `_curve` and, as `_place`, each row's number from 0 in that order.

    Rows of one cell are ordered by `ties`, which lets even a cell with most of
    the rows be split.  Rows are numbered within the partitions of a range
    partitioning, and the partitions' sizes (one row each) are added up.
    """
    keys = ["_curve", *ties]
    placed = df.withColumn("_curve", hilbert_index(cells(df, dims, bits), bits))
    placed = placed.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The identifier counts the rows of a partition from 0 in its lower 33 bits.
    placed = stored(placed.withColumn("_part", F.spark_partition_id()).withColumn("_in_part", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), "curve")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    sizes = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(sizes), "_part").withColumn("_place", F.col("_before") + F.col("_in_part")).drop("_part", "_in_part", "_before")


def curve_shards(df: DataFrame, dims: list[str], ties: list[str], shards: int, bits: int = 5) -> DataFrame:
    """`df` with shard (0 to shards - 1) and slot (from 0 within each shard); row counts differ by one at most.

    Null dimensions come first on the curve, and repeated rows are all kept.  A
    table without rows gives none.  Columns of `df` that are called shard or slot
    give way to the new ones; all others stay, whatever their names.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    names = {c: f"c{k}" for k, c in enumerate(df.columns)}  # so that no column can clash with those made here
    rows = curve_order(df.toDF(*names.values()), [names[d] for d in dims], [names[t] for t in ties], bits)
    total = rows.count()
    place, size, larger = F.col("_place"), total // shards, total % shards
    edge = larger * (size + 1)  # the first shards have one row more
    shard = F.when(place < edge, F.floor(place / (size + 1))).otherwise(F.floor((place - edge) / max(size, 1)) + larger)
    start = F.col("shard") * size + F.least(F.col("shard"), F.lit(larger))
    placed = rows.withColumn("shard", shard.cast("int")).withColumn("slot", (place - start).cast("long"))
    return placed.select(*(F.col(own).alias(c) for c, own in names.items() if c.lower() not in ("shard", "slot")), "shard", "slot")


def shard_ranges(sharded: DataFrame, dims: list[str]) -> DataFrame:
    """Per shard its rows and the smallest and largest value of each dimension, for skipping files."""
    return sharded.groupBy("shard").agg(F.count("*").alias("rows"), *(f(d).alias(f"{n}_{d}") for d in dims for n, f in (("min", F.min), ("max", F.max))))
