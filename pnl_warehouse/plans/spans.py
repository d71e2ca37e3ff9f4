"""Distinct products of any span of months, from small stored summaries.

Counts of distinct products can't be added up over months, but sketches of them
can be merged.  One sketch for each store and month, a few kilobytes, answers
every span, and the sales lines are read once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import month_start, product_columns, valid_sale

#: A sketch has 2**14 registers of a byte at most, which gives a standard error of 0.8 %; small counts are nearly exact.
SKETCH_BITS = 14


def monthly_product_sketches(sales: DataFrame, year: int = 2016) -> DataFrame:
    """store, month, and a mergeable sketch of the products (NULL parts are equal) that it sold in it."""
    inside = F.col("sales_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))
    sold = sales.where(valid_sale() & inside).select("store", month_start("sales_date").alias("month"), F.to_json(F.struct(*product_columns())).alias("product"))
    return sold.groupBy("store", "month").agg(F.hll_sketch_agg("product", SKETCH_BITS).alias("sketch"))


def products_by_span(sketches: DataFrame) -> DataFrame:
    """Per store and span of months in which it sold anything: from_month, to_month, estimated products."""
    months = F.sequence(F.trunc("month", "year"), F.add_months(F.trunc("month", "year"), 11), F.expr("INTERVAL 1 MONTH"))
    spans = sketches.withColumn("from_month", F.explode(F.filter(months, lambda m: m <= F.col("month"))))
    spans = spans.withColumn("to_month", F.explode(F.filter(months, lambda m: m >= F.col("month"))))
    merged = spans.groupBy("store", "from_month", "to_month").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("store", "from_month", "to_month", F.hll_sketch_estimate("sketch").cast("double").alias("products"))
