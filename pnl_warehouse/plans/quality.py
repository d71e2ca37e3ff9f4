"""Data quality: a profile of the raw extracts, and how well facts match their dimensions.

For the profile each table is scanned once: all per-column counts are
aggregates of a single pass, and the one result row is unpivoted into one row
per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import PRODUCT_KEY
from ..schemas import RAW_SCHEMAS
from ..tables import raw_tables
from . import silver


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, row_count, null_count, padded) per column of `df`."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"_n{i}"))
        if isinstance(field.dataType, T.StringType):
            padded = c.startswith(" ") | c.endswith(" ")
            aggs.append(F.count(F.when(padded, 1)).alias(f"_p{i}"))
    counts = df.agg(*aggs)
    entries = []
    for i, field in enumerate(df.schema.fields):
        padded = F.col(f"_p{i}") if isinstance(field.dataType, T.StringType) else F.lit(None).cast("bigint")
        entries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(f"_n{i}").alias("null_count"),
                padded.alias("padded"),
            )
        )
    return counts.select(F.col("_rows").alias("row_count"), F.explode(F.array(*entries)).alias("_c")).select(
        F.lit(table_name).alias("table_name"),
        F.col("_c.column_name").alias("column_name"),
        "row_count",
        F.col("_c.null_count").alias("null_count"),
        F.col("_c.padded").alias("padded"),
    )


def data_quality_profile_table(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [column_profile(df, name) for name, df in tables.items()])


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return data_quality_profile_table({name: raw.get(name) for name in RAW_SCHEMAS})


def key_counts(tables: dict[str, DataFrame], keys: dict[str, dict[str, list[str]]]) -> DataFrame:
    """(name, dimension, key, n): how many rows of each table have each key of each dimension.

    `keys` gives each table's columns for the dimensions it refers to.  A table is
    scanned once for all of them, and counted before its rows are shuffled.  A
    key with a NULL part is NULL.
    """

    def entry(dimension: str, columns: list[str]) -> Column:
        whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
        return F.struct(F.lit(dimension).alias("dimension"), F.when(whole, F.array(*(F.col(c).cast("string") for c in columns))).alias("key"))

    counted = [
        df.select(F.lit(name).alias("name"), F.inline(F.array(*(entry(d, c) for d, c in keys[name].items()))))
        .groupBy("name", "dimension", "key").agg(F.count(F.lit(1)).alias("n"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counted)


def key_matches(
    spark: SparkSession, facts: dict[str, DataFrame], fact_keys: dict[str, dict[str, list[str]]],
    dimensions: dict[str, DataFrame], dimension_keys: dict[str, list[str]],
) -> DataFrame:
    """Per fact and dimension it refers to: its rows, those without a dimension row, and those with several.

    Both sides are counted per key before they meet, so a key that most lines
    share is one row of the join.  NULL matches nothing.
    """
    checks = spark.createDataFrame([(f, d, None, 0) for f, own in fact_keys.items() for d in own], "name string, dimension string, key array<string>, n bigint")
    lines = key_counts(facts, fact_keys).unionByName(checks)  # a fact without rows is listed too
    members = key_counts(dimensions, {d: {d: columns} for d, columns in dimension_keys.items()})
    joined = lines.join(members.select("dimension", "key", F.col("n").alias("members")), ["dimension", "key"], "left")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    return joined.groupBy(F.col("name").alias("fact"), "dimension").agg(
        F.sum("n").cast("bigint").alias("rows"),
        total(F.col("members").isNull()).alias("unmatched"),
        total(F.col("members") > 1).alias("multiplied"),
    )


def star_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fact and dimension, the fact rows that a join would lose or repeat."""
    raw = raw_tables(spark, data_dir)
    facts = {
        "fact_sales": silver.clean_sales_lines(raw.store_sales),
        "fact_purchases": silver.clean_purchase_lines(raw.purchase_lines),
        "fact_inventory": silver.fact_inventory_table(raw.stock_opening, raw.stock_closing),
    }
    dimensions = {
        "dim_product": silver.listed_products(raw.price_list),
        "dim_store": silver.counted_stores(raw.stock_opening),
        "dim_vendor": silver.vendor_names(raw.purchase_lines),
        "dim_date": silver.dim_date_table(spark, raw.store_sales, raw.purchase_lines),
    }
    common = {"dim_product": PRODUCT_KEY, "dim_store": ["store_id"]}
    fact_keys = {
        "fact_sales": common | {"dim_vendor": ["vendor_no"], "dim_date": ["sales_date"]},
        "fact_purchases": common | {"dim_vendor": ["vendor_number"], "dim_date": ["receiving_date"]},
        "fact_inventory": common,
    }
    return key_matches(spark, facts, fact_keys, dimensions, common | {"dim_vendor": ["vendor_number"], "dim_date": ["date_key"]})
