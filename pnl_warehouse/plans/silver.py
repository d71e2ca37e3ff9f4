"""Silver layer: cleaned dimensions and facts built from the raw (bronze) tables.

Cleaning is deliberately narrow: facts keep only lines with an amount and a
positive quantity, descriptions and names lose outer ASCII spaces, and nothing
else is rewritten (sizes and inventory ids stay verbatim, repeated lines stay).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import (
    day_of_week_sunday0,
    strip_spaces,
    valid_purchase,
    valid_sale,
)
from ..operators.keys import dense_keys, sparse_row_ids

CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2016, 12, 31)

SALES_DATE_COLUMNS = ["sales_date"]
PURCHASE_DATE_COLUMNS = ["po_date", "receiving_date", "invoice_date", "pay_date"]

FACT_SALES_COLUMNS = [
    "sale_id", "inventory_id", "store_id", "brand", "description", "size", "sales_date",
    "sales_quantity", "sales_dollars", "sales_price", "excise_tax", "volume",
    "classification", "vendor_no",
]
FACT_PURCHASES_COLUMNS = [
    "purchase_id", "inventory_id", "store_id", "brand", "description", "size",
    "vendor_number", "po_number", "receiving_date", "purchase_price", "quantity",
    "dollars", "classification",
]


def clean_sales_lines(sales: DataFrame) -> DataFrame:
    """Valid till lines in the fact's shape, without the line id."""
    return sales.where(valid_sale()).select(
        "inventory_id",
        F.col("store").alias("store_id"),
        "brand",
        strip_spaces("description").alias("description"),
        "size",
        "sales_date",
        "sales_quantity",
        "sales_dollars",
        "sales_price",
        "excise_tax",
        "volume",
        "classification",
        "vendor_no",
    )


def fact_sales_table(sales: DataFrame, id_base: int | Column = 1) -> DataFrame:
    """Sales fact: every valid till line once per copy, with a unique `sale_id`."""
    return sparse_row_ids(clean_sales_lines(sales), "sale_id", id_base)


def clean_purchase_lines(purchases: DataFrame) -> DataFrame:
    """Valid purchase lines in the fact's shape, without the line id."""
    return purchases.where(valid_purchase()).select(
        "inventory_id",
        F.col("store").alias("store_id"),
        "brand",
        strip_spaces("description").alias("description"),
        "size",
        "vendor_number",
        "po_number",
        "receiving_date",
        "purchase_price",
        "quantity",
        "dollars",
        "classification",
    )


def fact_purchases_table(purchases: DataFrame) -> DataFrame:
    """Purchase fact: valid lines; vendor name and all dates but receipt dropped."""
    return sparse_row_ids(clean_purchase_lines(purchases), "purchase_id")


def fact_inventory_table(opening: DataFrame, closing: DataFrame) -> DataFrame:
    """Each opening stock row with every closing row of the same inventory id.

    Unmatched opening rows keep a closing count of 0 and no end date; items
    counted only at closing are not part of the fact.
    """
    end = closing.select(
        F.col("inventory_id").alias("_end_id"),
        F.col("on_hand").alias("_end_on_hand"),
        "end_date",
    )
    paired = opening.join(end, opening["inventory_id"] == end["_end_id"], "left")
    return paired.select(
        "inventory_id",
        F.col("store").alias("store_id"),
        strip_spaces("city").alias("city"),
        "brand",
        strip_spaces("description").alias("description"),
        "size",
        F.col("on_hand").alias("on_hand_beg"),
        F.coalesce(F.col("_end_on_hand"), F.lit(0)).alias("on_hand_end"),
        "price",
        "start_date",
        "end_date",
    )


def listed_products(price_list: DataFrame) -> DataFrame:
    """Distinct price-list products; only the vendor name is trimmed."""
    return price_list.select(
        "brand",
        "description",
        "size",
        "volume",
        "classification",
        "vendor_number",
        strip_spaces("vendor_name").alias("vendor_name"),
    ).distinct()


def dim_product_table(price_list: DataFrame) -> DataFrame:
    return dense_keys(listed_products(price_list), "product_key")


def counted_stores(opening: DataFrame) -> DataFrame:
    """Stores as counted in the opening stock, with their trimmed city."""
    return opening.select(F.col("store").alias("store_id"), strip_spaces("city").alias("city")).distinct()


def dim_store_table(opening: DataFrame) -> DataFrame:
    return dense_keys(counted_stores(opening), "store_key")


def vendor_names(purchases: DataFrame) -> DataFrame:
    """Every (vendor_number, trimmed vendor_name) seen in purchases, valid or not."""
    return purchases.select(
        "vendor_number", strip_spaces("vendor_name").alias("vendor_name")
    ).distinct()


def dim_vendor_table(purchases: DataFrame) -> DataFrame:
    return dense_keys(vendor_names(purchases), "vendor_key")


def calendar_days(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from start to end, both included (none when end < start)."""
    bounds = spark.range(1).select(
        F.lit(start).alias("start"), F.lit(end).alias("end")
    )
    return bounds.select(
        F.explode(
            F.when(
                F.col("end") >= F.col("start"),
                F.sequence("start", "end", F.expr("INTERVAL 1 DAY")),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("day")
    )


def calendar_attributes(days: DataFrame, day_col: str = "day") -> DataFrame:
    d = F.col(day_col)
    return days.select(
        d.alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week"),
        day_of_week_sunday0(d).alias("day_of_week"),
    )


def dim_date_table(
    spark: SparkSession,
    sales: DataFrame,
    purchases: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """The calendar start..end plus every other day the fact dates use."""
    days = calendar_days(spark, start, end)
    for frame, columns in ((sales, SALES_DATE_COLUMNS), (purchases, PURCHASE_DATE_COLUMNS)):
        # Each table is scanned once for all of its dates.
        used = frame.select(F.explode(F.array_distinct(F.array(*columns))).alias("day"))
        days = days.unionByName(used.where(F.col("day").isNotNull()))
    return calendar_attributes(days.distinct())


def silver_tables(
    spark: SparkSession,
    sales: DataFrame,
    opening: DataFrame,
    closing: DataFrame,
    purchases: DataFrame,
    price_list: DataFrame,
    only: list[str] | None = None,
) -> dict[str, DataFrame]:
    """The seven silver tables in publish order, or those named in `only`."""
    builders = {
        "dim_product": lambda: dim_product_table(price_list),
        "dim_store": lambda: dim_store_table(opening),
        "dim_vendor": lambda: dim_vendor_table(purchases),
        "dim_date": lambda: dim_date_table(spark, sales, purchases),
        "fact_sales": lambda: fact_sales_table(sales),
        "fact_purchases": lambda: fact_purchases_table(purchases),
        "fact_inventory": lambda: fact_inventory_table(opening, closing),
    }
    unknown = sorted(set(only or []) - set(builders))
    if unknown:
        raise ValueError(f"unknown silver tables {unknown}")
    return {name: build() for name, build in builders.items() if only is None or name in only}
