"""Names of vendors and products: how they changed, and which ones are probably the same."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import strip_spaces, valid_purchase
from ..operators.asof import join_as_of
from ..operators.similarity import similar_texts
from ..sources.catalog import Warehouse
from ..tables import RawTables, raw_tables
from .sales import OUTER_SPACE

# ---------------------------------------------------------------- vendor names over time

FIRST_DAY, LAST_DAY = dt.date(1000, 1, 1), dt.date(9999, 12, 31)


def vendor_name_periods(purchases: DataFrame) -> DataFrame:
    """Each vendor's names as periods without gaps: vendor_number, vendor_name, valid_from, valid_to.

    A vendor's name on a day is the one on most lines received that day (of
    equally frequent ones the first by code point).  A period lasts until the day
    before another name appears, and the last one has no end.  Lines lacking
    number, name or date name nothing.
    """
    named = purchases.select("vendor_number", strip_spaces("vendor_name").alias("vendor_name"), F.col("receiving_date").alias("day")).dropna()
    counts = named.groupBy("vendor_number", "day", "vendor_name").agg(F.count("*").alias("n"))
    daily = counts.groupBy("vendor_number", "day").agg(F.min(F.struct(-F.col("n"), "vendor_name")).alias("best"))
    by_day = Window.partitionBy("vendor_number").orderBy("day")
    changes = daily.select("vendor_number", "day", "best.vendor_name").withColumn("_before", F.lag("vendor_name").over(by_day))
    changes = changes.where(~F.col("vendor_name").eqNullSafe(F.col("_before")))
    return changes.select("vendor_number", "vendor_name", F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(by_day), 1).alias("valid_to"))


def names_by_day(days: DataFrame, periods: DataFrame) -> DataFrame:
    """`days` (vendor_number, receiving_date, ...) with the one period that covers each row.

    Days before a vendor's first period count in that, and rows without a date in
    the last one.  Vendors without any name have none, and no row is doubled.
    """
    first = F.min("valid_from").over(Window.partitionBy("vendor_number")) == F.col("valid_from")
    opened = periods.withColumn("_since", F.when(first, F.lit(FIRST_DAY)).otherwise(F.col("valid_from")))
    dated = days.withColumn("_at", F.coalesce("receiving_date", F.lit(LAST_DAY)))
    return join_as_of(dated, opened, ["vendor_number"], "_at", "_since").drop("_at", "_since")


def vendor_name_history_table(purchases: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Name periods with the vendor's purchases received in them: lines and dollars, whatever name a line bears."""
    periods = vendor_name_periods(purchases) if periods is None else periods
    received = purchases.where(valid_purchase()).groupBy("vendor_number", "receiving_date").agg(F.count("*").alias("lines"), F.sum("dollars").alias("dollars"))
    totals = names_by_day(received, periods).where("valid_from is not null").groupBy("vendor_number", "valid_from").agg(F.sum("lines").alias("lines"), F.sum("dollars").alias("dollars"))
    return periods.join(totals, ["vendor_number", "valid_from"], "left").select(
        "vendor_number", "vendor_name", "valid_from", "valid_to", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("dollars", F.lit(0)).cast("decimal(22,2)").alias("dollars"),
    )


def refresh_vendor_names(wh: Warehouse, purchases: DataFrame) -> DataFrame:
    """Write the name history as a silver table of its own and read it back."""
    wh.publish("silver", {"vendor_name_history": vendor_name_history_table(purchases)})
    return wh.table("silver", "vendor_name_history")


# ---------------------------------------------------------------- names that are probably the same

#: Edits between two spellings: for vendors "AND" for "&" and an added " INC", for products a typing error or two.
VENDOR_EDITS, PRODUCT_EDITS = 4, 2


def similar_names_table(kind: str, named: DataFrame, edits: int) -> DataFrame:
    """Pairs of names within `edits` edits of each other, and whether they share a code.

    `named` has name and code.  Case and outer white space don't matter.
    """
    plain = F.lower(F.regexp_replace("name", OUTER_SPACE, ""))
    codes = named.select(plain.alias("name"), "code").where("name <> ''").groupBy("name").agg(F.collect_set("code").alias("codes"))
    pairs = similar_texts(codes, "name", edits)
    of = lambda side: codes.select(F.col("name").alias(f"text_{side}"), F.col("codes").alias(f"codes_{side}"))
    return pairs.join(of("a"), "text_a").join(of("b"), "text_b").select(
        F.lit(kind).alias("kind"), F.col("text_a").alias("name_a"), F.col("text_b").alias("name_b"), "distance", F.arrays_overlap("codes_a", "codes_b").alias("same_code")
    )


def _named(raw: RawTables, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Distinct (name, code) of several tables; `columns` gives the two columns of each."""
    out = None
    for table, (name, code) in columns.items():
        rows = raw.get(table).select(F.col(name).alias("name"), F.col(code).alias("code")).distinct()
        out = rows if out is None else out.unionByName(rows)
    return out


def similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors and products that are probably recorded under two spellings, over all tables that name them."""
    raw = raw_tables(spark, data_dir)
    vendors = _named(raw, {
        "store_sales": ("vendor_name", "vendor_no"), "purchase_lines": ("vendor_name", "vendor_number"),
        "vendor_invoices": ("vendor_name", "vendor_number"), "price_list": ("vendor_name", "vendor_number"),
    })
    products = _named(raw, {t: ("description", "brand") for t in ("store_sales", "purchase_lines", "price_list")})
    return similar_names_table("vendor", vendors, VENDOR_EDITS).unionByName(similar_names_table("product", products, PRODUCT_EDITS))
