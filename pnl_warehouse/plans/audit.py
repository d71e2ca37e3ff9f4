"""Where every dollar and unit between the raw tables and the brand profit and loss went."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import PRODUCT_KEY, valid_purchase, valid_sale
from ..tables import raw_tables
from . import gold, silver

AMOUNT = "decimal(26,4)"
AUDIT_STEPS = ["raw", "invalid", "unmatched", "doubled", "reported"]
#: Each measure with its column in the raw table and in the profit and loss.
SALES_MEASURES = {"revenue": ("sales_dollars", "total_revenue"), "units": ("sales_quantity", "total_qty_sold"), "excise": ("excise_tax", "total_excise_tax")}
PURCHASE_MEASURES = {"cost": ("dollars", "total_cogs")}


def _entries(rows: DataFrame, amounts: dict[str, dict[str, Column]]) -> DataFrame:
    """(brand, measure, one column for each step) from aggregates per brand: `amounts` gives the steps of each measure."""
    structs = [
        F.struct(F.lit(measure).alias("measure"), *(F.coalesce(steps.get(s, F.lit(0)).cast(AMOUNT), F.lit(0).cast(AMOUNT)).alias(s) for s in AUDIT_STEPS))
        for measure, steps in amounts.items()
    ]
    return rows.select("brand", F.inline(F.array(*structs)))


def pnl_audit_trail_table(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per brand and measure: raw - invalid - unmatched + doubled = reported.

    raw is everything in the raw table, invalid what the facts leave out,
    unmatched the cost of products that were never sold (or can't be matched),
    doubled what counts again for each further name of a product's vendor, and
    reported the brand's figure in the profit and loss.
    """
    measures = {**SALES_MEASURES, **PURCHASE_MEASURES}
    parts = []
    for lines, valid, of in ((sales, valid_sale(), SALES_MEASURES), (purchases, valid_purchase(), PURCHASE_MEASURES)):
        left_out = ~F.coalesce(valid, F.lit(False))
        sums = lines.groupBy("brand").agg(
            *(F.sum(column).alias(f"raw_{m}") for m, (column, _) in of.items()), *(F.sum(F.when(left_out, F.col(column))).alias(f"invalid_{m}") for m, (column, _) in of.items())
        )
        # A brand in one of the tables has all four measures.
        parts.append(_entries(sums, {m: {s: F.col(f"{s}_{m}") for s in ("raw", "invalid")} if m in of else {} for m in measures}))

    bought = gold.purchase_totals(silver.clean_purchase_lines(purchases))
    products = gold.product_pnl_table(silver.clean_sales_lines(sales), silver.clean_purchase_lines(purchases), silver.vendor_names(purchases))
    # A product's rows differ in the vendor's name only.
    once = products.groupBy(*PRODUCT_KEY).agg(F.count("*").alias("rows"), *(F.max(column).alias(column) for _, column in measures.values()))
    again = once.groupBy("brand").agg(*(F.sum((F.col("rows") - 1) * F.col(column)).alias(m) for m, (_, column) in measures.items()))
    parts.append(_entries(again, {m: {"doubled": F.col(m)} for m in measures}))
    unsold = bought.join(once.select(*PRODUCT_KEY), PRODUCT_KEY, "left_anti").groupBy("brand").agg(F.sum("total_cogs").alias("cost"))
    parts.append(_entries(unsold, {"cost": {"unmatched": F.col("cost")}}))
    brands = gold.brand_pnl_table(products)
    parts.append(_entries(brands, {m: {"reported": F.col(column)} for m, (_, column) in measures.items()}))
    every = reduce(DataFrame.unionByName, parts)
    return every.groupBy("brand", "measure").agg(*(F.sum(s).cast(AMOUNT).alias(s) for s in AUDIT_STEPS))


def pnl_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return pnl_audit_trail_table(raw.store_sales, raw.purchase_lines)
