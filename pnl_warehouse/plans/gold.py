"""Gold layer: product and brand profit and loss.

Both facts are reduced to one row per product *before* they meet, so the join
moves one row per product instead of every line, and a product that is a large
share of all lines is absorbed by the partial (map-side) aggregation.

Definitions kept on purpose, because changing any of them changes the numbers:

* cost is all purchase spend on the product, not the cost of units sold;
* sales drive the table: a product bought but never sold is absent, and one
  sold but never bought costs 0;
* a NULL brand, description or size forms its own group but never joins;
* the vendor is looked up by number in the vendor dimension, which holds one
  row per spelling of a vendor's name, so a vendor with two names doubles the
  product's row (and both copies count in the brand roll-up);
* excise is not defaulted: a product whose excise is all NULL has NULL profit;
* brand figures are sums of the rounded product figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import PRODUCT_KEY, exact_mean, exact_percent, round_half_away
from ..schemas import GOLD_EXCISE, GOLD_MONEY

PRODUCT_PNL_COLUMNS = [
    "brand", "description", "size", "vendor_name", "total_revenue", "total_cogs",
    "total_excise_tax", "gross_profit", "gross_margin_pct", "total_qty_sold",
    "avg_sales_price", "avg_purchase_price",
]
BRAND_PNL_COLUMNS = [
    "brand", "vendor_name", "total_revenue", "total_cogs", "total_excise_tax",
    "gross_profit", "gross_margin_pct", "total_qty_sold", "distinct_skus",
]
UNKNOWN_VENDOR = "UNKNOWN"


def sales_totals(fact_sales: DataFrame) -> DataFrame:
    """Exact per-product sums of the sales fact (mean kept as sum and count)."""
    return fact_sales.groupBy(*PRODUCT_KEY).agg(
        F.sum("sales_dollars").alias("total_revenue"),
        F.sum("sales_quantity").alias("total_qty_sold"),
        F.sum("excise_tax").alias("total_excise_tax"),
        F.sum("sales_price").alias("_price_sum"),
        F.count("sales_price").alias("_price_n"),
        F.max("vendor_no").alias("vendor_number"),
    )


def purchase_totals(fact_purchases: DataFrame) -> DataFrame:
    """Exact per-product sums of the purchase fact (mean kept as sum and count)."""
    return fact_purchases.groupBy(*PRODUCT_KEY).agg(
        F.sum("dollars").alias("total_cogs"),
        F.sum("quantity").alias("total_qty_purchased"),
        F.sum("purchase_price").alias("_price_sum"),
        F.count("purchase_price").alias("_price_n"),
        F.max("vendor_number").alias("vendor_number"),
    )


def sales_by_product_table(fact_sales: DataFrame) -> DataFrame:
    t = sales_totals(fact_sales)
    return t.select(
        *PRODUCT_KEY,
        "total_revenue",
        "total_qty_sold",
        "total_excise_tax",
        exact_mean("_price_sum", "_price_n").cast("double").alias("avg_sales_price"),
        "vendor_number",
    )


def purchases_by_product_table(fact_purchases: DataFrame) -> DataFrame:
    t = purchase_totals(fact_purchases)
    return t.select(
        *PRODUCT_KEY,
        "total_cogs",
        "total_qty_purchased",
        exact_mean("_price_sum", "_price_n").cast("double").alias("avg_purchase_price"),
        "vendor_number",
    )


def product_pnl_table(
    fact_sales: DataFrame, fact_purchases: DataFrame, vendor_dim: DataFrame
) -> DataFrame:
    """Product profit and loss, one row per sold product and vendor spelling.

    `vendor_dim` needs `vendor_number` and `vendor_name`; it is one row per
    vendor spelling, so it stays small whatever the fact volume, and adaptive
    execution turns its join into a broadcast once its real size is known.
    """
    return product_pnl_from_totals(sales_totals(fact_sales), purchase_totals(fact_purchases), vendor_dim)


def merge_totals(totals: DataFrame) -> DataFrame:
    """Combine partial `sales_totals` or `purchase_totals` rows of the same product (exact, NULL-preserving)."""
    sums = [f for f in totals.schema if f.name not in (*PRODUCT_KEY, "vendor_number")]
    # Keep the partial sums' own types so stored totals stay one schema.
    return totals.groupBy(*PRODUCT_KEY).agg(
        *(F.sum(f.name).cast(f.dataType).alias(f.name) for f in sums), F.max("vendor_number").alias("vendor_number")
    )


def product_pnl_from_totals(s: DataFrame, purchase_sums: DataFrame, vendor_dim: DataFrame) -> DataFrame:
    """Product P&L from per-product sales and purchase totals and the vendor names."""
    p = purchase_sums.select(
        *PRODUCT_KEY,
        "total_cogs",
        F.col("_price_sum").alias("_cost_sum"),
        F.col("_price_n").alias("_cost_n"),
        F.col("vendor_number").alias("_purchase_vendor"),
    )
    # A join on column names compares with `=`, so NULL key parts never match.
    joined = s.join(p, PRODUCT_KEY, "left")
    vendors = vendor_dim.select(
        F.col("vendor_number").alias("_vendor_number"), F.col("vendor_name")
    )
    with_vendor = joined.join(
        vendors,
        F.coalesce(F.col("_purchase_vendor"), F.col("vendor_number")) == F.col("_vendor_number"),
        "left",
    )
    revenue = F.col("total_revenue")
    cost = F.coalesce(F.col("total_cogs"), F.lit(0))
    profit = revenue - cost - F.col("total_excise_tax")
    # profit carries the excise's 4 decimal places, revenue 2.
    margin = F.when(revenue > 0, exact_percent(profit, 4, revenue, 2)).otherwise(F.lit(0))
    purchase_mean = F.coalesce(exact_mean("_cost_sum", "_cost_n"), F.lit(0))
    return with_vendor.select(
        *PRODUCT_KEY,
        F.coalesce(F.col("vendor_name"), F.lit(UNKNOWN_VENDOR)).alias("vendor_name"),
        round_half_away(revenue, 2).cast(GOLD_MONEY).alias("total_revenue"),
        round_half_away(cost, 2).cast(GOLD_MONEY).alias("total_cogs"),
        round_half_away("total_excise_tax", 4).cast(GOLD_EXCISE).alias("total_excise_tax"),
        round_half_away(profit, 2).cast(GOLD_MONEY).alias("gross_profit"),
        margin.cast(GOLD_MONEY).alias("gross_margin_pct"),
        F.col("total_qty_sold").cast("bigint").alias("total_qty_sold"),
        round_half_away(exact_mean("_price_sum", "_price_n"), 2).cast(GOLD_MONEY).alias("avg_sales_price"),
        round_half_away(purchase_mean, 2).cast(GOLD_MONEY).alias("avg_purchase_price"),
    )


def rollup_pnl(product_pnl: DataFrame, by: list[str]) -> DataFrame:
    """Sums of the rounded product figures with the margin recomputed from sums."""
    revenue = F.sum("total_revenue")
    profit = F.sum("gross_profit")
    vendor = [] if "vendor_name" in by else [F.max("vendor_name").alias("vendor_name")]
    return product_pnl.groupBy(*by).agg(
        *vendor,
        revenue.cast(GOLD_MONEY).alias("total_revenue"),
        F.sum("total_cogs").cast(GOLD_MONEY).alias("total_cogs"),
        F.sum("total_excise_tax").cast(GOLD_EXCISE).alias("total_excise_tax"),
        profit.cast(GOLD_MONEY).alias("gross_profit"),
        F.when(revenue > 0, exact_percent(profit, 2, revenue, 2))
        .otherwise(F.lit(0))
        .cast(GOLD_MONEY)
        .alias("gross_margin_pct"),
        F.sum("total_qty_sold").cast("bigint").alias("total_qty_sold"),
        F.count_distinct("description").alias("distinct_skus"),
        F.count(F.lit(1)).alias("products"),
    )


def brand_pnl_table(product_pnl: DataFrame) -> DataFrame:
    """Brand profit and loss from the product rows (never from the facts)."""
    return rollup_pnl(product_pnl, ["brand"]).select(*BRAND_PNL_COLUMNS)


def vendor_pnl_table(product_pnl: DataFrame) -> DataFrame:
    """Profit and loss per vendor name, from the product rows."""
    return rollup_pnl(product_pnl, ["vendor_name"]).select(
        "vendor_name",
        "total_revenue",
        "total_cogs",
        "gross_profit",
        "gross_margin_pct",
        "total_qty_sold",
        "products",
    )


def store_pnl_table(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Profit and loss per store: its valid sales against all its valid purchase spend.

    The same definitions as the product P&L, at store grain: revenue and excise
    from valid till lines, cost from every valid purchase line received by the
    store, margin exact to two places.  A store that only buys has no row.
    """
    sold = sales.groupBy(F.col("store_id")).agg(
        F.sum("sales_dollars").alias("r"),
        F.sum("excise_tax").alias("x"),
        F.sum("sales_quantity").alias("units_sold"),
        F.count_distinct(F.struct(*PRODUCT_KEY)).alias("products_sold"),
    )
    bought = purchases.groupBy(F.col("store_id")).agg(F.sum("dollars").alias("c"))
    both = sold.join(bought, "store_id", "left")
    revenue, cost = F.col("r"), F.coalesce(F.col("c"), F.lit(0))
    profit = revenue - cost - F.col("x")
    return both.select(
        F.col("store_id").alias("store"),
        revenue.cast(GOLD_MONEY).alias("total_revenue"),
        cost.cast(GOLD_MONEY).alias("total_cogs"),
        F.col("x").cast(GOLD_EXCISE).alias("total_excise_tax"),
        round_half_away(profit, 2).cast(GOLD_MONEY).alias("gross_profit"),
        F.when(revenue > 0, exact_percent(profit, 4, revenue, 2)).otherwise(F.lit(0)).cast(GOLD_MONEY).alias("gross_margin_pct"),
        F.col("units_sold").cast("bigint").alias("units_sold"),
        "products_sold",
    )


def monthly_pnl_table(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Business-wide revenue, excise and purchase spend per calendar month.

    Sales count in the month they were rung up, purchases in the month they
    were received (undated receipts in a NULL month), so the gap shows when
    stock was bought ahead of selling it.
    """
    sold = sales.groupBy(F.trunc("sales_date", "month").alias("month")).agg(
        F.sum("sales_dollars").alias("r"), F.sum("excise_tax").alias("x"), F.sum("sales_quantity").alias("u")
    )
    bought = purchases.groupBy(F.trunc("receiving_date", "month").alias("month")).agg(
        F.sum("dollars").alias("c"), F.sum("quantity").alias("q")
    )
    # Month keys compare NULL-safe so undated sales and receipts share a row.
    both = sold.alias("s").join(bought.alias("b"), F.col("s.month").eqNullSafe(F.col("b.month")), "full_outer")
    revenue = F.coalesce(F.col("r"), F.lit(0))
    cost = F.coalesce(F.col("c"), F.lit(0))
    excise = F.coalesce(F.col("x"), F.lit(0))
    return both.select(
        F.coalesce(F.col("s.month"), F.col("b.month")).alias("month"),
        revenue.cast(GOLD_MONEY).alias("revenue"),
        excise.cast(GOLD_EXCISE).alias("excise"),
        cost.cast(GOLD_MONEY).alias("purchase_spend"),
        (revenue - cost - excise).cast(GOLD_EXCISE).alias("net"),
        F.coalesce(F.col("u"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.col("q"), F.lit(0)).cast("bigint").alias("units_received"),
    )
