"""The six ranked profit reports read from the gold tables.

Each report is a filter, a total order and (for the top lists) a limit, which
Spark runs as a per-partition top-k followed by a merge of the partial lists,
never a full sort.  Ties that the ranking metric leaves open are broken by the
key columns, NULLs last, so every run returns the same rows in the same order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCT_REPORT_COLUMNS = [
    "brand", "description", "size", "vendor_name", "total_revenue", "total_cogs",
    "gross_profit", "gross_margin_pct", "total_qty_sold",
]
BRAND_REPORT_COLUMNS = [
    "brand", "vendor_name", "total_revenue", "total_cogs", "gross_profit",
    "gross_margin_pct", "total_qty_sold", "distinct_skus",
]
PRODUCT_TIES = ["brand", "description", "size", "vendor_name"]
BRAND_TIES = ["brand"]

PRODUCT_MIN_QTY = 100
BRAND_MIN_QTY = 200
TOP_K = 10


def ranked(
    pnl: DataFrame,
    metric: str,
    columns: list[str],
    ties: list[str],
    min_qty: int,
    *,
    losses: bool = False,
    k: int | None = None,
) -> DataFrame:
    """Rows with a positive (or, for `losses`, negative) metric and enough units.

    Winners come best first, losses worst first; `k` keeps the first k rows.
    """
    sign = F.col(metric) < 0 if losses else F.col(metric) > 0
    direction = F.col(metric).asc() if losses else F.col(metric).desc()
    ordered = (
        pnl.where(sign & (F.col("total_qty_sold") >= min_qty))
        .select(*columns)
        .orderBy(direction, *[F.col(c).asc_nulls_last() for c in ties])
    )
    return ordered.limit(k) if k is not None else ordered


def top_products_by_profit(product_pnl: DataFrame, k: int = TOP_K, min_qty: int = PRODUCT_MIN_QTY) -> DataFrame:
    return ranked(product_pnl, "gross_profit", PRODUCT_REPORT_COLUMNS, PRODUCT_TIES, min_qty, k=k)


def top_products_by_margin(product_pnl: DataFrame, k: int = TOP_K, min_qty: int = PRODUCT_MIN_QTY) -> DataFrame:
    return ranked(product_pnl, "gross_margin_pct", PRODUCT_REPORT_COLUMNS, PRODUCT_TIES, min_qty, k=k)


def top_brands_by_profit(brand_pnl: DataFrame, k: int = TOP_K, min_qty: int = BRAND_MIN_QTY) -> DataFrame:
    return ranked(brand_pnl, "gross_profit", BRAND_REPORT_COLUMNS, BRAND_TIES, min_qty, k=k)


def top_brands_by_margin(brand_pnl: DataFrame, k: int = TOP_K, min_qty: int = BRAND_MIN_QTY) -> DataFrame:
    return ranked(brand_pnl, "gross_margin_pct", BRAND_REPORT_COLUMNS, BRAND_TIES, min_qty, k=k)


def product_drop_candidates(product_pnl: DataFrame, min_qty: int = PRODUCT_MIN_QTY) -> DataFrame:
    return ranked(product_pnl, "gross_profit", PRODUCT_REPORT_COLUMNS, PRODUCT_TIES, min_qty, losses=True)


def brand_drop_candidates(brand_pnl: DataFrame, min_qty: int = BRAND_MIN_QTY) -> DataFrame:
    return ranked(brand_pnl, "gross_profit", BRAND_REPORT_COLUMNS, BRAND_TIES, min_qty, losses=True)


@dataclass(frozen=True)
class Report:
    name: str
    title: str
    source: str  # gold table it reads: product_pnl or brand_pnl
    build: object  # callable(DataFrame) -> DataFrame


# The six exported reports, in export order, with their titles.
REPORTS: list[Report] = [
    Report("top_products_profit", "Top 10 Products by Profit", "product_pnl", top_products_by_profit),
    Report("top_products_margin", "Top 10 Products by Margin", "product_pnl", top_products_by_margin),
    Report("top_brands_profit", "Top 10 Brands by Profit", "brand_pnl", top_brands_by_profit),
    Report("top_brands_margin", "Top 10 Brands by Margin", "brand_pnl", top_brands_by_margin),
    Report("drop_candidates_products", "Drop Candidates (Products)", "product_pnl", product_drop_candidates),
    Report("drop_candidates_brands", "Drop Candidates (Brands)", "brand_pnl", brand_drop_candidates),
]
