"""Sales analytics over the till lines.

Every query filters and projects first (so the Parquet scan reads only the
columns it needs and skips row groups by predicate), aggregates with a
map-side partial aggregate, and only then windows or joins over the much
smaller aggregated rows.  A product that makes up a large share of all lines
therefore costs one partial-aggregate row per task, not a hot partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import (
    PRODUCT_KEY,
    iso_week_year,
    month_start,
    product_columns,
    valid_sale,
)
from ..operators.running import running_total
from ..sources.catalog import materialize
from ..schemas import STORE_SALES
from ..tables import raw_tables
from . import silver

MONEY_SUM = "decimal(22,2)"
RATE_SUM = "decimal(22,4)"
# Outer white space of a description: any Unicode White_Space code point (U+00A0 included).
OUTER_SPACE = r"(?U)^\s+|\s+$"


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_tables(spark, data_dir).store_sales


def valid_lines(sales: DataFrame) -> DataFrame:
    return sales.where(valid_sale())


def _nulls_last(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


# ---------------------------------------------------------------- spelling and duplicates


def description_variants_table(sales: DataFrame) -> DataFrame:
    """Products keyed under several spellings differing only in case or outer space."""
    normalized = F.lower(F.regexp_replace(F.col("description"), OUTER_SPACE, ""))
    return (
        sales.where(F.col("description").isNotNull())
        .select("brand", "size", normalized.alias("normalized"), "description")
        .groupBy("brand", "size", "normalized")
        .agg(
            F.count_distinct("description").alias("spellings"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where(F.col("spellings") >= 2)
    )


def description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return description_variants_table(_sales(spark, data_dir))


def duplicate_sales_lines_table(sales: DataFrame) -> DataFrame:
    """Till lines exported more than once (all columns equal, NULL equal to NULL)."""
    cols = STORE_SALES.fieldNames()
    # Nearly all lines differ, so counting them before the shuffle would only fill each task's memory.
    return (
        sales.repartition(*cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def duplicate_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_sales_lines_table(_sales(spark, data_dir))


# ---------------------------------------------------------------- validity and calendar

def quarantine_reason() -> Column:
    """Why a till line is not a valid sale (the first failing check)."""
    return (
        F.when(F.col("sales_dollars").isNull(), F.lit("missing_amount"))
        .when(F.col("sales_quantity").isNull(), F.lit("missing_quantity"))
        .otherwise(F.lit("non_positive_quantity"))
    )


def invalid_sales_table(sales: DataFrame) -> DataFrame:
    """Lines the sales fact rejects, each with the first reason it fails."""
    invalid = ~F.coalesce(valid_sale(), F.lit(False))
    return sales.where(invalid).select(*STORE_SALES.fieldNames(), quarantine_reason().alias("reason"))


def sales_outside_calendar_table(
    sales: DataFrame, start: dt.date = silver.CALENDAR_START, end: dt.date = silver.CALENDAR_END
) -> DataFrame:
    d = F.col("sales_date")
    lo, hi = F.lit(start), F.lit(end)
    days_outside = F.when(d < lo, F.datediff(d, lo)).when(d > hi, F.datediff(d, hi))
    return sales.where(d.isNull() | (d < lo) | (d > hi)).select(
        "inventory_id", "store", "sales_date", days_outside.cast("int").alias("days_outside")
    )


def sales_outside_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_outside_calendar_table(_sales(spark, data_dir))


def date_series_table(
    spark: SparkSession,
    sales: DataFrame,
    start: dt.date = silver.CALENDAR_START,
    end: dt.date = silver.CALENDAR_END,
) -> DataFrame:
    """Every day start..end with its number of till lines (0 when none)."""
    days = silver.calendar_days(spark, start, end)
    d = F.col("sales_date")
    per_day = (
        sales.where(d.isNotNull() & (d >= F.lit(start)) & (d <= F.lit(end)))
        .groupBy(d.alias("day"))
        .agg(F.count(F.lit(1)).alias("sales_lines"))
    )
    return days.join(per_day, "day", "left").select(
        "day", F.coalesce(F.col("sales_lines"), F.lit(0)).cast("bigint").alias("sales_lines")
    )


def date_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_series_table(spark, _sales(spark, data_dir))


# ---------------------------------------------------------------- per store


def store_sales_summary_table(sales: DataFrame) -> DataFrame:
    return (
        valid_lines(sales)
        .groupBy("store")
        .agg(
            F.sum("sales_dollars").cast(MONEY_SUM).alias("revenue"),
            F.sum("sales_quantity").cast("bigint").alias("units"),
            F.count(F.lit(1)).alias("lines"),
            # A struct is never NULL, so products with NULL parts still count once.
            F.count_distinct(F.struct(*product_columns())).alias("products"),
            F.min("sales_date").alias("first_date"),
            F.max("sales_date").alias("last_date"),
        )
    )


def store_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_sales_summary_table(_sales(spark, data_dir))


def daily_store_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per (store, day) over valid, dated lines."""
    return (
        valid_lines(sales)
        .where(F.col("sales_date").isNotNull())
        .groupBy("store", "sales_date")
        .agg(F.sum("sales_dollars").alias("day_revenue"))
    )


def rolling_7day_store_revenue_table(sales: DataFrame) -> DataFrame:
    """Each store's revenue over the trailing seven calendar days, per selling day."""
    daily = daily_store_revenue(sales)
    trailing = (
        Window.partitionBy("store").orderBy(F.unix_date(F.col("sales_date"))).rangeBetween(-6, 0)
    )
    return daily.select(
        "store",
        "sales_date",
        F.col("day_revenue").cast(MONEY_SUM).alias("day_revenue"),
        F.sum("day_revenue").over(trailing).cast(MONEY_SUM).alias("revenue_7d"),
    )


def rolling_7day_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_7day_store_revenue_table(_sales(spark, data_dir))


def sales_anomaly_days_table(sales: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Store days more than `threshold` population standard deviations from the store mean."""
    daily = daily_store_revenue(sales.where(F.col("store").isNotNull()))
    per_store = Window.partitionBy("store")
    revenue = F.col("day_revenue").cast("double")
    stats = daily.select(
        "store",
        "sales_date",
        "day_revenue",
        F.avg(revenue).over(per_store).alias("_mean"),
        F.stddev_pop(revenue).over(per_store).alias("_std"),
    )
    deviation = F.col("day_revenue").cast("double") - F.col("_mean")
    return stats.where((F.col("_std") > 0) & (F.abs(deviation) > F.lit(threshold) * F.col("_std"))).select(
        "store",
        "sales_date",
        F.col("day_revenue").cast(MONEY_SUM).alias("revenue"),
        (deviation / F.col("_std")).alias("z"),
    )


def sales_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_anomaly_days_table(_sales(spark, data_dir))


def weekly_store_sales_table(sales: DataFrame) -> DataFrame:
    d = F.col("sales_date")
    return (
        valid_lines(sales)
        .where(d.isNotNull())
        .groupBy(
            "store",
            iso_week_year(d).alias("iso_year"),
            F.weekofyear(d).alias("iso_week"),
        )
        .agg(
            F.sum("sales_dollars").cast(MONEY_SUM).alias("revenue"),
            F.sum("sales_quantity").cast("bigint").alias("units"),
        )
    )


def weekly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_store_sales_table(_sales(spark, data_dir))


def top_products_per_store_table(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling products by revenue in each store."""
    per_product = (
        valid_lines(sales)
        .select("store", *product_columns(), "sales_dollars")
        .groupBy("store", *PRODUCT_KEY)
        .agg(F.sum("sales_dollars").alias("revenue"))
    )
    order = Window.partitionBy("store").orderBy(F.col("revenue").desc(), *_nulls_last(PRODUCT_KEY))
    # A filter on row_number lets Spark keep only k rows per store before the shuffle.
    ranked = per_product.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "store",
        F.col("rank").cast("int").alias("rank"),
        *PRODUCT_KEY,
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
    )


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_per_store_table(_sales(spark, data_dir))


# ---------------------------------------------------------------- per product


def product_lines(sales: DataFrame) -> DataFrame:
    """Valid lines with the product key (description without outer spaces)."""
    return valid_lines(sales).select(
        *product_columns(),
        *[c for c in STORE_SALES.fieldNames() if c not in PRODUCT_KEY],
    )


def monthly_sales_by_product_table(sales: DataFrame) -> DataFrame:
    return (
        product_lines(sales)
        .groupBy(*PRODUCT_KEY, month_start("sales_date").alias("month"))
        .agg(
            F.sum("sales_dollars").cast(MONEY_SUM).alias("revenue"),
            F.sum("sales_quantity").cast("bigint").alias("units"),
            F.sum("excise_tax").cast(RATE_SUM).alias("excise"),
        )
    )


def monthly_sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales_by_product_table(_sales(spark, data_dir))


def excise_by_classification_table(sales: DataFrame) -> DataFrame:
    """Revenue, units, litres and excise per product class."""
    litres_ml = F.when(
        F.col("volume").isNotNull(), F.col("volume").cast("bigint") * F.col("sales_quantity")
    )
    totals = valid_lines(sales).groupBy("classification").agg(
        F.sum("sales_dollars").alias("revenue"),
        F.sum("sales_quantity").alias("units"),
        F.sum(litres_ml).alias("_ml"),
        F.sum("excise_tax").alias("excise"),
    )
    revenue, excise = F.col("revenue"), F.col("excise")
    return totals.select(
        "classification",
        revenue.cast(MONEY_SUM).alias("revenue"),
        F.col("units").cast("bigint").alias("units"),
        (F.col("_ml").cast("decimal(38,0)") / F.lit(1000)).cast("decimal(24,3)").alias("litres"),
        excise.cast(RATE_SUM).alias("excise"),
        F.when((revenue > 0) & excise.isNotNull(), (excise / revenue * 100).cast("double")).alias("excise_pct"),
    )


def excise_by_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return excise_by_classification_table(_sales(spark, data_dir))


def product_revenue(sales: DataFrame) -> DataFrame:
    return product_lines(sales).groupBy(*PRODUCT_KEY).agg(F.sum("sales_dollars").alias("revenue"))


def abc_revenue_classes_table(sales: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Pareto classes: A up to `a_share` of cumulative revenue, B up to `b_share`, C the rest."""
    revenue = materialize(product_revenue(sales).where(F.col("revenue") > 0))
    order = [F.col("revenue").desc(), *_nulls_last(PRODUCT_KEY)]
    ranked = running_total(revenue, "revenue", order)
    running, total = F.col("_running"), F.col("_total")
    # Compare in exact decimals: running / total <= share  <=>  running * 100 <= total * share%.
    a_pct, b_pct = int(round(a_share * 100)), int(round(b_share * 100))
    label = (
        F.when(running * 100 <= total * a_pct, F.lit("A"))
        .when(running * 100 <= total * b_pct, F.lit("B"))
        .otherwise(F.lit("C"))
    )
    return ranked.select(
        *PRODUCT_KEY,
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        F.col("_position").cast("bigint").alias("rank"),
        (running.cast("double") / total.cast("double")).alias("cum_share"),
        label.alias("class"),
    )


def abc_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return abc_revenue_classes_table(_sales(spark, data_dir))


def price_elasticity_table(sales: DataFrame, min_points: int = 3) -> DataFrame:
    """Log-log OLS slope of units on price across each product's price points."""
    points = (
        product_lines(sales)
        .where(F.col("sales_price") > 0)
        .groupBy(*PRODUCT_KEY, "sales_price")
        .agg(F.sum("sales_quantity").alias("units"))
        .select(
            *PRODUCT_KEY,
            F.ln(F.col("sales_price").cast("double")).alias("x"),
            F.ln(F.col("units").cast("double")).alias("y"),
        )
    )
    fitted = points.groupBy(*PRODUCT_KEY).agg(
        F.count(F.lit(1)).alias("price_points"),
        (F.covar_pop("x", "y") / F.var_pop("x")).alias("elasticity"),
    )
    return fitted.where(F.col("price_points") >= min_points)


def price_elasticity_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_elasticity_table(_sales(spark, data_dir))


# ---------------------------------------------------------------- approximate, for very large tables


def approx_distinct_products_per_store_table(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products per store (relative s.d. `rsd`)."""
    return (
        valid_lines(sales)
        .groupBy("store")
        .agg(F.approx_count_distinct(F.struct(*product_columns()), rsd).cast("double").alias("products"))
    )


def approx_distinct_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_products_per_store_table(_sales(spark, data_dir))


def approx_sales_price_quantiles_table(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of the till price per brand from a quantile sketch.

    The sketch's rank error is at most 1/`accuracy` of the brand's lines.
    """
    priced = valid_lines(sales).where(F.col("sales_price").isNotNull())
    return priced.groupBy("brand").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("sales_price", 0.5, accuracy).alias("p50"),
        F.percentile_approx("sales_price", 0.9, accuracy).alias("p90"),
    )


def approx_sales_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_sales_price_quantiles_table(_sales(spark, data_dir))


def approx_top_selling_products_table(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products selling at least `share` of all units.

    Per-product sums are combined map-side, so the single shuffle moves one
    row per product and task; the per-product table is materialized once and
    both the total (a scalar subquery) and the filter read it.  The unit
    counts are exact, which is within any error bound.
    """
    per_product = materialize(product_lines(sales).groupBy(*PRODUCT_KEY).agg(F.sum("sales_quantity").alias("units")))
    total = per_product.agg(F.sum("units")).scalar()
    return per_product.where(F.col("units") >= total * F.lit(share)).select(
        *PRODUCT_KEY, F.col("units").cast("double").alias("units")
    )


def approx_top_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_selling_products_table(_sales(spark, data_dir))
