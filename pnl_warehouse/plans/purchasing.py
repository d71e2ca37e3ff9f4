"""Purchasing, vendor and invoice analytics.

Invoices repeat (re-issued with a later pay date, or exported twice), so every
invoice question first keeps one invoice per purchase order (`latest_invoices`)
and then aggregates.  Per-order figures are aggregated before they are joined
back to order lines on `po_number`, so no order's lines ever have to meet in
one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import (
    PRODUCT_KEY,
    exact_mean,
    exact_percent,
    product_columns,
    strip_spaces,
    valid_purchase,
    valid_sale,
)
from ..operators.components import connected_components
from ..sources.catalog import materialize
from ..tables import raw_path, raw_tables

MONEY_SUM = "decimal(22,2)"


# ---------------------------------------------------------------- invoices

INVOICE_COLUMNS = [
    "po_number", "vendor_number", "vendor_name", "invoice_date", "pay_date", "quantity", "dollars", "freight",
]


def latest_invoices(invoices: DataFrame) -> DataFrame:
    """One invoice per non-NULL purchase order: the latest issued one.

    Latest means greatest pay date, then invoice date, freight, dollars and
    quantity, then smallest vendor number (NULL lowest throughout).
    """
    named = invoices.where(F.col("po_number").isNotNull()).withColumn(
        "vendor_name", strip_spaces("vendor_name")
    )
    latest_first = Window.partitionBy("po_number").orderBy(
        F.col("pay_date").desc_nulls_last(),
        F.col("invoice_date").desc_nulls_last(),
        F.col("freight").desc_nulls_last(),
        F.col("dollars").desc_nulls_last(),
        F.col("quantity").desc_nulls_last(),
        F.col("vendor_number").asc_nulls_first(),
        F.col("vendor_name").asc_nulls_first(),
    )
    # Filtering on row_number = 1 lets Spark keep one row per order before the shuffle.
    return (
        named.withColumn("_rn", F.row_number().over(latest_first))
        .where(F.col("_rn") == 1)
        .select(*INVOICE_COLUMNS)
    )


def latest_vendor_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_invoices(raw_tables(spark, data_dir).vendor_invoices)


def invoice_freight_by_vendor_table(invoices: DataFrame) -> DataFrame:
    totals = latest_invoices(invoices).groupBy("vendor_number").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("dollars").alias("dollars"),
        F.coalesce(F.sum("freight"), F.lit(0)).alias("freight"),
    )
    dollars, freight = F.col("dollars"), F.col("freight")
    return totals.select(
        "vendor_number",
        "orders",
        dollars.cast(MONEY_SUM).alias("dollars"),
        freight.cast(MONEY_SUM).alias("freight"),
        freight_pct(dollars, freight).alias("freight_pct"),
    )


def freight_pct(dollars: Column, freight: Column) -> Column:
    """Freight as a percentage of the invoiced dollars; NULL unless these are above 0."""
    return F.when(dollars > 0, exact_percent(freight, 2, dollars, 2)).cast("decimal(24,2)")


def invoice_freight_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoice_freight_by_vendor_table(raw_tables(spark, data_dir).vendor_invoices)


def freight_share_trend_table(invoices: DataFrame) -> DataFrame:
    """Per vendor and month the freight share of invoiced dollars, against the same share of all its earlier months.

    Invoices without a date form a month of their own, which nothing is earlier than.
    """
    months = (
        latest_invoices(invoices)
        .groupBy("vendor_number", F.trunc("invoice_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("dollars"), F.lit(0)).cast(MONEY_SUM).alias("dollars"),
            F.coalesce(F.sum("freight"), F.lit(0)).cast(MONEY_SUM).alias("freight"),
        )
    )
    # A window holds a vendor's months, not its invoices.
    dated = F.col("month").isNotNull()
    earlier = Window.partitionBy("vendor_number", dated).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    past = months.withColumns({f"_{c}": F.when(dated, F.sum(c).over(earlier)) for c in ("dollars", "freight")})
    share = lambda freight, dollars: F.when(F.col(dollars) > 0, exact_percent(freight, 2, dollars, 2, places=4)).cast("decimal(24,4)")
    return past.select(
        "vendor_number", "month", "orders", "dollars", "freight",
        share("freight", "dollars").alias("freight_pct"), share("_freight", "_dollars").alias("earlier_pct"),
    ).withColumn("drift", (F.col("freight_pct") - F.col("earlier_pct")).cast("decimal(24,4)"))


def freight_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return freight_share_trend_table(raw_tables(spark, data_dir).vendor_invoices)


def lead_time_outliers_table(receipts: DataFrame, k: float = 1.5) -> DataFrame:
    """Orders whose last delivery came later than the vendor's upper quartile plus `k` times its quartile distance.

    Both sides of the comparison are the vendor's own, so a slow but steady
    vendor has no outliers.  Orders without an order or a receipt date are left out.
    """
    orders = (
        receipts.where("po_number is not null")
        .groupBy("vendor_number", "po_number")
        .agg(F.min("po_date").alias("po_date"), F.max("received_date").alias("received_date"))
        .withColumn("lead_days", F.datediff("received_date", "po_date"))
        .where("lead_days is not null")
    )
    # Exact quartiles from one counter per distinct number of days.
    spread = orders.groupBy("vendor_number").agg(F.percentile("lead_days", [0.25, 0.5, 0.75]).alias("q")).select(
        F.col("vendor_number").alias("_vendor"),
        F.col("q")[1].alias("median_days"),
        (F.col("q")[2] + k * (F.col("q")[2] - F.col("q")[0])).alias("limit_days"),
    )
    late = orders.join(spread, F.col("vendor_number").eqNullSafe(F.col("_vendor"))).where("lead_days > limit_days")
    return late.select("vendor_number", "po_number", "po_date", "received_date", "lead_days", "median_days", "limit_days")


def vendor_lead_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return lead_time_outliers_table(spark.read.parquet(raw_path(data_dir, "order_receipts")))


def vendor_payment_days_table(invoices: DataFrame) -> DataFrame:
    days = F.datediff("pay_date", "invoice_date")
    return latest_invoices(invoices).groupBy("vendor_number").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("pay_date").isNull(), 1)).alias("unpaid"),
        F.avg(days).cast("double").alias("avg_days_to_pay"),
        F.max(days).cast("int").alias("max_days_to_pay"),
    )


def vendor_payment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_payment_days_table(raw_tables(spark, data_dir).vendor_invoices)


def invoice_po_reconciliation_table(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each order's line totals against its latest invoice, with a status."""
    per_order = (
        lines.where(F.col("po_number").isNotNull())
        .groupBy("po_number")
        .agg(
            F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("bigint").alias("line_qty"),
            F.sum(F.coalesce(F.col("dollars"), F.lit(0))).cast(MONEY_SUM).alias("line_dollars"),
            F.lit(True).alias("_has_lines"),
        )
    )
    invoiced = latest_invoices(invoices).select(
        "po_number",
        F.col("quantity").alias("invoice_qty"),
        F.col("dollars").alias("invoice_dollars"),
        F.lit(True).alias("_has_invoice"),
    )
    both = per_order.join(invoiced, "po_number", "full_outer")
    equal = (F.col("line_qty") == F.col("invoice_qty")) & (F.col("line_dollars") == F.col("invoice_dollars"))
    status = (
        F.when(F.col("_has_invoice").isNull(), F.lit("no_invoice"))
        .when(F.col("_has_lines").isNull(), F.lit("no_lines"))
        .when(F.coalesce(equal, F.lit(False)), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return both.select(
        "po_number", "line_qty", "line_dollars", "invoice_qty", "invoice_dollars", status.alias("status")
    )


def invoice_po_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return invoice_po_reconciliation_table(raw.purchase_lines, raw.vendor_invoices)


def landed_cost_by_product_table(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Purchase cost per product plus each order's freight, spread by line value.

    Lines are summed per order and product before anything is joined, so a very
    large order, or all the lines without an order number, meet the freight as
    one row per product.
    """
    valid = (
        lines.where(valid_purchase())
        .select("po_number", *product_columns(), "dollars", "quantity")
        .groupBy("po_number", *PRODUCT_KEY)
        .agg(F.sum("dollars").alias("dollars"), F.sum("quantity").alias("quantity"))
    )
    freight = latest_invoices(invoices).select("po_number", F.col("freight").alias("_freight"))
    per_order = (
        valid.where(F.col("po_number").isNotNull())
        .groupBy("po_number")
        .agg(F.sum("dollars").alias("_order_dollars"))
        .join(freight, "po_number", "left")
        .where((F.col("_order_dollars") > 0) & F.col("_freight").isNotNull())
    )
    # Lines of orders without freight to share (or without an order number) keep 0.
    allocated = valid.join(per_order, "po_number", "left").withColumn(
        "_share",
        F.coalesce((F.col("_freight") * F.col("dollars")).cast("double") / F.col("_order_dollars").cast("double"), F.lit(0.0)),
    )
    totals = allocated.groupBy(*PRODUCT_KEY).agg(
        F.sum("dollars").alias("purchase_dollars"),
        F.sum("_share").alias("_freight_sum"),
        F.sum("quantity").alias("units"),
    )
    freight_d = F.col("_freight_sum")
    return totals.select(
        *PRODUCT_KEY,
        F.col("purchase_dollars").cast(MONEY_SUM).alias("purchase_dollars"),
        freight_d.alias("freight"),
        (F.col("purchase_dollars").cast("double") + freight_d).alias("landed_cost"),
        F.col("units").cast("bigint").alias("units"),
    )


def landed_cost_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return landed_cost_by_product_table(raw.purchase_lines, raw.vendor_invoices)


# ---------------------------------------------------------------- vendors


def vendor_name_conflicts_table(lines: DataFrame) -> DataFrame:
    """Vendor numbers recorded under two or more names (after trimming spaces)."""
    spellings = (
        lines.where(F.col("vendor_number").isNotNull() & F.col("vendor_name").isNotNull())
        .select("vendor_number", strip_spaces("vendor_name").alias("vendor_name"))
        .distinct()
    )
    return (
        spellings.groupBy("vendor_number")
        .agg(F.array_sort(F.collect_list("vendor_name")).alias("names"))
        .select("vendor_number", F.size("names").cast("bigint").alias("name_count"), "names")
        .where(F.col("name_count") >= 2)
    )


def vendor_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_name_conflicts_table(raw_tables(spark, data_dir).purchase_lines)


def vendor_purchase_spend_table(lines: DataFrame) -> DataFrame:
    return (
        lines.where(valid_purchase())
        .groupBy("vendor_number")
        .agg(
            F.sum("dollars").cast(MONEY_SUM).alias("spend"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("po_number").alias("orders"),
            F.count_distinct(F.struct(*product_columns())).alias("products"),
        )
    )


def vendor_purchase_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_purchase_spend_table(raw_tables(spark, data_dir).purchase_lines)


def purchase_lead_time_table(lines: DataFrame) -> DataFrame:
    orders = (
        lines.where(
            F.col("po_number").isNotNull() & F.col("po_date").isNotNull() & F.col("receiving_date").isNotNull()
        )
        .select("vendor_number", "po_number", "po_date", "receiving_date")
        .distinct()
    )
    lead = F.datediff("receiving_date", "po_date")
    return orders.groupBy("vendor_number").agg(
        F.count_distinct("po_number").alias("orders"),
        F.avg(lead).cast("double").alias("avg_lead_days"),
        F.max(lead).cast("int").alias("max_lead_days"),
    )


def purchase_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_lead_time_table(raw_tables(spark, data_dir).purchase_lines)


def vendor_product_components_table(lines: DataFrame) -> DataFrame:
    """Vendors linked (directly or through others) by supplying the same product."""
    edges = (
        lines.where(
            valid_purchase()
            & F.col("vendor_number").isNotNull()
            & F.col("brand").isNotNull()
            & F.col("description").isNotNull()
            & F.col("size").isNotNull()
        )
        .select(
            F.col("vendor_number").alias("node"),
            F.struct(*product_columns()).alias("group"),
        )
        .distinct()
    )
    labels = connected_components(edges, "node", "group")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("vendors"))
    return labels.join(sizes, "component").select(
        F.col("node").cast("int").alias("vendor_number"),
        F.col("component").cast("int").alias("component"),
        "vendors",
    )


def vendor_product_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_product_components_table(raw_tables(spark, data_dir).purchase_lines)


# ---------------------------------------------------------------- purchases against sales and list prices


def unsold_purchased_products_table(lines: DataFrame, sales: DataFrame) -> DataFrame:
    bought = (
        lines.where(valid_purchase())
        .select(*product_columns(), "dollars", "quantity")
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.sum("dollars").cast(MONEY_SUM).alias("spend"),
            F.sum("quantity").cast("bigint").alias("units"),
        )
    )
    sold = sales.where(valid_sale()).select(*product_columns()).distinct()
    # Equality on each key part: a product with a NULL part never matches, so it stays.
    return bought.join(sold, PRODUCT_KEY, "left_anti")


def unsold_purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return unsold_purchased_products_table(raw.purchase_lines, raw.store_sales)


def _list_values(price_list: DataFrame, column: str, alias: str) -> DataFrame:
    return (
        price_list.select(*product_columns(), column)
        .groupBy(*PRODUCT_KEY)
        .agg(F.max(column).alias(alias))
        .where(F.col(alias).isNotNull())
    )


def purchase_price_vs_list_table(lines: DataFrame, price_list: DataFrame) -> DataFrame:
    paid = (
        lines.where(valid_purchase())
        .select(*product_columns(), "purchase_price")
        .groupBy(*PRODUCT_KEY)
        .agg(F.sum("purchase_price").alias("_sum"), F.count("purchase_price").alias("_n"))
    )
    listed = _list_values(price_list, "purchase_price", "list_cost")
    both = paid.join(listed, PRODUCT_KEY, "inner")
    avg_paid = exact_mean("_sum", "_n")
    cost = F.col("list_cost")
    return both.select(
        *PRODUCT_KEY,
        avg_paid.cast("double").alias("avg_paid"),
        cost,
        F.when(cost != 0, (avg_paid - cost).cast("double") / cost.cast("double") * 100).alias("variance_pct"),
    )


def purchase_price_vs_list(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return purchase_price_vs_list_table(raw.purchase_lines, raw.price_list)


def sales_price_vs_list_table(sales: DataFrame, price_list: DataFrame) -> DataFrame:
    charged = (
        sales.where(valid_sale())
        .select(*product_columns(), "sales_price")
        .groupBy(*PRODUCT_KEY)
        .agg(F.sum("sales_price").alias("_sum"), F.count("sales_price").alias("_n"))
    )
    listed = _list_values(price_list, "price", "list_price")
    both = charged.join(listed, PRODUCT_KEY, "inner")
    avg_price = exact_mean("_sum", "_n")
    price = F.col("list_price")
    return both.select(
        *PRODUCT_KEY,
        avg_price.cast("double").alias("avg_price"),
        price,
        F.when(price != 0, (price - avg_price).cast("double") / price.cast("double") * 100).alias("discount_pct"),
    )


def sales_price_vs_list(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return sales_price_vs_list_table(raw.store_sales, raw.price_list)


def vendor_scorecard_table(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per vendor number: spend, lead time, payment, invoice accuracy, freight.

    Lines are summed once, per vendor, order and its dates, and invoices reduced
    once to the latest of each order.  All figures come from these two stored
    results.  A vendor seen only in purchases or only in invoices still gets a row.
    """
    bought = F.when(valid_purchase(), F.lit(1))
    orders = materialize(
        lines.groupBy("vendor_number", "po_number", "po_date", "receiving_date").agg(
            F.count(bought).alias("valid_lines"),
            F.sum(F.when(bought == 1, F.col("dollars"))).alias("spend"),
            F.sum("quantity").alias("quantity"),
            F.sum("dollars").alias("dollars"),
        )
    )
    latest = materialize(latest_invoices(invoices).select("po_number", "vendor_number", "invoice_date", "pay_date", "quantity", "dollars", "freight"))
    lead = F.when(F.col("po_number").isNotNull(), F.datediff("receiving_date", "po_date"))
    buying = orders.groupBy("vendor_number").agg(
        F.sum("spend").cast(MONEY_SUM).alias("purchase_spend"),
        # A vendor without valid lines has no number of orders, rather than 0.
        F.when(F.sum("valid_lines") > 0, F.count_distinct(F.when(F.col("valid_lines") > 0, F.col("po_number")))).alias("orders"),
        F.avg(lead).alias("avg_lead_days"),
    ).where("orders IS NOT NULL OR avg_lead_days IS NOT NULL")
    billing = latest.groupBy("vendor_number").agg(
        F.count_if(F.col("pay_date").isNull()).alias("unpaid_invoices"),
        F.avg(F.datediff("pay_date", "invoice_date")).alias("avg_days_to_pay"),
        freight_pct(F.sum("dollars"), F.coalesce(F.sum("freight"), F.lit(0))).alias("freight_pct"),
    )
    none = F.lit(0)
    per_order = orders.where("po_number IS NOT NULL").groupBy("po_number").agg(
        F.max("vendor_number").alias("vendor_number"),
        F.coalesce(F.sum("quantity"), none).alias("_quantity"),
        F.coalesce(F.sum("dollars"), none).alias("_dollars"),
    )
    same = (F.col("quantity") == F.col("_quantity")) & (F.col("dollars") == F.col("_dollars"))
    accuracy = per_order.join(latest.select("po_number", "quantity", "dollars"), "po_number").groupBy("vendor_number").agg(
        F.count("*").alias("_checked"), F.count_if(~F.coalesce(same, F.lit(False))).alias("_mismatched")
    )
    # Each part has one row per vendor at most, so a maximum picks the only value.
    parts = buying.unionByName(billing, allowMissingColumns=True).unionByName(accuracy, allowMissingColumns=True)
    card = parts.groupBy("vendor_number").agg(*(F.max(c).alias(c) for c in parts.columns if c != "vendor_number"))
    return card.select(
        "vendor_number",
        "purchase_spend",
        "orders",
        "avg_lead_days",
        "avg_days_to_pay",
        "unpaid_invoices",
        "freight_pct",
        F.coalesce("_mismatched", none).alias("mismatched_invoices"),
        (F.col("_mismatched") / F.col("_checked")).alias("mismatch_rate"),
    )


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return vendor_scorecard_table(raw.purchase_lines, raw.vendor_invoices)


# ---------------------------------------------------------------- what is owed


def month_end_payables_table(purchases: DataFrame, invoices: DataFrame, year: int = 2016) -> DataFrame:
    """What is owed to each vendor at every month end of `year`.

    An order is unpaid from its invoice date until it is paid.  Before that, and
    without an invoice, it is unbilled from the day its first goods arrived.
    """
    lines = (
        purchases.where(valid_purchase() & F.col("po_number").isNotNull())
        .groupBy("po_number")
        .agg(F.sum("dollars").alias("goods"), F.min("receiving_date").alias("received"), F.min("vendor_number").alias("_buyer_vendor"))
    )
    invoiced = latest_invoices(invoices).select(
        "po_number", "vendor_number", "invoice_date", "pay_date", F.lit(True).alias("_invoiced"),
        (F.coalesce("dollars", F.lit(0)) + F.coalesce("freight", F.lit(0))).alias("billed"),
    )
    orders = lines.join(invoiced, "po_number", "full_outer")
    ends = F.lit([dt.date(year + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1) for m in range(1, 13)])
    no = F.lit(False)
    unpaid = lambda day: F.coalesce(F.col("invoice_date") <= day, no) & F.coalesce(F.col("pay_date") > day, F.lit(True))
    unbilled = lambda day: F.coalesce(F.col("invoice_date") > day, F.lit(True)) & F.coalesce(F.col("received") <= day, no)
    # An order appears only at the month ends at which it is owed.
    owed = orders.withColumn("month_end", F.explode(F.filter(ends, lambda day: unpaid(day) | unbilled(day)))).withColumn("_unpaid", unpaid(F.col("month_end")))
    total = lambda condition, amount: F.coalesce(F.sum(F.when(condition, F.col(amount))), F.lit(0)).cast(MONEY_SUM)
    return owed.groupBy("month_end", F.when(F.col("_invoiced"), F.col("vendor_number")).otherwise(F.col("_buyer_vendor")).alias("vendor_number")).agg(
        F.count_if("_unpaid").alias("unpaid_orders"),
        total(F.col("_unpaid"), "billed").alias("unpaid"),
        F.count_if(~F.col("_unpaid")).alias("unbilled_orders"),
        total(~F.col("_unpaid"), "goods").alias("unbilled"),
        F.min(F.when(F.col("_unpaid"), F.col("invoice_date"))).alias("oldest_invoice"),
    )


def month_end_payables(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return month_end_payables_table(raw.purchase_lines, raw.vendor_invoices)
