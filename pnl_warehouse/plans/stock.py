"""Stock analytics over the opening and closing counts, purchases and sales.

Questions that combine several tables on one key are answered by tagging each
table's rows, unioning them and aggregating once, instead of chaining outer
joins: one shuffle, and NULL key parts group together the way they should.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import PRODUCT_KEY, product_columns, valid_purchase, valid_sale
from ..sources.catalog import Warehouse
from ..tables import raw_tables
from .silver import CALENDAR_END, CALENDAR_START

STOCK_COLUMNS = ["inventory_id", "store", "city", "brand", "description", "size", "on_hand", "price"]


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _in_year(c: str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    return (F.col(c) >= F.lit(start)) & (F.col(c) <= F.lit(end))


def inventory_turnover_table(sales: DataFrame, opening: DataFrame, closing: DataFrame) -> DataFrame:
    """Units sold against average stock held, per product."""
    parts = [
        sales.where(valid_sale()).select(
            *product_columns(), F.col("sales_quantity").cast("bigint").alias("sold"), _zero().alias("beg"), _zero().alias("end")
        ),
        opening.select(*product_columns(), _zero().alias("sold"), F.col("on_hand").cast("bigint").alias("beg"), _zero().alias("end")),
        closing.select(*product_columns(), _zero().alias("sold"), _zero().alias("beg"), F.col("on_hand").cast("bigint").alias("end")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    totals = rows.groupBy(*PRODUCT_KEY).agg(
        F.coalesce(F.sum("sold"), _zero()).alias("units_sold"),
        F.coalesce(F.sum("beg"), _zero()).alias("opening_units"),
        F.coalesce(F.sum("end"), _zero()).alias("closing_units"),
    )
    avg_stock = (F.col("opening_units") + F.col("closing_units")).cast("double") / 2
    return totals.select(
        *PRODUCT_KEY,
        "units_sold",
        "opening_units",
        "closing_units",
        avg_stock.alias("avg_stock"),
        F.when(avg_stock > 0, F.col("units_sold").cast("double") / avg_stock).alias("turns"),
    )


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return inventory_turnover_table(raw.store_sales, raw.stock_opening, raw.stock_closing)


def stock_reconciliation_table(
    opening: DataFrame, closing: DataFrame, purchases: DataFrame, sales: DataFrame
) -> DataFrame:
    """Opening + receipts - sales against closing, per stock item."""

    def part(df: DataFrame, keep: Column, **amounts: Column) -> DataFrame:
        cols = {name: _zero() for name in ("opening", "received", "sold", "closing")}
        cols.update({k: F.when(keep, v.cast("bigint")).otherwise(_zero()) for k, v in amounts.items()})
        return df.where(F.col("inventory_id").isNotNull()).select(
            "inventory_id", *[c.alias(name) for name, c in cols.items()]
        )

    received_ok = F.coalesce(valid_purchase() & _in_year("receiving_date"), F.lit(False))
    sold_ok = F.coalesce(valid_sale() & _in_year("sales_date"), F.lit(False))
    rows = (
        part(opening, F.col("on_hand").isNotNull(), opening=F.col("on_hand"))
        .unionByName(part(closing, F.col("on_hand").isNotNull(), closing=F.col("on_hand")))
        .unionByName(part(purchases, received_ok, received=F.col("quantity")))
        .unionByName(part(sales, sold_ok, sold=F.col("sales_quantity")))
    )
    totals = rows.groupBy("inventory_id").agg(
        *[F.sum(c).alias(c) for c in ("opening", "received", "sold", "closing")]
    )
    shrink = F.col("opening") + F.col("received") - F.col("sold") - F.col("closing")
    return totals.select("inventory_id", "opening", "received", "sold", "closing", shrink.alias("shrink"))


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return stock_reconciliation_table(raw.stock_opening, raw.stock_closing, raw.purchase_lines, raw.store_sales)


def _snapshots(opening: DataFrame, closing: DataFrame) -> DataFrame:
    return opening.select(F.lit("opening").alias("snapshot"), *STOCK_COLUMNS, F.col("start_date").alias("as_of")).unionByName(
        closing.select(F.lit("closing").alias("snapshot"), *STOCK_COLUMNS, F.col("end_date").alias("as_of"))
    )


def stock_change_by_store_table(opening: DataFrame, closing: DataFrame) -> DataFrame:
    snap = _snapshots(opening, closing)
    is_open, is_close = F.col("snapshot") == "opening", F.col("snapshot") == "closing"
    totals = snap.groupBy("store").agg(
        F.coalesce(F.sum(F.when(is_open, F.col("on_hand"))), F.lit(0)).cast("bigint").alias("opening_units"),
        F.coalesce(F.sum(F.when(is_close, F.col("on_hand"))), F.lit(0)).cast("bigint").alias("closing_units"),
        F.count_distinct(F.when(is_open, F.col("inventory_id"))).alias("opening_items"),
        F.count_distinct(F.when(is_close, F.col("inventory_id"))).alias("closing_items"),
    )
    return totals.select(
        "store",
        "opening_units",
        "closing_units",
        (F.col("closing_units") - F.col("opening_units")).alias("change"),
        "opening_items",
        "closing_items",
    )


def stock_change_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return stock_change_by_store_table(raw.stock_opening, raw.stock_closing)


def closing_only_stock_table(opening: DataFrame, closing: DataFrame) -> DataFrame:
    """Closing rows whose inventory id has no opening count (NULL ids never match)."""
    opened = opening.select("inventory_id").where(F.col("inventory_id").isNotNull()).distinct()
    return closing.join(opened, "inventory_id", "left_anti").select(*closing.columns)


def closing_only_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return closing_only_stock_table(raw.stock_opening, raw.stock_closing)


def duplicate_inventory_ids_table(opening: DataFrame, closing: DataFrame) -> DataFrame:
    return (
        _snapshots(opening, closing)
        .where(F.col("inventory_id").isNotNull())
        .groupBy("snapshot", "inventory_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("on_hand").alias("distinct_counts"))
        .where(F.col("row_count") >= 2)
    )


def duplicate_inventory_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return duplicate_inventory_ids_table(raw.stock_opening, raw.stock_closing)


def dead_stock_table(opening: DataFrame, sales: DataFrame) -> DataFrame:
    """Items on hand at the start of the year that never sold."""
    on_hand = (
        opening.where(F.col("inventory_id").isNotNull())
        .groupBy("inventory_id")
        .agg(F.max("on_hand").alias("on_hand"))
        .where(F.col("on_hand") > 0)
    )
    sold = sales.where(valid_sale()).select("inventory_id").distinct()
    return on_hand.join(sold, "inventory_id", "left_anti")


def dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return dead_stock_table(raw.stock_opening, raw.store_sales)


def merged_stock_table(opening: DataFrame, closing: DataFrame) -> DataFrame:
    """Latest known stock per item: the closing count wins over the opening one."""
    snap = _snapshots(opening, closing).where(F.col("inventory_id").isNotNull())
    is_close = F.col("snapshot") == "closing"
    per_item = snap.groupBy("inventory_id").agg(
        F.max(is_close.cast("int")).alias("_closed"),
        F.max(F.when(is_close, F.col("on_hand"))).alias("_close_on_hand"),
        F.max(F.when(is_close, F.col("as_of"))).alias("_close_as_of"),
        F.max(F.when(~is_close, F.col("on_hand"))).alias("_open_on_hand"),
        F.max(F.when(~is_close, F.col("as_of"))).alias("_open_as_of"),
    )
    closed = F.col("_closed") == 1
    return per_item.select(
        "inventory_id",
        F.when(closed, F.col("_close_on_hand")).otherwise(F.col("_open_on_hand")).alias("on_hand"),
        F.when(closed, F.col("_close_as_of")).otherwise(F.col("_open_as_of")).alias("as_of"),
        F.when(closed, F.lit("closing")).otherwise(F.lit("opening")).alias("source"),
    )


def merge_stock_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the merged stock table to the warehouse and read it back."""
    raw = raw_tables(spark, data_dir)
    wh = Warehouse.for_source(spark, data_dir)
    wh.publish("silver", {"stock_latest": merged_stock_table(raw.stock_opening, raw.stock_closing)})
    return wh.table("silver", "stock_latest")


def stockout_periods_table(opening: DataFrame, purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Spans of days on which a stock item that had been in stock was used up.

    Counts, receipts and sales become one change per item and day first, so
    however many lines an item has, its window holds at most a year of days.
    """

    def changes(df: DataFrame, day: Column, units: Column) -> DataFrame:
        return df.where(F.col("inventory_id").isNotNull()).select("inventory_id", day.alias("day"), units.cast("bigint").alias("units"))

    before = F.lit(CALENDAR_START - dt.timedelta(days=1))
    rows = (
        changes(opening, before, F.col("on_hand"))
        .unionByName(changes(purchases.where(valid_purchase() & _in_year("receiving_date")), F.col("receiving_date"), F.col("quantity")))
        .unionByName(changes(sales.where(valid_sale() & _in_year("sales_date")), F.col("sales_date"), -F.col("sales_quantity")))
    )
    daily = rows.groupBy("inventory_id", "day").agg(F.coalesce(F.sum("units"), _zero()).alias("units"))
    by_day = Window.partitionBy("inventory_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balances = daily.select(
        "inventory_id",
        "day",
        F.sum("units").over(so_far).alias("balance"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(CALENDAR_END)).alias("until"),
    )
    runs_out = (F.col("balance") <= 0) & (F.lag("balance", 1, 0).over(by_day) > 0)
    periods = balances.withColumn("_starts", runs_out.cast("int")).withColumn("_period", F.sum("_starts").over(so_far))
    return (
        periods.where((F.col("balance") <= 0) & (F.col("_period") > 0))
        .groupBy("inventory_id", "_period")
        .agg(F.min("day").alias("from_date"), F.max("until").alias("to_date"), F.min("balance").alias("lowest_balance"))
        .select(
            "inventory_id", "from_date", "to_date",
            (F.date_diff("to_date", "from_date") + 1).alias("days"),
            "lowest_balance",
        )
    )


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return stockout_periods_table(raw.stock_opening, raw.purchase_lines, raw.store_sales)


def fifo_cost_table(opening: DataFrame, price_list: DataFrame, purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Cost of the units sold per product and month, using up the oldest stock first.

    Supply and sales are both laid out along one line of unit numbers per
    product.  Every batch and every month ends somewhere on that line; between
    two neighbouring ends all units come from one batch and go to one month.
    Lines are summed per batch and per month first, so a product that sells a
    large share of all lines is still a short line.
    """
    priced = opening.select(*product_columns(), "on_hand", F.lit(None).cast("decimal(12,4)").alias("price")).unionByName(
        price_list.select(*product_columns(), F.lit(None).cast("int").alias("on_hand"), F.col("purchase_price").cast("decimal(12,4)").alias("price"))
    )
    on_shelf = priced.groupBy(*PRODUCT_KEY).agg(F.sum("on_hand").alias("units"), F.max("price").alias("price")).where("units > 0")
    received = (
        purchases.where(valid_purchase())
        .select(*product_columns(), "quantity", F.col("receiving_date").alias("day"), F.col("purchase_price").cast("decimal(12,4)").alias("price"))
        .groupBy(*PRODUCT_KEY, "day", "price")
        .agg(F.sum("quantity").alias("units"))
    )
    sold = (
        sales.where(valid_sale())
        .select(*product_columns(), "sales_quantity", "sales_dollars", F.trunc("sales_date", "month").alias("day"))
        .groupBy(*PRODUCT_KEY, "day")
        .agg(F.sum("sales_quantity").alias("units"), F.sum("sales_dollars").alias("revenue"))
    )
    # stage: 0 opening stock, 1 receipts, 2 months of sales
    line = (
        on_shelf.withColumn("stage", F.lit(0))
        .unionByName(received.withColumn("stage", F.lit(1)), allowMissingColumns=True)
        .unionByName(sold.withColumn("stage", F.lit(2)), allowMissingColumns=True)
    )
    is_sale = F.col("stage") == 2
    in_order = Window.partitionBy(*PRODUCT_KEY).orderBy("stage", F.col("day").asc_nulls_last(), F.col("price").asc_nulls_last())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = line.withColumn(
        "end", F.when(is_sale, F.sum(F.when(is_sale, F.col("units"))).over(so_far)).otherwise(F.sum(F.when(~is_sale, F.col("units"))).over(so_far))
    )
    along = Window.partitionBy(*PRODUCT_KEY).orderBy("end", "stage")
    # What comes next, as what came last in the opposite order: a running frame, where one up to the end would be read anew for each row.
    onward = Window.partitionBy(*PRODUCT_KEY).orderBy(F.desc("end"), F.desc("stage")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = ends.select(
        *PRODUCT_KEY,
        (F.col("end") - F.lag("end", 1, 0).over(along)).alias("piece"),
        F.last(F.when(~is_sale, F.struct("price")), ignorenulls=True).over(onward).getField("price").alias("unit_cost"),
        F.last(F.when(is_sale, F.struct("day")), ignorenulls=True).over(onward).alias("sale"),
        F.when(is_sale, F.col("units")).alias("units"),
        "revenue",
    )
    cost = F.col("piece").cast("decimal(15,0)") * F.col("unit_cost")
    return (
        pieces.where(F.col("sale").isNotNull())
        .groupBy(*PRODUCT_KEY, "sale")
        .agg(
            F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
            F.sum("units").cast("bigint").alias("units"),
            F.coalesce(F.sum(cost), F.lit(0)).cast("decimal(28,4)").alias("fifo_cost"),
            F.coalesce(F.sum(F.when(F.col("unit_cost").isNull(), F.col("piece"))), _zero()).cast("bigint").alias("uncosted_units"),
        )
        .select(*PRODUCT_KEY, F.col("sale.day").alias("month"), "revenue", "units", "fifo_cost", "uncosted_units")
    )


def fifo_cost_of_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return fifo_cost_table(raw.stock_opening, raw.price_list, raw.purchase_lines, raw.store_sales)


def replenishment_plan_table(
    sales: DataFrame, purchases: DataFrame, closing: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """What to reorder, so that stock and open orders cover the busiest delivery time that an item has seen.

    The delivery time is the longest that the item ever took to arrive.  Units
    sold within so many days are a running sum in which each day's sales are
    added, and taken off again once they are that old: one sort per item,
    whatever its delivery time.
    """
    bought = purchases.where(valid_purchase() & F.col("inventory_id").isNotNull())
    known = F.col("vendor_number").isNotNull() & F.col("receiving_date").isNotNull()
    ordered = bought.groupBy("inventory_id").agg(
        F.greatest(F.max(F.datediff("receiving_date", "po_date")), F.lit(1)).alias("lead_days"),
        F.max(F.datediff("receiving_date", "po_date")).alias("_measured"),
        F.coalesce(F.sum(F.when((F.col("po_date") <= F.lit(end)) & (F.col("receiving_date") > F.lit(end)), F.col("quantity"))), _zero()).alias("on_order"),
        F.max(F.when(known, F.struct("receiving_date", (-F.col("vendor_number")).alias("v")))).alias("_last"),
    ).where("_measured is not null").select("inventory_id", "lead_days", "on_order", (-F.col("_last.v")).alias("vendor_number"))
    daily = sales.where(valid_sale() & _in_year("sales_date", start, end)).groupBy("inventory_id", "sales_date").agg(F.sum("sales_quantity").alias("units"))
    changes = daily.join(ordered.select("inventory_id", "lead_days"), "inventory_id").select(
        "inventory_id",
        F.inline(F.array(
            F.struct(F.col("sales_date").alias("day"), F.col("units").alias("change")),
            F.struct(F.date_add("sales_date", F.col("lead_days")).alias("day"), (-F.col("units")).alias("change")),
        )),
    )
    recent = F.sum("change").over(Window.partitionBy("inventory_id").orderBy("day"))  # all changes of a day count at once
    needed = changes.select("inventory_id", recent.alias("units")).groupBy("inventory_id").agg(F.max("units").alias("needed"))
    counted = closing.groupBy("inventory_id").agg(F.greatest(F.coalesce(F.sum("on_hand"), _zero()), _zero()).alias("on_hand"))
    plan = ordered.join(needed, "inventory_id").join(counted, "inventory_id", "left").withColumn("on_hand", F.coalesce("on_hand", _zero()))
    plan = plan.withColumn("order_units", F.col("needed") - F.col("on_hand") - F.col("on_order"))
    return plan.where("order_units > 0").select("inventory_id", "vendor_number", "lead_days", "needed", "on_hand", "on_order", "order_units")


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return replenishment_plan_table(raw.store_sales, raw.purchase_lines, raw.stock_closing)
