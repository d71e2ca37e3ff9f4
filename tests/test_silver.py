"""Silver dimensions and facts, and the layer refresh guarantees."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from extracts import data_dir
from helpers import D, day, raw_frame
from pnl_warehouse import pipeline
from pnl_warehouse.operators.keys import dense_keys
from pnl_warehouse.plans import silver
from pnl_warehouse.sources.catalog import LayerRefreshError, Warehouse


def test_calendar_parts(spark):
    days = silver.calendar_days(spark, dt.date(2016, 1, 1), dt.date(2016, 12, 31))
    cal = {r["date_key"]: tuple(r)[1:] for r in silver.calendar_attributes(days).collect()}
    assert len(cal) == 366
    assert cal[day("2016-01-01")] == (2016, 1, 1, 53, 5)
    assert cal[day("2016-01-03")] == (2016, 1, 1, 53, 0)
    assert cal[day("2016-01-04")] == (2016, 1, 1, 1, 1)
    assert cal[day("2016-12-31")] == (2016, 4, 12, 52, 6)


def test_empty_calendar_when_end_before_start(spark):
    assert silver.calendar_days(spark, dt.date(2016, 2, 1), dt.date(2016, 1, 1)).count() == 0


def test_dim_date_covers_every_used_date(spark):
    folder = data_dir("sf0.001")
    dim = pipeline.dim_date(spark, folder)
    keys = dim.select("date_key")
    sales = spark.read.parquet(f"{folder}/store_sales.parquet").select(F.col("sales_date").alias("date_key")).dropna()
    assert sales.join(keys, "date_key", "left_anti").count() == 0
    assert dim.groupBy("date_key").count().where("count > 1").count() == 0


def test_fact_inventory_pairs_snapshots(spark):
    # Made-up stock rows for the test.
    opening = raw_frame(spark, "stock_opening", [dict(inventory_id="A", on_hand=5, city="Oak "), dict(inventory_id="B", on_hand=7)])
    closing = raw_frame(spark, "stock_closing", [dict(inventory_id="A", on_hand=2, end_date=day("2016-12-31")), dict(inventory_id="C", on_hand=9)])
    fact = silver.fact_inventory_table(opening, closing)
    rows = sorted((r["inventory_id"], r["on_hand_beg"], r["on_hand_end"], r["end_date"], r["city"]) for r in fact.collect())
    assert rows == [("A", 5, 2, day("2016-12-31"), "Oak"), ("B", 7, 0, None, None)]


def test_trimming_is_ascii_space_only(spark):
    # Made-up rows: a leading space and a trailing no-break space, a tab, padded size and id.
    sales = raw_frame(spark, "store_sales", [
        dict(description=" Vodka\u00a0", size=" 750mL ", inventory_id=" 1_X_2", sales_quantity=1, sales_dollars=D("1.00")),
        dict(description="\tGin  ", sales_quantity=1, sales_dollars=D("1.00")),
    ])
    rows = sorted((r["description"], r["size"], r["inventory_id"]) for r in silver.clean_sales_lines(sales).collect())
    assert rows == [("\tGin", None, None), ("Vodka\u00a0", " 750mL ", " 1_X_2")]


def test_dense_keys_are_one_to_n(spark):
    df = spark.range(5000).select((F.col("id") % 1000).alias("a"), (F.col("id") * 7).alias("b"))
    keyed = dense_keys(df, "k", bucket_bits=4)
    keys = sorted(r["k"] for r in keyed.collect())
    assert keys == list(range(1, 5001))


def test_fact_ids_unique(spark):
    fact = pipeline.fact_sales(spark, data_dir("sf0.001"))
    assert fact.select("sale_id").distinct().count() == fact.count()


def test_failed_refresh_keeps_previous_layer(spark, scratch):
    wh = Warehouse(spark, scratch, "keep_old")
    wh.publish("gold", {"t": spark.range(3)})
    broken = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(LayerRefreshError, match="gold"):
        wh.publish("gold", {"u": spark.range(2), "t": broken})
    assert wh.table("gold", "t").count() == 3
    assert not wh.has("gold", "u")


def test_rerun_after_failure_publishes_whole_tables(spark, scratch):
    wh = Warehouse(spark, scratch, "rerun")
    wh.publish("gold", {"t": spark.range(3)})
    wh.publish("gold", {"t": spark.range(5)})
    assert wh.table("gold", "t").count() == 5


def test_silver_layer_row_counts(spark):
    counts = {r["table_name"]: r["rows"] for r in pipeline.refresh_silver_layer(spark, data_dir("sf0.001")).collect()}
    assert list(counts) == pipeline.SILVER_TABLES
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/store_sales.parquet")
    assert counts["fact_sales"] == raw.where("sales_dollars IS NOT NULL AND sales_quantity > 0").count()


def test_gold_publishes_both_tables_or_neither(spark, scratch):
    wh = Warehouse(spark, scratch, "both_or_neither")
    wh.publish("gold", {"product_pnl": spark.range(3), "brand_pnl": spark.range(2)})

    def broken_rollup(written):
        rows = written["product_pnl"]
        return rows.select(F.when(F.col("id") >= 0, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))

    with pytest.raises(LayerRefreshError):
        wh.publish("gold", {"product_pnl": lambda written: spark.range(10), "brand_pnl": broken_rollup})
    assert wh.table("gold", "product_pnl").count() == 3
    assert wh.table("gold", "brand_pnl").count() == 2
