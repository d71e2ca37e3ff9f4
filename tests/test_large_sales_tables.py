"""Sales queries keep each task's share small, however large the files are."""

from pyspark.sql import functions as F

from helpers import D, day, raw_frame
from pnl_warehouse import pipeline
from pnl_warehouse.plans import sales


def test_duplicate_lines_are_counted_after_the_shuffle_only(spark):
    lines = raw_frame(spark, "store_sales", [{"store": 1}, {"store": 1}, {"store": 2}])
    found = sales.duplicate_sales_lines_table(lines)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange"):]
    assert [(r["store"], r["copies"]) for r in found.collect()] == [(1, 2)]


def test_a_month_of_sales_is_stored_in_one_place(spark, scratch):
    rows = [{"store": n, "sales_date": day(f"2016-0{1 + n % 3}-05"), "sales_dollars": D(n), "sales_quantity": 1} for n in range(1, 61)]
    raw_frame(spark, "store_sales", rows).repartition(4).write.parquet(f"{scratch}/store_sales.parquet")
    stored = pipeline.write_fact_sales_partitioned(spark, scratch)
    files = stored.withColumn("file", F.input_file_name()).groupBy("sales_month").agg(F.count("*").alias("rows"), F.countDistinct("file").alias("files"))
    assert [(r["rows"], r["files"]) for r in files.collect()] == [(20, 1)] * 3
