"""Stored layers across processes, reports that follow their input, and vendor trends by hand."""

import os
import subprocess
import sys
import threading
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from helpers import day, raw_frame
from test_cli import _raw_files

from pnl_warehouse import pipeline
from pnl_warehouse.plans import purchasing
from pnl_warehouse.schemas import RAW_SCHEMAS
from pnl_warehouse.sources.catalog import LayerRefreshError, Warehouse


def test_steps_run_as_separate_processes(scratch):
    _raw_files(f"{scratch}/raw")
    command = [sys.executable, "-m", "pnl_warehouse", "--data-dir", f"{scratch}/raw", "--reports-dir", f"{scratch}/reports", "--root", f"{scratch}/wh"]
    for step in ("ingest", "transform", "report"):
        done = subprocess.run([*command, "--step", step], cwd=scratch, capture_output=True, text=True, timeout=600, env=os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell"})
        assert done.returncode == 0, done.stderr[-2000:]
    assert len(os.listdir(f"{scratch}/reports")) == 1


def test_reports_follow_replaced_extracts(spark, scratch):
    def extracts(amount):
        for table in RAW_SCHEMAS:
            rows = {"store_sales": [{"brand": 1, "description": "Gin", "size": "1L", "sales_quantity": 500, "sales_dollars": Decimal(amount), "excise_tax": Decimal(1), "sales_date": day("2016-02-01")}]}
            raw_frame(spark, table, rows.get(table, [])).write.mode("overwrite").parquet(f"{scratch}/{table}.parquet")

    for amount in (900, 700):
        extracts(amount)
        for query in (pipeline.top_products_profit, pipeline.top_brands_profit, pipeline.report_view_scan, pipeline.vendor_pnl):
            assert query(spark, scratch).first()["total_revenue"] == amount
        views = pipeline.register_report_views(spark, scratch).collect()
        assert {r["view_name"] for r in views} == {v for k, v in pipeline.REPORT_VIEWS.items() if k.startswith("top")}
        assert all((r["position"], r["total_revenue"]) == (1, amount) for r in views)


def test_a_failed_silver_refresh_names_the_layer(spark, scratch):
    with pytest.raises(LayerRefreshError, match="silver"):
        pipeline.refresh_silver(Warehouse(spark, scratch, "nothing_stored"))


def test_publishing_some_tables_keeps_the_others(spark, scratch):
    for table in RAW_SCHEMAS:
        rows = {
            "store_sales": [{"brand": 1, "description": "Gin", "size": "1L", "sales_quantity": 5, "sales_dollars": Decimal(9), "sales_date": day("2016-02-01")}],
            "purchase_lines": [{"brand": 1, "vendor_number": 3, "vendor_name": "V", "quantity": 1, "dollars": Decimal(2)}],
            "stock_opening": [{"store": 1, "city": "X"}],
        }
        raw_frame(spark, table, rows.get(table, [])).write.parquet(f"{scratch}/{table}.parquet")
    pipeline.refresh_silver_layer(spark, scratch)
    assert pipeline.dim_store(spark, scratch).count() == 1
    wh = pipeline.warehouse_for(spark, scratch)
    assert set(wh.current("silver")) == set(pipeline.SILVER_TABLES)
    assert {r["table_name"]: r["rows"] for r in pipeline.refresh_gold(wh).collect()} == {"product_pnl": 1, "brand_pnl": 1}


def test_simultaneous_runs_both_count_and_clashes_are_reported(spark, scratch, caplog):
    wh = Warehouse(spark, scratch, "together")
    wh.publish("gold", {name: spark.range(1) for name in "abc"})
    started, others = threading.Event(), threading.Event()

    def slow(written):
        started.set()
        others.wait(60)  # the other runs publish while this one is under way
        return spark.range(3)

    with ThreadPoolExecutor() as pool:
        first = pool.submit(wh.publish, "gold", {"a": slow})
        started.wait(60)
        Warehouse(spark, scratch, "together").publish("gold", {"b": spark.range(2)})
        others.set()
        first.result()
    assert [wh.table("gold", name).count() for name in "abc"] == [3, 2, 1] and not caplog.records

    def clash(written):
        Warehouse(spark, scratch, "together").publish("gold", {"c": spark.range(8)})
        return spark.range(9)

    wh.publish("gold", {"c": clash})
    assert wh.table("gold", "c").count() == 9 and "replaced by another run" in caplog.text


def test_empty_partitioned_table_is_published(spark, scratch):
    wh = Warehouse(spark, scratch, "empty_parts")
    assert wh.publish("gold", {"t": spark.createDataFrame([], "a int, m int")}, {"t": ["m"]}) == {"t": 0}
    assert wh.table("gold", "t").count() == 0 and spark.table("empty_parts_gold.t").columns == ["a", "m"]


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_freight_share_against_earlier_months(spark):
    row = lambda po, date, dollars, freight: {"vendor_number": 1, "po_number": po, "invoice_date": date and day(date), "dollars": dollars and Decimal(dollars), "freight": Decimal(freight)}
    invoices = raw_frame(spark, "vendor_invoices", [row(1, "2016-01-05", 100, 1), row(2, "2016-01-09", 200, 5), row(3, "2016-03-01", 300, 9), row(4, None, 50, 5), row(5, "2016-04-01", None, 2)])
    got = {str(r["month"]): (r["freight_pct"], r["earlier_pct"], r["drift"]) for r in purchasing.freight_share_trend_table(invoices).collect()}
    assert got == {
        "2016-01-01": (Decimal("2.0000"), None, None), "2016-03-01": (Decimal("3.0000"), Decimal("2.0000"), Decimal("1.0000")),
        "None": (Decimal("10.0000"), None, None), "2016-04-01": (None, Decimal("2.5000"), None),
    }


def test_lead_time_outliers_by_hand(spark):
    rows = [(v, po, day("2016-01-01"), day(f"2016-01-{1 + d:02d}")) for v in (7, None) for po, d in enumerate([2, 4, 4, 5, 5, 6, 25])]
    rows += [(7, 6, None, day("2016-01-10")), (7, 90, None, day("2016-01-20")), (7, None, day("2016-01-01"), day("2016-01-30"))]
    receipts = spark.createDataFrame(rows + rows[:3], "vendor_number int, po_number bigint, po_date date, received_date date")
    got = [(r[0], r[1], r[4], r[5], r[6]) for r in purchasing.lead_time_outliers_table(receipts).collect()]
    # Quartiles 4, 5 and 5.5: later than 5.5 + 1.5 * 1.5 days is late.
    assert sorted(got, key=str) == sorted([(7, 6, 25, 5.0, 7.75), (None, 6, 25, 5.0, 7.75)], key=str)
