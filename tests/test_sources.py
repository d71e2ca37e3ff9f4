"""Raw-file reading, header names, schema conformance, and how loads fail."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import types as T
from pnl_warehouse import pipeline
from pnl_warehouse.schemas import BRONZE_SOURCES, RAW_SCHEMAS
from pnl_warehouse.sources.catalog import Warehouse, append_table, refresh_table


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _raw_files(folder, files=None, header_only=()):
    files = files or pipeline.RAW_FILES
    for bronze, source in BRONZE_SOURCES:
        cols = RAW_SCHEMAS[source].fieldNames()
        header = ",".join("".join(p[:1].upper() + p[1:] for p in c.split("_")) for c in cols)
        body = "" if bronze in header_only else ",".join("" for _ in cols) + "\n"
        write(f"{folder}/{files[bronze]}", header + "\n" + body)


def test_ingest_loads_six_tables_and_marks_header_only_files(spark, scratch):
    _raw_files(f"{scratch}/raw", header_only={"invoice_purchases"})
    wh = Warehouse(spark, f"{scratch}/wh", "ingest_ok")
    rows = [tuple(r) for r in pipeline.ingest(wh, f"{scratch}/raw").collect()]
    assert rows == [(b, 0 if b == "invoice_purchases" else 1, "empty" if b == "invoice_purchases" else "loaded") for b, _ in BRONZE_SOURCES]
    assert wh.table("bronze", "sales").schema == RAW_SCHEMAS["store_sales"]
    assert wh.table("bronze", "invoice_purchases").count() == 0


def test_ingest_header_only_file_with_unrelated_columns_is_empty(spark, scratch):
    _raw_files(f"{scratch}/raw")
    write(f"{scratch}/raw/{pipeline.RAW_FILES['purchase_prices']}", "ColA,ColB\n")
    wh = Warehouse(spark, f"{scratch}/wh", "ingest_header_only")
    status = {r["table_name"]: r["status"] for r in pipeline.ingest(wh, f"{scratch}/raw").collect()}
    assert status["purchase_prices"] == "empty"


def test_ingest_missing_directory(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", "ingest_nodir")
    with pytest.raises(ValueError, match="nowhere"):
        pipeline.ingest(wh, f"{scratch}/nowhere")


def test_ingest_missing_file_touches_nothing(spark, scratch):
    os.makedirs(f"{scratch}/empty")
    wh = Warehouse(spark, f"{scratch}/wh", "ingest_nofile")
    with pytest.raises(RuntimeError, match="is missing"):
        pipeline.ingest(wh, f"{scratch}/empty")
    assert not wh.has("bronze", "sales")


def test_ingest_failing_file_names_it_and_keeps_previous_bronze(spark, scratch):
    _raw_files(f"{scratch}/raw")
    wh = Warehouse(spark, f"{scratch}/wh", "ingest_fail")
    pipeline.ingest(wh, f"{scratch}/raw")
    # A made-up unknown column makes the sales file unloadable.
    write(f"{scratch}/raw/{pipeline.RAW_FILES['sales']}", "Mystery\n1\n")
    with pytest.raises(RuntimeError, match="SalesFINAL12312016.csv"):
        pipeline.ingest(wh, f"{scratch}/raw")
    assert wh.table("bronze", "sales").count() == 1


def test_append_table_requires_existing_table(spark, scratch):
    df = spark.createDataFrame([(1,)], "a bigint")
    with pytest.raises(ValueError, match="does not exist"):
        append_table(df, "no_such_db_x.no_such_table")


def test_append_table_appends_by_name(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS append_t LOCATION '{scratch}/append_t'")
    spark.createDataFrame([], "a bigint, b string").write.saveAsTable("append_t.t")
    rows = spark.createDataFrame([(str(i), i) for i in range(25)], "b string, a bigint")
    append_table(rows, "append_t.t")
    assert spark.table("append_t.t").count() == 25
    append_table(rows, "append_t.t")
    assert spark.table("append_t.t").count() == 50
    assert spark.table("append_t.t").where("a = 7 AND b = '7'").count() == 2


def test_append_table_write_failure_is_a_load_failure(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS append_f LOCATION '{scratch}/append_f'")
    spark.createDataFrame([], "a bigint").write.saveAsTable("append_f.t")
    with pytest.raises(RuntimeError, match="append_f.t"):
        append_table(spark.createDataFrame([("x",)], "other string"), "append_f.t")


def test_refresh_table_is_idempotent(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    refresh_table(df, "refresh_db", "t", f"{scratch}/refresh_db")
    again = refresh_table(df, "refresh_db", "t", f"{scratch}/refresh_db")
    assert sorted(tuple(r) for r in again.collect()) == [(1, "a"), (2, "b")]


@pytest.fixture
def small_splits(spark):
    """Files are cut into splits of 300 bytes."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
