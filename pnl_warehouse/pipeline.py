"""The warehouse job: raw files -> bronze -> silver -> gold -> reports.

Each step reads the layer before it from the catalog and publishes its own
layer as one unit (see `sources.catalog.Warehouse.publish`).  The steps can be
run together (`run_all_steps`) or one at a time, as the command line offers:

    python -m pnl_warehouse --step all --data-dir <raw files> --reports-dir <out>
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from .plans import gold, reports, silver
from .schemas import BRONZE_SCHEMAS, BRONZE_SOURCES
from .sources.catalog import LayerRefreshError, Warehouse, new_run_id
from .sources.csv_files import csv_scan, conform_schema, normalize_headers
from .sources.workbook import read_workbook, write_workbook
from .tables import RawTables, raw_tables

log = logging.getLogger(__name__)

# Raw file name of each bronze table, in load order.
RAW_FILES: dict[str, str] = {
    "sales": "SalesFINAL12312016.csv",
    "beg_inventory": "BegInvFINAL12312016.csv",
    "end_inventory": "EndInvFINAL12312016.csv",
    "purchases": "PurchasesFINAL12312016.csv",
    "invoice_purchases": "InvoicePurchases12312016.csv",
    "purchase_prices": "2017PurchasePricesDec.csv",
}

SILVER_TABLES = [
    "dim_product", "dim_store", "dim_vendor", "dim_date",
    "fact_sales", "fact_purchases", "fact_inventory",
]
GOLD_TABLES = ["product_pnl", "brand_pnl"]


# ---------------------------------------------------------------- ingest


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when Spark can list `path` (a file or a folder of part files)."""
    try:
        spark.read.text(path)
        return True
    except AnalysisException:
        return False


def ingest(
    wh: Warehouse, data_dir: str, files: dict[str, str] | None = None, multiline: bool = True
) -> DataFrame:
    """Load the six raw CSV files into typed bronze tables, replacing bronze.

    Every file is checked before anything is written.  A header-only file is
    logged and leaves its table empty; the first file that fails to load stops
    the run with an error naming it, and the previous bronze stays published.
    Returns (table_name, rows, status) per bronze table, in load order.
    """
    spark = wh.spark
    files = files or RAW_FILES
    if not path_exists(spark, data_dir):
        raise ValueError(f"no folder of raw files at {data_dir}")
    paths = {table: f"{data_dir.rstrip('/')}/{files[table]}" for table, _ in BRONZE_SOURCES}
    for table, path in paths.items():
        if not path_exists(spark, path):
            raise RuntimeError(f"raw file {path} is missing")

    frames: dict[str, DataFrame] = {}
    status: dict[str, str] = {}
    for table, path in paths.items():
        schema = BRONZE_SCHEMAS[table]
        try:
            scanned = csv_scan(spark, path, multiline)
            if scanned.isEmpty():
                log.warning("CSV file '%s' holds no rows; %s stays empty", path, table)
                frames[table] = spark.createDataFrame([], schema)
                status[table] = "empty"
                continue
            frames[table] = conform_schema(normalize_headers(scanned), schema)
            status[table] = "loaded"
        except Exception as exc:
            raise RuntimeError(f"could not load {files[table]}: {exc}") from exc
    try:
        # Given as functions, the tables are written one after another in load order.
        counts = wh.publish("bronze", {table: lambda written, frame=frame: frame for table, frame in frames.items()})
    except LayerRefreshError as exc:
        raise RuntimeError(f"could not load {files.get(exc.table, 'the raw files')}: {exc}") from exc
    rows = [(table, counts[table], status[table]) for table, _ in BRONZE_SOURCES]
    return spark.createDataFrame(rows, "table_name string, rows bigint, status string")


def bronze_from_raw(raw: RawTables) -> dict[str, DataFrame]:
    """Bronze frames straight from raw Parquet extracts (already typed)."""
    return {bronze: raw.get(source) for bronze, source in BRONZE_SOURCES}


# ---------------------------------------------------------------- silver


def silver_frames(spark: SparkSession, bronze: dict[str, DataFrame], only: list[str] | None = None) -> dict[str, DataFrame]:
    return silver.silver_tables(
        spark,
        sales=bronze["sales"],
        opening=bronze["beg_inventory"],
        closing=bronze["end_inventory"],
        purchases=bronze["purchases"],
        price_list=bronze["purchase_prices"],
        only=only,
    )


def stored_bronze(wh: Warehouse) -> dict[str, DataFrame]:
    return wh.tables("bronze", [table for table, _ in BRONZE_SOURCES])


def refresh_silver(wh: Warehouse, bronze: dict[str, DataFrame] | None = None, only: list[str] | None = None) -> DataFrame:
    """Rebuild the seven silver tables, or those in `only`, as one unit; returns (table_name, rows).

    Tables that are not rebuilt stay as they are, also when several runs
    rebuild different ones at the same time.
    """
    try:
        bronze = bronze if bronze is not None else stored_bronze(wh)
        counts = wh.publish("silver", silver_frames(wh.spark, bronze, only))
    except Exception as exc:  # building the frames numbers the dimensions, which runs jobs too
        raise LayerRefreshError(f"silver layer refresh failed: {exc}") from exc
    return _counts_frame(wh.spark, [(t, counts[t]) for t in SILVER_TABLES if t in counts])


# ---------------------------------------------------------------- gold


def gold_frames(silver_tables: dict[str, DataFrame]) -> dict[str, Callable[[dict[str, DataFrame]], DataFrame]]:
    """product_pnl from silver; brand_pnl from the product_pnl as written."""
    return {
        "product_pnl": lambda written: gold.product_pnl_table(
            silver_tables["fact_sales"], silver_tables["fact_purchases"], silver_tables["dim_vendor"]
        ),
        "brand_pnl": lambda written: gold.brand_pnl_table(written["product_pnl"]),
    }


def refresh_gold(wh: Warehouse, silver_tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rebuild product and brand P&L as one unit; returns (table_name, rows)."""
    try:
        if silver_tables is None:
            silver_tables = wh.tables("silver", ["fact_sales", "fact_purchases", "dim_vendor"])
        counts = wh.publish("gold", gold_frames(silver_tables))
    except Exception as exc:
        raise LayerRefreshError(f"gold layer refresh failed: {exc}") from exc
    return _counts_frame(wh.spark, [(t, counts[t]) for t in GOLD_TABLES])


def _counts_frame(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def gold_from_raw(spark: SparkSession, raw: RawTables) -> dict[str, DataFrame]:
    """The silver frames gold needs, derived lazily from the raw extracts.

    Nothing is written: Catalyst fuses the cleaning into the aggregating scans.
    """
    sales, purchases = raw.store_sales, raw.purchase_lines
    return {
        "fact_sales": silver.clean_sales_lines(sales),
        "fact_purchases": silver.clean_purchase_lines(purchases),
        "dim_vendor": silver.vendor_names(purchases),
    }


# ---------------------------------------------------------------- reports


def report_frame(wh: Warehouse, report: reports.Report) -> DataFrame:
    return report.build(wh.table("gold", report.source))


def export_reports(wh: Warehouse, reports_dir: str) -> DataFrame:
    """Write the six reports as headered CSV folders under `reports_dir`.

    Each export goes to a new ``run-<id>`` folder inside `reports_dir` (created
    when missing), so earlier exports are never touched.  A report that fails
    is written as a one-row frame with an `error` column and the others
    continue.  Returns (report, title, rows, error) in report order.
    """
    spark = wh.spark
    run_dir = f"{reports_dir.rstrip('/')}/run-{new_run_id()}"
    summary = []
    for report in reports.REPORTS:
        path = f"{run_dir}/{report.name}"
        try:
            frame = report_frame(wh, report)
            frame.write.mode("errorifexists").option("header", True).csv(path)
            summary.append((report.name, report.title, frame.count(), None))
        except Exception as exc:
            message = str(exc).strip().splitlines()[0] if str(exc).strip() else repr(exc)
            log.warning("report %s failed: %s", report.name, message)
            # In place of whatever this report has written to this run's folder so far.
            spark.createDataFrame([(message,)], "error string").write.mode("overwrite").option("header", True).csv(path)
            summary.append((report.name, report.title, None, message))
    return spark.createDataFrame(summary, "report string, title string, rows bigint, error string")


#: The columns of all reports together, with their types.
REPORT_TYPES = {
    "brand": "int", "description": "string", "size": "string", "vendor_name": "string",
    **dict.fromkeys(("total_revenue", "total_cogs", "gross_profit", "gross_margin_pct"), "decimal(24,2)"),
    "total_qty_sold": "bigint", "distinct_skus": "bigint",
}


def export_workbook(wh: Warehouse, path: str) -> DataFrame:
    """Write the six reports as one workbook, a sheet each, in place of an earlier one; returns its rows as read back.

    A report that fails has its error in its sheet, and the others continue.
    """
    sheets = {report.title: lambda report=report: report_frame(wh, report) for report in reports.REPORTS}
    for title, message in write_workbook(wh.spark, path, sheets).items():
        log.warning("report %s failed: %s", title, message)
    return read_workbook(wh.spark, path, REPORT_TYPES)


# ---------------------------------------------------------------- whole job


def run_all(wh: Warehouse, data_dir: str, reports_dir: str, files: dict[str, str] | None = None) -> DataFrame:
    """Ingest, silver, gold, reports, in that order; the first failure stops it."""
    ingest(wh, data_dir, files)
    refresh_silver(wh)
    refresh_gold(wh)
    return export_reports(wh, reports_dir)


def run_transform(wh: Warehouse) -> DataFrame:
    """Silver then gold from the stored bronze; nine (table_name, rows) rows."""
    silver_counts = refresh_silver(wh)
    gold_counts = refresh_gold(wh)
    return silver_counts.unionByName(gold_counts)


# ---------------------------------------------------------------- jobs over raw Parquet extracts


def warehouse_for(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.for_source(spark, data_dir)


def build_gold(spark: SparkSession, data_dir: str) -> Warehouse:
    """Publish gold for the extracts in `data_dir`, straight from the raw tables."""
    wh = warehouse_for(spark, data_dir)
    refresh_gold(wh, gold_from_raw(spark, raw_tables(spark, data_dir)))
    return wh


def product_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish gold; the written product P&L read back."""
    return build_gold(spark, data_dir).table("gold", "product_pnl")


def brand_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish gold; the written brand P&L read back."""
    return build_gold(spark, data_dir).table("gold", "brand_pnl")


def refresh_gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    return refresh_gold(wh, gold_from_raw(spark, raw_tables(spark, data_dir)))


def refresh_silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    return refresh_silver(wh, bronze_from_raw(raw_tables(spark, data_dir)))


def _gold(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Product or brand P&L of the extracts as they are now, without writing anything."""
    inputs = gold_from_raw(spark, raw_tables(spark, data_dir))
    products = gold.product_pnl_table(inputs["fact_sales"], inputs["fact_purchases"], inputs["dim_vendor"])
    return products if table == "product_pnl" else gold.brand_pnl_table(products)


def top_products_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 products by profit among those that sold at least 100 units."""
    return reports.top_products_by_profit(_gold(spark, data_dir, "product_pnl"))


def top_products_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 products by gross margin among those that sold at least 100 units."""
    return reports.top_products_by_margin(_gold(spark, data_dir, "product_pnl"))


def top_brands_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 brands by profit among those that sold at least 200 units."""
    return reports.top_brands_by_profit(_gold(spark, data_dir, "brand_pnl"))


def top_brands_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 brands by gross margin among those that sold at least 200 units."""
    return reports.top_brands_by_margin(_gold(spark, data_dir, "brand_pnl"))


def drop_candidates_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loss-making product that sold at least 100 units, worst first."""
    return reports.product_drop_candidates(_gold(spark, data_dir, "product_pnl"))


def drop_candidates_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loss-making brand that sold at least 200 units, worst first."""
    return reports.brand_drop_candidates(_gold(spark, data_dir, "brand_pnl"))


def vendor_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and loss per vendor name, from the product P&L."""
    return gold.vendor_pnl_table(_gold(spark, data_dir, "product_pnl"))


# The named views of the six reports, in report order.
REPORT_VIEWS = {
    "top_products_profit": "vw_top_10_products_profit",
    "top_products_margin": "vw_top_10_products_margin",
    "top_brands_profit": "vw_top_10_brands_profit",
    "top_brands_margin": "vw_top_10_brands_margin",
    "drop_candidates_products": "vw_drop_candidates_products",
    "drop_candidates_brands": "vw_drop_candidates_brands",
}


def register_views(wh: Warehouse) -> dict[str, str]:
    """Register each report as a catalog view over the gold tables; returns the views' names by report.

    The views read gold by name, so they show new figures as soon as gold is rebuilt.
    """
    db = wh.ensure_database("gold")
    names = {}
    for report in reports.REPORTS:
        products = report.source == "product_pnl"
        columns, ties = (reports.PRODUCT_REPORT_COLUMNS, reports.PRODUCT_TIES) if products else (reports.BRAND_REPORT_COLUMNS, reports.BRAND_TIES)
        units = reports.PRODUCT_MIN_QTY if products else reports.BRAND_MIN_QTY
        metric = "gross_margin_pct" if report.name.endswith("margin") else "gross_profit"
        losses = report.name.startswith("drop")
        names[report.name] = f"{db}.{REPORT_VIEWS[report.name]}"
        wh.spark.sql(
            f"CREATE OR REPLACE VIEW {names[report.name]} AS SELECT {', '.join(columns)} FROM {wh.qualified('gold', report.source)} "
            f"WHERE {metric} {'<' if losses else '>'} 0 AND total_qty_sold >= {units} "
            f"ORDER BY {metric} {'ASC' if losses else 'DESC'}, {', '.join(f'{c} ASC NULLS LAST' for c in ties)}"
            + ("" if losses else f" LIMIT {reports.TOP_K}")
        )
    return names


def report_view_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the reports as named views over new gold tables and read the most profitable products."""
    return spark.table(register_views(build_gold(spark, data_dir))["top_products_profit"])


def register_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six report views, as read by name: view_name, position, and the reports' columns (NULL where one has none)."""
    wh = build_gold(spark, data_dir)
    columns = [*reports.PRODUCT_REPORT_COLUMNS, "distinct_skus"]
    kinds = {f.name: f.dataType for t in GOLD_TABLES for f in wh.table("gold", t).schema}
    out = None
    for report, view in zip(reports.REPORTS, register_views(wh).values()):
        metric = "gross_margin_pct" if report.name.endswith("margin") else "gross_profit"
        ties = reports.PRODUCT_TIES if report.source == "product_pnl" else reports.BRAND_TIES
        best = F.col(metric).asc() if report.name.startswith("drop") else F.col(metric).desc()
        # A report is at most the gold table's products, and its order is its feature.
        position = F.row_number().over(Window.orderBy(best, *(F.col(c).asc_nulls_last() for c in ties)))
        rows = spark.table(view)
        rows = rows.select(
            F.lit(view.rpartition(".")[2]).alias("view_name"), position.alias("position"),
            *(F.col(c) if c in rows.columns else F.lit(None).cast(kinds[c]).alias(c) for c in columns),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def export_reports_job(spark: SparkSession, data_dir: str, reports_dir: str | None = None) -> DataFrame:
    """Write the six reports of `data_dir`'s gold to `reports_dir` (default: a new run folder)."""
    wh = build_gold(spark, data_dir)
    return export_reports(wh, reports_dir or f"{wh.root}/reports")


def export_workbook_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the six reports of `data_dir`'s gold as one workbook (default: in the warehouse's reports folder)."""
    wh = build_gold(spark, data_dir)
    return export_workbook(wh, path or f"{wh.root}/reports/reports.xlsx")


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.sales_by_product_table(silver.clean_sales_lines(raw_tables(spark, data_dir).store_sales))


def purchases_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = raw_tables(spark, data_dir).purchase_lines
    return gold.purchases_by_product_table(silver.clean_purchase_lines(lines))


def brand_rank_within_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands ranked by gross profit inside each vendor name (ties share a rank)."""
    from pyspark.sql import Window

    brands = build_gold(spark, data_dir).table("gold", "brand_pnl").where(F.col("gross_profit").isNotNull())
    # Brand rows always carry a vendor name ('UNKNOWN' when none was found).
    w = Window.partitionBy("vendor_name").orderBy(F.col("gross_profit").desc())
    return brands.select(
        "vendor_name", "brand", "gross_profit", F.rank().over(w).cast("int").alias("rank")
    )



# ---------------------------------------------------------------- silver tables, one at a time


def _publish_silver(spark: SparkSession, data_dir: str, name: str, frame: DataFrame) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    wh.publish("silver", {name: frame})
    return wh.table("silver", name)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_silver(spark, data_dir, "dim_product", silver.dim_product_table(raw_tables(spark, data_dir).price_list))


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_silver(spark, data_dir, "dim_store", silver.dim_store_table(raw_tables(spark, data_dir).stock_opening))


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_silver(spark, data_dir, "dim_vendor", silver.dim_vendor_table(raw_tables(spark, data_dir).purchase_lines))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return _publish_silver(spark, data_dir, "dim_date", silver.dim_date_table(spark, raw.store_sales, raw.purchase_lines))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_silver(spark, data_dir, "fact_sales", silver.fact_sales_table(raw_tables(spark, data_dir).store_sales))


def fact_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_silver(
        spark, data_dir, "fact_purchases", silver.fact_purchases_table(raw_tables(spark, data_dir).purchase_lines)
    )


def fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return _publish_silver(
        spark, data_dir, "fact_inventory", silver.fact_inventory_table(raw.stock_opening, raw.stock_closing)
    )


def quarantine_invalid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid lines as the sales fact and rejected lines, with reasons, as a quarantine table."""
    from .plans.sales import invalid_sales_table

    sales = raw_tables(spark, data_dir).store_sales
    wh = warehouse_for(spark, data_dir)
    wh.publish(
        "silver",
        {"fact_sales": silver.fact_sales_table(sales), "sales_quarantine": invalid_sales_table(sales)},
    )
    return wh.table("silver", "sales_quarantine")


def write_fact_sales_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact stored by sales month, so date filters read only matching months."""
    from .functions.columns import month_start

    fact = silver.fact_sales_table(raw_tables(spark, data_dir).store_sales)
    # Tasks of even size with few months each: few files, and little to sort at once.
    by_month = fact.withColumn("sales_month", month_start("sales_date")).hint("rebalance", "sales_month")
    wh = warehouse_for(spark, data_dir)
    wh.publish("silver", {"fact_sales_by_month": by_month}, partition_by={"fact_sales_by_month": ["sales_month"]})
    stored = wh.table("silver", "fact_sales_by_month")
    return stored.select(*silver.FACT_SALES_COLUMNS, F.col("sales_month").cast("date").alias("sales_month"))


def refresh_vendor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the vendor-name table of `data_dir`'s warehouse with the current purchases."""
    from .sources.catalog import refresh_table

    wh = warehouse_for(spark, data_dir)
    names = silver.vendor_names(raw_tables(spark, data_dir).purchase_lines)
    return refresh_table(names, wh.database("lookup"), "vendor_names", f"{wh.root}/lookup")


def store_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and loss per store, with the product P&L's definitions."""
    raw = raw_tables(spark, data_dir)
    return gold.store_pnl_table(silver.clean_sales_lines(raw.store_sales), silver.clean_purchase_lines(raw.purchase_lines))


def monthly_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, excise and purchase spend per calendar month."""
    raw = raw_tables(spark, data_dir)
    return gold.monthly_pnl_table(silver.clean_sales_lines(raw.store_sales), silver.clean_purchase_lines(raw.purchase_lines))


def distinct_products_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products per store in every span of months, from monthly sketches stored as a gold table."""
    from .plans import spans

    wh = warehouse_for(spark, data_dir)
    wh.publish("gold", {"store_month_products": spans.monthly_product_sketches(raw_tables(spark, data_dir).store_sales)})
    return spans.products_by_span(wh.table("gold", "store_month_products"))
