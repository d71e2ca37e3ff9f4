"""Physical plans: pushed-down scans, no Python evaluation, no cartesian products."""

import pytest

from extracts import data_dir
from pnl_warehouse import pipeline
from pnl_warehouse.plans import purchasing, quality, sales, silver, stock
from pnl_warehouse.sources.catalog import materialize
from pnl_warehouse.tables import raw_tables


def plan_text(df) -> str:
    """The formatted physical plan, as `DataFrame.explain("formatted")` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: pipeline.sales_by_product(s, d),
        lambda s, d: sales.rolling_7day_store_revenue(s, d),
        lambda s, d: sales.top_products_per_store(s, d),
        lambda s, d: sales.abc_revenue_classes(s, d),
        lambda s, d: purchasing.landed_cost_by_product(s, d),
        lambda s, d: purchasing.invoice_po_reconciliation(s, d),
        lambda s, d: stock.stock_reconciliation(s, d),
    ],
)
def test_no_python_or_cartesian_operators(spark, build):
    text = plan_text(build(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_valid_line_filter_reaches_the_scan(spark):
    df = pipeline.sales_by_product(spark, data_dir("sf0.001"))
    pushed = next(line for line in plan_text(df).splitlines() if line.startswith("PushedFilters:"))
    for predicate in ("IsNotNull(sales_dollars)", "IsNotNull(sales_quantity)", "GreaterThan(sales_quantity,0)"):
        assert predicate in pushed


def test_scan_reads_only_needed_columns(spark):
    df = sales.weekly_store_sales(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<store:int,sales_quantity:int,sales_dollars:decimal(12,2),sales_date:date>" in text


def test_facts_are_aggregated_before_the_join(spark):
    raw = raw_tables(spark, data_dir("sf0.001"))
    df = pipeline.gold.product_pnl_table(
        pipeline.silver.clean_sales_lines(raw.store_sales),
        pipeline.silver.clean_purchase_lines(raw.purchase_lines),
        pipeline.silver.vendor_names(raw.purchase_lines),
    )
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.find("Join LeftOuter")
    assert join_at >= 0 and optimized.find("Aggregate", join_at) > join_at


def test_one_shuffle_per_fact_in_product_pnl(spark):
    raw = raw_tables(spark, data_dir("sf0.001"))
    df = pipeline.gold.product_pnl_table(
        pipeline.silver.clean_sales_lines(raw.store_sales),
        pipeline.silver.clean_purchase_lines(raw.purchase_lines),
        pipeline.silver.vendor_names(raw.purchase_lines),
    )
    plan = plan_text(df).split("\n\n")[0]
    # Sales totals, purchase totals and vendor spellings: one exchange each, nothing more.
    assert plan.count("Exchange") - plan.count("BroadcastExchange") <= 3
    assert plan.count("Scan parquet") == 3


def test_top_k_windows_are_cut_before_the_shuffle(spark):
    for df in (purchasing.latest_vendor_invoice(spark, data_dir("sf0.001")), sales.top_products_per_store(spark, data_dir("sf0.001"))):
        assert "WindowGroupLimit" in plan_text(df)


def test_each_table_is_scanned_once_for_each_thing_made_of_it(spark):
    """The star schema check reads a table for its fact and for each dimension from it, and the calendar reads each table once."""
    folder = data_dir("sf0.001")
    raw = raw_tables(spark, folder)
    scans = lambda df: df._jdf.queryExecution().executedPlan().toString().count("FileScan")
    assert scans(silver.dim_date_table(spark, raw.store_sales, raw.purchase_lines)) == 2
    assert scans(quality.star_schema_check(spark, folder)) <= 9


def test_the_vendor_scorecard_scans_lines_and_invoices_once(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(purchasing, "materialize", lambda df: stored.append(df) or materialize(df))
    card = purchasing.vendor_scorecard(spark, data_dir("sf0.001"))
    scans = lambda df: df._jdf.queryExecution().sparkPlan().toString().count("FileScan")
    assert [scans(df) for df in stored] == [1, 1] and scans(card) == 0
