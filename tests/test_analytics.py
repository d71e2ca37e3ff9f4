"""Analytics checked against brute-force computations in plain Python."""

import math
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from extracts import data_dir
from pnl_warehouse.plans import purchasing, sales
from pnl_warehouse.operators.running import running_total

FOLDERS = ["sf0.001", "odd"]


def _pdf(spark, folder, table):
    return pd.read_parquet(f"{data_dir(folder)}/{table}.parquet")


def _valid_sales(pdf):
    return pdf[pdf.sales_dollars.notna() & (pdf.sales_quantity > 0)].copy()


def _product(pdf):
    return list(zip(pdf.brand, pdf.description.map(lambda s: s.strip(" ") if isinstance(s, str) else s), pdf["size"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_five_percent(spark, folder):
    valid = _valid_sales(_pdf(spark, folder, "store_sales"))
    valid["p"] = [repr(p) for p in _product(valid)]
    exact = valid.groupby("store", dropna=False)["p"].nunique()
    got = {r["store"]: r["products"] for r in sales.approx_distinct_products_per_store(spark, data_dir(folder)).collect()}
    for store, n in exact.items():
        key = None if pd.isna(store) else int(store)
        assert abs(got[key] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_within_rank_bounds(spark, folder):
    valid = _valid_sales(_pdf(spark, folder, "store_sales"))
    valid = valid[valid.sales_price.notna()]
    result = sales.approx_sales_price_quantiles(spark, data_dir(folder)).collect()
    groups = {(None if pd.isna(k) else int(k)): [float(x) for x in g.sales_price] for k, g in valid.groupby("brand", dropna=False)}
    for r in result:
        values = groups[r["brand"]]
        assert r["lines"] == len(values)
        for q, v in ((0.5, float(r["p50"])), (0.9, float(r["p90"]))):
            below = sum(x < v for x in values) / len(values)
            at_or_below = sum(x <= v for x in values) / len(values)
            assert v in values and below <= q + 0.01 and at_or_below >= q - 0.01


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, folder):
    valid = _valid_sales(_pdf(spark, folder, "store_sales"))
    units = defaultdict(int)
    for p, q in zip(_product(valid), valid.sales_quantity):
        units[p] += int(q)
    total = sum(units.values())
    got = {(r["brand"], r["description"], r["size"]): r["units"] for r in sales.approx_top_selling_products(spark, data_dir(folder)).collect()}
    clean = lambda p: tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in p)
    for p, u in units.items():
        if u >= 0.01 * total:
            assert clean(p) in got
    for p, u in got.items():
        assert u >= 0.005 * total


def test_vendor_components_match_union_find(spark):
    folder = data_dir("sf0.01")
    lines = _pdf(spark, folder, "purchase_lines")
    lines = lines[lines.dollars.notna() & (lines.quantity > 0) & lines.vendor_number.notna() & lines.brand.notna()
                  & lines.description.notna() & lines["size"].notna()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_product = defaultdict(set)
    for v, p in zip(lines.vendor_number, _product(lines)):
        by_product[p].add(int(v))
        find(int(v))
    for vendors in by_product.values():
        vs = sorted(vendors)
        for v in vs[1:]:
            a, b = find(vs[0]), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {v: min(u for u in parent if find(u) == find(v)) for v in parent}
    got = {r["vendor_number"]: (r["component"], r["vendors"]) for r in purchasing.vendor_product_components(spark, folder).collect()}
    assert {v: c for v, (c, _) in got.items()} == comp
    sizes = defaultdict(int)
    for c in comp.values():
        sizes[c] += 1
    assert all(n == sizes[c] for c, n in got.values())


def test_running_total_is_a_prefix_sum(spark):
    df = spark.range(2000).select((F.col("id") % 97 + 1).cast("decimal(12,2)").alias("v"), F.col("id"))
    out = running_total(df, "v", [F.col("v").desc(), F.col("id").asc()]).toPandas()
    out = out.sort_values("_position")
    assert list(out._position) == list(range(1, 2001))
    expected = out.sort_values(["v", "id"], ascending=[False, True]).v.astype(float).cumsum().tolist()
    assert out._running.astype(float).tolist() == expected


def test_abc_classes_partition_the_revenue(spark):
    out = sales.abc_revenue_classes(spark, data_dir("sf0.01")).orderBy("rank").toPandas()
    assert list(out["rank"]) == list(range(1, len(out) + 1))
    assert out.cum_share.is_monotonic_increasing and math.isclose(out.cum_share.iloc[-1], 1.0)
    assert list(out["class"]) == sorted(out["class"])


def test_latest_invoice_is_one_per_order(spark):
    latest = purchasing.latest_vendor_invoice(spark, data_dir("odd"))
    assert latest.groupBy("po_number").count().where("count > 1").count() == 0
    raw = spark.read.parquet(f"{data_dir('odd')}/vendor_invoices.parquet")
    assert latest.count() == raw.where("po_number IS NOT NULL").select("po_number").distinct().count()
