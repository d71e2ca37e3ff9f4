"""Name history, similar names, stable keys and mergeable counts on small made-up tables."""

import random
from functools import lru_cache

import pytest
from helpers import D, as_sets, day, raw_frame
from pyspark.sql import functions as F

from pnl_warehouse.operators.asof import join_as_of
from pnl_warehouse.operators.similarity import similar_texts
from pnl_warehouse.plans import names, spans
from pnl_warehouse.plans.product_keys import KeyedSales
from pnl_warehouse.plans.audit import pnl_audit_trail_table


def test_as_of_join_takes_the_latest_earlier_row(spark):
    left = spark.createDataFrame([(1, 5, "a"), (1, 2, "b"), (1, 1, "c"), (2, 9, "d"), (None, 4, "e"), (1, None, "f"), (1, 5, "a")], "k int, at int, x string")
    right = spark.createDataFrame([(1, 2, "two"), (1, 4, "four"), (None, 3, "three"), (3, 1, "other")], "k int, since int, y string")
    got = join_as_of(left, right, ["k"], "at", "since")
    assert as_sets(got) == sorted([
        (1, 5, "a", 4, "four"), (1, 5, "a", 4, "four"), (1, 2, "b", 2, "two"), (1, 1, "c", None, None),
        (2, 9, "d", None, None), (None, 4, "e", 3, "three"), (1, None, "f", None, None),
    ], key=repr)


def test_vendor_names_as_periods(spark):
    def line(date, name, dollars=1, vendor=7):
        return {"vendor_number": vendor, "vendor_name": name, "receiving_date": date and day(date), "quantity": 1, "dollars": D(dollars)}

    lines = [
        line("2016-01-05", "A "), line("2016-01-05", "A"), line("2016-01-05", "B"),  # most lines say A
        line("2016-01-03", None, 100),  # names nothing, and counts in the first period
        line("2016-02-01", "B", 10), line("2016-02-01", "A", 10),  # a tie: A stays
        line("2016-03-01", "B", 20), line("2016-03-09", "B", 20), line("2016-02-20", None, 5),
        line("2016-04-01", "A", 30), line(None, "C", 1000),  # A returns; undated lines count last
        line("2016-01-01", "Z", vendor=8) | {"quantity": 0}, line("2016-01-01", "no number", vendor=None), line("2016-01-01", None, vendor=9),
    ]
    got = names.vendor_name_history_table(raw_frame(spark, "purchase_lines", lines))
    assert as_sets(got) == sorted([
        (7, "A", day("2016-01-05"), day("2016-02-29"), 7, D(128)), (7, "B", day("2016-03-01"), day("2016-03-31"), 2, D(40)),
        (7, "A", day("2016-04-01"), None, 2, D(1030)), (8, "Z", day("2016-01-01"), None, 0, D(0)),
    ], key=repr)


def distance(a, b):
    @lru_cache(None)
    def edits(i, j):
        if not i or not j:
            return i + j
        return min(edits(i - 1, j) + 1, edits(i, j - 1) + 1, edits(i - 1, j - 1) + (a[i - 1] != b[j - 1]))

    return edits(len(a), len(b))


@pytest.mark.parametrize("k", [1, 2, 4])
def test_similar_texts_equal_brute_force(spark, k):
    rng = random.Random(k)
    texts = {"".join(rng.choice("abé") for _ in range(rng.randrange(0, 14))) for _ in range(220)}
    expected = {(a, b, distance(a, b)) for a in texts for b in texts if a < b and distance(a, b) <= k}
    rows = [(t,) for t in sorted(texts)] + [("aab",), ("aab",), (None,)]
    texts.add("aab")
    expected |= {(min(t, "aab"), max(t, "aab"), distance(t, "aab")) for t in texts if 0 < distance(t, "aab") <= k}
    assert {tuple(r) for r in similar_texts(spark.createDataFrame(rows, "t string"), "t", k).collect()} == expected


def test_similar_names_share_a_code(spark):
    named = spark.createDataFrame([("X & Y Co", 1), ("x AND y co\u00a0", 1), ("X & Y Co", None), ("Z & Y Co", 2), ("", 1), (None, 1), ("far away", 1)], "name string, code int")
    got = names.similar_names_table("vendor", named, 4)
    assert as_sets(got) == [("vendor", "x & y co", "x and y co", 3, True), ("vendor", "x & y co", "z & y co", 1, False), ("vendor", "x and y co", "z & y co", 4, False)]


def test_keys_survive_later_loads(spark, scratch):
    def sales(*brands):
        return raw_frame(spark, "store_sales", [{"brand": b, "description": "A ", "size": None, "sales_quantity": 1, "sales_dollars": D(b or 9)} for b in brands])

    keyed = KeyedSales(spark, f"{scratch}/keyed")
    assert keyed.load("one", sales(1, 2, 2, None))
    first = {r["brand"]: r["product_key"] for r in keyed.products().collect()}
    assert keyed.load("two", sales(2, 3, None, 4)) and not keyed.load("two", sales(5))
    got = {r["brand"]: r for r in keyed.totals().collect()}
    assert set(got) == {1, 2, 3, 4, None} and len({r["product_key"] for r in got.values()}) == 5
    assert all(got[b]["product_key"] == key for b, key in first.items())
    assert {b: (r["description"], r["lines"], r["revenue"]) for b, r in got.items()} == {1: ("A", 1, 1), 2: ("A", 3, 6), 3: ("A", 1, 3), 4: ("A", 1, 4), None: ("A", 2, 18)}


def test_products_of_any_span_of_months(spark):
    def sale(store, brand, date, units=1):
        return {"store": store, "brand": brand, "sales_date": day(date), "sales_quantity": units, "sales_dollars": D(1)}

    rows = [sale(1, b, "2016-01-09") for b in range(30)] + [sale(1, b, "2016-03-01") for b in range(20, 45)] + [sale(None, 1, "2016-12-31"), sale(1, 99, "2015-12-31"), sale(1, 98, "2016-02-01", 0)]
    got = {(r["store"], r["from_month"].month, r["to_month"].month): round(r["products"]) for r in spans.products_by_span(spans.monthly_product_sketches(raw_frame(spark, "store_sales", rows + rows))).collect()}
    expected = {}
    for a in range(1, 13):
        for b in range(a, 13):
            months = ({1} & set(range(a, b + 1))) | ({3} & set(range(a, b + 1)))
            if months:
                expected[1, a, b] = {frozenset({1}): 30, frozenset({3}): 25, frozenset({1, 3}): 45}[frozenset(months)]
            if b == 12:
                expected[None, a, b] = 1
    assert got == expected


def test_every_amount_is_accounted_for(spark):
    sale = {"brand": 1, "description": "A", "size": "1", "vendor_no": 5, "sales_quantity": 2, "sales_dollars": D(10), "excise_tax": D("0.5")}
    bought = {"brand": 1, "description": "A", "size": "1", "vendor_number": 5, "vendor_name": "V", "quantity": 1, "dollars": D(3)}
    sales = raw_frame(spark, "store_sales", [sale, sale | {"sales_quantity": -1, "sales_dollars": D(-4)}])
    purchases = raw_frame(spark, "purchase_lines", [bought, bought | {"vendor_name": "V INC"}, bought | {"size": None, "dollars": D(7)}, bought | {"brand": 2}, bought | {"quantity": 0}])
    got = {(r[0], r[1]): tuple(map(float, r[2:])) for r in pnl_audit_trail_table(sales, purchases).collect()}
    assert got == {
        (1, "revenue"): (6, -4, 0, 10, 20), (1, "units"): (1, -1, 0, 2, 4), (1, "excise"): (1, 0.5, 0, 0.5, 1), (1, "cost"): (16, 3, 7, 6, 12),
        (2, "revenue"): (0,) * 5, (2, "units"): (0,) * 5, (2, "excise"): (0,) * 5, (2, "cost"): (3, 0, 3, 0, 0),
    }
