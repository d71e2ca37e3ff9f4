"""Small cases worked out by hand: landed cost, invoice checks, vendor scorecard and keys between facts and dimensions."""

from decimal import Decimal

import pytest
from helpers import D, as_sets, day, raw_frame

from pnl_warehouse.plans import purchasing, quality


@pytest.fixture(scope="module")
def purchases(spark):
    def line(order, brand, dollars, units=1, vendor=1, received="2016-01-11"):
        return {"po_number": order, "brand": brand, "description": "A ", "size": "1", "vendor_number": vendor, "dollars": D(dollars), "quantity": units,
                "po_date": day("2016-01-01"), "receiving_date": received and day(received)}

    return raw_frame(spark, "purchase_lines", [
        line(10, 1, 30), line(10, 2, 90, 3), line(10, 2, 50, 0),  # the last one is not valid: no units
        line(11, 1, 20, 2, received="2016-01-21"), line(12, 1, 5, vendor=2, received=None), line(None, 2, 7, vendor=2),
    ])


@pytest.fixture(scope="module")
def invoices(spark):
    def invoice(order, units, dollars, freight, vendor=1, paid=None):
        return {"po_number": order, "quantity": units, "dollars": D(dollars), "freight": D(freight), "vendor_number": vendor,
                "invoice_date": day("2016-02-01"), "pay_date": paid and day(paid)}

    return raw_frame(spark, "vendor_invoices", [
        invoice(10, 4, 170, 12, paid="2016-02-11"), invoice(10, 4, 170, 99, paid="2016-02-10"),  # issued twice, the later payment counts
        invoice(11, 2, 21, None), invoice(13, 1, 9, 1, vendor=3),
    ])


def test_freight_is_spread_by_value(purchases, invoices):
    got = purchasing.landed_cost_by_product_table(purchases, invoices)
    # Order 10 has 12 of freight on 30 + 90 dollars.
    assert as_sets(got) == [(1, "A", "1", D("55.00"), 3.0, 58.0, 4), (2, "A", "1", D("97.00"), 9.0, 106.0, 4)]


def test_orders_against_invoices(purchases, invoices):
    got = {r["po_number"]: r["status"] for r in purchasing.invoice_po_reconciliation_table(purchases, invoices).collect()}
    assert got == {10: "match", 11: "mismatch", 12: "no_invoice", 13: "no_lines"}


def test_scorecard(purchases, invoices):
    got = {r["vendor_number"]: tuple(r)[1:] for r in purchasing.vendor_scorecard_table(purchases, invoices).collect()}
    assert got == {
        1: (D("140.00"), 2, 15.0, 10.0, 1, Decimal("6.28"), 1, 0.5),  # freight: 12 of 191 dollars
        2: (D("12.00"), 1, None, None, None, None, 0, None),
        3: (None, None, None, None, 1, Decimal("11.11"), 0, None),
    }


def test_rows_that_a_join_would_lose_or_repeat(spark):
    fact = spark.createDataFrame([(1, "x"), (1, "x"), (2, "x"), (3, None), (None, "y")], "a int, b string")
    members = {"one": spark.createDataFrame([(1,), (2,), (2,), (None,)], "a int"), "both": spark.createDataFrame([(1, "x"), (3, None)], "a int, b string")}
    keys = {"one": ["a"], "both": ["a", "b"]}
    got = quality.key_matches(spark, {"fact": fact, "empty": fact.limit(0)}, {"fact": keys, "empty": {"one": ["a"]}}, members, keys)
    assert as_sets(got) == [("empty", "one", 0, 0, 0), ("fact", "both", 5, 3, 0), ("fact", "one", 5, 2, 1)]
