"""A hand-computed profit-and-loss case covering every rule that changes the numbers."""

from decimal import Decimal

import pytest

from helpers import D, raw_frame
from pnl_warehouse.plans import gold, reports, silver

SALES = [
    # Trailing space: trimming merges it with the next row.
    dict(brand=1, description="Alpha ", size="750mL", sales_quantity=60, sales_dollars=D("600.00"), sales_price=D("10.00"), excise_tax=D("6.0000"), vendor_no=10),
    dict(brand=1, description="Alpha", size="750mL", sales_quantity=40, sales_dollars=D("440.40"), sales_price=D("11.01"), excise_tax=D("4.0000"), vendor_no=11),
    # A void and a line without amount are not sales.
    dict(brand=1, description="Alpha", size="750mL", sales_quantity=0, sales_dollars=D("50.00"), sales_price=D("10.00"), excise_tax=D("1.0000"), vendor_no=10),
    dict(brand=1, description="Alpha", size="750mL", sales_quantity=5, sales_dollars=None, sales_price=D("10.00"), excise_tax=D("1.0000"), vendor_no=10),
    # Never bought, so it costs nothing.
    dict(brand=1, description="Alpha", size="1.75L", sales_quantity=100, sales_dollars=D("2000.00"), sales_price=D("20.00"), excise_tax=D("20.0000"), vendor_no=10),
    # Bought more than sold: all purchase spend is cost.
    dict(brand=2, description="Beta", size="750mL", sales_quantity=200, sales_dollars=D("1000.00"), sales_price=D("5.00"), excise_tax=D("10.0000"), vendor_no=20),
    # NULL size never joins; vendor 99 is unknown.
    dict(brand=3, description="Gamma", size=None, sales_quantity=99, sales_dollars=D("990.00"), sales_price=D("10.00"), excise_tax=D("0.0000"), vendor_no=99),
    # Zero revenue gives margin 0.
    dict(brand=4, description="Delta", size="750mL", sales_quantity=100, sales_dollars=D("0.00"), sales_price=D("0.00"), excise_tax=D("1.0000"), vendor_no=10),
    # No excise at all: profit is NULL.
    dict(brand=5, description="Epsilon", size="750mL", sales_quantity=300, sales_dollars=D("900.00"), sales_price=D("3.00"), excise_tax=None, vendor_no=10),
    # Its vendor has two names.
    dict(brand=6, description="Zeta", size="750mL", sales_quantity=100, sales_dollars=D("500.00"), sales_price=D("5.00"), excise_tax=D("5.0000"), vendor_no=30),
]

PURCHASES = [
    dict(brand=1, description="Alpha", size="750mL", vendor_number=10, vendor_name="Acme  ", purchase_price=D("6.0000"), quantity=100, dollars=D("600.00")),
    dict(brand=2, description="Beta", size="750mL", vendor_number=20, vendor_name="Bolt", purchase_price=D("4.0000"), quantity=300, dollars=D("1200.00")),
    dict(brand=3, description="Gamma", size=None, vendor_number=10, vendor_name="Acme", purchase_price=D("5.0000"), quantity=99, dollars=D("495.00")),
    dict(brand=6, description="Zeta", size="750mL", vendor_number=30, vendor_name="Cask", purchase_price=D("3.0000"), quantity=50, dollars=D("150.00")),
    dict(brand=6, description="Zeta", size="750mL", vendor_number=30, vendor_name="Cask Inc", purchase_price=D("3.0000"), quantity=0, dollars=D("0.00")),
    dict(brand=7, description="Eta", size="750mL", vendor_number=20, vendor_name="Bolt", purchase_price=D("2.0000"), quantity=10, dollars=D("20.00")),
]

EXPECTED_PRODUCTS = [
    (1, "Alpha", "1.75L", "Acme", "2000.00", "0.00", "20.0000", "1980.00", "99.00", 100, "20.00", "0.00"),
    (1, "Alpha", "750mL", "Acme", "1040.40", "600.00", "10.0000", "430.40", "41.37", 100, "10.51", "6.00"),
    (2, "Beta", "750mL", "Bolt", "1000.00", "1200.00", "10.0000", "-210.00", "-21.00", 200, "5.00", "4.00"),
    (3, "Gamma", None, "UNKNOWN", "990.00", "0.00", "0.0000", "990.00", "100.00", 99, "10.00", "0.00"),
    (4, "Delta", "750mL", "Acme", "0.00", "0.00", "1.0000", "-1.00", "0.00", 100, "0.00", "0.00"),
    (5, "Epsilon", "750mL", "Acme", "900.00", "0.00", None, None, None, 300, "3.00", "0.00"),
    (6, "Zeta", "750mL", "Cask", "500.00", "150.00", "5.0000", "345.00", "69.00", 100, "5.00", "3.00"),
    (6, "Zeta", "750mL", "Cask Inc", "500.00", "150.00", "5.0000", "345.00", "69.00", 100, "5.00", "3.00"),
]

EXPECTED_BRANDS = [
    (1, "Acme", "3040.40", "600.00", "30.0000", "2410.40", "79.28", 200, 1),
    (2, "Bolt", "1000.00", "1200.00", "10.0000", "-210.00", "-21.00", 200, 1),
    (3, "UNKNOWN", "990.00", "0.00", "0.0000", "990.00", "100.00", 99, 1),
    (4, "Acme", "0.00", "0.00", "1.0000", "-1.00", "0.00", 100, 1),
    (5, "Acme", "900.00", "0.00", None, None, None, 300, 1),
    (6, "Cask Inc", "1000.00", "300.00", "10.0000", "690.00", "69.00", 200, 1),
]


def _number(v):
    try:
        return Decimal(v)
    except (ArithmeticError, TypeError, ValueError):
        return v


def _typed(row):
    return tuple(_number(v) if isinstance(v, str) else v for v in row)


@pytest.fixture(scope="module")
def pnl(spark):
    sales = raw_frame(spark, "store_sales", SALES)
    purchases = raw_frame(spark, "purchase_lines", PURCHASES)
    product = gold.product_pnl_table(
        silver.clean_sales_lines(sales), silver.clean_purchase_lines(purchases), silver.vendor_names(purchases)
    ).cache()
    return product, gold.brand_pnl_table(product).cache()


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_product_pnl(pnl):
    product, _ = pnl
    got = [tuple(r) for r in product.collect()]
    assert _sorted(got) == _sorted([_typed(r) for r in EXPECTED_PRODUCTS])
    assert product.columns == gold.PRODUCT_PNL_COLUMNS


def test_product_pnl_types(pnl):
    product, brand = pnl
    types = dict(product.dtypes)
    assert types["total_revenue"] == "decimal(24,2)"
    assert types["total_excise_tax"] == "decimal(26,4)"
    assert types["gross_margin_pct"] == "decimal(24,2)"
    assert types["total_qty_sold"] == "bigint"
    assert dict(brand.dtypes)["distinct_skus"] == "bigint"


def test_brand_pnl(pnl):
    _, brand = pnl
    got = [tuple(r) for r in brand.collect()]
    assert _sorted(got) == _sorted([_typed(r) for r in EXPECTED_BRANDS])


def _keys(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_reports_in_order(pnl):
    product, brand = pnl
    prod_key = ["brand", "description", "size", "vendor_name"]
    assert _keys(reports.top_products_by_profit(product), prod_key) == [
        (1, "Alpha", "1.75L", "Acme"), (1, "Alpha", "750mL", "Acme"), (6, "Zeta", "750mL", "Cask"), (6, "Zeta", "750mL", "Cask Inc"),
    ]
    assert _keys(reports.top_products_by_margin(product), prod_key) == [
        (1, "Alpha", "1.75L", "Acme"), (6, "Zeta", "750mL", "Cask"), (6, "Zeta", "750mL", "Cask Inc"), (1, "Alpha", "750mL", "Acme"),
    ]
    assert _keys(reports.top_brands_by_profit(brand), ["brand"]) == [(1,), (6,)]
    assert _keys(reports.top_brands_by_margin(brand), ["brand"]) == [(1,), (6,)]
    assert _keys(reports.product_drop_candidates(product), ["description"]) == [("Beta",), ("Delta",)]
    assert _keys(reports.brand_drop_candidates(brand), ["brand"]) == [(2,)]


def test_report_columns(pnl):
    product, brand = pnl
    assert reports.top_products_by_profit(product).columns == reports.PRODUCT_REPORT_COLUMNS
    assert reports.brand_drop_candidates(brand).columns == reports.BRAND_REPORT_COLUMNS


def test_limit_keeps_k(pnl):
    product, _ = pnl
    assert reports.top_products_by_profit(product, k=2, min_qty=0).count() == 2


def test_brand_totals_equal_product_sums(pnl):
    product, brand = pnl
    by_product = sum(r["total_revenue"] for r in product.collect())
    by_brand = sum(r["total_revenue"] for r in brand.collect())
    assert by_product == by_brand


def test_mean_uses_exact_quotient(spark):
    """10,000 prices of 1.01 and 10,001 of 1.00 average 1.00499..., which rounds to 1.00."""
    rows = [dict(brand=1, description="A", size="S", sales_quantity=1, sales_dollars=D("1.00"), sales_price=D(p), excise_tax=D("0"), vendor_no=1)
            for p in ["1.01"] * 10000 + ["1.00"] * 10001]
    sales = raw_frame(spark, "store_sales", rows)
    purchases = raw_frame(spark, "purchase_lines", [])
    product = gold.product_pnl_table(silver.clean_sales_lines(sales), silver.clean_purchase_lines(purchases), silver.vendor_names(purchases))
    assert product.first()["avg_sales_price"] == Decimal("1.00")


def test_margin_rounds_half_away_from_zero(spark):
    """Profit -0.125 on revenue 1.00 is -12.5%; profit 1/8 of revenue is 12.5%."""
    rows = [
        dict(brand=1, description="Loss", size="S", sales_quantity=1, sales_dollars=D("8.00"), sales_price=D("8.00"), excise_tax=D("9.0000"), vendor_no=1),
        dict(brand=2, description="Gain", size="S", sales_quantity=1, sales_dollars=D("8.00"), sales_price=D("8.00"), excise_tax=D("7.0000"), vendor_no=1),
        dict(brand=3, description="Half", size="S", sales_quantity=1, sales_dollars=D("8.00"), sales_price=D("8.00"), excise_tax=D("6.9996"), vendor_no=1),
    ]
    sales = raw_frame(spark, "store_sales", rows)
    purchases = raw_frame(spark, "purchase_lines", [])
    product = gold.product_pnl_table(silver.clean_sales_lines(sales), silver.clean_purchase_lines(purchases), silver.vendor_names(purchases))
    margins = {r["description"]: r["gross_margin_pct"] for r in product.collect()}
    assert margins == {"Loss": Decimal("-12.50"), "Gain": Decimal("12.50"), "Half": Decimal("12.51")}
