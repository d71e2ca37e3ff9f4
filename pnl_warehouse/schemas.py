"""Declared schemas of the raw (bronze), silver and gold tables.

The raw tables are the six extracts a retailer hands over: till sales, purchase
order lines, vendor invoices, the opening and closing stock counts and the
vendor price list.  Every column is nullable; nothing is trusted until the
silver layer cleans it.
"""

from __future__ import annotations

from pyspark.sql import types as T

INT = T.IntegerType()
LONG = T.LongType()
TEXT = T.StringType()
DATE = T.DateType()
MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(12, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STORE_SALES = _schema(
    ("inventory_id", TEXT),
    ("store", INT),
    ("brand", INT),
    ("description", TEXT),
    ("size", TEXT),
    ("sales_quantity", INT),
    ("sales_dollars", MONEY),
    ("sales_price", MONEY),
    ("sales_date", DATE),
    ("volume", INT),
    ("classification", INT),
    ("excise_tax", RATE),
    ("vendor_no", INT),
    ("vendor_name", TEXT),
)

PURCHASE_LINES = _schema(
    ("inventory_id", TEXT),
    ("store", INT),
    ("brand", INT),
    ("description", TEXT),
    ("size", TEXT),
    ("vendor_number", INT),
    ("vendor_name", TEXT),
    ("po_number", LONG),
    ("po_date", DATE),
    ("receiving_date", DATE),
    ("invoice_date", DATE),
    ("pay_date", DATE),
    ("purchase_price", RATE),
    ("quantity", INT),
    ("dollars", MONEY),
    ("classification", INT),
)

VENDOR_INVOICES = _schema(
    ("vendor_number", INT),
    ("vendor_name", TEXT),
    ("invoice_date", DATE),
    ("po_number", LONG),
    ("po_date", DATE),
    ("pay_date", DATE),
    ("quantity", INT),
    ("dollars", MONEY),
    ("freight", MONEY),
    ("approval", TEXT),
)

STOCK_OPENING = _schema(
    ("inventory_id", TEXT),
    ("store", INT),
    ("city", TEXT),
    ("brand", INT),
    ("description", TEXT),
    ("size", TEXT),
    ("on_hand", INT),
    ("price", MONEY),
    ("start_date", DATE),
)

STOCK_CLOSING = _schema(
    ("inventory_id", TEXT),
    ("store", INT),
    ("city", TEXT),
    ("brand", INT),
    ("description", TEXT),
    ("size", TEXT),
    ("on_hand", INT),
    ("price", MONEY),
    ("end_date", DATE),
)

PRICE_LIST = _schema(
    ("brand", INT),
    ("description", TEXT),
    ("price", MONEY),
    ("size", TEXT),
    ("volume", TEXT),
    ("classification", INT),
    ("purchase_price", RATE),
    ("vendor_number", INT),
    ("vendor_name", TEXT),
)

# Raw extract name -> declared schema.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "store_sales": STORE_SALES,
    "purchase_lines": PURCHASE_LINES,
    "vendor_invoices": VENDOR_INVOICES,
    "stock_opening": STOCK_OPENING,
    "stock_closing": STOCK_CLOSING,
    "price_list": PRICE_LIST,
}

# Bronze table name, the raw extract it is loaded from, in load order.
BRONZE_SOURCES: list[tuple[str, str]] = [
    ("sales", "store_sales"),
    ("beg_inventory", "stock_opening"),
    ("end_inventory", "stock_closing"),
    ("purchases", "purchase_lines"),
    ("invoice_purchases", "vendor_invoices"),
    ("purchase_prices", "price_list"),
]

BRONZE_SCHEMAS: dict[str, T.StructType] = {
    bronze: RAW_SCHEMAS[raw] for bronze, raw in BRONZE_SOURCES
}

# Gold money columns: sums of decimal(12,2) widened so brand roll-ups never overflow.
GOLD_MONEY = T.DecimalType(24, 2)
GOLD_EXCISE = T.DecimalType(26, 4)
