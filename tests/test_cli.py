"""The command line runs the whole job and reports failures with exit status 1."""

import os

from pnl_warehouse import __main__ as cli
from pnl_warehouse import pipeline
from pnl_warehouse.schemas import BRONZE_SOURCES, RAW_SCHEMAS


def _raw_files(folder):
    # Made-up rows for the test: one valid sale and one matching purchase.
    values = {
        "store_sales": "1_A_5,1,5,Gin ,750mL,10,100.00,10.00,2016-02-01,750,1,1.5000,7,Acme ",
        "purchase_lines": "1_A_5,1,5,Gin,750mL,7,Acme,11,2016-01-02,2016-01-05,2016-01-06,2016-02-01,6.0000,20,120.00,1",
    }
    os.makedirs(folder, exist_ok=True)
    for bronze, source in BRONZE_SOURCES:
        cols = RAW_SCHEMAS[source].fieldNames()
        header = ",".join("".join(p[:1].upper() + p[1:] for p in c.split("_")) for c in cols)
        body = values.get(source, ",".join("" for _ in cols))
        with open(f"{folder}/{pipeline.RAW_FILES[bronze]}", "w", encoding="utf-8") as f:
            f.write(f"{header}\n{body}\n")


def test_all_steps(spark, scratch):
    _raw_files(f"{scratch}/raw")
    code = cli.main(["--step", "all", "--data-dir", f"{scratch}/raw", "--reports-dir", f"{scratch}/reports",
                     "--warehouse", "cli_all", "--root", f"{scratch}/wh", "--workbook", f"{scratch}/reports.xlsx"])
    assert code == 0 and os.path.getsize(f"{scratch}/reports.xlsx") > 0
    assert spark.table("cli_all_gold.product_pnl").first()["gross_profit"] == -21.5
    assert len(os.listdir(f"{scratch}/reports")) == 1


def test_missing_data_dir_exits_1(spark, scratch):
    code = cli.main(["--step", "ingest", "--data-dir", f"{scratch}/none", "--warehouse", "cli_fail", "--root", f"{scratch}/wh"])
    assert code == 1
