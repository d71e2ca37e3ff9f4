"""Command line: run the warehouse job, or one of its steps.

    python -m pnl_warehouse --step {ingest,transform,report,all} --data-dir DIR --reports-dir DIR
"""

from __future__ import annotations

import argparse
import logging
import os
import sys

from .pipeline import export_reports, export_workbook, ingest, run_all, run_transform
from .session import get_session
from .sources.catalog import Warehouse, shared_root


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="pnl_warehouse", description=__doc__)
    parser.add_argument("--step", choices=["ingest", "transform", "report", "all"], default="all")
    parser.add_argument("--data-dir", default=os.environ.get("DATA_DIR", "./data"))
    parser.add_argument("--reports-dir", default=os.environ.get("REPORTS_DIR", "./reports"))
    parser.add_argument("--workbook", default=None, help="also write the reports as one workbook to this .xlsx file")
    parser.add_argument("--warehouse", default="pnl", help="prefix of the catalog databases")
    parser.add_argument("--root", default=None, help="storage folder (default: the session's shared folder)")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args = parse_args(argv)
    spark = get_session()
    root = args.root or f"{shared_root(spark)}/{args.warehouse}"
    wh = Warehouse(spark, root, args.warehouse)
    try:
        if args.step == "ingest":
            result = ingest(wh, args.data_dir)
        elif args.step == "transform":
            result = run_transform(wh)
        elif args.step == "report":
            result = export_reports(wh, args.reports_dir)
        else:
            result = run_all(wh, args.data_dir, args.reports_dir)
        if args.workbook and args.step in ("report", "all"):
            export_workbook(wh, args.workbook)
    except Exception as exc:
        logging.getLogger("pnl_warehouse").error("step %s failed: %s", args.step, exc)
        return 1
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
