"""Workbooks hold exactly the rows and values that were written."""

import zipfile

from extracts import data_dir
from pnl_warehouse import pipeline
from pnl_warehouse.plans import reports


def test_the_six_reports_in_one_workbook(spark, scratch):
    got = pipeline.export_workbook_job(spark, data_dir("odd"), f"{scratch}/reports.xlsx").collect()
    wh = pipeline.warehouse_for(spark, data_dir("odd"))
    want = []
    for report in reports.REPORTS:
        frame = pipeline.report_frame(wh, report)
        want += [(report.title, k, *(r.asDict().get(c) for c in pipeline.REPORT_TYPES)) for k, r in enumerate(frame.collect(), 1)]
    assert [tuple(r) for r in got] == want and len({r.sheet for r in got}) > 1
