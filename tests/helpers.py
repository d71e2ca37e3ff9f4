"""Small builders for test tables with the raw extracts' schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from pnl_warehouse.schemas import RAW_SCHEMAS


def raw_frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A frame of `table`'s schema; columns not given in a row are NULL."""
    schema = RAW_SCHEMAS[table]
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def as_sets(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
