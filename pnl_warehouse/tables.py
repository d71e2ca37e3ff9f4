"""Access to the six raw extracts stored as Parquet.

A data folder holds one ``<name>.parquet`` file or directory per extract.  The
readers only declare the scan; column pruning and filter pushdown happen when a
plan selects from them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .schemas import RAW_SCHEMAS


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw extract, projected onto its declared column order."""
    schema = RAW_SCHEMAS[name]
    return spark.read.parquet(raw_path(data_dir, name)).select(*schema.fieldNames())


@dataclass(frozen=True)
class RawTables:
    """Lazily scanned raw extracts of one data folder."""

    spark: SparkSession
    data_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)


def raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(spark, data_dir)
