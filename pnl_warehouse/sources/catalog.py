"""Where the warehouse keeps its tables, and how layers are replaced.

Tables live as Parquet under one shared root folder, which defaults to the
cluster's ``spark.checkpoint.dir`` so every executor (and a later session) can
reach it.  Each layer (bronze, silver, gold) is a catalog database of views.

A refresh writes its tables into a fresh run folder first.  Only when all of
them are written is the run entered in the layer's list of runs, as one file.
Each table follows the latest run that wrote it.  So the tables of one run
change together, all others stay as they were, and runs that rebuild different
tables at the same time both count.  A later process finds the layer without
any catalog.  A refresh that fails halfway leaves the previous tables readable,
and a rerun needs no cleanup: it simply writes another run folder.  Old run
folders are left in place for the operator's own retention policy.

Catalog views of the same names serve SQL.  They are switched one after the
other, so an SQL reader may for a moment see tables of two runs; `Warehouse.tables`
never does.
"""

from __future__ import annotations

import hashlib
import json
import logging
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


class LayerRefreshError(RuntimeError):
    """A layer could not be rebuilt; the previously published tables remain.

    `table` is the one that failed, where that is known.
    """

    def __init__(self, message: str, table: str | None = None):
        super().__init__(message)
        self.table = table


RUN_ENTRY = "published_at bigint, run string, table_name string, table_schema string"


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    This is ``spark.checkpoint.dir`` when the session names one.  Otherwise the
    session's catalog warehouse folder (``spark.sql.warehouse.dir``) is used and
    registered as the checkpoint folder, so `DataFrame.checkpoint` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_pnl_shared"
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root.rstrip("/")


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def quote_path(path: str) -> str:
    return path.replace("`", "``")


@dataclass
class Warehouse:
    """Catalog databases and storage of one warehouse instance.

    `name` prefixes the catalog databases (``<name>_bronze`` ...), so several
    warehouses can share a session.
    """

    spark: SparkSession
    root: str
    name: str = "pnl"

    @classmethod
    def for_source(cls, spark: SparkSession, source: str, root: str | None = None) -> "Warehouse":
        """A warehouse dedicated to one raw data folder, under the shared root."""
        tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]
        base = root or shared_root(spark)
        return cls(spark, f"{base}/pnl_warehouse/{tag}", f"pnl_{tag}")

    def database(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def qualified(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def ensure_database(self, layer: str) -> str:
        db = self.database(layer)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{layer}/_catalog'"
        )
        return db

    def entries(self, layer: str) -> list[Row]:
        """For each table of the layer the entry of the latest run that wrote it."""
        try:
            runs = self.spark.read.schema(RUN_ENTRY).option("recursiveFileLookup", True).parquet(f"{self.root}/{layer}/_runs")
            latest = F.max(F.struct("published_at", "run", "table_schema")).alias("e")
            return runs.groupBy("table_name").agg(latest).select("table_name", "e.*").collect()
        except AnalysisException:  # nothing was published yet
            return []

    def current(self, layer: str) -> dict[str, tuple[str, T.StructType]]:
        """Path and schema of each table of the layer."""
        return {
            e["table_name"]: (f"{self.root}/{layer}/{e['run']}/{e['table_name']}", T.StructType.fromJson(json.loads(e["table_schema"])))
            for e in self.entries(layer)
        }

    def has(self, layer: str, table: str) -> bool:
        return table in self.current(layer)

    def tables(self, layer: str, names: list[str]) -> dict[str, DataFrame]:
        """Tables of the layer as they are at one moment, whichever processes published them."""
        current = self.current(layer)
        missing = [name for name in names if name not in current]
        if missing:
            raise ValueError(f"the {layer} layer under {self.root} has no table {', '.join(missing)}; run the step that builds it first")
        return {name: self.spark.read.schema(current[name][1]).parquet(current[name][0]) for name in names}

    def table(self, layer: str, table: str) -> DataFrame:
        return self.tables(layer, [table])[table]

    def publish(
        self,
        layer: str,
        tables: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]],
        partition_by: dict[str, list[str]] | None = None,
    ) -> dict[str, int]:
        """Write all `tables` to a new run folder, then make them the layer's current ones.

        A table may be given as a function of the tables already written in this
        run (read back from storage), so a roll-up can be built from its written
        detail table.  Returns the row count of each written table.  Any failure
        raises `LayerRefreshError` naming the layer, and the layer stays as it was.
        The layer's other tables stay in any case.  If another run replaced one of
        `tables` in the meantime, this later one counts, and a warning says so.
        """
        before = {e["table_name"]: (e["published_at"], e["run"]) for e in self.entries(layer)}
        partition_by = partition_by or {}
        run = f"run-{new_run_id()}"
        run_dir = f"{self.root}/{layer}/{run}"
        paths = {name: f"{run_dir}/{name}" for name in tables}
        written: dict[str, DataFrame] = {}
        schemas: dict[str, T.StructType] = {}

        def write(name: str, df: DataFrame) -> int:
            schemas[name] = df.schema
            writer = df.write.mode("errorifexists")
            if name in partition_by:
                writer = writer.partitionBy(*partition_by[name])
            try:
                writer.parquet(paths[name])
            except Exception as exc:
                raise LayerRefreshError(f"table {name}: {exc}", name) from exc
            # Row counts come from the Parquet footers; no data pages are read.
            return read_back(name).count()

        def read_back(name: str) -> DataFrame:
            return self.spark.read.schema(schemas[name]).parquet(paths[name])

        counts: dict[str, int] = {}
        try:
            # Tables given as frames are independent: write them as concurrent jobs.
            frames = {n: t for n, t in tables.items() if not callable(t)}
            with ThreadPoolExecutor(max_workers=max(1, min(len(frames), 8))) as pool:
                futures = {n: pool.submit(write, n, df) for n, df in frames.items()}
                for n, future in futures.items():
                    counts[n] = future.result()
            # Tables given as functions are built, in order, from the tables written so far.
            builders = {n: t for n, t in tables.items() if callable(t)}
            if builders:
                written.update({n: read_back(n) for n in frames})
            for name, build in builders.items():
                counts[name] = write(name, build(written))
                written[name] = read_back(name)
        except Exception as exc:
            raise LayerRefreshError(f"the {layer} layer could not be rebuilt: {exc}", getattr(exc, "table", None)) from exc
        now = {e["table_name"]: (e["published_at"], e["run"]) for e in self.entries(layer)}
        for name in tables:
            if now.get(name) != before.get(name):
                log.warning("table %s of the %s layer was replaced by another run while this one rebuilt it", name, layer)
        # Later than every run seen so far, even if another machine's clock is ahead.
        published = max(time.time_ns(), *(at + 1 for at, _ in now.values()), 0)
        entries = [(published, run, name, schemas[name].json()) for name in tables]
        # In a folder of its own: simultaneous appends to one folder would remove each other's unfinished files.
        self.spark.createDataFrame(entries, RUN_ENTRY).coalesce(1).write.parquet(f"{self.root}/{layer}/_runs/{run}")
        self.ensure_database(layer)
        for name, path in paths.items():
            # A partitioned table without rows has no file to take the columns from.
            rows = f"SELECT * FROM parquet.`{quote_path(path)}`" if counts[name] or name not in partition_by else (
                "SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schemas[name]) + " WHERE false"
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} AS {rows}")
        return {name: counts[name] for name in tables}


def append_table(df: DataFrame, table: str) -> None:
    """Append `df` to an existing catalog table, matching columns by name.

    A missing table is a `ValueError` and nothing is created; a failing write is
    a `RuntimeError`.  The input is scanned once, by the write itself.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        raise ValueError(f"Table {table} does not exist")
    try:
        target_columns = spark.table(table).columns
        df.select(*target_columns).write.mode("append").saveAsTable(table)
    except Exception as exc:
        raise RuntimeError(f"appending to {table} did not succeed: {exc}") from exc


def refresh_table(df: DataFrame, database: str, table: str, location: str | None = None) -> DataFrame:
    """Replace a catalog table's whole contents with `df`, creating its database.

    Running it again with the same input leaves the same contents.
    """
    spark = df.sparkSession
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    name = f"{database}.{table}"
    df.write.mode("overwrite").saveAsTable(name)
    return spark.table(name)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and read it from there.

    For small intermediate results that a plan reads more than once (a per-
    product aggregate feeding both a sketch and the main pass): the large
    input behind them is scanned once, and the lineage is cut, so a lost
    executor does not recompute it either.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
