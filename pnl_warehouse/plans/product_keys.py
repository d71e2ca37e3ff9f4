"""Sales facts under product keys that survive every load.

A dictionary holds each product's key.  A load gives keys to products that it
doesn't know yet and never changes one, so stored facts stay valid.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import PRODUCT_KEY
from ..operators.keys import dense_keys
from ..sources.batches import BatchStore
from . import silver


def _same_product(a: str, b: str):
    return reduce(lambda x, y: x & y, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in PRODUCT_KEY])


@dataclass
class KeyedSales(BatchStore):
    """A product dictionary and the sales facts that refer to it, grown by loads."""

    def products(self) -> DataFrame:
        """product_key and the product it stands for."""
        return self.stored("products", self.state().versions("products")).drop("version")

    def facts(self) -> DataFrame:
        """Valid sales lines with product_key in place of the product."""
        return self.stored("facts", self.state().notes["facts"]).drop("version")

    def load(self, batch: str, sales: DataFrame) -> bool:
        """Add the valid lines of the batch named `batch`; False if it was loaded before."""
        entries = self.entries()
        if batch in {e["batch"] for e in entries}:
            return False
        state, version = self.state(entries), self.next_version(entries)
        lines = silver.clean_sales_lines(sales)
        found, known = lines.select(*PRODUCT_KEY).distinct(), self.stored("products", state.versions("products"))
        if known is None:
            new = dense_keys(found, "product_key")
        else:
            fresh = found.alias("f").join(known.alias("k"), _same_product("f", "k"), "left_anti")
            used = known.agg(F.max("product_key")).first()[0] or 0
            new = dense_keys(fresh, "product_key").withColumn("product_key", F.col("product_key") + used)
        self.write("products", version, new.withColumn("product_key", F.col("product_key").cast("long")))

        keys = self.stored("products", [*state.versions("products"), version]).drop("version")
        keyed = lines.alias("l").join(keys.alias("k"), _same_product("l", "k"))
        self.write("facts", version, keyed.select("k.product_key", *(f"l.{c}" for c in lines.columns if c not in PRODUCT_KEY)))
        self.add_run(state, "products", version, lambda versions: self.stored("products", versions).drop("version"))
        state.notes["facts"] = [*state.notes.get("facts", []), version]
        self.apply(batch, version, state)
        return True

    def totals(self) -> DataFrame:
        """Per product: its key, and the lines and revenue of the facts with that key."""
        sums = self.facts().groupBy("product_key").agg(F.count("*").alias("lines"), F.sum("sales_dollars").cast("decimal(22,2)").alias("revenue"))
        return self.products().join(sums, "product_key").select(*PRODUCT_KEY, "product_key", "lines", "revenue")
