"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with
all their columns; the last one returns the packed pieces.  `run` writes every
stage's result to the cluster's shared folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pnl_warehouse.llm import decontaminate, exact_dedup, packing, queries, simhash, toxicity
from pnl_warehouse.llm.storage import stored


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier doesn't judge toxic; it learns from the folder's labels."""
    return toxicity.drop_toxic(docs, queries.toxicity_network(spark, docs, data_dir))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that are equal but for A-Z and a-z, the one with the largest identifier."""
    return exact_dedup.drop_exact_copies(docs, keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with SimHash fingerprints a few bits apart, the one with the smallest identifier."""
    return simhash.drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no run of ten words, and no whole short item, with the folder's benchmark."""
    return decontaminate.drop_contaminated(docs, queries.table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences; null and empty texts are an end mark."""
    return packing.pack_documents(docs, queries.vocabulary())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
