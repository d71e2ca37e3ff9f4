"""The corpus operators applied to a folder of tables, as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import decontaminate, exact_dedup, hilbert, lexical_search, packing, passages, personal_data as private, simhash, spelling
from . import token_archive, toxicity, url_rules, web_archive


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out():
    """Every fourth document by checksum of its id: never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_network(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.Network:
    return toxicity.train_toxicity(docs, table(spark, data_dir, "labels"), usable=~held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity score, learnt from the labelled documents that aren't held out."""
    docs = table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_network(spark, docs, data_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts: the one with the largest id."""
    return exact_dedup.duplicate_groups(table(spark, data_dir, "documents"), keep="largest")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near-duplicates it belongs to."""
    return simhash.near_duplicate_groups(table(spark, data_dir, "documents")).drop("text_key")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words and test items that it shares with the benchmark."""
    hits = decontaminate.benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def vocabulary() -> str:
    """The byte-level BPE file in the folder that the environment names, as every worker's does."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of 40 shards that follow a Hilbert curve through language, source and length."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", "n_chars",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    sharded = hilbert.curve_shards(docs, ["lang", "source", "n_chars"], ["text_crc32", "doc_id"], shards=40)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum, as read back from a token archive of all of them."""
    return token_archive.read_tokens(token_archive.write_tokens(table(spark, data_dir, "documents"), vocabulary()))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 1,024 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), vocabulary())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier document has too."""
    found = passages.repeated_passages(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256", "removed")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the e-mail and IP addresses, card and phone numbers in it."""
    return private.find_personal_data(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back, by way of the capture index, from web archives of all of them."""
    directory = web_archive.write_index(web_archive.write_archive(table(spark, data_dir, "pages")))
    return web_archive.read_archive(directory).drop("url", "html")


#: Which sites' pages are wanted: host, beginning of the path, verdict.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the listed URL that covers its address, and whether it may stay."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, data_dir, "pages"), rules)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, among all documents."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the documents, with simulated typing errors, and the more frequent word it is probably a variant of."""
    return spelling.spelling_variants(table(spark, data_dir, "documents"), slip=97)
