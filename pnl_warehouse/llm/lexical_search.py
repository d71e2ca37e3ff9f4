"""Ranked lexical search as dense matrix products.

The queries' words form a compact vocabulary.  Documents are read once for how
often each has these words, and then scored in tiles: a matrix of queries by
words, holding the words' weights, times one of words by documents, holding
their impact.  Weights and impacts are whole numbers, and a tile has so few
words that every partial sum stays below 2**53.  So the products are exact in
float64, whatever order BLAS adds in, and equal scores are truly equal.

Each task keeps the best documents of its tiles, and ties go to the smaller
identifier everywhere, so the result does not depend on how rows are dealt.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .decontaminate import normal_words
from .storage import stored

TILE_DOCS, TILE_ITEMS, TILE_WORDS = 1024, 256, 2048
#: An impact is 10**9 * tf / (1000 * tf + 8 * m) rounded down, so it stays below this.
MOST_IMPACT = 1_000_000


@dataclass
class Queries:
    """Queries and the words in them: entry j says that query items[j] has word words[j]."""

    ids: pa.Array
    vocabulary: dict[bytes, int]
    items: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Queries:
        """Rows with the same identifier are one query with the words of all of them."""
        found: dict = {}
        for key, text in zip(table.column(0).to_pylist(), table.column(1)):
            found.setdefault(key, set()).update(normal_words(text.as_py()))
        vocabulary: dict[bytes, int] = {}
        pairs = [(i, vocabulary.setdefault(w, len(vocabulary))) for i, words in enumerate(found.values()) for w in sorted(words)]
        items, words = np.array(pairs, np.int64).reshape(-1, 2).T
        return cls(pa.array(list(found), table.schema.field(0).type), vocabulary, items, words)


def count_words(docs: DataFrame, queries, id_col: str, text_col: str) -> DataFrame:
    """Per document with words: its number of words, and which of the vocabulary's it has how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = queries.value.vocabulary.get
        for batch in batches:
            lengths, ends, words, counts = [], [0], [], []
            for text in batch.column(1):
                own = Counter(normal_words(text.as_py()))
                lengths.append(own.total())
                for word, count in own.items():
                    if (known := number(word)) is not None:
                        words.append(known)
                        counts.append(count)
                ends.append(len(words))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, t)) for x, t in ((words, pa.int32()), (counts, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "length", "words", "counts"])

    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"doc_id {kind}, length long, words array<int>, counts array<long>").where("length > 0")


def word_weights(counted: DataFrame, size: int, documents: int) -> np.ndarray:
    """The weight of each of the vocabulary's `size` words, by the number of documents that have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["word", "documents"])

    weights = np.zeros(size, np.int64)
    for word, holders in counted.select("words").mapInArrow(run, "word long, documents long").groupBy("word").agg(F.sum("documents")).collect():
        weights[word] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
    return weights


def dense(part: np.ndarray, words: np.ndarray, rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """A matrix of `size` rows with a column for each word in `part` (ascending), filled from single entries."""
    column = np.minimum(np.searchsorted(part, words), len(part) - 1)
    ok = part[column] == words
    matrix = np.zeros((size, len(part)))
    matrix[rows[ok], column[ok]] = values[ok]
    return matrix


def tile_scores(queries: Queries, weights: np.ndarray, block: slice, words: np.ndarray, docs: np.ndarray, impacts: np.ndarray, count: int) -> np.ndarray:
    """Exact scores of the queries whose entries are in `block`, for `count` documents (one column each)."""
    items = queries.items[block]
    first = items[0]
    scores = np.zeros((items[-1] - first + 1, count), np.int64)
    own = np.intersect1d(queries.words[block], words)
    width = max(1, min(TILE_WORDS, (1 << 53) // (int(weights.max()) * MOST_IMPACT + 1)))
    for at in range(0, len(own), width):
        part = own[at : at + width]
        by_query = dense(part, queries.words[block], items - first, weights[queries.words[block]], len(scores))
        by_document = dense(part, words, docs, impacts, count)
        scores += (by_query @ by_document.T).astype(np.int64)
    return scores


def best_in_tile(scores: np.ndarray, k: int, least: np.ndarray) -> np.ndarray:
    """Marks each row's k highest scores that are at least `least` (and above 0); of equal ones the first columns."""
    bar = np.maximum(least, 1)
    if scores.shape[1] > k:
        bar = np.maximum(bar, np.partition(scores, -k, axis=1)[:, -k])
    above, ties = scores > bar[:, None], scores == bar[:, None]
    return above | (ties & (np.cumsum(ties, axis=1) <= (k - above.sum(axis=1))[:, None]))


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_bytes: int = 16 << 20) -> DataFrame:
    """The k best documents of each query in `items` (item_id, text): item_id, rank, doc_id, score.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case.  A rare word weighs more; a word counts more the more often a
    document has it, and less the longer the document is.  Only scores above 0
    are listed, equal ones by ascending identifier, with a null one last.  Null and empty
    texts have no words, so they are neither found nor find anything.  Repeated
    documents are ranked one by one; repeated queries are one query.

    All queries are compared with all documents.  Tasks hold the queries' texts
    up to about `query_bytes`; more queries are dealt out to several passes.
    """
    asked = items.select("item_id", "text").where("text is not null")
    passes = max(1, -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes))
    found = None
    for number in range(passes):
        some = asked if passes == 1 else asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
        best = search_pass(docs, Queries.of(some.toArrow()), items.schema["item_id"].dataType.simpleString(), k, id_col, text_col)
        found = best if found is None else found.unionByName(best)
    return found


def search_pass(docs: DataFrame, some: Queries, item_kind: str, k: int, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    queries = spark.sparkContext.broadcast(some)
    counted = stored(count_words(docs, queries, id_col, text_col), "words")
    documents, total = counted.agg(F.count("*"), F.sum("length")).first()
    weights = spark.sparkContext.broadcast(word_weights(counted, len(some.vocabulary), documents))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = queries.value
        edges = np.searchsorted(own.items, np.arange(0, len(own.ids) + TILE_ITEMS, TILE_ITEMS))
        blocks = [slice(a, b) for a, b in zip(edges, edges[1:]) if a < b]
        best, least = None, np.zeros(len(own.ids), np.int64)
        for batch in batches:
            batch = batch.sort_by([("doc_id", "ascending")])  # nulls last
            for at in range(0, batch.num_rows, TILE_DOCS):
                tile = batch.slice(at, TILE_DOCS)
                count = tile.num_rows
                # Python's whole numbers can't overflow here.
                damping = np.array([10 + 90 * n * documents // total for n in tile.column("length").to_pylist()], np.int64)
                rows = np.repeat(np.arange(count), tile.column("words").value_lengths().to_numpy())
                words, often = tile.column("words").flatten().to_numpy(), tile.column("counts").flatten().to_numpy()
                impacts = 1_000_000_000 * often // (1000 * often + 8 * damping[rows])
                new = []
                for block in blocks:
                    first = own.items[block.start]
                    scores = tile_scores(own, weights.value, block, words, rows, impacts, count)
                    item, doc = np.nonzero(best_in_tile(scores, k, least[first : first + len(scores)]))
                    new.append((item + first, doc, scores[item, doc]))
                if not new:
                    continue
                item, doc, score = (np.concatenate(x) for x in zip(*new))
                table = pa.table({"item": item, "doc_id": tile.column("doc_id").take(pa.array(doc)), "score": score})
                table = table if best is None else pa.concat_tables([best, table])
                table = table.sort_by([("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
                item = table.column("item").to_numpy()
                place = np.arange(len(item)) - np.searchsorted(item, item)
                last = place == k - 1
                least[item[last]] = table.column("score").to_numpy()[last]
                best = table.filter(pa.array(place < k)).combine_chunks()
        if best is not None:
            table = pa.table([own.ids.take(best.column("item").combine_chunks()), best.column("doc_id"), best.column("score")], ["item_id", "doc_id", "score"])
            yield from table.to_batches()

    kind = docs.schema[id_col].dataType.simpleString()
    best = counted.mapInArrow(run, f"item_id {item_kind}, doc_id {kind}, score long").withColumn("_some", F.spark_partition_id() % 64)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # Tasks' results meet in two steps, so that no query's last step grows with the number of tasks.
    for groups in (["item_id", "_some"], ["item_id"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")
