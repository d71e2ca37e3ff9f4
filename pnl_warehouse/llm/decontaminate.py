"""Benchmark decontamination with one Aho-Corasick automaton.

All runs of `window` words of the test items go into one automaton, and each
document is scanned once.  Words are compared after lower-casing A-Z, with
ASCII punctuation and white space as separators; hits are mapped back to
places in the original text.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

# Byte by byte: letters in lower case, digits and all non-ASCII bytes stay, the rest separates words.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


class Windows:
    """The automaton over all windows of the given items (id, text).

    Each of the items' words stands for one letter, so a window has only as many
    letters as words, and a match ends at the number of its last word.
    """

    def __init__(self, items: list[tuple], window: int = 10):
        self.letters: dict[bytes, str] = {}
        found: dict[str, set[str]] = {}
        for item, text in items:
            line = "".join(map(self.letter, normal_words(text)))
            for at in range(max(1, len(line) - window + 1) if line else 0):
                found.setdefault(line[at : at + window], set()).add(str(item))
        self.automaton = ahocorasick.Automaton()
        for key, names in found.items():
            self.automaton.add_word(key, (len(key), sorted(names)))
        self.empty = not found
        if found:
            self.automaton.make_automaton()

    def letter(self, word: bytes) -> str:
        number = len(self.letters) + 1
        return self.letters.setdefault(word, chr(number if number < 0xD800 else number + 0x800))  # none is half a character

    def scan(self, text: str | None) -> tuple[int, list[list[int]], set[str]]:
        """Number of words, the runs of hit words [first, end), and the items they come from."""
        words = normal_words(text)
        if self.empty or not words:
            return len(words), [], set()
        runs: list[list[int]] = []
        items: set[str] = set()
        known = self.letters.get
        for last, (length, names) in self.automaton.iter("".join([known(w, "\0") for w in words])):
            items.update(names)
            first = last + 1 - length
            while runs and runs[-1][1] >= first:  # matches come by their end; longer ones may reach further back
                first = min(first, runs.pop()[0])
            runs.append([first, last + 1])
        return len(words), runs, items


_built: dict[str, Windows] = {}


def built_windows(name: str, items: list[tuple], window: int) -> Windows:
    """This process's automaton for the items called `name`, kept between tasks; it holds one at a time."""
    if name not in _built:
        _built.clear()
        _built[name] = Windows(items, window)
    return _built[name]


def places(text: str, runs: list[list[int]]) -> list[dict]:
    """Runs of words as places in the original text (code points, end exclusive)."""
    if not runs:
        return []
    raw = text.encode("utf-8", "surrogatepass")
    plain = raw.translate(NORMAL)
    bounds, at = [], 0
    for word in plain.split():
        at = plain.index(word, at)
        bounds.append((at, at + len(word)))
        at += len(word)
    points = lambda upto: len(raw[:upto].decode("utf-8", "surrogatepass"))
    return [{"start": points(bounds[a][0]), "end": points(bounds[b - 1][1])} for a, b in runs]


def item_parts(docs: DataFrame, benchmark: DataFrame, automaton_bytes: int) -> Iterator[tuple[str, Broadcast]]:
    """The items (id, text) in parts of about `automaton_bytes` of text, each with a name and sent to all tasks."""
    tests = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    parts = max(1, -(-(tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // automaton_bytes))
    for number in range(parts):
        part = tests if parts == 1 else tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == number)
        yield uuid.uuid4().hex, docs.sparkSession.sparkContext.broadcast([tuple(r) for r in part.collect()])


RESULT = (
    "n_words long, n_hit long, n_items long, item_ids array<string>, items_sha256 string, contaminated boolean, "
    "hits array<struct<start:int,end:int>>"
)


def outcome(text: str | None, count: int, runs: list[list[int]], items: set[str]) -> dict:
    ids = sorted(items)
    return {
        "n_words": count, "n_hit": sum(b - a for a, b in runs), "n_items": len(ids), "item_ids": ids,
        "items_sha256": hashlib.sha256(",".join(ids).encode()).hexdigest(),
        "contaminated": bool(runs), "hits": places(text, runs),
    }


def united(runs: list[list[int]]) -> list[list[int]]:
    """Runs in order, those that touch or overlap put together."""
    out: list[list[int]] = []
    for first, end in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 10,
    automaton_bytes: int = 2_000_000,
) -> DataFrame:
    """Per document: n_words, n_hit, the items whose windows occur in it, and where.

    A word is hit if it lies in any occurrence of `window` consecutive words of
    an item; an item of fewer words is one window.  Null and empty texts have no
    words, and items without words never match.  One automaton holds items with
    up to about `automaton_bytes` of text, for which a worker needs some hundred
    times as much memory; a larger benchmark takes several passes over the documents.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    parts = list(item_parts(docs, benchmark, automaton_bytes))
    several = len(parts) > 1
    if several:
        source = with_hits(stored(source.withColumn("row", F.monotonically_increasing_id()), "documents"), parts, window)
    name, items = parts[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if several:
                rows = zip(*(c.to_pylist() for c in batch.columns[1:]))
                out = [outcome(t, len(normal_words(t)), united([[r["first"], r["end"]] for r in runs or []]), set(own or [])) for t, runs, own in rows]
            else:
                scan = built_windows(name, items.value, window).scan
                out = [outcome(t, *scan(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *pa.array(out, KIND).flatten()], ["doc_id", *(f.name for f in KIND)])

    return source.mapInArrow(run, f"doc_id {kind}, {RESULT}")


def with_hits(rows: DataFrame, parts: list[tuple[str, Broadcast]], window: int) -> DataFrame:
    """`rows` (doc_id, text, row) as doc_id, text, runs and items, found by one pass for each part."""
    found = None
    for name, items in parts:

        def run(batches: Iterator[pa.RecordBatch], name=name, items=items) -> Iterator[pa.RecordBatch]:
            scan = built_windows(name, items.value, window).scan
            for batch in batches:
                hits = [(row, *scan(text)[1:]) for row, text in zip(*(c.to_pylist() for c in batch.columns))]
                hits = [{"row": row, "runs": [{"first": a, "end": b} for a, b in runs], "items": sorted(own)} for row, runs, own in hits if runs]
                yield pa.RecordBatch.from_pylist(hits, FOUND)

        # Written part by part, so that a task holds one automaton at a time.
        some = stored(rows.select("row", "text").mapInArrow(run, "row long, runs array<struct<first:int,end:int>>, items array<string>"), "hits")
        found = some if found is None else found.unionByName(some)
    found = found.groupBy("row").agg(F.flatten(F.collect_list("runs")).alias("runs"), F.flatten(F.collect_list("items")).alias("items"))
    return rows.join(found, "row", "left").select("doc_id", "text", "runs", "items")


FOUND = pa.schema([
    ("row", pa.int64()), ("runs", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string())),
])
KIND = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()), ("item_ids", pa.list_(pa.string())),
    ("items_sha256", pa.string()), ("contaminated", pa.bool_()),
    ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = 10, automaton_bytes: int = 2_000_000) -> DataFrame:
    """`docs` without the rows whose text holds a window of a test item; each row is judged where it lies.

    Null and empty texts stay.  See `benchmark_hits` for `automaton_bytes`.
    """
    at, parts = docs.columns.index(text_col), list(item_parts(docs, benchmark, automaton_bytes))
    for number, (name, items) in enumerate(parts, 1):

        def run(batches: Iterator[pa.RecordBatch], name=name, items=items) -> Iterator[pa.RecordBatch]:
            scan = built_windows(name, items.value, window).scan
            for batch in batches:
                yield batch.filter(pa.array([not scan(t.as_py())[1] for t in batch.column(at)], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
        if number < len(parts):  # one automaton at a time
            docs = stored(docs, "documents")
    return docs
