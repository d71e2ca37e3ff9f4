"""Packing of documents into training sequences by fitted length patterns.

Only the histogram of piece lengths matters for a packing, and it has as many
entries as a sequence has tokens.  Patterns of two or three lengths that fill a
sequence exactly are enumerated, non-negative least squares fits how often each
is used, the counts are rounded down, and what is left of the histogram is
packed best-fit.  The result is a short table that says where the n-th piece of
each length goes; the pieces, numbered per length in the tasks that made them,
look their places up there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .tokens import encoder

Pattern = tuple[tuple[int, ...], int]  # lengths in one sequence, number of such sequences


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole if it fits, else full ones after a first that may be shorter."""
    if total <= capacity:
        return [(0, total)]
    rest = total % capacity
    return [(0, rest)] * bool(rest) + [(at, capacity) for at in range(rest, total, capacity)]


def full_patterns(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of three lengths that add up to `capacity`, of lengths that occur; 0 stands for none."""
    found = []
    for a in np.flatnonzero(counts)[::-1]:
        b = np.arange((capacity - a + 1) // 2, min(a, capacity - a) + 1)
        c = capacity - a - b
        ok = (b > 0) & (counts[b] > 0) & ((c == 0) | (counts[c] > 0))
        found.append(np.stack([np.full(ok.sum(), a), b[ok], c[ok]], 1))
    return np.concatenate([np.zeros((0, 3), np.int64), *found])


def fitted_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 1500) -> np.ndarray:
    """Non-negative least squares: repeats x >= 0 that bring the patterns' lengths closest to `counts`.

    Each step moves the one repeat that lowers the squared error most, which
    keeps the solution to few patterns with large repeats.
    """
    repeats = np.zeros(len(patterns))
    if not len(patterns):
        return repeats
    used = patterns > 0
    same = (patterns[:, 0] == patterns[:, 1]) * 2 + ((patterns[:, 1] == patterns[:, 2]) & used[:, 2]) * 2
    norms = used.sum(1) + same + 2.0 * ((patterns[:, 0] == patterns[:, 2]) & used[:, 2])
    rest = counts.astype(float)
    rest[0] = 0
    for _ in range(steps):
        move = np.maximum(rest[patterns].sum(1) / norms, -repeats)
        best = int(np.argmax(np.abs(move) * np.sqrt(norms)))
        if abs(move[best]) < 0.5:
            break
        repeats[best] += move[best]
        np.subtract.at(rest, patterns[best], move[best])
        rest[0] = 0
    return repeats


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Best-fit decreasing over a histogram: equal sequences are filled together."""
    open_: dict[int, list[Pattern]] = {}  # by free space
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            free = min((f for f in open_ if f >= length), default=None)
            lengths, many = open_[free].pop() if free is not None else ((), left)
            if free is not None and not open_[free]:
                del open_[free]
            free = capacity if free is None else free
            each = min(free // length, left)  # as many as fit, in as many sequences as can be filled so
            filled = min(many, left // each)
            open_.setdefault(free - each * length, []).append((lengths + (length,) * each, filled))
            left -= filled * each
            if lengths and many > filled:
                open_.setdefault(free, []).append((lengths, many - filled))
    return [p for group in open_.values() for p in group]


def plan_packing(counts: np.ndarray, capacity: int, shares: tuple[float, ...] = (1.0, 0.9, 0.75, 0.5, 0.25, 0.1, 0.02)) -> list[Pattern]:
    """Patterns and repeats that use up `counts` (number of pieces by length, 0 to `capacity`).

    Exact patterns may take short pieces that long ones need as fillers, so
    several shares of the fitted repeats are tried, and the plan with the
    fewest sequences counts.
    """
    full = [((capacity,), int(counts[capacity]))] if counts[capacity] else []
    counts = counts.copy()
    counts[capacity] = counts[0] = 0
    patterns = full_patterns(counts, capacity)
    repeats = fitted_repeats(patterns, counts)
    used = np.flatnonzero(repeats > 0)
    plans = []
    for share in shares:
        rest, plan = counts.copy(), []
        for k in used[np.argsort(-patterns[used, 0], kind="stable")]:
            lengths = tuple(int(x) for x in patterns[k] if x)
            many = min(int(share * repeats[k]), *(rest[x] // lengths.count(x) for x in lengths))
            if many > 0:
                np.subtract.at(rest, list(lengths), many)
                plan.append((lengths, int(many)))
        plans.append(plan + best_fit(rest, capacity))
    return full + min(plans, key=lambda plan: sum(many for _, many in plan))


def places(plan: list[Pattern]) -> pd.DataFrame:
    """For each length, which of its pieces (from_rank to to_rank) go to which sequences, and where in them."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, many in plan:
        at = 0
        for length in lengths:
            rank = taken.get(length, 0)
            rows.append((length, rank, rank + many, sequence - rank, at))
            taken[length] = rank + many
            at += length
        sequence += many
    return pd.DataFrame(rows, columns=["length", "from_rank", "to_rank", "shift", "offset"]).astype("int64")


PIECES = pa.schema([
    ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("_task", pa.int32()), ("_rank", pa.int64()),
])


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", special_as_text: bool = False
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    `vocabulary` is the path of a byte-level BPE file that every worker can
    read; see `tokens.encoder` for `special_as_text`.  Each document is its ids and `end_id`; only longer ones than
    `capacity` are cut.  A null or empty text is just `end_id`.  Rows are packed
    one by one, so repeated rows and identifiers keep their own places.  An
    empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(vocabulary, special_as_text).encode, TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            owners, rows = [], []
            for k, text in enumerate(batch.column(1)):
                ids = memoryview(encode(text.as_py(), end_id))
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    owners.append(k)
                    rows.append((piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), task, seen[length]))
                    seen[length] += 1
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)] if rows else [pa.array([], f.type) for f in PIECES]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners, pa.int64())), *columns], ["doc_id", *PIECES.names])

    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pieces = stored(
        source.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, _task int, _rank long"), "pieces"
    )
    # At most one row per task and length, and as many in all as a sequence has tokens.
    by_task = pieces.groupBy("length", "_task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    table = places(plan_packing(counts, capacity))
    table = docs.sparkSession.createDataFrame(table, "length long, from_rank long, to_rank long, shift long, offset long")
    rank = F.col("_before") + F.col("_rank")
    return (
        pieces.join(by_task.drop("n"), ["length", "_task"])
        .withColumn("_place", rank)
        .join(F.broadcast(table), "length")
        .where("_place >= from_rank and _place < to_rank")
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("_place") + F.col("shift")).alias("sequence_id"), "offset")
    )
