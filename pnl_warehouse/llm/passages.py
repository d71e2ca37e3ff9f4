"""Removal of long passages that an earlier document has too, on a compacted de Bruijn graph.

Every window of `window` words has an anchor: the run of `gram` words in it with
the smallest hash.  Equal windows have equal anchors, so anchors are the nodes of
a de Bruijn graph of the corpus, and the words between neighbouring anchors are
its edges.  The graph is compacted:

* A node that only one document has is in no repeated window.
* A node whose edges are the same everywhere lies on a nonbranching path.  Such
  paths are put together from the nodes' first places in the corpus; all of a
  path's windows occur in exactly the same documents, so one row settles them.
* Only windows at branches, where passages begin, end or differ, remain.  Their
  hashes are compared one by one.

The source coordinates of each document's nodes then say which of its windows an
earlier document has, to the word.

Texts are compared by hashes of their words, never letter by letter.  These hashes
depend on a secret that every run draws anew, and different short words never
share one.  So nobody can write a text whose words are taken for others.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .text import WORD_BASE, Words, hash_words, mix, range_hashes, text_blocks

PLACE = np.uint64((1 << 28) - 1)  # low bits of a sliding minimum that hold its place


def secret_words(data: np.ndarray, offsets: np.ndarray, secret: int) -> Words:
    """Words of the block's texts with 64-bit hashes that depend on `secret`.

    Words of up to 7 bytes are their own number, shuffled; longer ones get a
    keyed cryptographic digest.
    """
    words = hash_words(data, offsets)
    sizes = words.ends - words.starts
    numbers = sizes.astype(np.uint64) << np.uint64(56)
    for place in range(min(7, int(sizes.max(initial=0)))):
        some = np.flatnonzero(sizes > place)
        numbers[some] |= data[words.starts[some] + place].astype(np.uint64) << np.uint64(8 * place)
    hashes = mix(numbers ^ np.uint64(secret))
    raw, key, known = data.tobytes(), secret.to_bytes(8, "little"), {}
    long = np.flatnonzero(sizes > 7)
    digests = []
    for start, end in zip(words.starts[long].tolist(), words.ends[long].tolist()):
        word = raw[start:end]
        digest = known.get(word)
        if digest is None:
            digest = known[word] = hashlib.blake2b(word, digest_size=8, key=key).digest()
        digests.append(digest)
    hashes[long] = np.frombuffer(b"".join(digests), np.uint64)
    return words._replace(hashes=hashes)


def window_anchors(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows within one text, each one's anchor, and the hash of every `gram` words of the block."""
    n = len(words.hashes)
    if n < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(n - gram + 1)
    grams = range_hashes(words.hashes, WORD_BASE, at, at + gram)
    least = (grams & ~PLACE) | at.astype(np.uint64)  # of equal ones the first counts
    reach, width = 1, window - gram + 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    ends = np.repeat(words.first[1:], np.diff(words.first))
    starts = np.flatnonzero(np.arange(n - window + 1) + window <= ends[: n - window + 1])
    return starts, (least[starts] & PLACE).astype(np.int64), grams


NODES = pa.schema([
    ("number", pa.int32()), ("place", pa.int32()), ("node", pa.int64()), ("context", pa.int64()), ("before", pa.int32()), ("after", pa.int32()),
])


def graph_nodes(texts: pa.Array, window: int, gram: int, secret: int) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """For blocks of texts: each anchor's text, and the anchors as NODES.

    `context` stands for the words from the anchor before (or the text's start)
    to the end of the next one (or of the text); `before` and `after` are how far
    these reach from `place`.
    """
    for row, data, offsets in text_blocks(texts):
        words = secret_words(data, offsets, secret)
        _, anchors, grams = window_anchors(words, window, gram)
        places = np.unique(anchors)
        if not len(places):
            continue
        text = np.searchsorted(words.first, places, "right") - 1
        begin, end = words.first[text], words.first[text + 1]
        head = np.concatenate([[True], text[1:] != text[:-1]])
        tail = np.concatenate([text[1:] != text[:-1], [True]])
        from_ = np.where(head, begin, np.concatenate([[0], places[:-1]]))
        to = np.where(tail, end, np.concatenate([places[1:] + gram, [0]]))
        context = range_hashes(words.hashes, WORD_BASE, from_, to)
        context = mix(context + (places - from_).astype(np.uint64) * np.uint64(4) + head.astype(np.uint64) * np.uint64(2) + tail.astype(np.uint64))
        first_of_text = np.maximum.accumulate(np.where(head, np.arange(len(places)), 0))
        columns = [np.arange(len(places)) - first_of_text, places - begin, grams[places].view(np.int64), context.view(np.int64), places - from_, to - places]
        yield row + text, pa.table([pa.array(c, f.type) for c, f in zip(columns, NODES)], schema=NODES)


def cover(starts: np.ndarray, window: int, count: int) -> np.ndarray:
    """Which of `count` words lie in a window that begins at one of `starts`."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, starts, 1)
    np.subtract.at(change, starts + window, 1)
    return np.cumsum(change[:-1]) > 0


def outcome(text: str | None, starts: np.ndarray, window: int, keep_text: bool) -> dict:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    gone = cover(starts, window, len(words))
    kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).reshape(-1, 2)
    return {
        "n_words": len(words), "n_removed": int(gone.sum()), "removed": [{"start": int(a), "end": int(b)} for a, b in edges],
        "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept_text": kept.decode("utf-8", "surrogatepass") if keep_text else None,
    }


OUTCOME = "n_words long, n_removed long, removed array<struct<start:int,end:int>>, kept_sha256 string, kept_text string"
OUTCOME_TYPE = pa.struct([
    ("n_words", pa.int64()), ("n_removed", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("kept_sha256", pa.string()), ("kept_text", pa.string()),
])
OPEN_TYPE = pa.struct([("settled", pa.list_(pa.int32())), ("starts", pa.list_(pa.int32())), ("hashes", pa.list_(pa.int64())), ("text", pa.string())])


def compact_paths(nodes: DataFrame) -> DataFrame:
    """Repeated nodes: node, earliest (document), and for those on nonbranching paths how far the path reaches.

    `nodes` has a row for each place of each node.  Steady nodes that follow each
    other in the document where they come first belong to one path.
    """
    first = F.struct("doc_id", "_text", "number", "place", "before", "after")
    repeated = (
        nodes.groupBy("node")
        .agg(F.min(first).alias("first"), F.max("doc_id").alias("latest"), (F.min("context") == F.max("context")).alias("steady"))
        .where("first.doc_id < latest")
        .select("node", "steady", "first.*")
    )
    source = Window.partitionBy("doc_id", "_text", "steady").orderBy("number")
    path = Window.partitionBy("doc_id", "_text", "steady", "path")
    new = F.coalesce(F.col("number") - F.lag("number").over(source) != 1, F.lit(True))
    return (
        repeated.withColumn("new", new.cast("int"))
        .withColumn("path", F.sum("new").over(source))
        .withColumn("left", F.col("place") - F.min(F.col("place") - F.col("before")).over(path))
        .withColumn("right", F.max(F.col("place") + F.col("after")).over(path) - F.col("place"))
        .select("node", F.col("doc_id").alias("earliest"), "steady", "left", "right")
    )


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, gram: int = 10, keep_text: bool = False) -> DataFrame:
    """Per row of `docs`: doc_id, n_words, n_removed, removed (runs of words), kept_sha256, kept_text.

    A word is removed if it lies in `window` consecutive words that also start in
    a document with a smaller identifier, judged on the input.  Words are runs of
    anything but ASCII white space.  The kept words are joined by one space;
    their text is returned only with `keep_text`.  Null and empty texts have no
    words.  Documents without identifier keep all words and remove none; rows
    with the same identifier don't remove each other's words.
    """
    kind, secret = docs.schema[id_col].dataType.simpleString(), secrets.randbits(64)
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("_text"), text.alias("text"))

    def make_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owners, found in graph_nodes(batch.column(2), window, gram, secret):
                owners = pa.array(owners)
                table = pa.table([batch.column(0).take(owners), batch.column(1).take(owners), *found.columns], ["doc_id", "_text", *NODES.names])
                yield from table.to_batches()

    named = source.where("doc_id is not null")
    nodes = named.mapInArrow(make_nodes, f"doc_id {kind}, _text long, number int, place int, node long, context long, before int, after int")
    nodes = stored(nodes, "nodes")
    marks = (
        nodes.select("doc_id", "_text", "node", "place")
        .join(compact_paths(nodes), "node")
        .groupBy("doc_id", "_text")
        .agg(F.collect_list(F.struct("place", (F.col("earliest") < F.col("doc_id")).alias("earlier"), "steady", "left", "right")).alias("marks"))
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, pending, all_marks = [], [], batch.column(3)
            counts = np.nan_to_num(all_marks.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).astype(np.int64)
            texts = batch.column(2)
            for row, data, offsets in text_blocks(texts):
                rows = len(offsets) - 1
                words = secret_words(data, offsets, secret)
                starts, anchors, _ = window_anchors(words, window, gram)
                marked = all_marks.slice(row, rows).flatten()
                get = lambda name: marked.field(name).to_numpy(zero_copy_only=False)
                at = np.repeat(words.first[:-1], counts[row : row + rows]) + get("place")
                state = np.zeros(len(words.hashes), np.int8)  # 1: at a branch, 2: on a path, 3: on a path of an earlier document
                state[at] = np.where(get("steady"), 2 + get("earlier").astype(np.int8), 1)
                left, right = np.zeros((2, len(words.hashes)), np.int32)
                left[at], right[at] = get("left"), get("right")
                kind_ = state[anchors]
                inside = (kind_ > 1) & (starts >= anchors - left[anchors]) & (starts + window <= anchors + right[anchors])
                gone, ask = starts[inside & (kind_ == 3)], starts[(kind_ > 0) & ~inside]
                hashes = range_hashes(words.hashes, WORD_BASE, ask, ask + window).view(np.int64)
                gone_at, ask_at = np.searchsorted(gone, words.first), np.searchsorted(ask, words.first)
                for d in range(rows):
                    begin, settled = words.first[d], gone[gone_at[d] : gone_at[d + 1]] - words.first[d]
                    own = slice(ask_at[d], ask_at[d + 1])
                    value = texts[row + d].as_py()
                    if own.start == own.stop:
                        done.append(outcome(value, settled, window, keep_text))
                        pending.append(None)
                    else:
                        done.append(None)
                        pending.append({"settled": settled, "starts": ask[own] - begin, "hashes": hashes[own], "text": value})
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(done, OUTCOME_TYPE), pa.array(pending, OPEN_TYPE)], ["doc_id", "_text", "done", "open"])

    judged = source.join(marks, ["doc_id", "_text"], "left").mapInArrow(
        judge,
        f"doc_id {kind}, _text long, done struct<{OUTCOME}>, open struct<settled:array<int>,starts:array<int>,hashes:array<bigint>,text:string>",
    )
    judged = stored(judged, "judged")
    # The windows at branches: which documents have each of them?
    asked = judged.where("open is not null").select("doc_id", "_text", F.explode(F.arrays_zip("open.starts", "open.hashes")).alias("w"))
    asked = asked.select("doc_id", "_text", F.col("w.starts").alias("start"), F.col("w.hashes").alias("hash"))
    shared = asked.groupBy("hash").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest")
    hits = asked.join(shared, "hash").where("earliest < doc_id").groupBy("doc_id", "_text").agg(F.collect_list("start").alias("hits"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            none = np.zeros(0, np.int64)
            out = [
                outcome(t.as_py(), np.concatenate([none, s.as_py() or none, h.as_py() or none]).astype(np.int64), window, keep_text)
                for t, s, h in zip(*batch.columns[1:])
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *pa.array(out, OUTCOME_TYPE).flatten()], ["doc_id", *(f.name for f in OUTCOME_TYPE)])

    rest = judged.where("open is not null").select("doc_id", "_text", "open.text", "open.settled").join(hits, ["doc_id", "_text"], "left")
    rest = rest.select("doc_id", "text", "settled", "hits").mapInArrow(finish, f"doc_id {kind}, {OUTCOME}")
    return judged.where("done is not null").select("doc_id", "done.*").unionByName(rest)

