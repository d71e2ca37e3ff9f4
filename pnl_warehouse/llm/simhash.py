"""Near-duplicates by SimHash, found by meeting in the middle.

Two fingerprints that differ in at most `radius` bits have a value between
them that is at most half as far from each.  So every distinct fingerprint
emits all variants within half the radius, and equal variants reveal all close
pairs, whichever bits differ.

The variants are grouped by their leading bits.  A fingerprint is sent once to
each group that holds any of its variants, and the variants themselves are
made there, block by block, so the shuffle carries tens of rows per
fingerprint instead of thousands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import component_roots
from .storage import stored

#: Variants held at once while a block is matched.
VARIANTS_AT_ONCE = 4_000_000


def fingerprint(text: str | None, words: int = 4, seed: int = 42) -> int:
    """SimHash of a text's word shingles (unsigned); 0 for a text without words.

    A-Z are lowered, words are runs of anything but ASCII white space, and
    repeated shingles count again.  A text of fewer words is one shingle.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(words, len(tokens)) - 1 :].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], seed) for s, e in zip(starts, stops)])
    return majority(np.frombuffer(hashes, np.uint8).reshape(-1, 8))


def majority(hashes: np.ndarray) -> int:
    """The 64 bits that are set in over half the rows of 8 bytes."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        counts += np.unpackbits(hashes[at : at + 65_536], axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """(doc_id, text_key, fingerprint as a signed long) for every row of `docs`; text_key tells texts apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(values.view(np.int64))], ["doc_id", "text_key", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"doc_id {kind}, text_key long, fingerprint long")


@cache
def flips(bits: int, most: int) -> np.ndarray:
    """All values of `bits` bits with at most `most` of them set."""
    return np.array([sum(1 << i for i in c) for k in range(most + 1) for c in combinations(range(bits), k)], np.uint64)


def close_links(values: np.ndarray, spent: np.ndarray, bits: int, half: int, radius: int) -> np.ndarray:
    """Links between the fingerprints of one block that have a variant of it in common.

    `values` are whole fingerprints, `spent` the flips it took to bring each one
    into the block, `bits` the length of the rest.  Returns one link to a common
    root for each fingerprint that has a partner (pairs of indexes): this keeps
    every connection, and a block of close copies stays linear.

    With an odd `radius`, two fingerprints may both be `half` flips from a
    variant and too far apart.  One that is nearer to it is close to all others
    that have the variant, and every close pair has a variant with such a one.
    """
    spare = 2 * half - radius  # flips by which the nearer one must be nearer: 0 or 1
    pairs = [np.empty((0, 2), np.int64)]

    def match(owner: np.ndarray, low: np.ndarray, left: np.ndarray, bits: int) -> None:
        counts = np.array([len(flips(bits, k)) for k in range(half + 1)])
        if counts[left].sum() > VARIANTS_AT_ONCE and bits:
            top = (low >> np.uint64(bits - 1)).astype(np.int64)  # halve the block by its next bit
            for side in (0, 1):
                rest = left - (top != side)
                ok = rest >= 0
                match(owner[ok], low[ok] & np.uint64((1 << (bits - 1)) - 1), rest[ok], bits - 1)
            return
        near, others = [], []
        for k in range(half + 1):
            of = left == k
            first = counts[k - spare] if k >= spare else 0  # flips are in order of their number of bits
            for part, some in ((near, flips(bits, k)[:first]), (others, flips(bits, k)[first:])):
                part.append(((low[of, None] ^ some).ravel(), np.repeat(owner[of], len(some))))
        variants, owners = (np.concatenate(x) for x in zip(*near, *others))
        order = np.argsort(variants, kind="stable")
        variants = variants[order]
        same = np.flatnonzero(variants[1:] == variants[:-1])
        if len(same):
            # The first owner of each variant, which is a near one if there is any.
            starts = np.where(np.diff(same, prepend=-2) > 1, np.arange(len(same)), 0)
            first = order[same[np.maximum.accumulate(starts)]]
            ok = first < sum(len(v) for v, _ in near)
            pairs.append(np.unique(np.stack([owners[first], owners[order[same + 1]]], 1)[ok], axis=0))

    low = values & np.uint64((1 << bits) - 1)
    match(np.arange(len(values)), low, half - spent, bits)
    links = np.concatenate(pairs)
    root = np.arange(len(values))
    while True:
        a, b = root[links[:, 0]], root[links[:, 1]]
        apart = a != b
        if not apart.any():
            break
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root = root[root]
    joined = np.flatnonzero(root != np.arange(len(root)))
    return np.stack([joined, root[joined]], 1)


def close_fingerprints(distinct: DataFrame, count: int, radius: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `radius` bits of each other.

    `distinct` has each value once in column fingerprint, `count` is their number.
    """
    half = radius // 2 + radius % 2
    lead = min(40, max(4, count.bit_length() - 8))  # a few hundred fingerprints to a block
    bits = 64 - lead
    masks = [int(m) for m in flips(lead, half)]
    sent = distinct.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<bigint>")).alias("_flip")
    ).select(
        F.shiftrightunsigned("fingerprint", bits).bitwiseXOR(F.col("_flip")).alias("block"),
        F.bit_count("_flip").cast("int").alias("spent"),
        "fingerprint",
    )

    def run(block: pa.Table) -> pa.Table:
        values = block.column("fingerprint").to_numpy().view(np.uint64)
        links = close_links(values, block.column("spent").to_numpy().astype(np.int64), bits, half, radius)
        return pa.table({"a": values[links[:, 0]].view(np.int64), "b": values[links[:, 1]].view(np.int64)})

    return sent.groupBy("block").applyInArrow(run, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, radius: int = 4
) -> DataFrame:
    """One row per row of `docs`: doc_id, fingerprint (16 hex digits), component_id, text_key (a hash of the text).

    Documents are linked when their fingerprints differ in at most `radius`
    bits; component_id is the smallest identifier reachable over such links.
    Null and empty texts have fingerprint zero and are linked like any other.
    Rows without identifier take part, but never name a component unless all of
    its rows lack one.  An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    roots = component_roots(close_fingerprints(distinct.select("fingerprint"), distinct.count(), radius))
    members = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    named = members.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = members.join(named, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_key"
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, radius: int = 4) -> DataFrame:
    """`docs` with one document of each group of near-duplicates: the one with the smallest identifier.

    Rows that share that identifier within the group stay together, and so do
    the rows of a group in which none has an identifier.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, words, radius)
    dropped = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_dropped"), F.col("text_key").alias("_text"))
    same = F.col(f"_kept.{id_col}").eqNullSafe(F.col("_gone._dropped")) & (F.xxhash64(f"_kept.{text_col}") == F.col("_gone._text"))
    return docs.alias("_kept").join(dropped.alias("_gone"), same, "left_anti")
