"""Token ids of a corpus as binary files, with Elias-Fano coded document boundaries.

A file holds the ids of consecutive documents one after another, two bytes each
if the vocabulary allows, and then the boundaries between them:

    magic, id width, number of ids | ids | boundaries | identifiers (Arrow) | length of the last two

Documents are in ascending order of their identifiers, within a file and over
all of them.  The archive is the table of its files, which also says how many
ids come before each.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .elias_fano import EliasFano
from .storage import file_system, new_folder, stored, write_file
from .tokens import encoder

MAGIC = b"TOKS"
HEAD, FOOT = struct.Struct("<4sIQ"), struct.Struct("<QQ")


def pack_file(ids: np.ndarray, ends: np.ndarray, names: pa.Array) -> bytes:
    """One file: `ids` of all its documents, where each document ends in them, and their identifiers."""
    bounds = EliasFano.encode(np.concatenate([[0], ends]))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pa.schema([("doc_id", names.type)])) as out:
        out.write_batch(pa.record_batch([names], ["doc_id"]))
    named = sink.getvalue().to_pybytes()
    return HEAD.pack(MAGIC, ids.dtype.itemsize, len(ids)) + ids.tobytes() + bounds + named + FOOT.pack(len(bounds), len(named))


class TokenFile:
    """An opened file; `document(i)` reads the ids of one document, wherever it lies."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        magic, width, self.count = HEAD.unpack(source.read(HEAD.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.kind = np.dtype(f"<u{width}")
        source.seek(source.size() - FOOT.size)
        bounds, named = FOOT.unpack(source.read(FOOT.size))
        source.seek(HEAD.size + self.count * width)
        tail = source.read(bounds + named)
        self.bounds = EliasFano(tail[:bounds])
        self.names = pa.ipc.open_stream(tail[bounds:]).read_all().column(0).combine_chunks()

    def read(self, start: int, end: int) -> np.ndarray:
        self.source.seek(HEAD.size + start * self.kind.itemsize)
        return np.frombuffer(self.source.read((end - start) * self.kind.itemsize), self.kind)

    def document(self, i: int) -> np.ndarray:
        return self.read(self.bounds.select(i), self.bounds.select(i + 1))


def write_tokens(
    docs: DataFrame, vocabulary: str, folder: str | None = None, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text",
    ids_in_file: int = 8_000_000, special_as_text: bool = False,
) -> DataFrame:
    """Write the ids of every document, and `end_id` after each; returns the archive (one row per file).

    Files go to `folder`, or to a new one in the cluster's shared folder.  Null
    texts count as empty.  Rows without identifier come first; repeated
    identifiers stay next to each other.  An empty table makes no files.  See
    `tokens.encoder` for `special_as_text`.
    """
    folder = folder or new_folder(docs.sparkSession, "tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, task = encoder(vocabulary, special_as_text), TaskContext.get().partitionId()
        small = max(table.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16
        parts, sizes, names, files, held = [], [], [], 0, 0

        def flush() -> pa.RecordBatch:
            nonlocal files, held
            own = pa.concat_arrays(names)
            data = pack_file(np.concatenate(parts), np.cumsum(sizes), own)
            row = {"task": task, "number": files, "file": write_file(folder, f"{task:05d}-{files:04d}", data), "documents": len(own), "ids": sum(sizes)}
            files, held = files + 1, 0
            for x in (parts, sizes, names):
                x.clear()
            return pa.RecordBatch.from_pylist([row], ARCHIVE)

        for batch in batches:
            begun = 0
            for k, text in enumerate(batch.column(1)):
                ids = np.frombuffer(table.encode(text.as_py(), end_id), "<u4")
                parts.append(ids.astype("<u2") if small else ids)
                sizes.append(len(ids))
                held += len(ids)
                if held >= ids_in_file:
                    names.append(batch.column(0).slice(begun, k + 1 - begun))
                    begun = k + 1
                    yield flush()
            names.append(batch.column(0).slice(begun))
        if sizes:
            yield flush()

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    written = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, "task int, number int, file string, documents long, ids long")
    files = stored(written, "token-files")
    # One row per file of millions of ids: small, however large the corpus.
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("before", F.coalesce(F.sum("ids").over(before), F.lit(0))).withColumn("folder", F.lit(folder))


ARCHIVE = pa.schema([("task", pa.int32()), ("number", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())])


def read_tokens(archive: DataFrame, id_type: str = "long") -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The checksum is over the ids as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = file_system(row["folder"])
                with store.open_input_file(f"{path}/{row['file']}") as source:
                    file = TokenFile(source)
                    bounds = file.bounds.all()
                    ids = memoryview(file.read(0, file.count).astype("<u4")).cast("B")
                    sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [file.names, pa.array(bounds[:-1] + row["before"]), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    spread = archive.select("folder", "file", "before").repartition(max(1, archive.count()))
    return spread.mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
