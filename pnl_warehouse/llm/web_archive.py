"""WARC files of web pages, with a two-level capture index.

Each page is one gzip member, so a record can be read by its place and length
alone.  Pages with equal payloads are stored once: the others are revisit
records that name the first.

The index lists all captures by reversed-host URL key (``org,example,www)/path``)
in compressed blocks, and a sparse directory names each block's first key.  A
lookup bisects the directory, reads the few blocks that can hold the key, and
then only the records it asked for.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import file_system, new_folder, stored, write_file

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """A URL with its host reversed, without scheme, www and fragment, so that a site's pages sort together."""
    url = re.sub(r"[\x00-\x20\x7f]", "", url or "")
    try:
        parts = urlsplit(url if "//" in url else f"//{url}")
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:  # not a URL: such captures sort by their text
        return url.lower()
    port = f":{port}" if port and port not in (80, 443) else ""
    return ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One WARC record as a gzip member: a response, or a revisit if `refers_to` names a page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}", f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"] if revisit else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", "",
    ]
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + pack.flush()


def parse_record(member: bytes) -> dict:
    """Headers of a record read from an archive, its payload (None for revisits) and the full payload's size."""
    data = zlib.decompress(member, 31)
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    whole = headers["WARC-Type"] == "response"
    if whole and base64.b32encode(hashlib.sha1(payload).digest()).decode() != headers["WARC-Payload-Digest"][5:]:
        raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
    return headers | {"payload": payload if whole else None, "payload_bytes": size}


def first_captures(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """`pages` (page_id, url, html) with the digest of their payload and, for revisits, the page it refers to.

    Of equal payloads of at least `least_bytes` the one with the smallest page_id
    is stored.  Digests are compared apart from the pages, which then meet their
    outcome by page_id, so a payload that very many pages share is no hot key for them.
    """
    html = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size")).distinct()
    groups = digests.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = digests.join(groups, "digest").where("first < page_id").select(F.col("page_id").alias("_again"), F.col("digest").alias("_same"), "first")
    same = (F.col("page_id") == F.col("_again")) & (F.col("digest") == F.col("_same"))
    return pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest")).join(again, same, "left").select(
        "page_id", "url", "html", "digest", F.col("first").alias("refers_to")
    )


def write_archive(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0, file_bytes: int = 64_000_000) -> DataFrame:
    """Write a record for every row of `pages`; returns the captures: key, page_id, folder, file, offset, length.

    Null html counts as empty, a null url has the empty key.  Pages without
    page_id are never referred to.  Repeated rows are all written.
    """
    folder = folder or new_folder(pages.sparkSession, "warc")
    kind = pages.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, rows, files, task = [], [], 0, TaskContext.get().partitionId()

        def flush() -> pa.RecordBatch:
            nonlocal files, data, rows
            name = write_file(folder, f"pages-{task:05d}-{files:04d}.warc.gz", b"".join(data))
            columns = list(zip(*rows))
            arrays = [pa.array(columns[0]), pa.array(columns[1], own), pa.array([folder] * len(rows)), pa.array([name] * len(rows)), *(pa.array(c, pa.int64()) for c in columns[2:])]
            files, data, rows = files + 1, [], []
            return pa.RecordBatch.from_arrays(arrays, ["key", "page_id", "folder", "file", "offset", "length"])

        at, own = 0, None
        for batch in batches:
            own = batch.column(0).type
            for page, url, html, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
                member = record(page, url, html.encode("utf-8", "surrogatepass"), base64.b32encode(bytes.fromhex(digest)).decode(), first, date)
                rows.append((url_key(url), page, at, len(member)))
                data.append(member)
                at += len(member)
                if at >= file_bytes:
                    yield flush()
                    at = 0
        if rows:
            yield flush()

    made = first_captures(pages, least_bytes).mapInArrow(run, f"key string, page_id {kind}, folder string, file string, offset long, length long")
    return stored(made, "captures")


def write_index(captures: DataFrame, folder: str | None = None, block_lines: int = 1000) -> DataFrame:
    """Write the captures in key order as compressed blocks; returns the directory: first_key, last_key, folder, file, offset, length."""
    folder = folder or new_folder(captures.sparkSession, "capture-index")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, rows, at, lines = [], [], 0, []

        def close() -> None:
            nonlocal at, lines
            block = zlib.compress("\n".join(json.dumps(x) for x in lines).encode())
            rows.append({"first_key": lines[0][0], "last_key": lines[-1][0], "folder": folder, "offset": at, "length": len(block)})
            blocks.append(block)
            at, lines = at + len(block), []

        for batch in batches:
            for line in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append(line)
                if len(lines) == block_lines:
                    close()
        if lines:
            close()
        if rows:
            name = write_file(folder, f"index-{TaskContext.get().partitionId():05d}", b"".join(blocks))
            yield pa.RecordBatch.from_pylist([r | {"file": name} for r in rows], DIRECTORY)

    order = ["key", "file", "offset"]
    lines = captures.select("key", "folder", "file", "offset", "length").repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(lines.mapInArrow(run, "first_key string, last_key string, folder string, file string, offset long, length long"), "directory")


DIRECTORY = pa.schema([("first_key", pa.string()), ("last_key", pa.string()), ("folder", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def read_range(folder: str, file: str, offset: int, length: int) -> bytes:
    store, path = file_system(folder)
    with store.open_input_file(f"{path}/{file}") as source:
        source.seek(offset)
        return source.read(length)


def read_block(entry: dict) -> list[list]:
    """The captures of one index block: [key, folder, file, offset, length]."""
    text = zlib.decompress(read_range(entry["folder"], entry["file"], entry["offset"], entry["length"])).decode()
    return [json.loads(line) for line in text.split("\n")]


def look_up(directory: list[dict], url: str) -> list[dict]:
    """All records of a URL, by two binary searches and range reads.

    `directory` has the rows of `write_index` in order of their first key.
    """
    key = url_key(url)
    start = bisect_left(directory, key, key=lambda e: e["last_key"])
    end = bisect_right(directory, key, key=lambda e: e["first_key"])
    found = []
    for entry in directory[start:end]:
        lines = read_block(entry)
        own = lines[bisect_left(lines, key, key=lambda x: x[0]) : bisect_right(lines, key, key=lambda x: x[0])]
        found += [parse_record(read_range(*place)) for _, *place in own]
    return found


def read_archive(directory: DataFrame, id_type: str = "long", batch_bytes: int = 16_000_000) -> DataFrame:
    """Every record that the index lists: page_id, payload_bytes, payload_digest, record_type, refers_to, url, html.

    The index is in order of URLs, the archives in the order they were written.
    So the places of all records are read from the index first and put in the
    archives' order, and then each task reads its part of an archive from front to back.
    """
    page = lambda urn: None if urn is None or urn == "<urn:page:None>" else urn[len("<urn:page:") : -1]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([dict(zip(PLACES.names, line[1:])) for line in read_block(entry)], PLACES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, source, opened = [], 0, None, None
        for batch in batches:
            for folder, file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if opened != (folder, file):
                    store, path = file_system(folder)
                    source, opened = store.open_input_file(f"{path}/{file}"), (folder, file)
                source.seek(offset)
                r = parse_record(source.read(length))
                rows.append({
                    "page_id": page(r["WARC-Record-ID"]), "payload_bytes": r["payload_bytes"], "payload_digest": r["WARC-Payload-Digest"][5:],
                    "record_type": r["WARC-Type"], "refers_to": page(r.get("WARC-Refers-To")), "url": r["WARC-Target-URI"], "html": r["payload"],
                })
                held += len(r["payload"] or b"") + 500
                if held >= batch_bytes:
                    yield pa.RecordBatch.from_pylist(rows, RECORDS)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, RECORDS)

    parts = min(max(1, directory.count()), 10_000)
    order = ["folder", "file", "offset"]
    found = directory.repartition(parts).mapInArrow(places, "folder string, file string, offset long, length long")
    found = found.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    found = found.mapInArrow(run, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, url string, html binary")
    return found.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")}).withColumn("html", F.col("html").cast("string"))


PLACES = pa.schema([("folder", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
RECORDS = pa.schema([
    ("page_id", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.string()), ("url", pa.string()), ("html", pa.binary()),
])
