import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
from corpus import docs_frame, odd_texts, prose
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pnl_warehouse.llm import hilbert, packing, token_archive, tokens, web_archive
from pnl_warehouse.llm.elias_fano import EliasFano

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")


TOKENIZERS = {as_text: Tokenizer.from_file(VOCABULARY) for as_text in (False, True)}
TOKENIZERS[True].encode_special_tokens = True


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from([*" \n\t'saé日.1² <|>"]), st.characters(exclude_categories=["Cs"])), max_size=40), st.sampled_from(["", "<|endoftext|>", " <|endoftext|> x"]))
def test_ids_equal_the_tokenizers(text, mark):
    for as_text, tokenizer in TOKENIZERS.items():
        ids = np.frombuffer(ENCODERS[as_text].encode(text + mark + text, 2), "<u4").tolist()
        assert ids == tokenizer.encode(text + mark + text, add_special_tokens=False).ids + [2]


ENCODERS = {as_text: tokens.TextEncoder(VOCABULARY, as_text) for as_text in (False, True)}


def test_special_tokens_are_found_in_texts_unless_told_otherwise():
    assert len(ENCODERS[False].encode("one <|endoftext|> two", 2)) // 4 == 5
    assert len(ENCODERS[True].encode("one <|endoftext|> two", 2)) // 4 == 10


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 1 << 40), max_size=700))
def test_elias_fano_round_trip(values):
    values = sorted(values)
    coded = EliasFano(EliasFano.encode(np.array(values, np.uint64)))
    assert coded.all().tolist() == values
    assert [coded.select(i) for i in range(0, len(values), 37)] == values[::37]


def test_archive_returns_every_document(spark, plain):
    rows = odd_texts() + [(500, "one <|endoftext|> two")]
    archive = token_archive.write_tokens(docs_frame(spark, rows), VOCABULARY, ids_in_file=5_000)
    got = sorted(token_archive.read_tokens(archive).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in got) == sorted((str(i), len(plain(t)), zlib.crc32(plain(t))) for i, t in rows)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    assert token_archive.read_tokens(token_archive.write_tokens(docs_frame(spark, []), VOCABULARY)).count() == 0


def test_one_document_is_read_by_its_boundaries(plain):
    import pyarrow as pa

    ids = [plain(prose(n, n)) for n in (3, 50, 0, 700)]
    data = token_archive.pack_file(np.concatenate(ids), np.cumsum([len(i) for i in ids]), pa.array([1, 2, 3, 4]))
    file = token_archive.TokenFile(pa.BufferReader(data))
    assert all((file.document(k) == i).all() for k, i in enumerate(ids))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=120))
def test_packing_plans_use_every_piece_once(lengths):
    counts = np.bincount(np.array(lengths, int), minlength=65)
    plan = packing.plan_packing(counts, 64)
    assert all(sum(p) <= 64 and many > 0 for p, many in plan)
    used = np.zeros(65, int)
    for p, many in plan:
        np.add.at(used, list(p), many)
    assert (used == counts).all()
    rest = counts.copy()
    rest[64] = 0
    assert sum(many for _, many in plan) <= counts[64] + sum(many for _, many in packing.best_fit(rest, 64)) * 1.05 + 1


def test_pieces_fill_sequences_without_gaps(spark, plain):
    rows = odd_texts() + [(100 + k, prose(30 + k, k)) for k in range(60)]
    got = packing.pack_documents(docs_frame(spark, rows), VOCABULARY, capacity=256).toPandas()
    ordered = got.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert got.groupby("sequence_id").length.sum().max() <= 256
    want = []
    for i, t in rows:
        ids = plain(t)
        want += [(str(i), k, s, n, zlib.crc32(ids[s : s + n])) for k, (s, n) in enumerate(packing.cut(len(ids), 256))]
    ids = [str(None if np.isnan(i) else int(i)) for i in got.doc_id.astype(float)]
    assert sorted(zip(ids, got.piece, got.start, got.length, got.ids_crc32)) == sorted(want)
    assert packing.cut(600, 256) == [(0, 88), (88, 256), (344, 256)] and packing.cut(512, 256) == [(0, 256), (256, 256)]
    assert packing.pack_documents(docs_frame(spark, []), VOCABULARY).count() == 0


@pytest.mark.parametrize("dims,bits", [(2, 3), (3, 2), (3, 1)])
def test_hilbert_neighbours_touch(spark, dims, bits):
    side = 1 << bits
    cells = spark.range(side**dims).select(*(F.floor(F.col("id") / side**k % side).alias(f"d{k}") for k in range(dims)))
    rows = cells.withColumn("at", hilbert.hilbert_index([F.col(f"d{k}") for k in range(dims)], bits)).orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(side**dims))
    assert all(sum(abs(a[k] - b[k]) for k in range(dims)) == 1 for a, b in zip(rows, rows[1:]))


def test_long_texts_with_a_common_beginning_are_told_apart(spark):
    sources = [f"https://www.example.org/{k:02d}" for k in range(16)]
    rows = [(k, sources[k % 16]) for k in range(1600)] + [(2000, "a"), (2001, None), (2002, "zebra")]
    df = spark.createDataFrame(rows, "doc_id long, source string").repartition(6)
    assert sorted(hilbert.text_cuts(df.where("doc_id < 1600"), "source", 8)) == sources[1:15:2]
    assert hilbert.text_cuts(df.where("doc_id = 2001"), "source", 8) == []
    sharded = hilbert.curve_shards(df, ["source"], ["doc_id"], 16)
    assert sharded.select("shard", "source").distinct().groupBy("shard").count().agg(F.max("count")).first()[0] <= 4


def test_shards_are_runs_of_the_sorted_curve(spark):
    # The caller's columns have the names that the operator would use itself.
    rows = [(k, k * 7 % 32 if k % 9 else None, k * 11 % 32, f"s{k}", k, k) for k in range(150)]
    df = spark.createDataFrame(rows, "_place long, x int, y int, _part string, shard int, _curve int").repartition(5)
    placed = df.withColumn("at", hilbert.hilbert_index(hilbert.cells(df, ["x", "y"], 3), 3)).collect()
    ordered = [r["_part"] for r in sorted(placed, key=lambda r: (r["at"], r["_place"]))]
    want, start = {}, 0
    for shard in range(7):
        size = 150 // 7 + (shard < 150 % 7)
        want |= {name: (shard, slot) for slot, name in enumerate(ordered[start : start + size])}
        start += size
    got = hilbert.curve_shards(df, ["x", "y"], ["_place"], 7, bits=3)
    assert got.columns == ["_place", "x", "y", "_part", "_curve", "shard", "slot"]
    assert {r["_part"]: (r["shard"], r["slot"]) for r in got.collect()} == want


def test_shards_are_even_and_narrow(spark):
    docs = docs_frame(spark, odd_texts() + [(k, prose(k % 50, k)) for k in range(20, 200)]).withColumn("lang", F.when(F.col("doc_id") % 5 > 0, "en"))
    got = hilbert.curve_shards(docs, ["lang", "source", "n_chars"], ["doc_id"], 7).toPandas()
    assert len(got) == docs.count() and got.groupby("shard").size().max() - got.groupby("shard").size().min() <= 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard")) and set(docs.columns) <= set(got.columns)
    ranges = hilbert.shard_ranges(spark.createDataFrame(got[["shard", "source"]]), ["source"]).collect()
    assert len(ranges) == 7 and sum(int(r.max_source[1]) - int(r.min_source[1]) for r in ranges) < 2 * 7
    assert hilbert.curve_shards(docs.limit(0), ["lang", "n_chars"], ["doc_id"], 3).count() == 0


def test_web_archive_round_trip(spark):
    pages = [
        (3, "http://www.b.org/x?q=1#f", "<p>same é</p>"), (1, "https://a.com/", "<p>same é</p>"), (2, "https://a.com/", None), (4, None, ""),
        (5, "not a url\n", "WARC/1.1\r\n\r\nodd"), (6, "http://[bad", prose(5000)), (7, "http://b.org:81/x", "other"), (None, "http://b.org/n", "nameless"),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    directory = web_archive.write_index(web_archive.write_archive(frame, file_bytes=2_000), block_lines=2)
    got = {r.page_id: r for r in web_archive.read_archive(directory, batch_bytes=2_000).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        raw = (html or "").encode()
        first = min((p for p, _, h in pages if (h or "") == (html or "") and p), default=None)
        r = got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == page else ("revisit", first))
        assert r.html == (html or "" if first == page else None)
    entries = [e.asDict() for e in directory.orderBy("first_key", "last_key").collect()]
    assert {r["WARC-Record-ID"] for r in web_archive.look_up(entries, "http://a.com/")} == {"<urn:page:1>", "<urn:page:2>"}
    assert web_archive.look_up(entries, "http://b.org:81/x")[0]["payload"] == b"other" and web_archive.look_up(entries, "http://zz.org/") == []
    assert web_archive.read_archive(web_archive.write_index(web_archive.write_archive(frame.limit(0)))).count() == 0
