import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from corpus import docs_frame, odd_texts, prose
from hypothesis import given, settings
from hypothesis import strategies as st

from pnl_warehouse.llm import lexical_search, spelling, url_rules

# ---------------------------------------------------------------- lists of URLs

RULES = [("org", "/", "allow"), ("Example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"),
         ("a.b", "", "allow"), ("a.b", None, "block"), (None, "/", "block"), ("long.com", "/" + "x" * 300, "block")]
URLS = [
    "http://example.org/es/1", "https://EXAMPLE.ORG/es?x=/es/", "http://www.example.org/en/12#a", "http://www.example.org/en/2", "http://notexample.org/es/1",
    "http://a.com/fr/x", "http://a.com/de/x", "http://a.com/de", "http://com/de/", "http://org", "http://org/", "no address", "", None, "://", "x://a.b", "x://c.a.b?d",
    "http://" + "sub." * 60 + "example.org/es/2", "http://long.com/" + "x" * 299, "http://long.com/" + "x" * 301, "http://a.com:80/fr/", "a\nb://x.org/\nq#://y.com/de/",
    "http://example.org/es/1", "http://a.com/" + "y" * 50_000,
]


def judged(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    rules = sorted(((h.lower(), p or "", v) for h, p, v in RULES if h), key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]))
    for h, p, v in reversed(rules):
        if f".{host}".endswith(f".{h}") and path.startswith(p):
            return host, path, h + p, v
    return host, path, None, "allow"


@pytest.mark.parametrize("limit", [64 << 20, 0])  # 0: nothing is broadcast
def test_longest_listed_url_decides(spark, limit):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id int, url string").selectExpr("*", "'own' as host", "'own' as rule")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, rules, broadcast_bytes=limit).collect()
    assert sorted(tuple(r) for r in got) == [(i, *judged(u)) for i, u in enumerate(URLS)]


def test_empty_lists_and_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id int, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert [tuple(r) for r in url_rules.judge_urls(pages, rules.where("false"), unlisted="block").collect()] == [(1, "a.b", "/c", None, "block")]
    assert url_rules.judge_urls(pages.where("false"), rules).count() == 0


def test_filter_has_every_key_and_few_others(spark):
    keys = lambda a, b: spark.range(a, b).selectExpr("concat('h', id) as key_host", "'/' as key_path")
    bloom = url_rules.bloom_filter(keys(0, 4000), 250)
    host, path = "key_host", "key_path"
    from pyspark.sql import functions as F

    asked = keys(0, 8000).withColumn("block", url_rules.bloom_block(F.col(host), F.col(path), 250)).join(bloom, "block")
    for k, mask in enumerate(url_rules.bloom_bits(F.col(host), F.col(path))):
        asked = asked.where(F.col(f"word{k}").bitwiseAND(mask) == mask)
    passed = {int(r.key_host[1:]) for r in asked.collect()}
    assert set(range(4000)) <= passed and len(passed) < 4000 * 1.03


# ---------------------------------------------------------------- search


def ranked(docs, items, k):
    """The same ranking with whole numbers, one document at a time."""
    words = lambda text: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    counted = [(i, Counter(words(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, total = len(counted), sum(c.total() for _, c in counted)
    holders = Counter(w for _, c in counted for w in c)
    queries = {}
    for key, text in items:
        queries.setdefault(key, set()).update(words(text))
    out = []
    for key, own in queries.items():
        weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1))) for w in own if holders[w]}
        scores = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n_docs // total
            scores.append((-sum(x * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m)) for w, x in weight.items() if c[w]), i is None, i))
        best = sorted((s for s in scores if s[0] < 0), key=lambda s: (s[0], s[1], s[2] or 0))[:k]
        out += [(key, rank, i, -s) for rank, (s, _, i) in enumerate(best, 1)]
    return sorted(out, key=repr)


def test_search_equals_plain_scores(spark, monkeypatch):
    docs = odd_texts() + [(200 + k, prose(5 + k % 40, k, words=60)) for k in range(300)] + [(900 - k, "tie one two") for k in range(40)]
    items = [(1, prose(8, 1, 60)), (2, "Tie TWO"), (3, None), (4, "unheard-of"), (5, ""), (2, "one"), (None, "äÖ é"), (6, prose(50, 3, 60))]
    frame = docs_frame(spark, docs).repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.search(frame, asked, k=10).collect()
    assert sorted(map(tuple, got), key=repr) == ranked(docs, items, 10)
    # The same in several passes, as for very many queries.
    got = lexical_search.search(frame, asked, k=3, query_bytes=60).collect()
    assert sorted(map(tuple, got), key=repr) == ranked(docs, items, 3)
    assert lexical_search.search(frame.where("false"), asked).count() == 0
    assert lexical_search.search(frame, asked.where("false")).count() == 0


@settings(max_examples=80, deadline=None)
@given(st.integers(1, 5), st.integers(1, 12), st.integers(1, 6), st.randoms(use_true_random=False))
def test_tiles_keep_ties_by_place(rows, columns, k, rng):
    scores = np.array([[rng.randrange(4) for _ in range(columns)] for _ in range(rows)])
    marks = lexical_search.best_in_tile(scores, k, np.zeros(rows, np.int64))
    for own, mark in zip(scores, marks):
        assert np.flatnonzero(mark).tolist() == sorted(sorted((c for c in range(columns) if own[c] > 0), key=lambda c: (-own[c], c))[:k])


def test_narrow_tiles_give_the_same_scores(monkeypatch):
    rng = np.random.default_rng(1)
    import pyarrow as pa

    own = lexical_search.Queries(pa.array(range(5)), {}, np.repeat(np.arange(5), 20), np.concatenate([np.sort(rng.permutation(60)[:20]) for _ in range(5)]))
    weights = rng.integers(0, 30_000, 60)
    words, docs = np.tile(np.arange(0, 60, 2), 7), np.repeat(np.arange(7), 30)
    impacts = rng.integers(0, 10**6, len(words))
    wide = lexical_search.tile_scores(own, weights, slice(0, 100), words, docs, impacts, 7)
    monkeypatch.setattr(lexical_search, "TILE_WORDS", 3)
    assert (lexical_search.tile_scores(own, weights, slice(0, 100), words, docs, impacts, 7) == wide).all()
    plain = np.zeros((5, 7), np.int64)
    for i, w in zip(own.items, own.words):
        for d in range(7):
            plain[i, d] += weights[w] * impacts[(docs == d) & (words == w)].sum()
    assert (wide == plain).all()


# ---------------------------------------------------------------- spelling variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = len(os.path.commonprefix([a, b]))
    return a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at + (len(a) > len(b)) :] == b[at + (len(b) > len(a)) :]


def variants(docs, slip):
    counts = Counter()
    for i, text in docs:
        for run in re.findall("[A-Za-z\u00c0-\u00ff]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            check = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if slip and check % slip == 0:
                run = run[: check % len(run)] + run[check % len(run) + 1 :]
            counts[run] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: [o for o in n if one_edit(w, o)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[w] = best if best is not None and n[best] >= 2 * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(out, key=repr)


def letters(seed, size, alphabet):
    import random

    rng = random.Random(seed)
    return "".join(rng.choice(alphabet) for _ in range(size))


def test_variants_equal_brute_force(spark, monkeypatch):
    texts = []
    for k in range(500):
        word = letters(k, 5 + k % 5, "abé")
        texts.append((k % 90, " ".join([word] * (3 + k % 7) + [word.upper(), word[1:] + "b", "a" * (5 + k % 8)])))
    docs = odd_texts() + texts + [(7, "x" * 9_000 + " "), (8, "x" * 9_000), (9, "x" * 9_000), (None, None)] + [(k, "x" * 9_001) for k in range(9)]
    frame = docs_frame(spark, docs).repartition(4)
    expected = variants(docs, 5)
    assert sum(r[4] for r in expected) > 500 and any(r[1] and r[2] != r[1] for r in expected)
    for often in (300, 3):  # hardly any frequent grams, and very many
        monkeypatch.setattr(spelling.near_words, "__defaults__", (6, often))
        assert sorted(map(tuple, spelling.spelling_variants(frame, slip=5).collect()), key=repr) == expected
    assert spelling.spelling_variants(frame.where("false")).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab", min_size=5, max_size=12), min_size=1, max_size=8), st.integers(0, 6), st.integers(0, 11), st.sampled_from("abc"), st.sampled_from([0, 1]))
def test_close_words_meet_in_a_list(words, often, at, letter, cut):
    """Whatever the dictionary, two words one edit apart share a gram with the same letters on one side."""
    word = words[0]
    at = min(at, len(word))
    other = word[:at] + letter + word[at + cut :]
    everything, longest = [*words, other], 4
    grams = Counter(t[s : s + n] for w in everything for t in ["^" * (longest - 1) + w + "$"] for s in range(len(t) - 1) for n in range(1, longest + 1) if s + n <= len(t))
    frequent = {g: n for g, n in grams.items() if n > often}
    sides = lambda w: {(g, s, t[:s], t[e:]) for t in ["^" * (longest - 1) + w + "$"] for g, s, e in spelling.word_grams(w, frequent, longest)}
    assert any(g == h and (left == left2 or right == right2) for g, _, left, right in sides(word) for h, _, left2, right2 in sides(other))
