import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from corpus import docs_frame, odd_texts, prose

from pnl_warehouse.llm import components, decontaminate, exact_dedup, passages, simhash


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups_match_brute_force(spark, keep):
    rows = odd_texts()
    got = exact_dedup.duplicate_groups(docs_frame(spark, rows).repartition(5), keep=keep, fan_in=2).collect()
    groups = defaultdict(list)
    for i, t in rows:
        groups[hashlib.sha256(lower(t).encode()).hexdigest()].append(i)
    assert len(got) == len(rows)
    for r in got:
        ids = [i for i in groups[r.text_sha256] if i is not None]
        best = (min if keep == "smallest" else max)(ids, default=None)
        assert (r.keep_id, r.group_size) == (best, len(groups[r.text_sha256]))
    assert sum(r.kept for r in got) == len(groups)


def test_exact_filter_keeps_one_row_and_all_columns(spark):
    docs = docs_frame(spark, odd_texts())
    kept = exact_dedup.drop_exact_copies(docs, keep="largest")
    assert kept.columns == docs.columns
    assert sorted(lower(r.text) for r in kept.collect()) == sorted({lower(t) for _, t in odd_texts()})
    assert exact_dedup.drop_exact_copies(docs.limit(0)).count() == 0


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_the_definition():
    for text in [None, "", "one", "One two THREE", "a b c d a b c d a b c d", "x y \x0b z\tw é Q", prose(300)]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("at_once", [200, 4_000_000])
def test_close_links_connect_every_close_pair(monkeypatch, at_once):
    monkeypatch.setattr(simhash, "VARIANTS_AT_ONCE", at_once)
    rng = random.Random(3)
    values = {rng.getrandbits(12) for _ in range(60)}
    values = np.array(sorted(values), np.uint64)
    links = simhash.close_links(values, np.zeros(len(values), np.int64), 12, 1, 2)
    assert components_of(len(values), links.tolist()) == components_of(
        len(values), [(a, b) for a in range(len(values)) for b in range(a) if int(values[a] ^ values[b]).bit_count() <= 2]
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 5])
def test_close_links_are_whole_for_every_radius(radius):
    rng = random.Random(radius)
    tables = [[0b000, 0b100, 0b011, 0b001]] + [rng.sample(range(1 << 12), rng.choice([20, 60, 300]) >> radius // 2) for _ in range(40)]
    for table in tables:
        values = np.array(table, np.uint64)
        links = simhash.close_links(values, np.zeros(len(values), np.int64), 12, (radius + 1) // 2, radius)
        near = [(a, b) for a in range(len(table)) for b in range(a) if (table[a] ^ table[b]).bit_count() <= radius]
        assert components_of(len(table), links.tolist()) == components_of(len(table), near)


def components_of(n, links):
    label = list(range(n))
    for _ in range(n):
        before = list(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    return label


def test_near_groups_match_brute_force(spark):
    base = prose(400, 5).split()
    rows = [(k, " ".join(base[:k] + ["new"] + base[k:])) for k in range(0, 60, 3)]
    rows += [(100 + k, prose(200, 50 + k)) for k in range(20)] + odd_texts()
    got = simhash.near_duplicate_groups(docs_frame(spark, rows)).collect()
    prints = [plain_fingerprint(t) for _, t in rows]
    label = components_of(len(rows), [(a, b) for a in range(len(rows)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4])
    first = defaultdict(list)
    for (i, _), l in zip(rows, label):
        first[l].append(i)
    want = sorted((str(i), f"{p:016x}", str(min((x for x in first[l] if x is not None), default=None))) for (i, _), p, l in zip(rows, prints, label))
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == want
    assert simhash.near_duplicate_groups(docs_frame(spark, [])).count() == 0
    docs = docs_frame(spark, rows)
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {str(r.doc_id) for r in kept.collect()} == {c for _, _, c in want}


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    got = dict(components.component_roots(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}


def plain_hits(text, items, window=10):
    import re

    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    own, hit, names = words(text), set(), set()
    for item, t in items:
        w = words(t)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == w[i : i + size]:
                    hit.update(range(at, at + size))
                    names.add(str(item))
    return len(own), len(hit), sorted(names)


def test_benchmark_hits_match_brute_force(spark):
    long = prose(25, 9)
    items = [(1, long), (2, "Short ANSWER, here"), (3, None), (4, "..."), (5, long[:60])]
    rows = [(1, f"x {long.upper()}! y"), (2, long.replace(" ", "--")), (3, "a short answer here and short answer here"), (4, " ".join(long.split()[3:12]))]
    rows += odd_texts()
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = docs_frame(spark, rows)
    got = decontaminate.benchmark_hits(docs, bench).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.item_ids) for r in got) == sorted((str(i), *plain_hits(t, items)) for i, t in rows)
    hit = next(r for r in got if r.doc_id == 3 and r.n_hit)
    assert [rows[2][1][h.start : h.end] for h in hit.hits] == ["short answer here", "short answer here"]
    clean = decontaminate.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and clean.count() == sum(not plain_hits(t, items)[1] for _, t in rows)
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == len(rows)
    # A benchmark too large for one automaton gives the same, over several passes.
    several = decontaminate.benchmark_hits(docs, bench, automaton_bytes=40)
    assert sorted(map(repr, several.collect())) == sorted(map(repr, got))
    assert sorted(map(repr, decontaminate.drop_contaminated(docs, bench, automaton_bytes=40).collect())) == sorted(map(repr, clean.collect()))


def plain_passages(rows, window):
    rows = [(i, (t or "").encode().split()) for i, t in rows]
    earliest = {}
    for i, w in rows:
        for k in range(len(w) - window + 1):
            if i is not None:
                key = tuple(w[k : k + window])
                earliest[key] = min(earliest.get(key, i), i)
    for i, w in rows:
        gone = {k + j for k in range(len(w) - window + 1) if i is not None and earliest[tuple(w[k : k + window])] < i for j in range(window)}
        yield str(i), len(w), len(gone), hashlib.sha256(b" ".join(x for k, x in enumerate(w) if k not in gone)).hexdigest()


def test_repeated_passages_match_brute_force(spark):
    rng, pool = random.Random(4), [prose(n, 20 + n) for n in (11, 12, 13, 20, 30, 60)]
    rows = [(k, " ".join(rng.choice(pool) if rng.random() < 0.5 else prose(rng.randrange(12), k * 50 + j) for j in range(8))) for k in range(60)]
    # Two words of 1,024 letters that sums of letters times powers of a base can't tell apart modulo 2**64.
    swap = str.maketrans("ab", "ba")
    word = "a"
    for _ in range(10):
        word += word.translate(swap)
    rows += [(150, f"{word} " * 14), (151, f"{word.translate(swap)} " * 14)]
    rows += [(200, "la " * 300), (201, "la " * 40), *((i and i + 300, t) for i, t in odd_texts())]
    got = passages.repeated_passages(docs_frame(spark, rows), window=12, gram=4, keep_text=True).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in got) == sorted(plain_passages(rows, 12))
    assert all(hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256 and sum(x.end - x.start for x in r.removed) == r.n_removed for r in got)
    assert passages.repeated_passages(docs_frame(spark, [])).count() == 0
