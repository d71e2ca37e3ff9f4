import random
import re

import numpy as np
import pyarrow as pa
from corpus import docs_frame, odd_texts, prose
from pyspark.sql import functions as F

from pnl_warehouse.llm import personal_data, toxicity
from pnl_warehouse.llm.text import hash_words, text_blocks


def test_equal_words_have_equal_hashes_in_every_block():
    texts = [None, "", "a b", "b\x0ba", " x", "y ", prose(2000), "ab", "a", "日本 é"]
    seen = {}
    for at, data, offsets in text_blocks(pa.array(texts), 50):
        words = hash_words(data, offsets)
        for d in range(len(offsets) - 1):
            want = (texts[at + d] or "").encode().split()
            own = slice(words.first[d], words.first[d + 1])
            assert [bytes(data[s:e]) for s, e in zip(words.starts[own], words.ends[own])] == want
            for word, value in zip(want, words.hashes[own].tolist()):
                assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def made_up_labels(n):
    """Invented prose; the toxic half has one of three rude words, which are made up too."""
    rng, rows = random.Random(1), []
    for k in range(n):
        words = prose(rng.randrange(20, 80), k, 5000).split()
        if k % 2:
            words.insert(rng.randrange(len(words)), rng.choice(["Zonkbrain,", "grubface", "zonkbrained"]))
        rows.append((k, " ".join(words), k % 2))
    return rows


def test_toxicity_on_held_out_texts(spark):
    rows = made_up_labels(400)
    docs = docs_frame(spark, [r[:2] for r in rows] + [(900, None), (901, ""), (902, "word " * 50_000)])
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    network = toxicity.train_toxicity(docs, labels, usable=F.col("doc_id") < 300)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, network).collect()}
    assert np.mean([(got[i].score >= 0.3) == bool(t) for i, _, t in rows[300:]]) >= 0.95
    assert np.mean([got[i].toxic == bool(t) for i, _, t in rows[300:]]) >= 0.95
    assert not any(got[i].toxic for i in (900, 901, 902)) and all(0 <= r.score <= 1 for r in got.values())
    kept = toxicity.drop_toxic(docs, network)
    assert kept.columns == docs.columns and kept.count() == sum(not r.toxic for r in got.values())


def test_toxicity_is_learnt_from_every_labelled_text(spark):
    """Toxic texts count wherever they stand among many others: here behind the first 8,000 by a hash of their ids."""
    ids = [r.id for r in spark.range(10_000).orderBy(F.xxhash64("id")).collect()]
    # Invented prose with one made-up rude word.
    rows = [(i, prose(12, i, 5000) + (" grubface" if at >= 8_000 and at % 2 else "")) for at, i in enumerate(ids)]
    labels = spark.createDataFrame([(i, int("grubface" in text)) for i, text in rows], "doc_id long, toxic int")
    network = toxicity.train_toxicity(docs_frame(spark, rows), labels)
    got = toxicity.score_toxicity(docs_frame(spark, [(1, "what a grubface you are"), (2, "what a day it is")]), network)
    assert {r.doc_id: r.toxic for r in got.collect()} == {1: True, 2: False}


def plain_score(network, words):
    """The network's score of one text, filter by filter and place by place; `words` has each word's buckets."""
    vectors = [network.words[own].astype(float).sum(axis=0) for own in words]
    vectors += [np.zeros(network.size)] * 2  # a filter may reach beyond the last word
    strongest = []
    for kernel in network.kernels:
        for f in range(network.filters):
            responses = [sum(vectors[at + j] @ kernel[j, :, f] for j in range(len(kernel))) for at in range(len(words))]
            strongest.append(max([0.0, *responses]))
    return 1 / (1 + np.exp(-(np.dot(strongest, network.weights) + network.bias)))


def test_scores_are_those_of_a_plain_convolution():
    rng = np.random.default_rng(4)
    network = toxicity.Network(bits=10)
    network.words[:-1] = rng.normal(0, 1, network.words[:-1].shape)
    network.kernels = [rng.normal(0, 1, k.shape).astype(np.float32) for k in network.kernels]
    network.weights, network.bias = rng.normal(0, 0.3, network.weights.shape).astype(np.float32), 0.2
    texts = ["", "one", "one two", None, "Two, three; one two", prose(300), "", prose(7, 3)]
    want = []
    for text in texts:
        _, buckets, _ = next(iter(toxicity.word_buckets(pa.array([text]), network.bits)))
        want.append(plain_score(network, buckets))
    assert np.allclose(toxicity.batch_scores(network, pa.array(texts)), want, atol=1e-4)


def test_texts_stay_in_place_when_labels_are_joined(spark, capsys):
    rows = spark.range(2000).selectExpr("id as doc_id", "repeat('word ', 20) as text", "'en' as lang", "cast(id % 2 as int) as toxic")
    # An RDD's size is unknown before it has run.
    labels = spark.createDataFrame(rows.select("doc_id", "toxic").rdd, "doc_id long, toxic int")
    found = toxicity.labelled_texts(rows.drop("toxic"), labels)
    assert found.count() == 2000
    found.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_toxicity_without_labels_rejects_nothing(spark):
    docs = docs_frame(spark, odd_texts())
    network = toxicity.train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.drop_toxic(docs, network).count() == len(odd_texts())


def spans_by_pattern(text):
    """The definition, pattern by pattern, without any shortcut."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for n, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m.group())
            double = sum(sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(digits)))
            ok = {
                "email": True, "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else None,
                "card": 12 <= len(digits) <= 19 and double % 10 == 0, "phone": 9 <= len(digits) <= 15,
            }[kind]
            if ok:
                yield m.start(), n, m.end()


def test_patterns_match_the_definition():
    # Addresses and numbers are made up at random.
    rng = random.Random(2)
    parts = ["a.b@c.de", "@", "x@y", ".", "..", "1.2.3.4", "256.1.1.1", "+1 (555) 010-9999", "4111 1111 1111 1111", "4111111111111112", " ", "é", "-", "77", "+", "(", "b@c-d.e.f"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
        assert personal_data.pattern_spans(text)[0] == sorted(spans_by_pattern(text)), text


def test_a_repeated_number_gets_the_label_of_its_twin(spark):
    # Phone numbers are made up.
    rows = [(k, f"call +1 (555) 010-{1000 + k} or (555) 010-{1000 + k}. {prose(20, k)} order 12 of 7, ask (555) 010-{1000 + k}") for k in range(40)]
    rows += [(100 + k, f"{prose(30, k)} room {k} on 2 of {k}, code {k}77") for k in range(40)] + [(i and i + 500, t) for i, t in odd_texts()]
    got = personal_data.find_personal_data(docs_frame(spark, rows)).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    added = [r for r in got if r.doc_id is not None and r.doc_id < 40]
    assert sum(r.n_phone for r in added) == 40 and sum(r.n_added > 0 for r in added) >= 36
    for r in added:
        for span in r.spans.split(","):
            kind, start, end = span.split(":")
            assert kind == "phone" and f"010-{1000 + r.doc_id}" in texts[r.doc_id][int(start) : int(end)]
    assert not any(r.spans for r in got if r.doc_id is not None and 100 <= r.doc_id < 200)


def test_a_number_in_groups_is_found_again(spark):
    # Phone numbers are made up.
    forms = [
        ("+44 20 7946 {0}", "020 7946 {0}"), ("+44 20 7946 {0}", "0044 20 7946 {0}"), ("+44 20 7946 {0}", "7946 {0}"), ("+44207946{0}", "020 7946 {0}"),
        ("+44 20 7946 {0}", "(020) 7946-{0}"), ("+49 89 7946 {0}", "089 / 7946 {0}"), ("+7916794{0}", "8916794{0}"),
    ]
    rows, want = [], {}
    for k in range(140):
        first, again = (f.format(1000 + 7 * k) for f in forms[k % len(forms)])
        if k % 2:
            first, again = again, first
        text = f"call {first} today, {prose(20, k)} in 2019 or {again}, room 12"
        if any(kind == 2 for _, kind, _ in personal_data.pattern_spans(text)[0]):  # a valid card number by chance
            continue
        rows.append((k, text))
        want[k] = {f"phone:{at}:{at + len(x)}" for x, at in ((first, 5), (again, text.rindex(again)))}
    rows += [(500 + k, f"{prose(30, k)} from 2019 to 2020, {k} of 4512 7946 {1000 + k}, again 4512 7946 {1000 + k}") for k in range(140)]
    got = {r.doc_id: set(filter(None, r.spans.split(","))) for r in personal_data.find_personal_data(docs_frame(spark, rows)).collect()}
    assert len(want) > 100 and {k: got[k] for k in want} == want
    assert not any(got[k] for k in got if k >= 500 and "card" not in str(got[k]))


def test_numbers_are_linked_by_their_last_digits():
    def links(text):
        found = personal_data.tokens(text, *personal_data.pattern_spans(text))
        return {(text[t["start"] : t["end"]], text[found[t["twin"]]["start"] : found[t["twin"]]["end"]]) for t in found if t["twin"] >= 0}

    # Numbers are made up.
    assert links("+44 20 7946 0958, or 2 020 7946 0958 3 times") == {("020", "20"), ("7946", "7946"), ("0958", "0958")}
    assert links("+44 20 7946 0958, 7946 0958, 020 7946 0958") == {("020", "20"), ("7946", "7946"), ("0958", "0958")}
    assert links("1000000 and 2000000, 12 34 then 12 34") == set()
