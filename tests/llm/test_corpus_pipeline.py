"""The whole pipeline on a small corpus that is made up for the test."""

import random

import corpus_pipeline
from corpus import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_out_what_it_is_for(spark, scratch):
    rng = random.Random(3)
    question = prose(15, 77)
    texts = {}
    for k in range(600):
        words = prose(60, 1000 + k).split()
        if k % 4 == 0:  # an invented word stands for toxic language
            words.insert(rng.randrange(60), "grubble")
        texts[k] = " ".join(words)
    texts |= {2001: "Same " + prose(60, 1), 2002: "same " + prose(60, 1), 2003: f"{texts[2]} {question.upper()}", 2004: None, 2005: ""}
    near = prose(3_000, 5)
    texts |= {2006: near, 2007: near + " end"}
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    frame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    frame([(k, 1, int(k % 4 == 0)) for k in range(600)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    frame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    packed = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in packed}
    clean = {k for k in range(600) if k % 4}
    assert len(clean - kept) < 10 and len(kept - clean - set(range(2001, 2008))) < 10
    # Of equal texts the largest identifier stays, of close ones the smallest; null and empty texts are equal.
    assert kept - clean - set(range(600)) == {2002, 2005, 2006}
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 1024
