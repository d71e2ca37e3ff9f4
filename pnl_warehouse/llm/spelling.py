"""Groups of spelling variants, found on an index of variable-length grams.

Words that are one edit apart share most of their letter sequences.  How long
these sequences (grams) should be depends on the letters: a gram dictionary
holds those that many words have, and every place of a word gets the shortest
gram from there on that is not among them.  So frequent beginnings give longer,
more selective grams, and rare ones stay short.

An edit changes only the grams that reach over it.  For each word the largest
number of grams over any one place bounds how many an edit can affect, so one
gram more than that, the rarest ones first, is enough to meet every partner in
some gram's list.  Within a list two words are compared only if all letters
before the gram, or all after it, are the same: an edit is on one side of it.
What is left is verified by its edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

LETTERS = re.compile("[a-zÀ-ÿ]+")  # after A-Z became lower case
#: Marks of a word's beginning and end, which no word has.
BEGIN, END = "^", "$"
#: Words that a task counts before it passes their numbers on.
COUNTED_AT_ONCE = 500_000


def document_words(doc_id, text: str | None, shortest: int, slip: int) -> Iterator[tuple[str, int]]:
    """The words of a text with their numbers.

    With `slip`, one in so many (document, word) pairs loses a letter, chosen by
    a checksum of both; this simulates typing errors.
    """
    start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for word, count in Counter(LETTERS.findall((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))).items():
        if slip and len(word) >= shortest:
            check = crc32(word.encode(), start)
            if check % slip == 0:
                gone = check % len(word)
                word = word[:gone] + word[gone + 1 :]
        if len(word) >= shortest:
            yield word, count


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 5, least: int = 3, slip: int = 0) -> DataFrame:
    """(word, n) for all words of at least `shortest` letters that occur `least` times or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                for word, count in document_words(doc_id.as_py(), text.as_py(), shortest, slip):
                    counts[word] += count
                if len(counts) > COUNTED_AT_ONCE:
                    yield flush()
                    counts.clear()
        yield flush()

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def marked(word, longest: int):
    """A word with marks around it: so many at its beginning that at least its length less one grams outlast any edit."""
    return F.concat(F.lit(BEGIN * (longest - 1)), word, F.lit(END))


def frequent_grams(words: DataFrame, longest: int, often: int, most: int = 1_000_000) -> dict[str, int]:
    """Grams of up to `longest` letters that are at more than `often` places of the words, with their numbers.

    For very many words the bar is higher, so that there are at most `most`.
    """
    places = words.agg(F.sum(F.char_length("word") + longest)).first()[0] or 0
    often = max(often, places * longest // most)
    text = marked("word", longest)
    grams = F.transform(
        F.sequence(F.lit(1), F.char_length(text) - 1),
        lambda at: F.transform(F.sequence(F.lit(1), F.least(F.lit(longest), F.char_length(text) - at + 1)), lambda n: F.substring(text, at, n)),
    )
    counts = words.select(F.explode(F.flatten(grams)).alias("gram")).groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > often)
    return {gram: n for gram, n in counts.collect()}


def word_grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[str, int, int]]:
    """The grams to look a word up by: (gram, its first start, its last end), places in the marked word.

    These are one more than an edit can affect, the rarest first.  Of a repeated
    gram the first and last place are enough: if an edit leaves any place of it
    alone, it leaves one of these.
    """
    text = BEGIN * (longest - 1) + word + END
    size, end, over, reach = len(text), 0, 0, 0
    ends = []
    for start in range(size - 1):
        end = max(end, start + 1)  # a part of a frequent gram is frequent, so ends never go back
        while end < size and end - start < longest and text[start:end] in frequent:
            end += 1
        ends.append(end)
        while ends[reach] <= start:
            reach += 1
        over = max(over, start - reach + 1)  # grams over the letter at `start`
    grams = sorted((frequent.get(gram := text[s:e], 0), gram) for s, e in enumerate(ends))
    chosen = dict.fromkeys(gram for _, gram in grams[: over + 1])
    places: dict[str, tuple[int, int]] = {}
    for s, e in enumerate(ends):
        if (gram := text[s:e]) in chosen:
            places[gram] = (places.get(gram, (s, e))[0], e)
    return [(gram, s, e) for gram, (s, e) in places.items()]


def near_words(words: DataFrame, longest: int = 6, often: int = 300) -> DataFrame:
    """All pairs of `words` (word, n) that differ by one inserted, deleted or replaced letter: word, other, other_n.

    Each pair is there in both directions.
    """
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, longest, often))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, grams, starts, ends = [], [], [], []
            for row, word in enumerate(batch.column(0).to_pylist()):
                for gram, start, end in word_grams(word, frequent.value, longest):
                    rows.append(row)
                    grams.append(gram)
                    starts.append(start)
                    ends.append(end)
            table = pa.table([pa.array(grams, pa.string()), *(c.take(pa.array(rows, pa.int64())) for c in batch.columns), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                             ["gram", "word", "n", "start", "end"])
            yield from table.to_batches()

    lists = words.select("word", "n").mapInArrow(run, "gram string, word string, n long, start int, end int")
    text = marked("word", longest)
    lists = lists.select(
        "gram", "word", "n",
        F.xxhash64(F.substring(text, F.lit(1), F.col("start"))).alias("before"),
        F.xxhash64(F.substring(text, F.col("end") + 1, F.char_length(text))).alias("after"),
    )
    a, b = lists.alias("a"), lists.alias("b")
    one_side = (F.col("a.before") == F.col("b.before")) | (F.col("a.after") == F.col("b.after"))
    pairs = (
        a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.word") < F.col("b.word")) & one_side
               & (F.levenshtein("a.word", "b.word", 1) == 1))
        .select(F.col("a.word").alias("a"), F.col("a.n").alias("a_n"), F.col("b.word").alias("b"), F.col("b.n").alias("b_n"))
        .distinct()
    )
    ways = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("b_n").alias("other_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("a_n").alias("other_n")))
    return pairs.select(F.inline(ways))


def follow(forms: DataFrame) -> DataFrame:
    """(word, root) for every word of `forms` (word, form), following forms to the last one.

    Each round doubles the steps that are behind a word, and every round is
    written to the shared folder.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 5, least: int = 3, times: int = 2, slip: int = 0
) -> DataFrame:
    """Every word with the more frequent word that it is probably a variant of: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters (A-Z in lower case) of at least `shortest`
    letters that occur `least` times or more.  `n_near` counts the words one
    edit away.  `form` is the most frequent of these, by code points the first
    of equally frequent ones, if it is at least `times` as frequent; else null.
    `root` is where a word's forms lead to in the end, or the word itself.  Null
    and empty texts have no words; repeated rows count again.  An empty table gives an
    empty result.  `slip` simulates typing errors, see `document_words`.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could lead in circles")
    words = stored(word_counts(docs, id_col, text_col, shortest, least, slip), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    enough = -F.col("best.n") >= times * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", F.when(enough, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(enough, -F.col("best.n")).alias("form_n")
    ), "variants")
    roots = follow(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
