"""Toxicity scores by a small convolutional text classifier.

Words are hashed to embeddings, together with their first letters, so that
inflected and compound forms share what is learnt.  Filters of one to three words slide over the
text, the strongest response of each filter is kept, and a logistic unit turns
those into a score.  All labelled documents count.  They are read a few times:
in each pass every task trains the network on its own documents with numpy, and
the changes are averaged for the next pass.  Scoring runs in the tasks too, over
whole texts, a block of documents at a time.

The first embedding dimension starts from how much more often a word occurs in
toxic documents than chance explains, so that training begins at the words
that matter instead of at the noise of long texts.  Language never enters the
score: it only picks the threshold of the decision.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .text import hash_words, prefix_hashes, text_blocks

WIDTHS = (1, 2, 3)
PREFIXES = (4, 5, 7)  # bytes of a word's beginning that have an embedding too
PAD = max(WIDTHS) - 1  # empty places after each text, so that no filter reaches the next one
BINS = 1000  # thresholds are multiples of 1 / BINS
BATCH = 64  # documents in a training step

_byte = np.arange(256)
LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)
NO_LETTER = ~(((_byte >= 48) & (_byte <= 57)) | ((_byte >= 97) & (_byte <= 122)) | (_byte >= 128))


def word_buckets(texts: pa.Array, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of texts: first row, the buckets of each word and its prefixes, and where each text's words begin."""
    for row, data, offsets in text_blocks(texts):
        data = LOWER[data]
        words = hash_words(data, offsets, NO_LETTER)
        hashes = [words.hashes, *(prefix_hashes(data, words, n) * np.uint64(2 * n + 1) for n in PREFIXES)]
        yield row, (np.stack(hashes, 1) >> np.uint64(64 - bits)).astype(np.int32), words.first


@dataclass
class Network:
    """Embeddings, the filters of each width, and the logistic unit."""

    bits: int = 17
    size: int = 8
    filters: int = 4
    seed: int = 7
    bias: float = 0.0
    thresholds: dict = field(default_factory=dict)
    threshold: float = 0.5

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        self.words = rng.normal(0, 0.01, ((1 << self.bits) + 1, self.size)).astype(np.float32)
        self.words[-1] = 0  # the empty place
        self.kernels = [rng.normal(0, 0.1, (w, self.size, self.filters)).astype(np.float32) for w in WIDTHS]
        for kernel in self.kernels:
            kernel[:, 0] += 1.0 / len(kernel)
        self.weights = np.ones(len(WIDTHS) * self.filters, np.float32)

    def vectors(self, places: np.ndarray) -> np.ndarray:
        """Each word's vector: the sum of its own embedding and those of its prefixes."""
        return sum(self.words[places[:, k]] for k in range(places.shape[1]))

    def responses(self, buckets: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """The padded words, where each text begins in them, and each width's response at every place."""
        lengths = np.diff(first)
        places = np.full((len(buckets) + PAD * len(lengths), 1 + len(PREFIXES)), 1 << self.bits, np.int32)
        places[np.arange(len(buckets)) + PAD * np.repeat(np.arange(len(lengths)), lengths)] = buckets
        vectors = self.vectors(places)
        out = []
        for kernel in self.kernels:
            n = max(0, len(places) - len(kernel) + 1)
            out.append(sum(vectors[j : j + n] @ kernel[j] for j in range(len(kernel))) if n else np.zeros((0, self.filters), np.float32))
        return places, first[:-1] + PAD * np.arange(len(lengths)), out

    def scores(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """A probability for each text; one without words gets the score of no response."""
        lengths = np.diff(first)
        pooled = np.zeros((len(lengths), len(self.weights)), np.float32)
        full = lengths > 0
        if full.any():
            _, begins, responses = self.responses(buckets, first)
            spans = np.stack([begins[full], (begins + lengths)[full]], 1).ravel()
            for k, response in enumerate(responses):
                response = np.concatenate([response, np.zeros((PAD + 1, self.filters), np.float32)])
                best = np.maximum.reduceat(response, spans, axis=0)[::2]
                pooled[full, k * self.filters : (k + 1) * self.filters] = np.maximum(best, 0)
        return 1 / (1 + np.exp(-(pooled @ self.weights + self.bias).astype(np.float64)))

    def start(self, total: int, positive: int, buckets: np.ndarray, seen: np.ndarray, bad: np.ndarray) -> None:
        """Begin from how many texts have each bucket, and how many of these are toxic."""
        share = (positive + 0.5) / (total + 2)
        self.bias = float(np.log(share / (1 - share)))
        surplus = (bad - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
        self.words[buckets, 0] = np.sign(surplus) * np.log1p(np.maximum(0, np.abs(surplus) - 2))

    def parameters(self) -> np.ndarray:
        """Everything that training changes, in rows of the embeddings' size; those of the words come first."""
        others = np.concatenate([*(k.ravel() for k in self.kernels), self.weights, [self.bias]])
        return np.concatenate([self.words, np.resize(np.append(others, np.zeros(-len(others) % self.size)), (-(-len(others) // self.size), self.size))])

    def set_parameters(self, rows: np.ndarray) -> None:
        self.words, others = rows[: len(self.words)].astype(np.float32), rows[len(self.words) :].ravel()
        for k, kernel in enumerate(self.kernels):
            self.kernels[k], others = others[: kernel.size].reshape(kernel.shape).astype(np.float32), others[kernel.size :]
        self.weights, self.bias = others[: len(self.weights)].astype(np.float32), float(others[len(self.weights)])

    def train(self, chunks: Iterator[tuple[list[np.ndarray], np.ndarray]], rounds: int, rate: float = 0.1) -> int:
        """Fit to chunks of texts (their word buckets) and labels by Adagrad; returns the number of texts.

        Only the strongest places get gradients.
        """
        rng = np.random.default_rng(self.seed)
        parts = [self.words, *self.kernels, self.weights]
        squares = [np.full(p.shape, 0.1, np.float32) for p in parts]
        bias_square = 0.1
        done = 0
        for texts, toxic in chunks:
            done += len(texts)
            steps_of_chunk = [s for _ in range(rounds) for s in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // BATCH))]
            for some in steps_of_chunk:
                lengths = [len(texts[i]) for i in some]
                first = np.concatenate([[0], np.cumsum(lengths)])
                places, begins, responses = self.responses(np.concatenate([texts[i] for i in some]), first)
                pooled = np.zeros((len(some), len(self.weights)), np.float32)
                where = np.zeros(pooled.shape, np.int64)
                for k, response in enumerate(responses):
                    own = slice(k * self.filters, (k + 1) * self.filters)
                    for d, (at, n) in enumerate(zip(begins, lengths)):
                        if n and len(view := response[at : at + n]):
                            where[d, own] = at + (peak := view.argmax(axis=0))
                            pooled[d, own] = view[peak, np.arange(self.filters)]
                active = pooled > 0
                pooled *= active
                error = (1 / (1 + np.exp(-(pooled @ self.weights + self.bias))) - toxic[some]).astype(np.float32) / len(some)
                back = error[:, None] * self.weights * active
                steps = [(len(parts) - 1, slice(None), pooled.T @ error + 1e-4 * self.weights)]
                for k, kernel in enumerate(self.kernels):
                    grad = np.zeros_like(kernel)
                    for f in range(self.filters):
                        c = k * self.filters + f
                        rows = np.flatnonzero(active[:, c])
                        for j in range(len(kernel)):
                            ids = places[np.minimum(where[rows, c] + j, len(places) - 1)]
                            grad[j, :, f] = back[rows, c] @ self.vectors(ids)
                            change = back[rows, c, None] * kernel[j, :, f]
                            one, inverse = np.unique(ids, return_inverse=True)
                            summed = np.zeros((len(one), self.size), np.float32)
                            np.add.at(summed, inverse.ravel(), np.repeat(change, ids.shape[1], axis=0))
                            steps.append((0, one, summed))
                    steps.append((k + 1, slice(None), grad))
                for which, at, grad in steps:
                    squares[which][at] += grad**2
                    parts[which][at] -= rate * grad / np.sqrt(squares[which][at])
                self.words[-1] = 0
                bias_square += float(error.sum()) ** 2
                self.bias -= rate * float(error.sum()) / bias_square**0.5
        return done

    def calibrate(self, counts: pd.DataFrame, least: int = 20) -> None:
        """For each language the threshold with the fewest errors; one with few rows of either kind takes that of all.

        `counts` has the numbers of `toxic` and `clean` texts by `lang` and `bin` of their score.
        """
        self.threshold = best_threshold(counts, self.threshold)
        for lang, own in counts.groupby("lang"):  # leaves out texts without a language
            if min(own["toxic"].sum(), own["clean"].sum()) >= least:
                self.thresholds[lang] = best_threshold(own, self.threshold)


def best_threshold(counts: pd.DataFrame, default: float) -> float:
    """The threshold with the fewest errors, as near to the default as possible."""
    toxic, clean = (np.bincount(counts["bin"], counts[kind], BINS) for kind in ("toxic", "clean"))
    if not toxic.any() or not clean.any():
        return default
    errors = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(clean[::-1])[::-1], 0)
    best = np.flatnonzero(errors == errors.min()) / BINS
    return float(best[np.abs(best - default).argmin()])


def chunks_of_texts(batches: Iterator[pa.RecordBatch], bits: int, most: int = 2_000_000) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """The word buckets of texts and their labels, in chunks of about `most` words; the columns are text and toxic."""
    texts, labels, size = [], [], 0
    for batch in batches:
        toxic = batch.column(1).to_numpy().astype(np.float64)
        for row, buckets, first in word_buckets(batch.column(0), bits):
            texts += [buckets[f:t] for f, t in zip(first, first[1:])]
            labels.append(toxic[row : row + len(first) - 1])
            size += len(buckets)
            if size >= most:
                yield texts, np.concatenate(labels)
                texts, labels, size = [], [], 0
    if texts:
        yield texts, np.concatenate(labels)


def start_from_counts(network: Network, rows: DataFrame) -> tuple[int, int]:
    """Count the texts that have each bucket, and start the network from that; returns how many texts there are, and toxic ones."""
    bits = network.bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, bad = np.zeros((2, (1 << bits) + 1), np.int64)  # the last place counts the texts themselves
        for batch in batches:
            toxic = batch.column(1).to_numpy().astype(np.int64)
            seen[-1] += len(toxic)
            bad[-1] += toxic.sum()
            for row, buckets, first in word_buckets(batch.column(0), bits):
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                own = np.unique((text[:, None] << bits) | buckets)
                buckets, text = own & ((1 << bits) - 1), own >> bits
                seen[:-1] += np.bincount(buckets, minlength=1 << bits)
                bad[:-1] += np.bincount(buckets[toxic[row + text] > 0], minlength=1 << bits)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at]), pa.array(bad[at])], ["place", "seen", "bad"])

    counted = rows.select("text", "toxic").mapInArrow(count, "place long, seen long, bad long")
    # At most a row for each bucket, however many texts there are.
    sums = counted.groupBy("place").agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad")).toArrow().to_pandas()
    own = sums["place"] == 1 << bits
    total, positive = (int(sums.loc[own, c].sum()) for c in ("seen", "bad"))
    if 0 < positive < total:
        network.start(total, positive, *(sums.loc[~own, c].to_numpy() for c in ("place", "seen", "bad")))
    else:
        network.start(total, positive, *np.zeros((3, 0), np.int64))
    return total, positive


def train_once(network: Network, rows: DataFrame, rounds: int) -> None:
    """One pass: every task trains on its own texts, and each parameter moves by the mean of its changes."""
    model = rows.sparkSession.sparkContext.broadcast(network)
    names = [f"c{k}" for k in range(network.size)]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = copy.deepcopy(model.value)
        before = own.parameters()
        texts = own.train(chunks_of_texts(batches, own.bits), rounds)
        change = own.parameters() - before
        at = np.flatnonzero(change.any(axis=1))
        columns = [pa.array(c) for c in change[at].astype(np.float64).T]
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.full(len(at), texts)), *columns], ["place", "texts", *names])

    changes = rows.select("text", "toxic").mapInArrow(fit, ", ".join(["place long", "texts long", *(f"{n} double" for n in names)]))
    # A word's mean is over the tasks that changed it: rare ones would hardly move otherwise.
    means = changes.groupBy("place").agg(*((F.sum(F.col(n) * F.col("texts")) / F.sum("texts")).alias(n) for n in names)).toArrow().to_pandas()
    parameters = network.parameters()
    parameters[means["place"]] += means[names].to_numpy()
    network.set_parameters(parameters)
    model.destroy()


def score_counts(network: Network, rows: DataFrame) -> pd.DataFrame:
    """How many toxic and clean texts of each language have a score in each bin."""
    model = rows.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.minimum(batch_scores(model.value, batch.column(0)) * BINS, BINS - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(bins)], ["toxic", "lang", "bin"])

    scored = rows.select("text", "toxic", "lang").mapInArrow(run, "toxic int, lang string, bin int")
    return scored.groupBy("lang", "bin").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).toArrow().to_pandas()


def labelled_texts(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """Text, label and language of every labelled document, and whether it is held back from training.

    The labels are written first.  So their real size is known when they are
    joined, and the much larger texts stay where they are unless there are too
    many labels to send to every task.
    """
    known, docs = labels.where("doc_id is not null and toxic is not null"), docs.select("doc_id", "text", "lang")
    if usable is not None:
        known, docs = known.where(usable), docs.where(usable)
    known = stored(known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")), "labels")
    order = F.xxhash64("doc_id")
    rows = docs.join(known, "doc_id").sortWithinPartitions(order, "doc_id")
    return rows.select("text", "toxic", "lang", (F.pmod(order, F.lit(4)) == 0).alias("held"))


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, passes: int = 3) -> Network:
    """A network fitted to all labelled documents.

    `usable` is a condition on doc_id that rows must meet to be learnt from.
    Three in four of them train the network, and the others set the thresholds,
    which need texts that it hasn't seen.  Null labels are left out, and a
    document with several labels counts as toxic if any says so.  Without toxic
    labels nothing is learnt about words, and all scores are low.
    """
    rows = stored(labelled_texts(docs, labels, usable), "labelled")
    network, learnt = Network(), rows.where("not held")
    total, positive = start_from_counts(network, learnt)
    if 0 < positive < total:
        for _ in range(passes):
            train_once(network, learnt, 1 + 400 * BATCH // (passes * total))  # few texts take more rounds to settle
    network.calibrate(score_counts(network, rows.where("held")))
    return network


def batch_scores(network: Network, texts: pa.Array) -> np.ndarray:
    parts = [network.scores(buckets, first) for _, buckets, first in word_buckets(texts, network.bits)]
    return np.concatenate([np.zeros(0), *parts])


def decisions(network: Network, scores: np.ndarray, langs: pa.Array) -> np.ndarray:
    limits = [network.thresholds.get(lang, network.threshold) for lang in langs.to_pylist()]
    return scores >= np.array(limits, np.float64)


def score_toxicity(docs: DataFrame, network: Network) -> DataFrame:
    """Per row of `docs`: doc_id, score (0 to 1, higher: likelier toxic), and toxic by its language's threshold.

    Null and empty texts get the score of a text without any toxic word.
    """
    model = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = batch_scores(model.value, batch.column(1))
            toxic = decisions(model.value, scores, batch.column(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(toxic)], ["doc_id", "score", "toxic"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "lang").mapInArrow(run, f"doc_id {kind}, score double, toxic boolean")


def drop_toxic(docs: DataFrame, network: Network) -> DataFrame:
    """`docs` without the rows that the network judges toxic; each row is judged where it lies."""
    model, text, lang = docs.sparkSession.sparkContext.broadcast(network), docs.columns.index("text"), docs.columns.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = decisions(model.value, batch_scores(model.value, batch.column(text)), batch.column(lang))
            yield batch.filter(pa.array(~toxic))

    return docs.mapInArrow(run, docs.schema)
