"""Personal data in texts: patterns with checks, and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  The field
then labels the remaining words that hold digits or an at sign.  Neighbouring
words share potentials, and so do distant words that are the same or belong to
the same number, however it is grouped; loopy message passing carries a label
along these links, so a number that is recognised once in a document is
recognised wherever it recurs.

The weights are fitted to what the patterns find in the whole corpus, by
pseudo-likelihood.  That needs only how often each local situation occurs, which
is a table of bounded size.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # 0 is none
SHAPES = 1024

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")  # a match never starts within a number
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT_OR_AT = re.compile(r"[0-9@]")
WORD = re.compile(r"\S+")

#: Characters or digits from which a repeat counts, digits that make one certain, and the most that are compared.
LEAST, ENOUGH, LONGEST = 6, 9, 19
#: What may stand between the groups of one number.
SPACES, JOINTS = " \u00a0\u2009\u202f", ("", "-", "\u2013", "/")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses by their at signs: the run of permitted characters before each, and the domain after it."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(start, kind, end) of the patterns' matches that pass their checks, and of those that don't."""
    good, bad = [(s, 0, e) for s, e in emails(text)], []
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        for match in pattern.finditer(text):
            value = match.group()
            if kind == 1:
                ok = all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in value.split("."))
            else:
                digits = re.sub(r"[^0-9]", "", value)
                ok = 12 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 9 <= len(digits) <= 15
            (good if ok else bad).append((match.start(), kind, match.end()))
    return sorted(good), sorted(bad)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def shape(word: str) -> str:
    """A word's outline: letters as one a, digits as 9 each."""
    return re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]+", "a", word))


def tokens(text: str, good: list, bad: list) -> list[dict]:
    """The words that may be personal data: place, shape, what they repeat, and the pattern's label."""
    # A number that is long enough and still failed its check is evidence against its kind.
    bad = [(s, kind, e) for s, kind, e in bad if kind != 2 or len(re.sub(r"[^0-9]", "", text[s:e])) >= 12]
    out, last = [], {}
    for number, match in enumerate(WORD.finditer(text)):
        if not DIGIT_OR_AT.search(match.group()):
            continue
        word = match.group().strip(".,;:!?\"'<>[]{}*")
        start = match.start() + match.group().find(word)
        end = start + len(word)
        label = next((kind + 1 for s, kind, e in good if s < end and start < e), 0)
        failed = next((kind + 1 for s, kind, e in bad if s <= start and end <= e), 0) if not label else 0
        letters, twin = bool(re.search(r"[^\W\d_]", word)), -1
        if letters and len(word) >= LEAST:
            twin = last.get(word.lower(), -1)
            last[word.lower()] = len(out)
        out.append({
            "start": start, "end": end, "label": label, "failed": failed, "letters": letters, "outline": shape(word),
            "next_to": bool(out) and out[-1]["number"] == number - 1, "twin": twin, "number": number,
        })
    link_numbers(text, out)
    # What all repeats of a word are known as: a phone number may well fail as a card number.
    known, pairs = [t["label"] for t in out], [(t["twin"], i) for i, t in enumerate(out) if t["twin"] >= 0]
    spreads = True
    while spreads:
        spreads = False
        for a, b in (*reversed(pairs), *pairs):
            if bool(known[a]) != bool(known[b]):
                known[a] = known[b] = known[a] or known[b]
                spreads = True
    for i, t in enumerate(out):
        failed = KINDS[t["failed"] - 1] if t["failed"] and known[i] in (0, t["failed"]) else ""
        t["shape"] = zlib.crc32(f"{failed}{t['outline']}".encode()) % SHAPES
    return out


def link_numbers(text: str, found: list[dict]) -> None:
    """Make words without letters twins of those that hold the same digits of an earlier, equal number.

    Neighbouring words are read as one number, and two numbers are equal if
    their last digits are, since they may be grouped differently and have
    another prefix (+44 20 7946 0958 and 020 7946 0958).  A number may end with
    any word, so other numbers beside it don't hide it.  Nine equal digits are
    enough; fewer must also begin a word in one of the two places, zeros aside.
    The outline of a repeated number's words is how many digits are equal, which
    is the same in all its forms.
    """
    digits, owner, begins = [], [], []  # of all numbers, with a space before each
    last, reach = {}, [0] * len(found)
    for i, t in enumerate(found):
        if t["letters"]:
            continue
        word = text[t["start"] : t["end"]]
        before = found[i - 1] if i else t
        if not i or before["letters"] or "+" in word or text[before["end"] : t["start"]].strip(SPACES) not in JOINTS:
            digits.append(" ")
            owner.append(-1)
            begins.append(False)
        else:
            t["next_to"] = True
        own = re.sub(r"[^0-9]", "", word)
        zeros = len(own) - len(own.lstrip("0"))
        digits += own
        owner += [i] * len(own)
        begins += [k <= zeros for k in range(len(own))]
        end, linked = len(digits), False
        for size in (ENOUGH, LEAST):
            key = "".join(digits[-size:])
            if len(key) < size or " " in key:
                continue
            other = last.get(key, 0)
            if other and end - other < size:  # overlaps itself
                continue
            last[key] = end
            if not other or linked:
                continue
            length, most = size, min(LONGEST, end - other)
            while length < most and digits[end - length - 1] == digits[other - length - 1] != " ":
                length += 1
            if size == ENOUGH or begins[end - length] or begins[other - length]:
                linked = True
                twins = {owner[at]: owner[at - end + other] for at in range(end - length, end)}
                # Where one word here has the digits of several there, each of those is linked to it.
                several = {owner[at - end + other]: owner[at] for at in range(end - length, end)}
                several = {k: to for k, to in several.items() if k not in twins.values() and found[k]["twin"] < 0}
                for k, to in (*twins.items(), *several.items()):
                    if length > reach[k]:
                        found[k]["twin"] = to
                for k in {*twins, *twins.values(), *several}:
                    if length > reach[k]:
                        found[k]["outline"] = f"={length}"
                        reach[k] = length


def situations(found: list[dict]) -> list[int]:
    """Each token with the labels around it, as one number: shape, label, and those before, after and of its twins (5: none).

    A token without label whose twin has one is no example of either: the
    patterns may just have missed it.  It is left out with the unlabelled tokens
    next to it, and they count as no neighbours of others.
    """
    none, out = LABELS, []
    twin = [none] * len(found)
    labels = [t["label"] for t in found]
    for i, t in enumerate(found):
        if t["twin"] >= 0:
            a, b = t["twin"], i
            twin[a], twin[b] = labels[b] or twin[a] % none, labels[a] or twin[a] % none
    unsure = [not labels[i] and twin[i] not in (0, none) for i in range(len(found))]
    beside = {i for i, t in enumerate(found) if t["next_to"] and (unsure[i] or unsure[i - 1])}
    unsure = [u or i in beside or i + 1 in beside for i, u in enumerate(unsure)]
    known = [none if u and not label else label for u, label in zip(unsure, labels)]
    for i, t in enumerate(found):
        if known[i] == none:
            continue
        before = known[i - 1] if t["next_to"] else none
        after = known[i + 1] if i + 1 < len(found) and found[i + 1]["next_to"] else none
        code = t["shape"]
        for part in (known[i], before, after, none if labels[i] and twin[i] == 0 else twin[i]):
            code = code * (LABELS + 1) + part
        out.append(code)
    return out


class Field:
    """Weights of shapes, neighbours and twins."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, steps: int = 300, rate: float = 0.5):
        """Fit by pseudo-likelihood to `situations` and how often each occurs."""
        self.shapes = np.zeros((SHAPES, LABELS))
        self.shapes[:, 0] = 1.0  # what was never seen is rather nothing
        self.chain = np.zeros((LABELS + 1, LABELS + 1))
        alike = np.diag([3.0] * LABELS + [0])  # twins are expected to agree, however few the corpus has
        self.twins = alike.copy()
        parts = []
        for _ in range(4):
            codes, part = np.divmod(codes, LABELS + 1)
            parts.append(part)
        twin, after, before, label = parts
        weight = np.log1p(counts) / max(1.0, np.log1p(counts).sum())
        squares = [np.full(p.shape, 1e-4) for p in (self.shapes, self.chain, self.twins)]
        truth = np.eye(LABELS)[label] if len(label) else np.zeros((0, LABELS))
        for _ in range(steps if len(label) else 0):
            own = self.shapes[codes] + self.chain[before, :LABELS] + self.chain[:LABELS, after].T + self.twins[:LABELS, twin].T
            own = np.exp(own - own.max(1, keepdims=True))
            error = weight[:, None] * (truth - own / own.sum(1, keepdims=True))
            grads = [-1e-4 * (self.shapes - [1, 0, 0, 0, 0]), -1e-3 * self.chain, -1e-3 * (self.twins - alike)]
            np.add.at(grads[0], codes, error)
            np.add.at(grads[1][:, :LABELS], before, error)
            np.add.at(grads[1].T[:, :LABELS], after, error)
            np.add.at(grads[2].T[:, :LABELS], twin, error)
            for values, grad, square in zip((self.shapes, self.chain, self.twins), grads, squares):
                square += grad**2
                values += rate * grad / np.sqrt(square)
            self.chain[LABELS] = self.chain[:, LABELS] = self.twins[LABELS] = self.twins[:, LABELS] = 0
            self.twins = (self.twins + self.twins.T) / 2

    def marginals(self, found: list[dict], rounds: int = 10) -> np.ndarray:
        """Each token's label probabilities by loopy message passing; the patterns' labels are fixed."""
        local = self.shapes[[t["shape"] for t in found]].copy()
        for row, t in zip(local, found):
            if t["label"]:
                row[:] = -50
                row[t["label"]] = 0
        links = [(i - 1, i, self.chain) for i, t in enumerate(found) if t["next_to"]]
        links += [(t["twin"], i, self.twins) for i, t in enumerate(found) if t["twin"] >= 0]
        belief = local.copy()
        if links:
            a, b = (np.array([x[k] for x in links]) for k in (0, 1))
            factor = np.stack([x[2][:LABELS, :LABELS] for x in links])
            ahead, back = np.zeros((2, len(links), LABELS))
            for _ in range(rounds):
                new_ahead = np.logaddexp.reduce((belief[a] - back)[:, :, None] + factor, axis=1)
                new_back = np.logaddexp.reduce((belief[b] - ahead)[:, None, :] + factor, axis=2)
                ahead = (ahead + new_ahead - new_ahead.max(1, keepdims=True)) / 2
                back = (back + new_back - new_back.max(1, keepdims=True)) / 2
                belief = local.copy()
                np.add.at(belief, b, ahead)
                np.add.at(belief, a, back)
        belief = np.exp(belief - belief.max(1, keepdims=True))
        return belief / belief.sum(1, keepdims=True)

    def added_spans(self, found: list[dict], sure: float) -> list[tuple[int, int, int]]:
        """Spans of tokens that no pattern covers and whose label is at least `sure`; neighbours of one kind are one span."""
        out: list[tuple[int, int, int]] = []
        joins = False
        for t, chances in zip(found, self.marginals(found)):
            label = int(chances.argmax())
            if t["label"] or not label or chances[label] < sure:
                joins = False
                continue
            if joins and t["next_to"] and out[-1][1] == label - 1:
                out[-1] = (out[-1][0], label - 1, t["end"])
            else:
                out.append((t["start"], label - 1, t["end"]))
            joins = True
        return out


TOKEN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("label", pa.int32()), ("shape", pa.int32()), ("next_to", pa.bool_()), ("twin", pa.int32())])
FOUND = pa.schema([*((f"n_{k}", pa.int64()) for k in KINDS), ("base_sha256", pa.string()), ("base", pa.string()), ("tokens", pa.list_(TOKEN)), ("situations", pa.list_(pa.int64()))])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sure: float = 0.9) -> DataFrame:
    """Per row of `docs`: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_added.

    The counts and base_sha256 are of the patterns' spans; `spans` has those and
    the field's, as kind:start:end in code points.  `sure` is the probability
    from which the field adds a span.  Null and empty texts have none.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                good, bad, found = [], [], []
                if DIGIT_OR_AT.search(text):
                    good, bad = pattern_spans(text)
                    found = tokens(text, good, bad)
                base = written(good)
                rows.append({f"n_{k}": sum(g[1] == n for g in good) for n, k in enumerate(KINDS)} | {
                    "base": base, "base_sha256": hashlib.sha256(base.encode()).hexdigest(), "tokens": found, "situations": situations(found),
                })
            table = pa.RecordBatch.from_pylist(rows, FOUND)
            yield pa.RecordBatch.from_arrays([batch.column(0), *table.columns], ["doc_id", *FOUND.names])

    fields = "start:int,end:int,label:int,shape:int,next_to:boolean,twin:int"
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    scanned = stored(
        source.mapInArrow(scan, f"doc_id {kind}, {counts}, base_sha256 string, base string, tokens array<struct<{fields}>>, situations array<bigint>"),
        "personal-data",
    )
    seen = scanned.select(F.explode("situations").alias("code")).groupBy("code").count().orderBy("code").collect()
    field = Field(np.array([r[0] for r in seen], np.int64), np.array([r[1] for r in seen], float))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, added = [], []
            for base, found in zip(batch.column("base").to_pylist(), batch.column("tokens")):
                more = field.added_spans(found.as_py(), sure) if len(found) else []
                known = [(int(s), KINDS.index(k), int(e)) for k, s, e in (x.split(":") for x in base.split(",") if x)]
                spans.append(written(known + more))
                added.append(len(more))
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(spans, pa.string()), pa.array(added, pa.int64())], ["doc_id", *FOUND.names[:5], "spans", "n_added"])

    return scanned.drop("situations").mapInArrow(label, f"doc_id {kind}, {counts}, base_sha256 string, spans string, n_added long")
