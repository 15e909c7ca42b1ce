"""Personal data in texts: exact patterns, and a skip-chain conditional random field for what they miss.

Patterns find well-formed e-mail and IP addresses, card and phone numbers.  The field then
labels every other token that holds a digit or an @.  Its factors join a token's shape to its label, neighbouring
tokens to each other, and repeated or similar tokens of a document however far
apart, so that a number written once in full is recognised where it is shortened.  Loopy
message passing finds the labels.  The factors are fitted piecewise, each from counts of how the
patterns label the tokens of all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.text_slices import strings

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]\S*")
#: Least share of all tokens that a shape needs for potentials of its own; so at most 100,000 shapes have them.
KNOWN_SHAPE = 1e-5
CERTAIN, STEPS, FAR_DIGITS = 0.9, 8, 7
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_card(text: str) -> bool:
    digits = digits_of(text)
    return 13 <= len(digits) <= 19 and luhn(digits)


def is_plausible(kind: str, text: str) -> bool:
    """Whether a text has what every value of its kind has, however it is written."""
    digits = len(digits_of(text))
    return {"email": "@" in text, "ip": 4 <= digits <= 12, "card": is_card(text), "phone": FAR_DIGITS <= digits <= 15}[kind]


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data by kind and place, without overlaps within a kind."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        m = DOMAIN.match(text, at + 1) if start < at else None
        if m:
            found.append(("email", start, m.end()))
            done = m.end()
        at = text.find("@", m.end() if m else at + 1)
    found += (("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")))
    found += (("card", *m.span()) for m in CARD.finditer(text) if is_card(m[0]))
    found += (("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15)
    return found


def bare(word: str) -> tuple[int, int]:
    """Where a word begins and ends without the marks around it; a word of marks alone is kept whole."""
    start, end = 0, len(word)
    while start < end and not (word[start].isalnum() or word[start] in "_+("):
        start += 1
    while end > start and not (word[end - 1].isalnum() or word[end - 1] in "_)"):
        end -= 1
    return (start, end) if start < end else (0, len(word))


def tokens(text: str) -> list[tuple[int, int]]:
    """Places of the words that hold a digit or an @, without marks around them."""
    found = []
    for m in TELLING.finditer(text):
        start = m.start()
        while start and not text[start - 1].isspace():
            start -= 1
        first, last = bare(text[start : m.end()])
        found.append((start + first, start + last))
    return found


def shape(word: str) -> str:
    """A word with each run of digits as its length and each run of letters as one letter.

    Words alike in their first 80 characters share a shape, and so do runs of 20 digits or more: no kind of data has longer ones.
    """
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: f"{min(len(m[0]), 20)}", word[:80]))


def similar_key(word: str) -> str:
    """What similar words share: the last digits of a number, the name in an address, else the word."""
    digits = digits_of(word)
    return digits[-FAR_DIGITS:] if len(digits) >= FAR_DIGITS else word.partition("@")[0].lower()


def label_by(spans: list[Span], start: int, end: int) -> int:
    return next((LABELS.index(k) for k, s, e in spans if s < end and start < e), 0)


def graph(text: str, own: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Edges between neighbouring tokens, and from each token to the next similar one."""
    near = [(i - 1, i) for i in range(1, len(own)) if own[i][0] - own[i - 1][1] <= 2]
    far, last = [], {}
    for i, (start, end) in enumerate(own):
        key = similar_key(text[start:end])
        if key in last:
            far.append((last[key], i))
        last[key] = i
    return near, far


@dataclass
class Field:
    """Log-potentials of shapes, and of label pairs on both kinds of edges."""

    shapes: dict[str, np.ndarray]
    near: np.ndarray
    far: np.ndarray

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """What the patterns find, and what the field adds to it."""
        base = pattern_spans(text)
        own = tokens(text)
        known = [label_by(base, *t) for t in own]
        if all(known):
            return base, []
        near, far = graph(text, own)
        unary = np.stack([np.where(np.arange(len(LABELS)) == k, 0.0, -50.0) if k else self._unary(text[s:e]) for k, (s, e) in zip(known, own)])
        labels = self._labels(unary, near, far)
        joined, added, last = set(near), [], None
        for i, (start, end) in enumerate(own):
            kind = LABELS[labels[i]]
            if known[i] or not labels[i]:
                last = None
            elif last == kind and (i - 1, i) in joined:
                added[-1] = (kind, added[-1][1], end)
            else:
                added.append((kind, start, end))
                last = kind
        return base, [s for s in added if is_plausible(s[0], text[s[1] : s[2]])]

    def _unary(self, word: str) -> np.ndarray:
        return self.shapes.get(shape(word), self.shapes[""])

    def _labels(self, unary: np.ndarray, near: list, far: list) -> np.ndarray:
        """The likeliest label of each token where it is certain enough, else none."""
        edges = np.array([*near, *far], int).reshape(-1, 2)
        belief = unary
        if len(edges):
            a, b = edges.T
            pair = np.concatenate([np.repeat(self.near[None], len(near), 0), np.repeat(self.far[None], len(far), 0)])
            to_a, to_b = np.zeros((2, len(edges), len(LABELS)))
            for _ in range(STEPS):
                belief = unary.copy()
                np.add.at(belief, a, to_a)
                np.add.at(belief, b, to_b)
                new_b = np.logaddexp.reduce(pair + (belief[a] - to_a)[:, :, None], axis=1)
                new_a = np.logaddexp.reduce(pair + (belief[b] - to_b)[:, None, :], axis=2)
                to_a, to_b = ((old + new - np.logaddexp.reduce(new, axis=1, keepdims=True)) / 2 for old, new in ((to_a, new_a), (to_b, new_b)))
            belief = unary.copy()
            np.add.at(belief, a, to_a)
            np.add.at(belief, b, to_b)
        p = np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))
        return np.where(p.max(axis=1) >= CERTAIN, p.argmax(axis=1), 0)


def _counts(batches):
    for batch in batches:
        found = Counter()
        for text in strings(batch.column(0)):
            own = tokens(text or "")
            if own:
                base = pattern_spans(text)
                labels = [label_by(base, *t) for t in own]
                near, far = graph(text, own)
                found.update(("shape", shape(text[s:e]), 0, k) for (s, e), k in zip(own, labels))
                found.update(("edge", name, labels[i], labels[j]) for name, edges in (("near", near), ("far", far)) for i, j in edges)
        columns = list(zip(*((*k, n) for k, n in found.items()))) or [[]] * 5
        kinds = (pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["factor", "name", "a", "b", "n"])


def fit(docs: DataFrame, text_col: str = "text") -> Field:
    """Fit the field on the tokens of all documents, which the patterns label.

    Shapes rarer than ``KNOWN_SHAPE`` share one potential.  Without documents every shape has it.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    counts = texts.mapInArrow(_counts, "factor string, name string, a int, b int, n bigint").groupBy("factor", "name", "a", "b").agg(F.sum("n").alias("n")).checkpoint()
    tokens_seen = counts.where("factor = 'shape'").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    size = len(LABELS)
    shapes: dict[str, np.ndarray] = {}
    edges = {"near": np.ones((size, size)) * 0.5, "far": np.ones((size, size)) * 0.5}
    for r in counts.where((F.col("factor") == "edge") | (F.col("n") >= max(2.0, KNOWN_SHAPE * tokens_seen))).collect():  # bounded by the share
        if r.factor == "edge":
            edges[r.name][r.a, r.b] += r.n
        else:
            shapes.setdefault(r.name, np.zeros(size))[r.b] += r.n
    prior = np.array([0.96, *[0.01] * len(KINDS)])
    shapes = {k: np.log((n + 4 * prior) / (n.sum() + 4)) for k, n in shapes.items()} | {"": np.log(prior)}

    def pair(n):
        n = n + n.T
        p = n / n.sum()
        return np.log(p / (p.sum(0)[None] * p.sum(1)[:, None]))

    return Field(shapes, pair(edges["near"]), pair(edges["far"]))


def find_spans(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col`` and ``spans`` of every row: kind, start, end (in code points, exclusive) and
    whether a pattern found it, by kind and then place.  Null and empty texts have none."""
    order = {k: i for i, k in enumerate(KINDS)}

    def run(batches):
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
        for batch in batches:
            out = []
            for text in strings(batch.column(1)):
                base, added = field.spans(text or "")
                rows = [(order[k], s, e, known) for spans, known in ((base, True), (added, False)) for k, s, e in spans]
                out.append([{"kind": KINDS[k], "start": s, "end": e, "base": known} for k, s, e, known in sorted(rows)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind)], ["id", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, spans {SPANS}").withColumnRenamed("id", id_col)


def redact_text(text: str, spans: list[Span]) -> str:
    """The text with each span as the name of its kind; of overlapping spans the first names them all."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact(docs: DataFrame, field: Field, text_col: str = "text") -> DataFrame:
    """The same rows and columns with the personal data in ``text_col`` replaced; null texts stay null."""
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            texts = [t and redact_text(t, [s for some in field.spans(t) for s in some]) for t in strings(batch.column(at))]
            columns = batch.columns
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
