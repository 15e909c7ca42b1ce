"""The language of texts, from how likely each language is to write their words with pieces of a fixed vocabulary.

A word can be put together from vocabulary pieces in many ways.  Each language has a probability for each piece, and
a word's probability is the sum over all its segmentations, which the forward algorithm adds up from left to right.
Learning is expectation-maximisation over the same sums: how often each piece is expected in the words of
each language gives its next probabilities.  Only distinct words are segmented, weighted by their counts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.text_slices import WordTable, parts_of, slices, strings

WORD = re.compile(r"[^\W\d_]+")
MARKER = "▁"
UNDECIDED = "und"
#: Labelled documents of each language that the model learns from, chosen by a hash of their text.
SAMPLE = 2_000
#: Steps of learning, what each piece counts before any is seen, and the least probability of a piece.
STEPS, PRIOR, LEAST = 3, 0.1, 1e-9
#: Bytes of a word that are segmented together, so that no product of probabilities is lost; a longer word counts as several.
TOGETHER = 32


class Pieces:
    """The pieces of a public vocabulary that can take part in words; bytes beyond ASCII can also stand alone."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        text = {i: model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i))}
        self.numbers = {t.lower().encode(): i for i, t in text.items() if not model.is_byte(i) and WORD.fullmatch(t.removeprefix(MARKER) or "a")}
        self.numbers |= {bytes([b]): i for i, t in text.items() if model.is_byte(i) and (b := int(t[3:5], 16)) >= 128}
        self.count = len(ids)

    @cached_property
    def tree(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All beginnings of pieces as a tree: a column for each byte, the node that each column leads to, and the piece that ends at a node.

        Node 0 is no beginning, node 1 the empty one; a node that no piece ends at has -1.
        """
        used = sorted({b for piece in self.numbers for b in piece})
        column = np.zeros(256, np.int64)
        column[used] = np.arange(1, len(used) + 1)
        begun = {b"": 1}
        for piece in self.numbers:
            for n in range(1, len(piece) + 1):
                begun.setdefault(piece[:n], len(begun) + 1)
        after = np.zeros((len(begun) + 1, len(used) + 1), np.int32)
        ends = np.full(len(begun) + 1, -1, np.int32)
        for text, node in begun.items():
            ends[node] = self.numbers.get(text, -1)
            if text:
                after[begun[text[:-1]], column[text[-1]]] = node
        return column, after, ends


class Lattice:
    """All segmentations of some words: an edge for each piece in each place.

    Nodes are the places between bytes, numbered on over all words.  ``ends`` holds the last node of each part of
    a word, ``owner`` the word's number.  A byte that no piece has counts as piece 0.
    """

    def __init__(self, words: list[str], pieces: Pieces):
        column, after, ends = pieces.tree
        written = [(MARKER + w).encode("utf-8", "replace") for w in words]
        parts = [(i, w[cut : cut + TOGETHER]) for i, w in enumerate(written) for cut in range(0, len(w), TOGETHER)]
        self.owner = np.array([i for i, _ in parts])
        lengths = np.array([len(p) for _, p in parts])
        until = np.cumsum(lengths)
        self.ends = until + np.arange(len(parts))
        self.nodes = int(self.ends[-1]) + 1
        data = column[np.frombuffer(b"".join(p for _, p in parts), np.uint8)]
        part = np.repeat(np.arange(len(parts)), lengths)
        begin = until - lengths

        found, at, node, size = [], np.arange(len(data)), np.ones(len(data), np.int32), 1
        while len(at):
            node = after[node, data[at + size - 1]]
            piece = ends[node]
            hit = piece >= 0 if size > 1 else np.ones(len(at), bool)
            found.append((at[hit], np.full(hit.sum(), size), np.maximum(piece[hit], 0)))
            on = (node > 0) & (at + size < until[part[at]])
            at, node, size = at[on], node[on], size + 1
        at, size, self.piece = map(np.concatenate, zip(*found))
        self.source = at + part[at]
        self.target = self.source + size
        level = at - begin[part[at]] + size
        order = np.argsort(level * self.nodes + self.target)
        level, self.source, self.target, self.piece = level[order], self.source[order], self.target[order], self.piece[order]
        self.forward_steps = self._steps(level, self.target)
        start = level - (self.target - self.source)
        self.backward = np.argsort(self.source - start * self.nodes)
        self.backward_steps = self._steps(start[self.backward], self.source[self.backward])

    @staticmethod
    def _steps(level: np.ndarray, node: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
        """Edges that can be followed together, and where a new node begins among them."""
        cuts = [0, *(np.flatnonzero(np.diff(level)) + 1).tolist(), len(level)]
        return [(a, b, np.flatnonzero(np.diff(node[a:b], prepend=-1))) for a, b in zip(cuts, cuts[1:]) if a < b]


@dataclass
class Model:
    """Probabilities of each piece (rows) in each language (columns)."""

    languages: list[str]
    pieces: Pieces
    chances: np.ndarray

    def forward(self, lattice: Lattice) -> np.ndarray:
        """For each node, the summed probability of all segmentations of the word up to it, by language."""
        sums = np.ones((lattice.nodes, len(self.languages)))
        for a, b, first in lattice.forward_steps:
            flow = sums[lattice.source[a:b]] * self.chances[lattice.piece[a:b]]
            sums[lattice.target[a:b][first]] = np.add.reduceat(flow, first)
        return sums

    def log_chances(self, words: list[str]) -> list[list[float]]:
        """Log-probability of each word in each language, over all its segmentations."""
        if not words:
            return []
        lattice = Lattice(words, self.pieces)
        parts = np.log(self.forward(lattice)[lattice.ends])
        return np.add.reduceat(parts, np.flatnonzero(np.diff(lattice.owner, prepend=-1))).tolist()

    def expected(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``counts`` occurrences of the words, by language."""
        if not words:
            return np.zeros_like(self.chances)
        lattice = Lattice(words, self.pieces)
        before, after = self.forward(lattice), np.zeros((lattice.nodes, len(self.languages)))
        after[lattice.ends] = counts[lattice.owner] / before[lattice.ends]
        source, target, piece = (x[lattice.backward] for x in (lattice.source, lattice.target, lattice.piece))
        for a, b, first in lattice.backward_steps:
            after[source[a:b][first]] = np.add.reduceat(after[target[a:b]] * self.chances[piece[a:b]], first)
        share = before[source] * self.chances[piece] * after[target]
        return np.stack([np.bincount(piece, column, self.pieces.count) for column in share.T], axis=1)


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def _word_counts(batches):
    for batch in batches:
        for part in parts_of(batch, 0):
            texts, languages = part.column(0), part.column(1)
            words = [words_of(t or "") for t in strings(texts)]
            of = languages.take(pa.array(np.repeat(np.arange(len(words)), list(map(len, words)))))
            counts = pa.table({"lang": of, "word": pa.array([w for own in words for w in own], pa.string())}).group_by(["lang", "word"]).aggregate([([], "count_all")])
            yield from counts.rename_columns(["lang", "word", "n"]).combine_chunks().to_batches()


def fit(docs: DataFrame, model_file: str, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE, steps: int = STEPS) -> Model:
    """Learn from up to about ``sample`` documents of each language; rows without text or language are left out.

    ``model_file`` is a SentencePiece model on the driver, of which only the vocabulary is used.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").count().collect()  # a row for each language
    languages = sorted(r["lang"] for r in sizes)
    pieces = Pieces(model_file)
    model = Model(languages, pieces, np.full((pieces.count, len(languages)), 1 / pieces.count))
    if not languages:
        return model
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, sample / r["count"]))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")])
    counts = chosen.mapInArrow(_word_counts, "lang string, word string, n bigint").groupBy("word", "lang").agg(F.sum("n").alias("n"))
    counts = counts.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n"))
    counts = counts.repartition(4 * docs.sparkSession.sparkContext.defaultParallelism).checkpoint()  # few bytes, but much work
    send = docs.sparkSession.sparkContext.broadcast

    for _ in range(steps):
        sent = send(model)

        def run(batches):
            now = sent.value
            for batch in batches:
                of_language = [dict(n) for n in batch.column(1).to_pylist()]
                into = now.expected(batch.column(0).to_pylist(), np.array([[n.get(x, 0) for x in now.languages] for n in of_language], float))
                used = np.flatnonzero(into.any(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(into[used]), pa.list_(pa.float64()))], ["piece", "n"])

        expected = counts.mapInArrow(run, "piece bigint, n array<double>")
        columns = [F.sum(F.col("n")[i]).alias(f"n{i}") for i in range(len(languages))]
        found = expected.groupBy("piece").agg(*columns).toArrow()  # at most the vocabulary
        table = np.full(model.chances.shape, PRIOR)
        table[found["piece"].to_numpy()] += np.stack([found[f"n{i}"].to_numpy() for i in range(len(languages))], axis=1)
        model = Model(languages, pieces, np.maximum(table / table.sum(axis=0), LEAST))
    return model


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col``, ``language`` and ``score`` of every row: the likeliest language of its whole text and its probability.

    All languages are equally likely beforehand.  Texts that are null or hold no letter are ``und`` with score 0, and so is
    everything if nothing was learned.  Of equally likely languages the first by name is taken.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        now = sent.value
        table = WordTable(now.log_chances)
        for batch in batches:
            names, scores = [], []
            for texts in slices(strings(batch.column(1))):
                words = [words_of(t) for t in texts]
                table.learn(words)
                sizes = np.array(list(map(len, words)))
                each = pa.array([w for own in words for w in own], pa.string()).dictionary_encode()
                known = sizes > 0 if now.languages else sizes < 0
                chances = np.full((len(texts), max(1, len(now.languages))), 0.0)
                if known.any():
                    of_word = np.array([table[w] for w in each.dictionary.to_pylist()])
                    chances[known] = np.add.reduceat(of_word[each.indices.to_numpy()], (np.cumsum(sizes) - sizes)[known])
                best = chances.argmax(axis=1)
                names += [now.languages[b] if k else UNDECIDED for b, k in zip(best.tolist(), known.tolist())]
                scores += np.where(known, 1 / np.exp(chances - chances.max(axis=1, keepdims=True)).sum(axis=1), 0.0).tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "language", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, language string, score double")
    return found.withColumnRenamed("id", id_col)
