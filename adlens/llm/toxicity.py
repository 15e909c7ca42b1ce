"""Toxicity scores that see through leetspeak, spaced-out letters and repeated letters.

A noisy channel turns an intended word into what was written.  For each disguised word, the
characters that each sign may stand for form a lattice, and Viterbi decoding finds the reading
that a character language model and the channel make likeliest.  The restored words are
then weighed like any others: by how much more often toxic documents hold their stem.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.contamination import neighbours
from adlens.llm.tables import sent_if_small, written
from adlens.llm.text_slices import WordTable, slices, strings

#: What a sign may stand for inside a word.
READINGS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e"}
SIGNS = "".join(map(re.escape, READINGS))
LETTERS = re.compile(r"[^\W\d_]+")
#: What lies between matches of :data:`LETTERS`; for Arrow.
NO_LETTERS = r"[^\pL\p{Nl}\p{No}]+"
DISGUISED = re.compile(rf"(?:[^\W\d_]|[{SIGNS}._*-])+")
#: Digests and identifiers, which hide no words.
HEXADECIMAL = re.compile("[0-9a-f-]{32,}")
SIGN_IN_WORD = re.compile(rf"[^\W\d_][{SIGNS}._*-]+[^\W\d_]|(?<![{SIGNS}\w])[{SIGNS}][^\W\d_]|([^\W\d_])\1\1")
THRICE = re.compile(r"(.)\1\1")
#: Two single characters between separators, which every match of :data:`SPACED` holds and few texts do; for Arrow.
APART = "[ ._*-][^ ._*-][ ._*-]+[^ ._*-][ ._*-]"
SPACED = re.compile(r"(?<![^\W_])[^\W_](?:[ ._*-]+[^\W_](?![^\W_])){3,}")
#: Log-probabilities of the channel: a letter written as a sign, a letter written again, a stray sign.
AS_SIGN, AGAIN, STRAY = -1.0, -3.0, -7.0
#: Letters of scripts that have thousands, such as ideographs and syllables; to the letter model they are all alike.
MANY = re.compile("[\u2e80-\U0010ffff]")
#: Labels up to which they are sent to every executor, as rows of two numbers.
SENT_LABELS = 1_000_000
#: Different features that a task counts before it sends them on.
HELD = 400_000
STEMS = (4, 5, 6)
#: Least share of toxic documents among those with a feature that counts as evidence.
PURE = 0.9


def features(word: str) -> list[str]:
    """A word with its end, and its stems."""
    return [word + "$", *[word[:n] for n in STEMS if len(word) >= n]]


def common(letters: str) -> str:
    """The letters with one sign for all of :data:`MANY`, which keeps triples as few as alphabets have."""
    return letters if letters.isascii() else MANY.sub("\u2e80", letters)


@dataclass
class Model:
    """Weights of features, the log-odds of a toxic document, and counts of letter triples."""

    weights: dict[str, float]
    prior: float
    triples: dict[str, float]
    logs: dict[str, float] = field(default_factory=dict, repr=False)

    @cached_property
    def pairs(self) -> Counter:
        found = Counter()
        for triple, n in self.triples.items():
            found[triple[:2]] += n
        return found

    @cached_property
    def singles(self) -> Counter:
        found = Counter()
        for triple, n in self.triples.items():
            found[triple[2]] += n
        return found

    @cached_property
    def total(self) -> int:
        return sum(self.singles.values()) + 1

    @cached_property
    def openings(self) -> set[str]:
        """The first letters of all weighted features; a word that opens otherwise has none of them."""
        return {f.removesuffix("$")[: STEMS[0]] for f in self.weights}

    @cached_property
    def unusual(self) -> str:
        """Arrow's pattern for words that may be disguised: with signs other than known letters, or a letter thrice in a row."""
        known = sorted({*ascii_lowercase, *filter(str.isalpha, self.singles)})
        return "|".join([f"[^{''.join(known)}]", *(letter * 3 for letter in known)])

    def log_p(self, before: str, letter: str) -> float:
        """How likely a letter follows two others, smoothed towards its own frequency."""
        found = self.logs.get(before + letter)
        if found is None:
            triple = common(before + letter)
            alone = (self.singles[triple[2]] + 0.1) / (self.total + 100)
            found = math.log((self.triples.get(triple, 0) + 5 * alone) / (self.pairs[triple[:2]] + 5))
            if before + letter in self.triples:  # which bounds what is kept
                self.logs[before + letter] = found
        return found

    def restore(self, written: str) -> str:
        """The likeliest intended word behind a written one."""
        paths = {"^^": (0.0, None)}  # by the last two letters; a path is its last letter and the path before
        for sign in written:
            after: dict[str, tuple[float, tuple | None]] = {}

            def offer(state, score, path):
                if state not in after or score > after[state][0]:
                    after[state] = (score, path)

            for state, (score, path) in paths.items():
                if sign.isalpha():
                    offer(state[1] + sign, score + self.log_p(state, sign), (sign, path))
                    if state[1] == sign:
                        offer(state, score + AGAIN, path)
                else:
                    for letter in READINGS.get(sign, ""):
                        offer(state[1] + letter, score + AS_SIGN + self.log_p(state, letter), (letter, path))
                        if state[1] == letter:
                            offer(state, score + AGAIN + AS_SIGN, path)
                    offer(state, score + (STRAY if sign in READINGS else 0.0), path)
            paths = after
        path, letters = max((score + self.log_p(state, "$"), state, path) for state, (score, path) in paths.items())[2], []
        while path:
            letter, path = path
            letters.append(letter)
        return "".join(reversed(letters))

    def weigh_word(self, word: str) -> float:
        if word[: STEMS[0]] not in self.openings:
            return 0.0
        return max((self.weights.get(f, 0.0) for f in features(word)), default=0.0)

    def weigh(self, chunks: list[str]) -> list[float]:
        """The strongest evidence in each chunk between spaces, as written or restored."""
        out = []
        for chunk in chunks:
            word = chunk.rstrip(".,")
            if word.isalpha() and not THRICE.search(word):  # nothing is disguised in a plain word
                out.append(self.weigh_word(word))
                continue
            words = LETTERS.findall(chunk)
            if SIGN_IN_WORD.search(chunk):
                words += (self.restore(w) for w in DISGUISED.findall(chunk) if LETTERS.search(w) and not HEXADECIMAL.fullmatch(w))
            out.append(max(map(self.weigh_word, words), default=0.0))
        return out

    def suspects(self, texts: list[str]) -> list[set[str]]:
        """The different chunks between spaces of each text, without plain words that open like no feature and so weigh nothing."""
        chunks = pc.utf8_split_whitespace(pa.array(texts, pa.string()))
        words = pc.utf8_rtrim(chunks.flatten(), ".,")
        opens = pc.is_in(pc.utf8_slice_codeunits(words, 0, STEMS[0]), pa.array(self.openings, pa.string()))
        kept = pc.or_(opens, pc.match_substring_regex(words, self.unusual))
        found = [set() for _ in texts]
        for text, chunk in zip(pc.list_parent_indices(chunks).filter(kept).to_numpy(), chunks.flatten().filter(kept).to_numpy(zero_copy_only=False)):
            found[text].add(chunk)
        return found

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-min(30.0, self.prior + evidence)))


def _feature_columns(words: pa.Array) -> Iterator[pa.Array]:
    """The :func:`features` of many words, one column for each kind and null where a word has none of it."""
    length, none = pc.utf8_length(words), pa.scalar(None, pa.string())
    yield pc.if_else(pc.greater(length, 0), pc.binary_join_element_wise(words, "$", ""), none)
    for n in STEMS:
        yield pc.if_else(pc.greater_equal(length, n), pc.utf8_slice_codeunits(words, 0, n), none)


def _votes(texts: list[str], shares: np.ndarray) -> pa.Table:
    """The votes of some texts for each feature; ``shares`` has what each text adds to toxic and to clean."""
    pieces = pc.split_pattern_regex(pa.array([t.lower() for t in texts], pa.string()), NO_LETTERS)
    words = pieces.flatten().dictionary_encode()
    text, word = np.divmod(np.unique(pc.list_parent_indices(pieces).to_numpy() * len(words.dictionary) + words.indices.to_numpy()), len(words.dictionary))
    names, sums = [pa.array(["documents"])], [shares.sum(axis=0, keepdims=True)]
    for column in _feature_columns(words.dictionary):
        coded = column.dictionary_encode()
        feature, count = coded.indices.fill_null(-1).to_numpy()[word], len(coded.dictionary)
        has = feature >= 0
        if has.any():
            voter, feature = np.divmod(np.unique(text[has] * count + feature[has]), count)  # a text votes once for each feature
            names.append(coded.dictionary)
            sums.append(np.stack([np.bincount(feature, share[voter], count) for share in shares.T], axis=1))
    toxic, clean = np.concatenate(sums).T
    return pa.table({"feature": pa.concat_arrays(names), "toxic": toxic, "clean": clean})


def _added_up(parts: list[pa.Table]) -> pa.Table:
    found = pa.concat_tables(parts).group_by("feature", use_threads=False).aggregate([("toxic", "sum"), ("clean", "sum")])
    return found.select(["feature", "toxic_sum", "clean_sum"]).rename_columns(["feature", "toxic", "clean"])


def _with_triples(votes: pa.Table) -> Iterator[pa.RecordBatch]:
    """The votes, and rows of the letter triples of all whole words."""
    triples = defaultdict(float)
    for batch in votes.to_batches(max_chunksize=10_000):
        yield batch
        whole = batch.filter(pc.ends_with(batch["feature"], "$"))
        for feature, n in zip(whole["feature"].to_numpy(zero_copy_only=False), pc.add(whole["toxic"], whole["clean"]).to_numpy()):
            padded = common("^^" + feature)
            for i in range(len(padded) - 2):
                triples[padded[i : i + 3]] += n
    yield pa.RecordBatch.from_pydict({"feature": pa.array(["3" + t for t in triples], pa.string()), "toxic": pa.array(triples.values(), pa.float64()), "clean": np.zeros(len(triples))})


def _counts(batches):
    """Votes of documents for each feature by label, and letter triples, of a table of ``text``, ``toxic`` and ``copies``; features may come in parts."""
    parts = []
    for batch in batches:
        toxic, at = batch.column(1).to_numpy(), 0
        shares = np.stack([toxic, 1 - toxic], axis=1) / batch.column(2).to_numpy()[:, None]
        for some in slices(strings(batch.column(0))):
            parts.append(_votes(some, shares[at : at + len(some)]))
            at += len(some)
            if sum(map(len, parts[1:])) > HELD // 2:
                parts = [_added_up(parts)]
                if len(parts[0]) > HELD:
                    yield from _with_triples(parts.pop())
    if parts:
        yield from _with_triples(_added_up(parts))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic") -> Model:
    """Learn from all labelled documents.

    Every document's words count.  Near copies tend to share the smallest hash of five words in a row; those
    that do share one vote in equal parts, so that a copied text doesn't make its chance words look toxic.  Rows
    without a label are left out.  Only letter triples and features that are evidence reach the driver.
    """
    known = written(labels.where(F.col(toxic_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(toxic_col).cast("int").alias("toxic")))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(sent_if_small(known, SENT_LABELS), "id")
    texts = texts.withColumn("words", F.split(F.lower("text"), "\\s+")).withColumn("pairs", neighbours("words", 1, F.xxhash64))
    texts = texts.withColumn("fours", neighbours("pairs", 2, F.xxhash64))
    family = F.coalesce(F.array_min(neighbours("fours", 1, F.xxhash64)), F.xxhash64("words"))  # of five words each
    texts = written(texts.select("text", "toxic", family.alias("family")))
    copied = written(texts.groupBy("family", "toxic").agg(F.count("*").alias("copies")).where("copies > 1"))
    texts = texts.join(sent_if_small(copied, SENT_LABELS), ["family", "toxic"], "left").select("text", "toxic", F.coalesce("copies", F.lit(1)).alias("copies"))
    counts = texts.mapInArrow(_counts, "feature string, toxic double, clean double")
    votes = lambda label: F.round(F.sum(label), 6).alias(label)  # three thirds are one in any order
    counts = counts.groupBy("feature").agg(votes("toxic"), votes("clean"))
    is_triple, is_total = F.col("feature").startswith("3"), F.col("feature") == "documents"
    tried = written(counts.where(is_triple | is_total | ((F.col("toxic") >= 3) & (F.col("toxic") > F.col("clean") / 4))))

    triples = {r.feature[1:]: r.toxic for r in tried.where(is_triple).collect()}
    n1, n0 = next(((r.toxic, r.clean) for r in tried.where(is_total).collect()), (0, 0))
    share = (n1 + 0.5) / (n1 + n0 + 1)
    chance = math.log(10 * tried.count() + 1)  # what the luckiest of so many features may reach
    p = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(p / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - p) / (1 - share))).otherwise(0.0)
    evidence = tried.where(~is_triple & ~is_total & (p >= PURE) & (surprise > chance)).collect()
    weights = {r.feature: math.log((r.toxic + 0.5) / (n1 + 1)) - math.log((r.clean + 0.5) / (n0 + 1)) for r in evidence}
    return Model(weights, math.log(share / (1 - share)), triples)


def _scores(tool: Model, table: WordTable, texts: Iterable[str | None]) -> list[float]:
    out = []
    for some in slices(texts):
        lowered = [t.lower() for t in some]
        words = tool.suspects(lowered)
        table.learn(words)
        for text, own, apart in zip(lowered, words, pc.match_substring_regex(pa.array(lowered, pa.string()), APART).to_pylist()):
            evidence = sum(map(table.__getitem__, own))
            if apart:
                evidence += sum(tool.weigh_word(tool.restore(m)) for m in SPACED.findall(text))
            out.append(tool.score(evidence))
    return out


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col`` and ``score``, from 0 to 1, of each row's whole text.

    A text without evidence, null and empty ones included, gets the share of toxic documents
    among the labelled ones.  Only the text is looked at.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        table = WordTable(sent.value.weigh)
        for batch in batches:
            found = pa.array(_scores(sent.value, table, strings(batch.column(1))), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, score double")
    return found.withColumnRenamed("id", id_col)


def reject(docs: DataFrame, model: Model, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores below the threshold."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches):
        table = WordTable(sent.value.weigh)
        for batch in batches:
            yield batch.filter(pa.array([s < threshold for s in _scores(sent.value, table, strings(batch.column(at)))], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
