"""Word combinations that keep together, mined from a whole collection with a sample as guide.

Toivonen's method: a sample proposes the frequent phrases.  A pass over all texts then counts
each proposed phrase and the negative border: every phrase whose two shorter parts were proposed,
though it was not itself.  If a phrase of the border turns out frequent, longer ones that hold it may have
been missed, so the next pass also counts all that the counts known by then leave possible.

The first pass knows phrases by a hash, as most of what it counts is rare.  The next one counts what may be frequent
by its text, and its counts are the result.

Proposed phrases are sent to the tasks as bits of a table of limited size.  A bit set by another
phrase only makes a pass count more, never less, so the size changes the cost and not the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import conform
from adlens.llm.near_duplicates import mix
from adlens.llm.tables import sent_if_small
from adlens.llm.text_slices import parts_of

#: Words of the longest phrases, and least occurrences of a phrase.
LONGEST, OCCURRENCES = 4, 30
#: One in so many documents is in the sample; there a phrase needs somewhat less than its share of occurrences.
SAMPLED, LOWERED = 8, 0.8
#: Most bits of the table of known phrases, and bits for each phrase; powers of two.
MOST_BITS, BITS_EACH = 2**27, 32
#: Bytes of text that a task handles together, and copies of a word's count that joins are dealt over.
SLICE_BYTES, COPIES = 2_000_000, 16
NO_LANGUAGE = "und"
BREAKS, SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"
_PRIME = np.uint64(0x100000001B3)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_KIND = np.zeros(256, np.uint8)
_KIND[list(SPACES)], _KIND[list(BREAKS)] = 1, 2
PHRASES = "lang string, rank int, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint"


class Words:
    """The words of some texts, with A-Z in lower case, as arrays.

    ``codes`` is a hash of each word, ``piece`` the number of its piece between punctuation and ``row`` that of its text.
    """

    def __init__(self, texts: pa.Array):
        rows = [t.lower() for t in pc.fill_null(texts.cast(pa.binary()), b"").to_pylist()]  # of bytes, this changes A-Z alone
        data = np.frombuffer(b"\n".join([*rows, b""]), np.uint8)
        kind = _KIND[data]
        inside = kind == 0
        edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0)))
        starts, self.lengths = edges[::2], edges[1::2] - edges[::2]
        self.piece = np.cumsum(kind == 2)[starts]
        self.row = np.searchsorted(np.cumsum([len(r) + 1 for r in rows]), starts, "right")
        letters = data[inside]
        first = np.cumsum(self.lengths) - self.lengths
        place = np.arange(len(letters), dtype=np.int32) - np.repeat(first.astype(np.int32), self.lengths)
        powers = np.multiply.accumulate(np.full(self.lengths.max(initial=0) + 1, _PRIME))
        self.codes = mix(np.add.reduceat(_BYTES[letters] * powers[place], first)) if len(first) else np.zeros(0, np.uint64)
        # the words once more, each with one space after it, so that a phrase is one stretch of bytes
        self.first = first + np.arange(len(first))
        self.bytes = np.full(len(letters) + len(first), ord(" "), np.uint8)
        self.bytes[np.arange(len(letters), dtype=np.int32) + np.repeat(np.arange(len(first), dtype=np.int32), self.lengths)] = letters

    def phrases(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that begin at the given words."""
        start, last = self.first[at], at + size - 1
        lengths = self.first[last] + self.lengths[last] - start
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - lengths), lengths)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(self.bytes[places]))


def has(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each code has its bit in a table of 64-bit numbers."""
    place = codes % np.uint64(64 * len(bits))
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def border(codes: list[np.ndarray], sampled: np.ndarray) -> list[np.ndarray]:
    """Which phrases the first pass counts, by size: all words, and what has both of its shorter parts in the sample's table.

    ``codes`` holds, for each size, the codes of the phrases that begin at each word.
    """
    parts = [has(sampled, c) for c in codes[:-1]]
    return [np.ones(len(codes[0]), bool), *(p[:-1] & p[1:] for p in parts)]


def possible(codes: list[np.ndarray], sampled: np.ndarray, frequent: np.ndarray) -> list[np.ndarray]:
    """Which phrases may be frequent once the first pass has counted its own, by size.

    What was counted has to be in the table of frequent phrases.  What wasn't may be frequent if both of its shorter parts
    may.  Nothing frequent is left out.
    """
    found = []
    for own, counted in zip(codes, border(codes, sampled)):
        parts = found[-1][:-1] & found[-1][1:] if found else counted
        found.append(np.where(counted, has(frequent, own), parts))
    return found


def phrase_codes(words: Words, languages: pa.Array, longest: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each size, the codes of the phrases that begin at each word, and whether they lie within one piece."""
    named = languages.dictionary_encode()
    of_language = np.array([hash_of(v) for v in named.dictionary.to_pylist()], np.uint64)
    first = mix(words.codes ^ of_language[named.indices.to_numpy()[words.row]]) if len(words.row) else words.codes
    codes, whole = [first], [np.ones(len(first), bool)]
    for size in range(1, longest):
        codes.append(mix(codes[-1][:-1] * _PRIME + first[size:]))
        whole.append(words.piece[: len(codes[-1])] == words.piece[size:])
    return codes, whole


def hash_of(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word)


def _bits(codes: DataFrame) -> np.ndarray:
    """A table with one bit for each ``code``, put together by Spark; of at most ``MOST_BITS`` bits."""
    size = 2**16
    while size < min(BITS_EACH * codes.count(), MOST_BITS):
        size *= 2
    place = F.col("code").bitwiseAND(F.lit(size - 1))
    filled = codes.select(F.shiftright(place, 6).alias("at"), F.expr("shiftleft(1L, cast(code & 63 as int))").alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(size // 64, np.uint64)
    table[filled["at"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return table


def _often(docs: DataFrame, longest: int, least: int, wanted=None) -> DataFrame:
    """``code`` of each phrase with at least ``least`` occurrences in ``docs``, of those that ``wanted`` picks."""

    def run(batches):
        for batch in batches:
            for part in parts_of(batch, 0, SLICE_BYTES):
                codes, whole = phrase_codes(Words(part.column(0)), part.column(1), longest)
                chosen = [c[w & x] for c, w, x in zip(codes, whole, wanted(codes))] if wanted else [c[w] for c, w in zip(codes, whole)]
                found, n = np.unique(np.concatenate(chosen), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["code", "n"])

    return docs.select("text", "lang").mapInArrow(run, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("code")


def _counted(docs: DataFrame, longest: int, least: int, wanted) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of the phrases that ``wanted`` picks and that occur often enough.

    The empty phrase counts all words of its language.
    """

    def run(batches):
        for batch in batches:
            for part in parts_of(batch, 0, SLICE_BYTES):
                words, languages = Words(part.column(0)), part.column(1)
                if not len(words.codes):
                    continue
                codes, whole = phrase_codes(words, languages, longest)
                for size, (own, fits, chosen) in enumerate(zip(codes, whole, wanted(codes)), 1):
                    places = np.flatnonzero(fits & chosen)
                    _, at, n = np.unique(own[places], return_index=True, return_counts=True)
                    at = places[at]
                    yield pa.RecordBatch.from_arrays([languages.take(pa.array(words.row[at])), words.phrases(at, size), pa.array(n)], ["lang", "phrase", "n"])
                totals = pa.table({"lang": languages.take(pa.array(words.row))}).group_by("lang").aggregate([([], "count_all")])
                none = pa.array([""] * len(totals))
                yield pa.RecordBatch.from_arrays([totals["lang"].combine_chunks(), none, totals["count_all"].combine_chunks()], ["lang", "phrase", "n"])

    counts = docs.select("text", "lang").mapInArrow(run, "lang string, phrase string, n bigint")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def size_of(phrase: str) -> Column:
    return F.size(F.split(phrase, " "))


def frequent_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, least: int = OCCURRENCES) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every phrase of up to ``longest`` words with ``least`` or more occurrences.

    Counts are exact and over all texts, overlapping occurrences included.  Words are what lies between spaces, tabs, line
    breaks and ``.,;:!?``, of which all but spaces and tabs also end a phrase.  The empty phrase holds the
    number of all words of its language.  A null language is ``und``; null and empty texts have no words.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"))
    send = docs.sparkSession.sparkContext.broadcast
    sampled = send(_bits(_often(texts.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLED)) == 0), longest, max(2, int(LOWERED * least / SAMPLED))).checkpoint()))
    frequent = send(_bits(_often(texts, longest, least, lambda codes: border(codes, sampled.value)).checkpoint()))
    return _counted(texts, longest, least, lambda codes: possible(codes, sampled.value, frequent.value)).checkpoint()


def top_phrases(docs: DataFrame, most: int = 2000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", covered: int = 80) -> DataFrame:
    """The ``most`` phrases of each language whose words keep together most, of two to four words.

    A phrase with ``a`` occurrences that is cut into parts with ``l`` and ``r`` occurrences scores 2,000,000 a / (l + r),
    so 1,000,000 if neither part occurs without the other; its weakest cut counts.  Left out are phrases that stand within one
    longer frequent phrase in at least ``covered`` percent of their occurrences.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score``, by score, then ``a``, then the phrase's bytes.
    """
    found = frequent_phrases(docs, id_col, text_col, lang_col)
    counts = found.where("phrase != ''")
    long = counts.where(size_of("phrase") > 1).select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    stretch = lambda start, size: F.array_join(F.slice("words", start, size), " ")

    # a single word is part of many phrases, so its count is dealt over copies
    part = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("of_part"), F.explode(F.when(size_of("phrase") == 1, F.sequence(F.lit(0), F.lit(COPIES - 1))).otherwise(F.array(F.lit(0)))).alias("copy")).checkpoint()
    part = sent_if_small(part)
    cuts = long.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    for side, text in (("l", stretch(F.lit(1), F.col("k"))), ("r", stretch(F.col("k") + 1, F.size("words") - F.col("k")))):
        cuts = cuts.withColumn("part", text).withColumn("copy", F.when(F.contains("part", F.lit(" ")), 0).otherwise(F.pmod(F.xxhash64("phrase"), F.lit(COPIES))).cast("int"))
        cuts = cuts.join(part, ["lang", "part", "copy"]).withColumnRenamed("of_part", side)
    cuts = cuts.withColumn("score", F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)"))  # whole numbers, beyond 64 bits
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a")).alias("cut")).select("lang", "phrase", "cut.*")

    sizes = F.sequence(F.lit(2), F.size("words") - 1)
    inner = F.flatten(F.transform(sizes, lambda size: F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: stretch(at, size))))
    within = long.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = scored.join(within, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < covered * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = found.where("phrase = ''").select("lang", "n")
    return conform(ranked.join(totals, "lang"), PHRASES)
