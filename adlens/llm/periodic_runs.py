"""Stretches of a text that repeat themselves with a period: looping output, stuck templates, pasted lists.

A run of period ``q`` holds the same word every ``q`` words.  Short periods are found by comparing the
text with itself at each lag.  Longer ones are found at doubling scales.  At the scale of ``g`` words, each
window of ``g / 2`` places keeps the place whose next ``g`` words have the least hash.  Within a run
of a period up to ``g``, equal ``g`` words lie whole periods apart, and equal windows keep equal places,
so two neighbouring kept places with one hash lie exactly one period apart.  Such a pair is the seed of a
run, which is then extended word by word.  Hashes only suggest seeds; runs rest on the words themselves.
"""

from __future__ import annotations

import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.near_duplicates import mix
from adlens.llm.text_slices import parts_of, strings

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A run has at least this many words, and at least this many periods.
WORDS, REPEATS = 6, 4
#: Longest period that is looked for at every lag; a power of two.
SHORT = 8
_PRIME = np.uint64(0x100000001B3)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUN_TYPE = "struct<start:bigint,length:bigint,period:bigint>"

Run = tuple[int, int, int]


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """The number of leading places in which two arrays agree."""
    most = min(len(a), len(b))
    done, size = 0, 64
    while done < most:
        same = a[done : min(done + size, most)] == b[done : min(done + size, most)]
        if not same.all():
            return done + int(same.argmin())
        done, size = done + len(same), size * 2
    return most


def at_lag(codes: np.ndarray, lag: int) -> list[Run]:
    """Every stretch in which words ``lag`` apart are the same."""
    same = np.concatenate([[False], codes[:-lag] == codes[lag:], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1]).tolist()
    return [(start, end - start + lag, lag) for start, end in zip(edges[::2], edges[1::2])]


def minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """The first place of the least hash of every window; ``window`` is a power of two."""
    at, step = np.arange(len(hashes)), 1
    while step < window:
        left, right = at[:-step], at[step:]
        at = np.where(hashes[right] < hashes[left], right, left)
        step *= 2
    return at[np.concatenate([[True], at[1:] != at[:-1]])]  # the places never fall


def seeds(grams: np.ndarray, size: int, longest: int) -> list[tuple[int, int]]:
    """Lags from ``size`` / 2 (exclusive) to ``size``, and a place for each stretch that may repeat at that lag."""
    kept = minimizers(grams, size // 2)
    kept = kept[np.argsort(grams[kept], kind="stable")]
    lag = np.diff(kept)
    pairs = np.flatnonzero((grams[kept[1:]] == grams[kept[:-1]]) & (lag > size // 2) & (lag <= min(size, longest)))
    lag, at = lag[pairs], kept[pairs]
    order = np.lexsort((at, lag))
    lag, at = lag[order], at[order]
    # each seed vouches for the next ``size`` words, so those that touch belong to one stretch
    new = np.ones(len(at), bool)
    new[1:] = (lag[1:] != lag[:-1]) | (at[1:] > at[:-1] + size)
    return list(zip(lag[new].tolist(), at[new].tolist()))


def is_smallest_period(codes: np.ndarray, run: Run) -> bool:
    """Whether no part of the period is a period itself; only divisors can be, as a run has several periods."""
    start, _, period = run
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor:
            factor += 1
            continue
        while rest % factor == 0:
            rest //= factor
        lag = period // factor
        if agreement(codes[start : start + period], codes[start + lag : start + lag + period]) == period:
            return False
    return True


def find_runs(codes: np.ndarray, words: int = WORDS, repeats: int = REPEATS) -> list[Run]:
    """Start, length and smallest period of every run that no neighbouring word extends, by start and then period.

    ``codes`` are whole numbers, equal for equal words.  ``repeats`` is at least 4, which the choice of windows needs.
    """
    if repeats < 4:
        raise ValueError("runs of fewer than four periods may lie between the windows")
    longest = len(codes) // repeats
    found = [run for lag in range(1, min(SHORT, longest) + 1) for run in at_lag(codes, lag)]
    grams, size = mix(codes.astype(np.uint64) + np.uint64(1)), 1
    while size < longest:
        grams = mix(grams[:-size] * _PRIME + grams[size:])
        size *= 2
        if size <= SHORT:
            continue
        last_lag, done = 0, 0
        for lag, at in seeds(grams, size, longest):
            if lag == last_lag and at < done:
                continue
            start = at - agreement(codes[:at][::-1], codes[: at + lag][::-1])
            done, last_lag = at + agreement(codes[at:], codes[at + lag :]), lag
            found.append((start, done - start + lag, lag))
    kept = {r for r in found if r[1] >= max(words, repeats * r[2])}
    return sorted((r for r in kept if is_smallest_period(codes, r)), key=lambda r: (r[0], r[2]))


def coded(words: list[str]) -> np.ndarray:
    """A number for each word, the same for the same word of this text."""
    numbers: dict[str, int] = {}
    return np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))


def collapsed(words: list[str], runs: list[Run]) -> str:
    """The words joined by spaces, each run cut down to its first period."""
    if not runs:
        return " ".join(words)
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return " ".join([words[i] for i in np.flatnonzero(keep).tolist()])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col``, ``n_words``, ``runs``, ``strongest`` and ``collapsed`` of every row of ``docs``.

    ``runs`` lists start (a word's number, from 0), length and period.  ``strongest`` is the run with the
    most periods, of equal ones the first, and null without runs.  ``collapsed`` keeps each run's first period
    alone.  Null and empty texts have no words, no runs and an empty ``collapsed``; repeated rows stay
    repeated.  Other columns are not read.
    """

    def run(batches):
        for batch in batches:
            for part in parts_of(batch, 1):
                counts, runs, best, texts = [], [], [], []
                for text in strings(part.column(1)):
                    words = WORD.findall(text or "")
                    own = find_runs(coded(words))
                    counts.append(len(words))
                    runs.append([dict(zip(("start", "length", "period"), r)) for r in own])
                    best.append(max(runs[-1], key=lambda r: Fraction(r["length"], r["period"]), default=None))
                    texts.append(collapsed(words, own))
                columns = [part.column(0), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(RUN)), pa.array(best, RUN), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "runs", "strongest", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_words bigint, runs array<{RUN_TYPE}>, strongest {RUN_TYPE}, collapsed string"
    )
    return found.withColumnRenamed("id", id_col)
