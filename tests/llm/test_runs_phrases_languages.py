"""Periodic runs, phrases and languages against brute force, exact sums and held-out labels."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from adlens.llm import language, periodic_runs, phrases, queries

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def every_run(codes: list[int]) -> list[tuple[int, int, int]]:
    """All runs by trying each period at each place."""
    found = []
    for q in range(1, len(codes) // 4 + 1):
        i = 0
        while i + q < len(codes):
            end = i
            while end + q < len(codes) and codes[end] == codes[end + q]:
                end += 1
            size = end - i + q
            smaller = any(all(codes[k] == codes[k + d] for k in range(i, i + size - d)) for d in range(1, q))
            if end > i and size >= max(6, 4 * q) and not smaller:
                found.append((i, size, q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_all_periods_tried():
    rng = random.Random(5)
    for _ in range(1500):
        codes: list[int] = []
        for _ in range(rng.randint(0, 4)):
            kinds = rng.choice([1, 2, 3, 30])
            period = rng.choice([1, 2, 3, 5, 8, 9, 10, 12, 16, 17, 20, 24, 33, 40])
            unit = [rng.randrange(kinds) for _ in range(period)]
            codes += (unit * 8)[: rng.randint(0, period * rng.choice([1, 3, 4, 5, 7]))] + [rng.randrange(kinds) for _ in range(rng.randint(0, 6))]
        assert periodic_runs.find_runs(np.array(codes, np.int64)) == every_run(codes)


def test_runs_of_odd_rows(spark):
    loop = "one two three " * 5
    rows = [(1, None), (2, ""), (3, "a b"), (4, loop + "end"), (4, loop + "end"), (None, "x " * 6), (7, "u v w x y z " * 50_000)]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], "doc_id int, text string, runs string, id int")
    found = sorted(periodic_runs.periodic_runs(docs).collect(), key=lambda r: (r.doc_id or 0, r.n_words))
    assert [(r.doc_id, r.n_words, [tuple(x) for x in r.runs]) for r in found] == [
        (None, 6, [(0, 6, 1)]), (1, 0, []), (2, 0, []), (3, 2, []), (4, 16, [(0, 15, 3)]), (4, 16, [(0, 15, 3)]), (7, 300_000, [(0, 300_000, 6)]),
    ]
    assert [r.collapsed for r in found] == ["x", "", "", "a b", "one two three end", "one two three end", "u v w x y z"]
    assert found[1].strongest is None and tuple(found[4].strongest) == (0, 15, 3)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
    digests = queries.repeated_stretches(docs).where("doc_id = 4").first()
    assert (digests.n_runs, digests.start, digests.length, digests.period, digests.exponent_milli) == (1, 0, 15, 3, 5000)


def phrase_counts(rows: list[tuple[str | None, str | None]]) -> tuple[dict[str, Counter], Counter]:
    """Occurrences of all phrases, and of all words, of each language."""
    counts: dict[str, Counter] = {}
    totals: Counter = Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.setdefault(lang, Counter()).update(" ".join(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    return counts, totals


def best_phrases(rows, most: int) -> list[tuple]:
    counts, totals = phrase_counts(rows)
    found = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if a >= 30 and " " in p}
        around: dict[str, int] = {}
        for phrase, a in often.items():
            words = phrase.split(" ")
            for k in range(2, len(words)):
                for i in range(len(words) - k + 1):
                    inner = " ".join(words[i : i + k])
                    around[inner] = max(around.get(inner, 0), a)
        ranked = []
        for phrase, a in often.items():
            words = phrase.split(" ")
            cuts = [(own[" ".join(words[:k])], own[" ".join(words[k:])]) for k in range(1, len(words))]
            score, k = min((2_000_000 * a // (l + r), k) for k, (l, r) in enumerate(cuts))
            if 100 * around.get(phrase, 0) < 80 * a:
                ranked.append((-score, -a, phrase.encode(), (phrase, a, *cuts[k], totals[lang], score)))
        found += [(lang, i, *r[-1]) for i, r in enumerate(sorted(ranked)[:most], 1)]
    return sorted(found)


def some_texts(seed: int) -> list[tuple[int, str | None, str | None]]:
    """Made-up texts in which some word combinations are frequent in a few documents only, so that a sample misses them."""
    rng = random.Random(seed)
    words = ["Alpha", "beta", "gamma", "Été", "delta", "x", "y-z", "ÉTÉ"]
    rows = [(i, rng.choice(["en", "fr", None]), " ".join(rng.choice(words) + rng.choice(["", "", "", ",", "\t", "  ", ".\n"]) for _ in range(rng.randint(0, 60)))) for i in range(300)]
    rows += [(1000 + i, "en", "rare words stand together here, " * 40) for i in range(3)]
    return rows + [(2000, "en", None), (2001, None, ""), (2001, None, "")]


@pytest.mark.parametrize("seed", [1, 2])
def test_phrases_equal_plain_counts(spark, seed):
    rows = some_texts(seed)
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "doc_id int, lang string, text string, n int, phrase string")
    found = sorted(tuple(r) for r in phrases.top_phrases(docs, 25).collect())
    assert found == best_phrases([r[1:] for r in rows], 25)
    assert any("rare words stand" in r[2] for r in found)


def test_phrases_of_no_texts(spark):
    docs = spark.createDataFrame([(1, None, None)], "doc_id int, lang string, text string")
    assert phrases.top_phrases(docs).count() == 0 and phrases.top_phrases(docs.limit(0)).count() == 0


def test_word_chance_sums_all_segmentations():
    pieces = language.Pieces(MODEL)
    chances = np.random.default_rng(3).random((pieces.count, 2))
    model = language.Model(["a", "b"], pieces, chances)

    def summed(rest: bytes):
        if not rest:
            return np.ones(2)
        ways = [chances[pieces.numbers[rest[:n]]] * summed(rest[n:]) for n in range(1, len(rest) + 1) if rest[:n] in pieces.numbers]
        return np.sum(ways, axis=0)

    words = ["haus", "über", "の", "a", "garçon"]
    for word, found in zip(words, model.log_chances(words)):
        assert np.allclose(found, np.log(summed((language.MARKER + word).encode())))
    # a word is cut into as many pieces as it is expected to have
    expected = model.expected(["a"], np.array([[3.0, 0.0]]))
    assert expected[:, 1].sum() == 0 and 3 <= expected[:, 0].sum() <= 9


def test_languages_of_held_out_texts(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    truth = queries.table(spark, folder, "documents").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 20 and sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_languages_of_odd_rows(spark):
    texts = [("en", "the house and the garden"), ("de", "das Haus und der Garten"), (None, "maison"), ("fr", None)]
    docs = spark.createDataFrame([(i, lang, text, "clash") for i, (lang, text) in enumerate(texts)], "doc_id int, lang string, text string, language string")
    model = language.fit(docs, MODEL)
    asked = spark.createDataFrame([(1, None), (2, "12 + 3"), (3, "the garden"), (3, "the garden"), (4, "der " * 100_000), (5, "の" * 500)], "doc_id int, text string")
    found = sorted(language.identify(asked, model).collect())
    assert [r.language for r in found[:5]] == ["und", "und", "en", "en", "de"] and found[5].language in ("de", "en")
    assert all(0 <= r.score <= 1 for r in found)
    nothing = language.fit(docs.limit(0), MODEL)
    assert [r.language for r in language.identify(asked, nothing).collect()] == ["und"] * 6
