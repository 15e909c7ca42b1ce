"""Classes of large groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from adlens.llm import near_duplicates


def shingles(text: str) -> set[str]:
    words = text.split()
    return {" ".join(words[i : i + 5]) for i in range(len(words) - 4)}


def classes_of_all_pairs(texts: dict[int, str], similarity: float = 0.8) -> dict[int, int]:
    """The smallest id that links lead to, comparing every pair."""
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for at, a in enumerate(ids):
        for b in ids[at + 1 :]:
            x, y = find(a), find(b)
            if x != y:
                shared = len(sets[a] & sets[b])
                if shared >= similarity * (len(sets[a]) + len(sets[b]) - shared):
                    root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def near_copies(seed: int) -> dict[int, str]:
    """Made-up texts: copies changed in many places, chains of which only neighbours are alike, and texts of their own."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(10**6)}"
    texts, number = {}, 0

    def add(words):
        nonlocal number
        texts[number] = " ".join(words)
        number += 1

    for size in (1000, 60):
        base = [word() for _ in range(150)]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = word()
            add(copy)
    for length in (40, 5):
        link = [word() for _ in range(150)]
        for _ in range(length):
            add(link)
            link = link[12:] + [word() for _ in range(12)]
    for _ in range(50):
        add([word() for _ in range(30)])
    return texts


@pytest.mark.parametrize("part", [1000, 90])
def test_large_groups_equal_all_pairs(spark, part):
    texts = near_copies(part)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs, part=part).collect()}
    assert found == classes_of_all_pairs(texts)
    assert len(set(found.values())) > 50


def test_clashing_names_and_long_texts(spark):
    long = " ".join(f"w{i}" for i in range(100_000))
    rows = [(5, long, b"x", 1), (3, long + " end", b"y", 2), (4, None, b"y", 3), (4, None, b"y", 3), (None, "", b"", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key binary, root int")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.root) for r in kept.collect()) == [(0, 0), (3, 2), (4, 3), (4, 3)]
