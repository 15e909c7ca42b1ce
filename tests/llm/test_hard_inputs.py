"""Pages and texts that once lost their content or took far too long.  All are made up."""

from __future__ import annotations

import random
import re
import time

import pyarrow as pa
import pytest

from adlens.llm import contamination, html_text, personal_data, toxicity, web_archive

TEXT = "The house is in the garden and it was of a kind that he has for the people to be with. " * 3


@pytest.mark.parametrize(
    "tag", ['article class="post has-sidebar"', 'div class="post no-comments"', 'div class="relative overflow-hidden"', 'div style="overflow:hidden"', 'div aria-hidden="false"', 'article id="sidebar"', "div"]
)
def test_names_that_only_mention_extras_keep_the_text(tag):
    assert html_text.main_text(f"<body><{tag}><p>{TEXT}</p></{tag.split()[0]}></body>") == TEXT.strip()


@pytest.mark.parametrize("tag", ['div class="sidebar-left"', "div hidden", 'div style="display: none"', "nav", 'section id="comments"', 'div role="search"'])
def test_extras_are_left_out(tag):
    assert html_text.main_text(f"<body><{tag}><p>{TEXT}</p></{tag.split()[0]}><p>{TEXT}</p></body>") == TEXT.strip()


def test_a_language_without_known_stop_words():
    text = "これは日本語の文章です。庭に家があります。" * 10
    assert html_text.main_text(f"<body><ul><li><a href=x>{text}</a></li></ul><div><p>{text}</p></div></body>") == text


@pytest.mark.parametrize("part", ['<a href="x ', "<p x='\" ", '<div "', "<script ", "<!--", "<", "<title>"])
def test_pages_with_unclosed_parts_take_linear_time(part):
    start = time.monotonic()
    html_text.main_text(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 5


def test_pages_of_odd_rows(spark):
    page = f"<article><p>{TEXT}</p></article>"
    rows = [(1, page, "u", "clash"), (1, page, "u", "clash"), (2, None, None, None), (3, "", "u", ""), (4, "<p>x</p>" * 200_000, "u", "")]
    pages = spark.createDataFrame(rows, "page_id int, html string, url string, main_text string")
    found = sorted((r.page_id, r.main_text) for r in html_text.extract_text(pages).collect())
    assert found == [(1, TEXT.strip()), (1, TEXT.strip()), (2, ""), (3, ""), (4, "")]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_base_spans_equal_plain_patterns():
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", personal_data.is_card),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    rng = random.Random(3)
    parts = ["@", ".", "a", "b-c", "7", "25", "255", "300", " ", "-", "+", "(", "4111 1111 1111 1111", "+49 30 123456", "x@y.de", "10.0.0.1", "é"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        want = sorted((k, *m.span()) for k, (p, fits) in patterns.items() for m in re.finditer(p, text) if fits(m[0]))
        assert sorted(personal_data.pattern_spans(text)) == want, text


def test_words_of_many_marks_take_linear_time():
    start = time.monotonic()
    assert personal_data.tokens("." * 200_000 + "7" + "." * 200_000) == [(200_000, 200_001)]
    assert personal_data.tokens("a (@) b") == [(2, 5)]
    assert time.monotonic() - start < 2


def test_large_payloads_come_back_whole(spark, scratch):
    rows = [(1, "u", "x" * 8_000_000), (2, "u", "é\r\n\r\nWARC/1.1\r\n" * 30_000), (3, None, "x" * 8_000_000), (4, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archive.write_archives(pages, f"{scratch}/archive")
    found = {r.page_id: r for r in web_archive.read_archives(spark, f"{scratch}/archive").collect()}
    assert [found[i].payload_bytes for i in (1, 2, 3, 4)] == [8_000_000, len(rows[1][2].encode()), 8_000_000, 0]
    assert all(r.intact for r in found.values()) and found[3].refers_to == 1


def test_long_shared_passages_take_linear_time(spark):
    book = " ".join(f"w{i * 7919 % 100_003}" for i in range(60_000))
    rows = [(1, book, "clash"), (1, book, "clash"), (2, "q " * 60_000, None), (3, None, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, items string")
    items = spark.createDataFrame([(7, book, 1), (7, book, 1), (8, "q " * 20, 2)], "item_id long, text string, mark long")
    start = time.monotonic()
    found = sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in contamination.contamination(texts, items).collect())
    assert found == [(1, 60_000, 60_000, ["7"]), (2, 60_000, 60_000, ["8"]), (3, 0, 0, [])]
    assert time.monotonic() - start < 60
    assert [r.n_hit for r in contamination.contamination(texts, items.limit(0)).collect()] == [0, 0, 0]
    assert contamination.contamination(texts.limit(0), items).count() == 0


def test_viterbi_finds_the_likeliest_of_all_readings():
    triples = {}
    for word in ("table", "tale", "steal", "basil", "letter", "see", "list"):
        padded = f"^^{word}$"
        for i in range(len(word) + 1):
            triples[padded[i : i + 3]] = triples.get(padded[i : i + 3], 0) + 5
    model = toxicity.Model({}, 0.0, triples)

    def readings(written, state="^^", score=0.0, word=""):
        """Every reading of a written word with its score."""
        if not written:
            yield score + model.log_p(state, "$"), word
            return
        sign, rest = written[0], written[1:]
        letters, cost = (sign, 0.0) if sign.isalpha() else (toxicity.READINGS.get(sign, ""), toxicity.AS_SIGN)
        for letter in letters:
            yield from readings(rest, state[1] + letter, score + cost + model.log_p(state, letter), word + letter)
            if state[1] == letter:
                yield from readings(rest, state, score + cost + toxicity.AGAIN, word)
        if not sign.isalpha():
            yield from readings(rest, state, score + (toxicity.STRAY if sign in toxicity.READINGS else 0.0), word)

    rng = random.Random(5)
    for _ in range(300):
        written = "".join(rng.choice("tablesi4137!5@.-") for _ in range(rng.randint(1, 7)))
        best = max(readings(written))
        found = model.restore(written)
        assert max(score for score, word in readings(written) if word == found) == pytest.approx(best[0]), written
    assert model.restore("t4b1e") == "table"


def test_disguised_words_in_long_chunks_are_read():
    # "snarfle" is made up and stands for a toxic word
    triples = {f"^^{word}$"[i : i + 3]: 50 for word in ("snarfle", "hello") for i in range(len(word) + 1)}  # "hello" shows that no third l follows two
    model = toxicity.Model({"snarfle$": 9.0}, 0.0, triples)
    chunks = ["one,two,three,four,five,six,seven,eight,nine,sn4rfl3", "snarf" + "l" * 50 + "3", "0123456789abcdef" * 4, "x" + "-" * 200_000 + "!"]
    start = time.monotonic()
    assert model.weigh(chunks) == [9.0, 9.0, 0.0, 0.0]
    model.weigh(["a1" * 100_000])
    assert time.monotonic() - start < 30


def test_words_that_are_passed_over_weigh_nothing():
    # "snarfle" and "straße" are made to stand for toxic words; the texts are random
    triples = {f"^^{word}$"[i : i + 3]: 50 for word in ("snarfle", "hello", "straße", "да") for i in range(len(word) + 1)}
    model = toxicity.Model({"snarfle$": 9.0, "stra": 5.0, "да$": 2.0}, -1.0, triples)
    assert model.suspects(["a plain hello, hello.", "", "Snarfle snarfle., sn4rfle helllo (snarfle) snar"]) == [set(), set(), {"snarfle.,", "sn4rfle", "helllo", "(snarfle)", "snar"} | {"Snarfle"}]
    rng = random.Random(7)
    parts = ["snarfle", "snarrrfle", "sn4rfl3", "s n a r f l e", "s.n.a.r.f.l.e", "straße", "STRASSE", "да", "ДА", "дда", "hello", "x", "½", "²", "漢字", "İ", "ſ", "é", "é", "-", ".", ",", "_", "!", "1", "\n", " ", " ", "\x1c", "\x00", "​", " ", " ", " "]
    texts = [None, "", " ", *("".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(5_000))]
    want = []
    for text in texts:
        lowered = (text or "").lower()
        spaced = [model.weigh_word(model.restore(m)) for m in toxicity.SPACED.findall(lowered)]
        want.append(model.score(sum(model.weigh(list(set(lowered.split())))) + sum(spaced)))
    assert toxicity._scores(model, toxicity.WordTable(model.weigh), texts) == pytest.approx(want, abs=1e-12)
    assert len(set(want)) > 10
    empty = toxicity.Model({}, 0.0, {})
    assert toxicity._scores(empty, toxicity.WordTable(empty.weigh), ["hello sn4rfle", None]) == [0.5, 0.5]


@pytest.mark.parametrize("held", [5, toxicity.HELD])
def test_votes_equal_a_plain_count(monkeypatch, held):
    monkeypatch.setattr(toxicity, "HELD", held)
    rng = random.Random(9)
    parts = ["calm", "calmly", "calmest", "CALM", "straße", "да", "漢字", "İx", "½", "²", "é", "3", "_", "-", "\n", "\x00", " ", " ", " "]
    texts = [None, "", "12 - 3", *("".join(rng.choice(parts) for _ in range(rng.randint(1, 20))) for _ in range(300))]
    rows = [(text, rng.randint(0, 1), rng.choice([1, 2, 4])) for text in texts]
    want = {}
    for text, toxic, copies in rows:
        words = set(toxicity.LETTERS.findall((text or "").lower()))
        for feature in {"documents"}.union(*map(toxicity.features, words)):
            votes = want.setdefault(feature, [0.0, 0.0])
            votes[1 - toxic] += 1 / copies
    for feature in [f for f in want if f.endswith("$")]:
        padded = toxicity.common("^^" + feature)
        for i in range(len(padded) - 2):
            want.setdefault("3" + padded[i : i + 3], [0.0, 0.0])[0] += sum(want[feature])
    schema = pa.schema({"text": pa.string(), "toxic": pa.int32(), "copies": pa.int64()})
    batches = [pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema) for some in (rows[:100], rows[100:])]
    found = {}
    for batch in toxicity._counts([batches[0], batches[0].slice(0, 0), batches[1]]):
        for row in batch.to_pylist():
            votes = found.setdefault(row["feature"], [0.0, 0.0])
            votes[0], votes[1] = votes[0] + row["toxic"], votes[1] + row["clean"]
    assert found == want
    assert list(toxicity._counts([])) == list(toxicity._counts([batches[0].slice(0, 0)])) == []
