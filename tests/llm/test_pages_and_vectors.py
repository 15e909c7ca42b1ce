"""Page, archive and vector operators on rows made up here, with odd cases among them."""

import base64
import hashlib
import math
import tempfile

import pytest

from adlens.llm import html_text, vector_search, web_archive

PROSE = "This is the story of a man who lived in the old town, and of the dog that he had for all of his life."


def test_main_text_without_what_surrounds_it(spark):
    page = f"""<html><head><title>x</title></head><body><header><a href=/>Home</a></header><nav><a href=a>One</a></nav>
        <div class="cookie-notice">{PROSE}</div><div><h2>A title</h2><p>{PROSE} &amp;   more</p><p>Short.<p>{PROSE}</div>
        <form>{PROSE}</form><section id="comments"><p>{PROSE}</p></section><script>var t = "</p>{PROSE}";</script><footer>{PROSE}</footer>"""
    article = f"<nav>{PROSE}</nav><article><h1>T</h1><p><b>One<br>two</b></p><div class=ads>{PROSE}</div><p>&lt;3</p></article><p>{PROSE}</p"
    rows = [(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", article), (5, "u", "<" * 2000), (6, "u", "<article>unclosed &am")]
    found = {r.page_id: r.main_text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "\n".join(["A title", f"{PROSE} & more", "Short.", PROSE])
    assert found[2] == found[3] == "" and found[6] == "unclosed &am"
    assert found[4].startswith("T\nOne two\n<3")


@pytest.mark.parametrize("start", ["<body>", "", "</head>"])
def test_a_head_may_lack_its_end_tag(start):
    head = f"<html><head><meta charset=utf-8><title>{PROSE}</title><style>p {{}}</style><script>'{PROSE}'</script>"
    assert html_text.main_text(f"{head}{start}<p>{PROSE}</p>") == PROSE


@pytest.mark.parametrize("segment", [7, 65536])
def test_archives_return_what_was_written(spark, segment):
    start = "\r\n\r\nWARC/1.1\r\n"
    rows = [(1, "http://a/é", "<p>x</p>"), (2, None, None), (3, "u\r\nX: y", "<p>x</p>"), (4, "u", start * 3 + "é" * 50), (7, "u", ""), (8, "u", "\r\n\r\n"), (9, "u", "漢😀" * 33), (9, "u", "漢😀" * 33), (None, "u", "z"), (11, "u", start[:-2] * 2)]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, segment_bytes=segment)
    got = web_archive.read_archives(spark, path).collect()
    want = []
    for i, _, html in rows:
        payload = (html or "").encode()
        first = min((j for j, _, other in rows if j and (other or "") == (html or "")), default=None)
        again = i is not None and i > first
        want.append((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if again else "response", first if again else None))
    assert sorted(map(str, want)) == sorted(str((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)) for r in got)
    assert all(r.intact for r in got)


def test_top_products_equal_a_full_scan(spark):
    vectors = [[math.sin(i * k) for k in range(1, 9)] for i in range(300)] + [[0.5] * 8] * 30 + [[1.0, 2.0]] * 3
    rows = list(enumerate(vectors)) + [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.top_products(df, vector_search.F.col("id") % 50 == 0)
    got = sorted(tuple(r) for r in found.collect())
    single = {r.vec_id: r.embedding for r in df.where("vec_id < 900").collect()}
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in single.items()}
    want = []
    for q in range(0, 333, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:10]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert got == sorted(want)
    assert vector_search.top_products(df.limit(0), vector_search.F.col("id") > 0).count() == 0


def test_top_products_of_repeated_ids_and_large_components(spark):
    vectors = [[math.sin(i * k) * (1e6 if i % 3 else 1.0) for k in range(1, 7)] for i in range(400)]  # some products are beyond 2**53
    rows = [(i % 390, v) for i, v in enumerate(vectors)] + [(None, vectors[0])]
    found = vector_search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), vector_search.F.col("id") % 100 == 5, k=3)
    whole = [(i % 390, [math.floor(1024 * x) for x in v]) for i, v in enumerate(vectors)]
    want = []
    for query in range(5, 390, 100):
        own = [v for i, v in whole if i == query]
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for q in own for i, v in whole if i != query)[:3]
        want += [(query, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert max(r[3] for r in want) > 2**53
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_vectors_pass_through_python_once(spark):
    df = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(20)], "vec_id long, embedding array<float>")
    plan = vector_search.top_products(df, vector_search.F.col("id") == 3)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "MapInArrow" not in plan
