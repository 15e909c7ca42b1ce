"""The main text of web pages by two passes over their blocks.

The first pass decides each block alone: by the elements around it where they say what they hold
(an article, a menu, an advert), else by its share of linked text, its length and its share of stop words.
Blocks too short to judge stay open.  The second pass gives them the label of the nearest decided
neighbours.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no text; without an end tag they reach to the end of the page.
SILENT = frozenset("script style noscript template svg iframe object select textarea button title noframes".split())
NAME = re.compile(r"/?[a-zA-Z][^\s/>]*")
QUOTE_OR_END = re.compile("[\"'>]")
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
SPACES = frozenset("br td th".split())
HOLDERS = frozenset("article main body div section aside nav header footer form ul ol dl table figure dialog menu details".split())
MAIN = frozenset("article main".split())
EXTRA = frozenset("nav aside footer form dialog menu".split())
#: Whole class names, ids and roles of elements that hold no main text, and words that begin or end longer ones.
EXTRA_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert sidebar side-bar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer masthead comment comments commentlist disqus replies respond share sharing social related recommended recommendations "
    "newsletter subscribe signup login search popup modal overlay complementary contentinfo hidden".split()
)
#: Words that say of a longer name what the element has, not what it is: ``has-sidebar``, ``no-comments``.
ABOUT = frozenset("has no not with without is hide show".split())
LABEL = re.compile(r"(?<![\w-])(class|id|role|aria-label|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
UNSEEN = re.compile(r"(?<![\w:-])hidden(?![\w-]|\s*=\s*[\"']?false)|style\s*=\s*[\"'][^\"']*(?<![\w-])display:\s*none", re.I)
MAIN_NAMES = frozenset("article articlebody entry-content post-content post-body main-content main".split())
#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have he in is it its of on or that the this to was were which will with "
    "als auch auf aus bei das dem den der des die ein eine einer es für im ist mit nicht sich sie sind und von werden wird zu zum zur "
    "au aux avec ce dans de du elle en est et il la le les leur mais ne nous ou par pas pour que qui se sur un une vous "
    "al como con del el ella los las lo más no o para pero por su sus una uno y".split()
)
LINKED, STOPS_LOW, STOPS_HIGH, SHORT, LONG = 0.5, 0.1, 0.25, 70, 200
#: Least share of stop words on a page in one of these languages.
STOPS_KNOWN = 0.05


def tags(page: str):
    """Start, end, lower-case name (with a slash for an end tag, empty for comments and the like) and attributes of each tag.

    An element without text counts as one tag.  A quote that is never closed ends its tag at the next ``>``; whether a quote or an
    end tag still follows is looked up once, so a page takes time in proportion to its length.
    """
    lowered = page.lower() if len(page.lower()) == len(page) else re.sub("[A-Z]+", lambda m: m[0].lower(), page)
    last_quote = {q: page.rfind(q) for q in "\"'"}
    at = page.find("<")
    while at >= 0:
        name = NAME.match(page, at + 1)
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4)
            end = end + 3 if end >= 0 else len(page)
            yield at, end, "", ""
        elif name:
            end, quoted = name.end(), None
            while end < len(page) and (quoted or page[end] != ">"):
                stop = QUOTE_OR_END.search(page, end) if not quoted else None
                if quoted:
                    end, quoted = page.find(quoted, end) + 1, None
                elif not stop:
                    end = len(page)
                elif stop[0] == ">" or stop.start() == last_quote[stop[0]]:
                    end = page.find(">", stop.start())
                    end = end if end >= 0 else len(page)
                    break
                else:
                    end, quoted = stop.end(), stop[0]
            label, attributes = name[0].lower(), page[name.end() : end]
            end = min(end + 1, len(page))
            if label in SILENT:
                close = lowered.find(f"</{label}", end)
                close = page.find(">", close) + 1 if close >= 0 else 0
                end = close or len(page)
                label = "silent"
            yield at, end, label, attributes
        elif page[at + 1 : at + 2] in ("!", "?", "/"):
            end = page.find(">", at)
            end = end + 1 if end >= 0 else len(page)
            yield at, end, "", ""
        else:
            end = at + 1
        at = page.find("<", end)


def named(attributes: str) -> bool | None:
    """Whether an element's names say that it holds main text (True) or something else (False).

    A name of several words counts by its first or last word, unless it only tells what the element has.
    """
    found = None
    for label in LABEL.finditer(attributes):
        for name in (label[2] or label[3] or label[4] or "").lower().split():
            words = re.split("[-_:]+", name)
            if name in MAIN_NAMES:
                return True
            if name in EXTRA_NAMES or not ABOUT & set(words) and (words[0] in EXTRA_NAMES or words[-1] in EXTRA_NAMES) and "hidden" not in words:
                found = False
    return False if UNSEEN.search(LABEL.sub("", attributes)) else found


def blocks(page: str) -> list[tuple[str, int, bool | None]]:
    """Text, linked characters and what the markup says (main text, extra or nothing) of each block."""
    found, parts, linked, in_link, open_ = [], [], 0, False, [("", None)]

    def add(text):
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) * in_link

    def end():
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            found.append((text, linked, open_[-1][1]))
        parts, linked = [], 0

    at = 0
    for start, stop, name, attributes in tags(page):
        add(page[at:start])
        at = stop
        closes, name = name.startswith("/"), name.removeprefix("/")
        if name in SPACES or name == "silent":
            add(" ")
        elif name == "a":
            in_link = not closes
        elif name and name not in INLINE:
            end()
            if name in HOLDERS and closes:
                if any(n == name for n, _ in open_):
                    while open_.pop()[0] != name:
                        pass
            elif name in HOLDERS:
                now = open_[-1][1]
                if now is not False:  # within an extra part all is extra
                    says = named(attributes) if attributes and name != "body" else None
                    if name in EXTRA or name == "header" and now is None or says is False and name not in MAIN:
                        now = False
                    elif name in MAIN or says:
                        now = True
                open_.append((name, now))
    add(page[at:])
    end()
    return found


def judge(text: str, linked: int, markup: bool | None, known: bool = True) -> bool | None:
    """Whether a block alone is main text; None if it is too short to tell.

    On a page in a language without ``known`` stop words, long blocks with few links are main text.
    """
    if markup is not None:
        return markup
    if linked > LINKED * len(text):
        return False
    if len(text) < SHORT:
        return None
    if not known:
        return True
    words = text.lower().split()
    stops = sum(w in STOP_WORDS for w in words) / len(words)
    if stops >= STOPS_HIGH or stops >= STOPS_LOW and len(text) >= LONG:
        return True
    return None if stops >= STOPS_LOW else False


def main_text(page: str) -> str:
    """The main text's blocks in page order, one on each line."""
    found = blocks(page)
    words = [w for text, linked, _ in found if linked <= LINKED * len(text) for w in text.lower().split()]
    known = sum(w in STOP_WORDS for w in words) >= STOPS_KNOWN * len(words)
    alone = [judge(*b, known) for b in found]
    # a menu or advert says nothing of the text beside it
    decided = [label is not None and not (label is False and markup is False) for label, (_, _, markup) in zip(alone, found)]
    before, after, last = [], [], None
    for i, label in enumerate(alone):
        last = (i, label) if decided[i] else last
        before.append(last)
    last = None
    for i in range(len(alone) - 1, -1, -1):
        last = (i, alone[i]) if decided[i] else last
        after.append(last)
    kept = []
    for i, (block, label) in enumerate(zip(found, alone)):
        if label is None:
            near = sorted((abs(n[0] - i), n[1]) for n in (before[i], after[-1 - i]) if n)
            label = bool(near) and near[0][1]  # at equal distance both have to be main text
        if label:
            kept.append(block[0])
    return "\n".join(kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """Return ``id_col``, the columns in ``keep`` and ``main_text`` of every row; empty where a page is null or has none."""

    def run(batches):
        for batch in batches:
            texts = pa.array([main_text(p or "") for p in batch.column(0).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], [*batch.schema.names[1:], "main_text"])

    names = [id_col, *keep]
    rows = pages.select(F.col(html_col).alias("page"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(names)))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[1:]) + ", main_text string"
    return rows.mapInArrow(run, schema).toDF(*names, "main_text")
