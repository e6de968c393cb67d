"""The main text of web pages, found by the ratios of their tag paths.

Every piece of text has a path of tags from the root of the page.  Per path
the length of the text and its punctuation are set against the number of
pieces: prose has long pieces with punctuation, menus and link lists have
neither.  Paths are smoothed with the others of their container and both ratios
are fused.  The best container leads to the article's root, and all below that
root is kept, short blocks and tables too.  Outside of it, only containers not
far below the best are kept.  Elements that are never part of an article, such
as navigation, are left out first.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_START = re.compile(r"<(?:(!--)|([!?])|/?[a-zA-Z])")
#: A tag with its attributes; quotes may hold a ">".  No part gives back what it took, so the time is linear.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""")
_UNQUOTED_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"'][^\s>]*))""", re.I)
_WORD = re.compile(r"[A-Za-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，！？]")

#: Elements whose content is no text of the page.
RAW = frozenset("script style template noscript title textarea iframe svg".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stand within a line of text.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark picture q s samp small source span strike strong sub sup svg time tt u var wbr".split())
#: Elements that are never part of an article.
ASIDE = frozenset("nav header footer aside menu dialog button select".split())
#: Words of a class, id or role that mark the same.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header menu nav navbar navigation newsletter notice pagination popup promo related replies reply share sharing "
    "sidebar social sponsor sponsored subscribe widget".split()
)
#: Those of them that mark what readers wrote.
READERS = frozenset("comment comments disqus replies reply".split())
HEADING = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold a region of a page.
CONTAINER = frozenset("html body main article section div td center".split())
#: Elements that hold an article, and those that no name makes an aside.
ARTICLE = frozenset(("article", "main"))
WHOLE = ARTICLE | {"html", "body"}
#: Share of the best container's score that prose outside of the article needs.
THRESHOLD = 0.02
#: An article this many times shorter than another is a teaser.
TEASER = 10


@dataclass(slots=True)
class Element:
    """An element of a page; ``parent`` is a position in the page's list of elements.

    ``title`` has the words of an id that alone makes the element an aside, if they may come from its heading.
    """

    tag: str
    parent: int
    named_aside: bool = False
    title: tuple[str, ...] = ()


def tags(html: str) -> Iterator[tuple[int, int, re.Match | None]]:
    """Start, end and match of every tag; comments and declarations have no match.

    Once a tag's quotes never end, quotes no longer count, and once no ``>``
    follows, the rest is text.  The caller may send a position to go on from.
    """
    at, quotes = 0, True
    while start := _START.search(html, at):
        first, tag = start.start(), None
        if start[1] or start[2]:
            end = html.find("-->" if start[1] else ">", start.end())
            if end < 0 and start[2]:
                return
            end = len(html) if end < 0 else end + (3 if start[1] else 1)
        else:
            tag = _TAG.match(html, first) if quotes else None
            if tag is None:
                quotes, tag = False, _UNQUOTED_TAG.match(html, first)
            if tag is None:
                return
            end = tag.end()
        at = (yield first, end, tag) or end


def new_element(name: str, parent: int, attributes: str) -> Element:
    """An element with what its names say; headings and parts of a line are never asides by name."""
    if name in INLINE or name in HEADING:
        return Element(name, parent)
    found = [(m[1].lower(), tuple(w.lower() for w in _WORD.findall(m[2] or m[3] or m[4] or ""))) for m in _NAMES.finditer(attributes)]
    marks = [(kind, words) for kind, words in found if not ASIDE_NAMES.isdisjoint(words)]
    title = ()
    if len(marks) == 1 and marks[0][0] == "id" and len(marks[0][1]) > 1 and READERS.isdisjoint(marks[0][1]):
        title = marks[0][1]
    return Element(name, parent, name == "form" or bool(marks), () if name == "form" else title)


def read_page(html: str) -> tuple[list[Element], list[tuple[int, int, str]]]:
    """All elements, parents first, and the pieces of text as ``(block, element, text)``."""
    elements, stack, pieces, at, block = [Element("", 0)], [0], [], 0, 0
    places: dict[str, list[int]] = defaultdict(list)  # where the open elements of each tag are on the stack

    def close(place: int) -> None:
        while len(stack) > place:
            places[elements[stack.pop()].tag].pop()

    found = tags(html)
    item = next(found, None)
    while item:
        start, end, tag = item
        if start > at:
            pieces.append((block, stack[-1], html[at:start]))
        at, name = end, tag[2].lower() if tag else ""
        if name:
            block += name not in INLINE
        if not name:
            pass
        elif tag[1]:
            if places[name]:
                close(places[name][-1])
        elif name in RAW and not tag[3].endswith("/"):
            last = re.compile(rf"</{re.escape(name)}\s*+>", re.I).search(html, at)
            at = last.end() if last else len(html)
        elif name not in VOID and not tag[3].endswith("/"):
            if name not in INLINE and places["p"]:  # a new block ends an open paragraph
                if places["p"][-1] > max((places[c][-1] for c in CONTAINER if places[c]), default=0):
                    close(places["p"][-1])
            elements.append(new_element(name, stack[-1], tag[3]))
            places[name].append(len(stack))
            stack.append(len(elements) - 1)
        try:
            item = found.send(at)
        except StopIteration:
            item = None
    if at < len(html):
        pieces.append((block, stack[-1], html[at:]))
    return elements, pieces


def free_titled_sections(elements: list[Element], pieces: list[tuple[int, int, str]]) -> None:
    """Sections whose id only repeats their heading, like "related-work", are no asides unless most of their text is links."""
    if not any(x.title for x in elements):
        return
    heading, link = [0] * len(elements), [False] * len(elements)
    for e, x in enumerate(elements[1:], 1):
        heading[e] = e if x.tag in HEADING else heading[x.parent]
        link[e] = link[x.parent] or x.tag == "a"
    size, linked, words = [0] * len(elements), [0] * len(elements), defaultdict(list)
    for _, e, piece in pieces:
        size[e] += len(piece.strip())
        linked[e] += len(piece.strip()) * link[e]
        if heading[e]:
            words[heading[e]] += (w.lower() for w in _WORD.findall(unescape(piece)))
    for e in range(len(elements) - 1, 0, -1):
        size[elements[e].parent] += size[e]
        linked[elements[e].parent] += linked[e]
    for h, said in words.items():
        section = elements[elements[h].parent]
        if section.title == tuple(said) and 2 * linked[elements[h].parent] < size[elements[h].parent]:
            section.named_aside = False


def asides(elements: list[Element], pieces: list[tuple[int, int, str]]) -> list[bool]:
    """By element, whether it is or lies in an aside.

    A name alone says little of an element around the article, such as
    ``<div class="no-sidebar">`` or a form around the page.  So an element that
    holds an ``article`` or ``main``, or most of the text, is no aside by name.
    Two things still are: short teasers, and comments longer than the article
    that the page marks as such.
    """
    out, free, size = [False] * len(elements), [True] * len(elements), [0] * len(elements)
    for e, x in enumerate(elements):
        out[e] = out[x.parent] or x.tag in ASIDE
        free[e] = free[x.parent] and (not x.named_aside or x.tag in WHOLE)
    for _, e, piece in pieces:
        if not out[e]:
            size[e] += len("".join(piece.split()))
    for e in range(len(elements) - 1, 0, -1):
        size[elements[e].parent] += size[e]
    articles = [e for e, x in enumerate(elements) if x.tag in ARTICLE and size[e]]
    marked = [e for e in articles if free[e]]
    articles = [e for e in articles if not elements[e].named_aside]
    longest = max((size[e] for e in articles), default=0)
    holds = [False] * len(elements)
    for e in articles:
        while size[e] * TEASER >= longest and e and not holds[e]:
            holds[e], e = True, elements[e].parent
    for e, x in enumerate(elements):
        out[e] = out[e] or out[x.parent]
        if x.named_aside and x.tag not in WHOLE and not holds[e] and not out[e]:
            around, up = set(), e
            while 2 * size[e] > size[0] and up:
                around.add(up := elements[up].parent)
            out[e] = not around or any(size[a] * TEASER >= size[e] for a in marked if a not in around)
    return out


def _prose(n: int, length: int, marks: int) -> float:
    """Length and punctuation a piece, times the length, so that one long caption is no article."""
    return length / n * (1 + marks) / n * length


def _around(elements: list[Element], blocks: list[tuple[int, str, bool]], holder: list[int]) -> int:
    """The least element around all containers of prose and the title."""
    held: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for e, text, _ in blocks:
        for i, n in enumerate((1, len(text), len(_PUNCTUATION.findall(text)))):
            held[holder[e]][i] += n
    score = {h: _prose(*numbers) for h, numbers in held.items()}
    least = THRESHOLD * max(score.values())
    around = {h for h, s in score.items() if s >= least}
    around |= {holder[e] for e, _, links in blocks if elements[e].tag == "h1" and not links}
    below = [int(e in around) for e in range(len(elements))]
    for e in range(len(elements) - 1, 0, -1):
        below[elements[e].parent] += below[e]
    return max(e for e, n in enumerate(below) if n == len(around))


def main_text(html: str | None) -> str:
    """The article's blocks, joined by one space."""
    elements, pieces = read_page(html or "")
    free_titled_sections(elements, pieces)
    out = asides(elements, pieces)
    # By element: the tag path of its region, the region's own element, the outermost article and whether it is in a link.
    path, region, holder, article, link = ([0] * len(elements) for _ in range(5))
    paths: dict[tuple[int, str], int] = {}
    for e, x in enumerate(elements[1:], 1):
        up = x.parent
        path[e] = path[up] if x.tag in INLINE else paths.setdefault((path[up], x.tag), len(paths) + 1)
        region[e], holder[e] = (path[e], e) if x.tag in CONTAINER else (region[up], holder[up])
        article[e] = article[up] or (e if x.tag in ARTICLE else 0)
        link[e] = link[up] or x.tag == "a"

    blocks: list[tuple[int, str, bool]] = []
    for _, block in groupby((p for p in pieces if not out[p[1]]), key=itemgetter(0)):
        parts = list(block)
        if text := " ".join(unescape("".join(p for _, _, p in parts)).split()):
            blocks.append((parts[0][1], text, all(link[e] or p.isspace() for _, e, p in parts)))
    if not blocks:
        return ""
    regions: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for e, text, _ in blocks:
        for i, n in enumerate((1, len(text), len(_PUNCTUATION.findall(text)))):
            regions[region[e]][i] += n
    score = {r: _prose(*numbers) for r, numbers in regions.items()}
    best = max(score, key=score.__getitem__)
    prose = {r for r, s in score.items() if s >= THRESHOLD * score[best]}

    roots = {article[e] for e, _, _ in blocks if region[e] == best} - {0}
    whole = False
    if not roots:
        roots = {_around(elements, blocks, holder)}
        whole = any(elements[r].tag in ("", "html", "body") for r in roots)
    # By element: the child of a root that it lies in.
    part = [0] * len(elements)
    inside = [False] * len(elements)
    for e, x in enumerate(elements):
        inside[e] = e in roots or inside[x.parent]
        part[e] = part[x.parent] or (e if x.parent in roots else 0)
    # Below the whole page, parts of links alone are its menus.
    other = {part[e] for e, _, links in blocks if not (whole and links)}
    return " ".join(text for e, text, _ in blocks if region[e] in prose or inside[e] and part[e] in other)


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    Character references are decoded and white space within a block becomes
    one space.  A page that is null, empty or without an article has an empty
    text.  Each row is read on its own, so repeated rows do not matter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["id", "url", "text"])

    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    found = rows.mapInArrow(run, "id long, url string, text string")
    return found.select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text", F.length("text").cast("long").alias("n_chars"))
