"""Address rules, main text of pages, and archives written and read back."""

from __future__ import annotations

import hashlib
import time

import pytest

from tillwise.llm.html_text import extract_text, main_text
from tillwise.llm.url_filter import RuleTree, host_and_path, judge_urls
from tillwise.llm.warc import read_archive, write_archive

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com")]


@pytest.mark.parametrize("url, rule", [
    ("http://A.Example.ORG/es/x", "example.org/es/"),
    ("http://example.org/en/12?q", "example.org/en/1"),
    ("http://example.org/en/2", "org/"),
    ("http://myexample.org/es/", "org/"),
    ("http://example.org?x=/es/", None),
    ("http://x.com#a", "com"),
    ("http://x.net/", None),
    ("example.org/es/", None),
    (None, None),
])
def test_longest_rule(url, rule):
    found = RuleTree(RULES).find(*host_and_path(url))
    assert (found and found[0]) == rule


def test_rules_agree_with_a_plain_search():
    urls = [f"http://{h}{p}" for h in ("org", "example.org", "a.example.org", "x.com", "b.net") for p in ("", "/", "/es", "/es/", "/en/1/2", "/en//1")]
    for host, path in map(host_and_path, urls):
        fits = []
        for _, rule in RULES:
            h, slash, p = rule.partition("/")
            if (host == h or host.endswith("." + h)) and path.startswith(slash + p):
                fits.append(rule)
        found = RuleTree(RULES).find(host, path)
        assert (found and found[0]) == max(fits, key=len, default=None), (host, path)


PAGE = """<html><head><title>t</title><script>x="</p>"</script></head><body><nav><a href="a>b">Home</a></nav>
<div class="ad">Buy this. Now.</div><article><h1>A &amp; B</h1><p><b>One  two,<br><p>three<i>four</i>. </p></article>
<div id="comments"><p>I disagree, strongly.</p></div><footer>&copy; us.</footer>"""


def test_article_text():
    assert main_text(PAGE) == "A & B One two, threefour."
    assert main_text(PAGE[: PAGE.index("three<i>") + 5]) == "A & B One two, three"
    assert [main_text(x) for x in (None, "", "<nav>a</nav>", "1 < 2", "<p>" * 3000 + "deep")] == ["", "", "", "1 < 2", "deep"]


PROSE = "<h1>Title</h1>" + "<p>One sentence here, and another. Then a third one.</p>" * 5


@pytest.mark.parametrize("start, end", [
    ('<div class="page no-sidebar">', "</div>"), ('<div class="has-comments">', "</div>"), ("<form action=x>", "</form>"),
    ('<form><div class="with-sidebar"><article>', "</article></div></form>"), ('<div id="menu-page"><main class="no-ads">', "</main></div>"),
    ('<article><div class="has-comments">', "</div></article>"),
])
def test_wrappers_are_no_asides(start, end):
    around = '<div class="sidebar">Buy this. Now.</div>', '<div id="comments"><p>I disagree, strongly.</p></div><form>Search</form>'
    expected = main_text(f"<body>{PROSE}</body>")
    assert expected.startswith("Title One") and expected.count("third") == 5
    assert main_text(f"<body>{start}{around[0]}{PROSE}{around[1]}{end}</body>") == expected


def test_comments_longer_than_the_article_and_teasers_stay_out():
    comments = '<div id="comments">' + '<article class="comment"><p>I disagree, strongly. So do I.</p></article>' * 20 + "</div>"
    teasers = '<div class="related"><article><a>More</a></article></div>'
    assert main_text(f"<body><article>{PROSE}</article>{teasers}{comments}</body>") == main_text(PROSE)


@pytest.mark.parametrize("tag", ["article", 'div id="x"'])
def test_long_articles_keep_their_short_parts(tag):
    long = "<p>" + "Eight words stand here, and then some more. " * 11 + "</p>"
    parts = "<div><p>A short note.</p></div><section><h2>Part</h2><div>Nested, too.</div></section>"
    table = "<table>" + "".join(f"<tr><td>c{i}</td><td><a>{i}</a></td></tr>" for i in range(10)) + "</table>"
    menu = "<section><ul><li><a>Home</a></li><li><a>News</a></li></ul></section>"
    got = main_text(f"<body>{menu}<{tag}><h1>T</h1>{long * 10}{parts}{table}{long * 10}</{tag.split()[0]}><section>All rights reserved</section></body>")
    cells = " ".join(f"c{i} {i}" for i in range(10))
    assert f"more. A short note. Part Nested, too. {cells} Eight" in got
    assert got.startswith("T Eight") and got.endswith("more.")


def test_names_inside_an_article():
    """Ids made from headings and names of inline elements drop nothing; readers' comments and link lists go."""
    page = """<article><h2 id="social-impact">Social impact</h2><p>It is large, we think.</p>
    <section id="related-work"><h3>Related work</h3><p>Others did this, too.</p></section>
    <p>A <span class="notice">b</span><img src=x>, c.</p><div id="related-posts"><h3>Related posts</h3><a>One more thing to read</a></div>
    <div id="reader-comments"><h3>Reader comments</h3><p>I disagree, strongly.</p></div></article>"""
    assert main_text(page) == "Social impact It is large, we think. Related work Others did this, too. A b, c."


@pytest.mark.parametrize("piece", ["<a", "<a ", '<b ">" ', "<a '\"", "<!", "<li>", "<b></i>", "<script>", "<p id="])
def test_broken_markup_takes_linear_time(piece):
    """Markup broken on purpose for this test; with quadratic time, a page of this size would take minutes."""
    start = time.process_time()
    main_text(piece * (300_000 // len(piece)))
    assert time.process_time() - start < 10


def test_unfinished_tags_are_text():
    assert main_text("<p>a <b") == "a <b"
    assert main_text("<p>a<!-- b > c") == "a"
    assert main_text('<p>a <i title="x>b</i> c</p>') == "a b c"


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (1, None, None), (None, "v", "<p>ü")], "page_id long, url string, html string")
    assert sorted(map(tuple, extract_text(pages).collect()), key=str) == [(1, "u", "A & B One two, threefour.", 25), (1, None, "", 0), (None, "v", "ü", 1)]


def test_archive_round_trip(spark):
    long = "é\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://b.org/x", long), (2, "http://a.org/\r\nX: y", long), (3, None, None), (4, "http://a.org/", "short"), (5, "http://A.org/", "short"), (6, "http://c.org", "z" * 10**6)]
    archive = write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r for r in read_archive(spark, archive).collect()}
    assert len(got) == 6
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert got[page].payload is None if page == 1 else bytes(got[page].payload) == payload
    assert {p: (r.record_type, r.refers_to) for p, r in got.items() if r.record_type != "response"} == {1: ("revisit", 2)}
    assert {r.page_id for r in read_archive(spark, archive, ["http://a.org/", "http://none.org/"]).collect()} == {4, 5}
    empty = write_archive(spark.createDataFrame([], "page_id long, url string, html string"))
    assert read_archive(spark, empty).count() == 0
