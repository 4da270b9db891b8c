"""Page jobs on small pages made up for the tests."""

from __future__ import annotations

import gzip
import zlib

import pyarrow as pa
import pytest

from tablewright.llm.html import read_page
from tablewright.llm.main_text import extract_main_text, main_blocks, shared_lines
from tablewright.llm.urls import SUFFIXES, _levels, judge_urls
from tablewright.llm.warc import derive_records, derived_records

MENU = "<ul class='menu'><li>Home<li>About</ul><div>Part of the site</div>"


def test_shared_lines_are_a_longest_common_subsequence():
    assert sorted(shared_lines(list("xaybzc"), list("abqc"))) == [1, 3, 5]
    assert len(shared_lines(list("abcbdab"), list("bdcaba"))) == 4
    assert shared_lines([], ["a"]) == set()


def test_main_text(spark):
    pages = [
        (1, "http://a.org/x/1", f"<head><title>t</title></head><body>{MENU}<p>One &amp; two<br>three <b>four</b><p>five</body>"),
        (2, "http://a.org/x/2", f"<body>{MENU}<p>Other words<script>no()</script><div class='comments'><p>me too</div></body>"),
        (3, "http://b.org/", "<header>Top</header><main><h1>T</h1><p>a\n b</p><form>mail</form></main><footer>f</footer>"),
        (4, None, None), (4, None, None), (5, "http://c.org/", ""), (6, "http://d.org/", "<p>open <div class='ad'>buy"),
    ]
    docs = spark.createDataFrame([(*p, 1) for p in pages], "page_id int, url string, html string, host int").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = sorted((r["page_id"], r["text"]) for r in extract_main_text(docs).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert found == [(1, "One & two three four\n\nfive"), (2, "Other words"), (3, "T\n\na b"), (4, ""), (4, ""), (5, ""), (6, "open")]
    assert extract_main_text(docs.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    one, two = (f"<body>{MENU}<div>Part of all</div><p>{x}</body>" for x in ("First story", "Second story"))
    rows = [(1, "http://a.org/x/1", one), (1, "http://a.org/x/1", one), (2, "http://a.org/x/1?from=mail", one), (3, "http://a.org/x/2", two), (4, "http://b.org/", one), (5, "http://b.org/?a", one)]
    docs = spark.createDataFrame(rows, "page_id int, url string, html string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = sorted((r["page_id"], r["text"]) for r in extract_main_text(docs).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    alone = "Part of the site\n\nPart of all\n\nFirst story"
    assert found == [(1, "First story"), (1, "First story"), (2, "First story"), (3, "Second story"), (4, alone), (5, alone)]


@pytest.mark.parametrize("body", ["<body><p>text", "<p>text", "<span>text</span>", "text", "</head><body>text"])
def test_a_head_may_be_left_open(body):
    page = read_page(f"<html><head><meta charset='utf-8'><title>T</title><style>p {{}}</style>\n{body}")
    assert (page.title, [x.text for x in page.blocks]) == ("T", ["text"])


def _packed(codec: str, data: bytes) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, codec) as stream:
        stream.write(data)
    return sink.getvalue().to_pybytes()


def test_responses_stored_as_sent():
    html = b"<title>T</title><p>some text<a href='/x'>x</a>"
    raw = zlib.compressobj(wbits=-15)
    sent = {
        "gzip": gzip.compress(html), "x-gzip": gzip.compress(html[:9]) + gzip.compress(html[9:]), "deflate": zlib.compress(html),
        "Deflate": raw.compress(html) + raw.flush(), "br": _packed("brotli", html), "zstd": _packed("zstd", html),
        "gzip, br": _packed("brotli", gzip.compress(html)), "identity": html, "GZIP": html,
    }
    for coding, body in sent.items():
        chunks = b"".join(b"%x;a=b\r\n%s\r\n" % (len(x), x) for x in (body[:7], body[7:])) + b"0\r\n\r\n"
        for more, content in ((b"", body), (b"Transfer-Encoding: chunked\r\n", chunks)):
            stored = b"HTTP/1.1 200 OK\r\nContent-Encoding: " + coding.encode() + b"\r\n" + more + b"\r\n" + content
            meta, text = derived_records("<urn:uuid:1>", "http://a.org/", None, None, stored)
            assert text[8] == b"some textx", coding
            assert b"title: T\r\noutlink: /x\r\n" in meta[8]


def test_url_verdicts(spark):
    urls = [
        "http://Bad.spam.net/a", "http://x.example.org/es/1", "http://example.org/en/12?q", "http://good.net", "http://w.com/de/", "http://badexample.org/es/", None, "no url",
        "http://new.spam.net/#x",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = [("http://bad.spam.net/", True)] * 60 + [("http://good.net/", False)] * 200 + [("http://x.net/", None)]
    outcomes = spark.createDataFrame(labels, "url string, bad boolean")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, outcomes).collect()}
    assert found[0] == ("bad.spam.net", "/a", None, "block")
    assert found[1] == ("x.example.org", "/es/1", "example.org/es/", "block")
    assert found[2] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert found[3] == ("good.net", "", None, "allow")
    assert found[4][2:] == ("com/de/", "block")
    assert found[5][2:] == ("org/", "allow")
    assert found[6] == found[7] == ("", "", None, "allow")
    assert {r["verdict"] for r in judge_urls(pages.limit(1), outcomes.limit(0)).collect()} == {"allow"}


def test_reputation_levels(spark):
    """Hosts made up for the test."""
    hosts = {
        "www.shop.co.uk:8080": ("shop.co.uk", "co.uk"), "shop.co.uk": ("shop.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"), "a.b.com.": ("b.com", "com"),
        "me@a.b.com": ("b.com", "com"), "10.1.2.3:80": ("10.1.2.3", ""), "[::1]:80": ("[::1]", ""), "localhost": ("localhost", "localhost"), "": ("", ""),
        "x.y.city.kawasaki.jp": ("y.city.kawasaki.jp", "city.kawasaki.jp"),
    }
    found = _levels(spark.createDataFrame([(h,) for h in hosts], "host string"), [*SUFFIXES, "city.kawasaki.jp"]).collect()
    assert {r["host"]: (r["domain"], r["suffix"]) for r in found} == hosts


def test_a_bad_site_says_little_about_others_under_a_shared_suffix(spark):
    labels = [("http://www.bad.co.uk/", True)] * 80 + [(f"http://site{i}.co.uk/", False) for i in range(40)] + [("http://b.org/", False)] * 50
    pages = [(1, "http://shop.bad.co.uk/"), (2, "http://www.fine.co.uk/"), (2, "http://www.fine.co.uk/"), (3, "http://www.bad.co.uk:80/x")]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labels, "url string, bad boolean"), rules=[]).collect()
    assert sorted((r["page_id"], r["verdict"]) for r in found) == [(1, "block"), (2, "allow"), (2, "allow"), (3, "block")]


def test_derived_records(spark):
    stored = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<title>T</title><p>caf\xe9<a href='/x'>x</a>"
    rows = [("<urn:uuid:1>", "http://a.org/", "2026-01-01T00:00:00Z", "sha1:ABC", bytearray(stored), 1), (None, None, None, None, None, 2)]
    made = derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, payload_digest string, content binary, record int")).collect()
    meta, text = made[0], made[1]
    assert [r["warc_type"] for r in made] == ["metadata", "conversion"] * 2
    assert bytes(text["content"]).decode() == "caféx"
    assert meta["refers_to"] == text["refers_to"] == "<urn:uuid:1>"
    assert b"source-header-Content-Type: text/html; charset=latin-1\r\nsource-payload-digest: sha1:ABC\r\ntitle: T\r\noutlink: /x\r\n" in bytes(meta["content"])
    head, _, rest = bytes(text["record"]).partition(b"\r\n\r\n")
    assert f"Content-Length: {len(text['content'])}".encode() in head
    assert rest == bytes(text["content"]) + b"\r\n\r\n"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<article class="post has-comments"><p>Kept text</p></article>', "Kept text"),
        ('<article><h2 id="related-work">Related work</h2><p>Kept</p></article>', "Related work\n\nKept"),
        ('<article><p class="ad">buy<p>real text<ul><li class="share">tweet<li>item</ul></article>', "real text\n\nitem"),
        ('<div class="content no-sidebar"><p>Kept text</p></div>', "Kept text"),
        ('<article><p>Kept</p></article><div id="comments"><article><p>First!</p></article></div>', "Kept"),
        ('<div class="social layout"><main><table><tr><td class="ads">x<td>cell<tr><td>last</table></main></div>', "cell\n\nlast"),
    ],
)
def test_names_and_missing_end_tags(html, text):
    """Pages made up for the test."""
    assert "\n\n".join(main_blocks(read_page(html).blocks, [])) == text
