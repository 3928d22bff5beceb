"""Articles cut out of made-up pages in several templates; hosts, texts and names are invented."""

from __future__ import annotations

import pytest

from feedload.llm import webpages

SCHEMA = "page_id long, url string, html string, text string"


def marked(n: int, paragraphs: int) -> tuple[str, str]:
    """A page with an article element, and its text."""
    texts = [f"Paragraph {n} {i} says &lt;this&gt; &amp; that." for i in range(paragraphs)]
    html = (
        f"<!DOCTYPE html><html><head><title>T{n}</title><script>var t='</p>';</script></head><body><nav><ul><li><a href='/x'>menu {n}</a></ul></nav>"
        f"<!-- ad --><div class='ad'>Buy {n}</div><article><h1>Title  {n}</h1><p><b>Lead\n{n}.<br><p>{'</p><p>'.join(texts)}</p></article><footer>&copy; x</footer>"
    )
    return html, "\n".join([f"Title {n}", f"Lead {n}.", *(t.replace("&lt;", "<").replace("&gt;", ">").replace("&amp;", "&") for t in texts)])


def plain(n: int, paragraphs: int) -> tuple[str, str]:
    """A page whose article is in a div that nothing marks."""
    texts = [f"Story {n} part {i} goes on and on with <a href=#>some links</a> in it." for i in range(paragraphs)]
    extra = f"<ul><li>point {n}<li>other</ul>" if n % 3 else "<table><tr><td>a<td>b</tr><tr><td>c<td>d</table>"
    html = (
        f"<body class='with-sidebar'><div id=page class='has-sidebar'><header><h2>Site</h2></header><div class='cookie-notice'>We use cookies</div>"
        f"<div class=post-{n}><span>Share this story</span><h1>Head {n}</h1><p>{'<p>'.join(texts)}{extra}<form><p>Write to us</form></div>"
        f"<aside>Side {n}</aside><section id='comments'><p>Reader {n} says a lot about all this and more.</p></section></div></body>"
    )
    lines = [f"point {n}", "other"] if n % 3 else ["a b", "c d"]
    return html, "\n".join([f"Head {n}", *(t.replace("<a href=#>", "").replace("</a>", "") for t in texts), *lines])


@pytest.mark.parametrize("template", [marked, plain])
def test_articles_are_whole_and_alone(spark, template):
    pages = [template(n, 1 + n % 5) for n in range(60)]
    rows = [(n, f"https://www.Site.example/{n}", html, "old") for n, (html, _) in enumerate(pages)]
    rows += [(100 + n, f"http://other{n}.example?p", *template(n, 3)[:1], None) for n in range(3)]
    found = {r.page_id: r for r in webpages.extract(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert [found[n].text for n in range(60)] == [text for _, text in pages]
    assert all(r.n_chars == len(r.text) for r in found.values())
    assert all(found[100 + n].text.removeprefix("Share this story\n") == template(n, 3)[1] for n in range(3))


def test_odd_pages(spark):
    rows = [(1, None, None, None), (2, "x", "", None), (3, "//h.example", "just text &eacute;", None), (4, "//h.example", "<p>a<p>b <i>c</i>d", None)]
    rows += [(5, None, "<div>" * 5000 + "deep", None), (6, None, "<a title='x>broken", None), (7, None, "<script>x", None), (8, None, "long word " * 200_000, None), (4, None, "<p>again", None)]
    found = sorted((r.page_id, r.text) for r in webpages.extract(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found[:4] == [(1, ""), (2, ""), (3, "just text é"), (4, "a\nb cd")] and found[4:6] == [(4, "again"), (5, "deep")]
    assert found[7] == (7, "") and len(found[8][1]) == 1_999_999
    assert webpages.extract(spark.createDataFrame([], SCHEMA)).collect() == []


def test_wrapper_of_two_pages():
    one, two = ("<body><h1>a</h1><p>x</p><p>y</p></body>", "<body><div>lead</div><h1>b</h1><p>z</p></body>")
    merged = webpages._merged(webpages.read(one).wrapper(), webpages.read(two).wrapper())
    assert webpages.expression(merged) == "<body>(<div>#</div>)?<h1>#</h1>(<p>#</p>)+</body>"
    pairs = "<dl><dt>a<dd>b<dt>c<dd>d</dl>"
    assert webpages.expression(webpages.read(pairs).wrapper()) == "<dl>(<dt>#</dt><dd>#</dd>)+</dl>"
