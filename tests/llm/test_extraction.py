"""Main text extraction, on pages made up for the test in layouts the tree was not trained on."""

import re
from html import unescape

import numpy as np
import pyarrow.parquet as pq
import pytest

from trainscope.llm.extraction import classify, extract_text, main_text, text_blocks, train

LONG = "This sentence stands for a whole paragraph of the article and has more than enough words in it. " * 2
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/a">About us</a></li><li><a href="/c">Contact</a></li></ul>'


def text(html):
    return " ".join(html.split())


PAGES = {
    "article element": (
        f"<nav>{MENU}</nav><header><h1>Site</h1></header><article><h1>Title</h1><p>{LONG}<p>Yes.<p>{LONG}"
        f"</article><aside>{LONG}</aside><footer>{LONG}</footer>",
        f"Title {LONG}Yes. {LONG}",
    ),
    "named divisions": (
        f'<div class="main-menu">{MENU}</div><div id="content"><p>{LONG}</p><p>{LONG}</p></div>'
        f'<div class="sidebar"><p>{LONG}</p></div><div id="comments"><div><p>{LONG}</p></div></div>'
        f'<div class="cookie-notice">{LONG}</div>',
        f"{LONG} {LONG}",
    ),
    "no hints at all": (
        f"{MENU}<div>{LONG}</div><div>{LONG}</div><div>{LONG}</div>{MENU}",
        f"{LONG} {LONG} {LONG}",
    ),
    "menu and comments inside the article": (
        f'<article><p>{LONG}</p><div class="share">Share this</div>{MENU}<p>{LONG}</p>'
        f'<section class="comments"><p>{LONG}</p></section></article>',
        f"{LONG} {LONG}",
    ),
    "forms, scripts and styles": (
        f"<style>p {{}}</style><article><script>if (a < b) '</p>'</script><p>{LONG}</p>"
        f'<form><p>{LONG}</p><input value="x > y"></form><!-- <p>{LONG}</p> --></article>',
        LONG,
    ),
    "references, inline markup and white space": (
        "<article><p>A&amp;B &lt;tag&gt; &eacute;&#233; 1 < 2\n\t<b>bo</b>ld<br>next</article>",
        "A&B <tag> éé 1 < 2 bold next",
    ),
    "cut short": (f"<article><p>{LONG}</p><p>half a tag <a href='", f"{LONG} half a tag"),
    "hidden text": (f"<article><p hidden>{LONG}</p><p>{LONG}</p></article>", LONG),
    "empty": ("", ""),
    "only markup": ("<html><body></body></html>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_layouts(name):
    html, want = PAGES[name]
    assert main_text(html) == text(want)


def without_hints(html):
    """The same page in plain `div` elements, without classes, ids and roles."""
    html = re.sub(r"<(/?)(?:nav|article|aside|footer|header|main|section|form)\b", r"<\1div", html)
    return re.sub(r"""\s(?:class|id|role)\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>]+)""", "", html)


def test_whole_pages_with_and_without_hints(data_dir):
    """Against cutting out the article element, which every page of the table has."""
    pages = pq.read_table(f"{data_dir}/sf0.01/pages.parquet", columns=["html"])["html"].to_pylist()
    right = plain = 0
    for html in filter(None, pages):
        article = re.search(r"<article>(.*?)(</article>|$)", html, re.S)[1]
        blocks = re.split(r"</?(?:p|h1|br|li|ul|div|table|tr|td)\b[^>]*>", article)
        texts = [" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks]
        want = " ".join(filter(None, texts))
        right += main_text(html) == want
        plain += main_text(without_hints(html)) == want
    assert right == len(pages)
    assert plain >= 0.9 * len(pages)


def test_links_count_by_words():
    block = text_blocks("<p>one <a href=x>two three</a> four</p>")[0]
    assert (block.text, block.words, block.linked) == ("one two three four", 4, 2)


def test_tree_learns_a_rule():
    rows = np.random.default_rng(0).random((300, 3))
    labels = (rows[:, 0] > 0.4) & (rows[:, 2] < 0.7)
    tree = train(rows[:200], labels[:200])
    assert (classify(tree, rows[:200]) == labels[:200]).all()
    assert (classify(tree, rows[200:]) == labels[200:]).mean() > 0.95


def test_rows_keep_their_columns(spark):
    rows = [(1, "u", f"<article>{LONG}</article>"), (2, None, None), (2, None, None)]
    df = spark.createDataFrame(rows, "page_id long, text string, html string")
    got = sorted((r["document"]["page_id"], r["document"]["text"], r["text"]) for r in extract_text(df).collect())
    assert got[0] == (1, "u", text(LONG))
    assert [g[2] for g in got[1:]] == ["", ""]
    assert extract_text(df.limit(0)).collect() == []
