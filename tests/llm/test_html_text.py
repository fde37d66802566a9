"""Main-text extraction on made-up pages and on every page of the small tables."""

from __future__ import annotations

import html
import os
import re

import pytest

from candela.llm import html_text

LONG = "word " * 40


@pytest.fixture(scope="module")
def tree():
    x, y = html_text.labelled_table()
    tree = html_text.fitted_tree(x, y)
    assert [html_text.is_main(tree, row) for row in x.tolist()] == y.tolist()
    return tree


@pytest.mark.parametrize("page, text", [
    ("", ""), (None, ""), ("<p>", ""), ("<nav><a href=/>Home</a></nav>", ""),
    ("<article><h1>A&amp;B &lt;i&gt;</h1><p>x\n  y&nbsp;z<br>w</article>", "A&B <i>\nx y z w"),
    ("<article><p>Yes.<script>var a='</p>';</script><!-- <p>no --></p><p>One <b>two</b>three", "Yes.\nOne twothree"),
    (f"<div class='comments'><p>{LONG}</p></div><article><p>Short.</p><div id=sidebar>{LONG}</div></article>", "Short."),
    (f"<header><p>{LONG}</p></header><main><header><h1>Title</h1></header><p>{LONG}</p><form><p>{LONG}</p></form></main>",
     f"Title\n{LONG.strip()}"),
    ("<article><p>1 < 2 and 3 > 2</p><p class=lead>Adds it up</p></article>", "1 < 2 and 3 > 2\nAdds it up"),
])
def test_made_up_pages(tree, page, text):
    assert html_text.main_text(page, tree) == text


@pytest.mark.parametrize("page", [
    '<main class="has-sidebar">{}</main>', '<article class="post comments-open">{}</article>',
    '<div style="overflow:hidden"><article>{}</article></div>', '<div class="page modal"><article>{}</article></div>',
    '<form id=all><main>{}</main></form>', '<article><div data-state="menu hidden">{}</div></article>',
])
def test_wrappers_keep_their_article(tree, page):
    text = f"<h1>Title</h1><p>{LONG}</p><p>Short end.</p>"
    after = "<footer>All rights reserved</footer>"
    assert html_text.main_text(page.format(text) + after, tree) == f"Title\n{LONG.strip()}\nShort end."


@pytest.mark.parametrize("words", [1, 2, 5, 12, 40, 150])
@pytest.mark.parametrize("start, text", [
    ("<nav><a href=/>Home</a></nav><article>", ""), ("<nav><ul><li><a href=/>Home page</a></li></ul></nav><main>", ""),
    (f"<article><p>{LONG}</p><p><a href=/more>Read this too</a></p>", f"{LONG.strip()}\nRead this too\n"),
])
def test_last_paragraph_after_links_is_kept(tree, start, text, words):
    """Pages that end with their article, without a footer."""
    last = " ".join(["last"] * words)
    assert html_text.main_text(f"{start}<p>{last}</p>", tree) == text + last


@pytest.mark.parametrize("tag", [
    "div hidden", "div style='color:red; display: none'", "div class='box site-footer'", "div id=cookie-notice", "section class=comments",
])
def test_hidden_and_named_parts_are_left_out(tree, tag):
    part = f"<{tag}><article><p>{LONG}</p></article></{tag.split()[0]}>"
    assert html_text.main_text(f"<article><p>Text of the page.</p></article>{part}<footer>End</footer>", tree) == "Text of the page."


@pytest.mark.parametrize("page, text", [
    ("<article><p>One <svg class='i'/>two</p><p>Three</p></article>", "One two\nThree"),
    ("<article><p>One <img alt='a > b leak' title=\"x>y\">two</p><p class=a\"b>Three</p></article>", "One two\nThree"),
    (f"<form id=f><div><h1>Title</h1><p>{LONG}</p></div></form>", f"Title\n{LONG.strip()}"),
    (f"<form id=f><nav><a href=/>Home</a></nav><p>{LONG}</p></form><footer>End</footer>", LONG.strip()),
    (f"<article><p>One</p><p class=advert>{LONG}</p><p>Two</p><p class=ads>{LONG}<p>Three</article>", "One\nTwo\nThree"),
    (f"<article><ul><li class=share>{LONG}<li>One</ul><h2 id=search>Search</h2><hr class=menu><p>Two</article>", "One\nSearch\nTwo"),
    (f"<article><p>One</p></article><ol class=commentlist><li>{LONG}</ol><div class=comment-body><p>{LONG}</p></div>", "One"),
    (f"<main><p>{LONG}</p></main><a href=/x><div>{LONG}</div><div>{LONG}</div></a>", LONG.strip()),
    (f"<p>Posted today</p><p>{LONG}</p><article><p>One</p></article><p>{LONG}</p><p>End</p>", "One"),
    (f"<p>{LONG}</p><ol class=comments><li><article>{LONG}</article></ol>", LONG.strip()),
    (f"<article><p><a href=/x>One</p><p>{LONG}</p></article>", f"One\n{LONG.strip()}"),
])
def test_markup_seen_on_real_pages(tree, page, text):
    assert html_text.main_text(page, tree) == text


def test_tags_without_end_take_linear_time(tree):
    """Invented broken markup, long enough to hang a pattern that backtracks."""
    for piece in ("<p a='", "<a b=\"x ", "<p = ", "<svg ", "<"):
        html_text.main_text(piece * 50_000, tree)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_pages_give_their_article(spark, folder):
    """The stored pages mark their article, so its text is known without the classifier."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    found = html_text.page_texts(spark, tables).collect()
    assert len(found) == spark.read.parquet(f"{tables}/pages.parquet").count()
    for r in found:
        article = re.search(r"<article>(.*)</article>", pages[r["page_id"]] or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        lines = [" ".join(html.unescape(re.sub(r"<[^>]*>", " ", b)).split()) for b in blocks]
        assert r["text"] == "\n".join(x for x in lines if x)
        assert r["n_chars"] == len(r["text"])


def test_clashing_columns_and_empty_table(spark):
    pages = spark.createDataFrame([(1, "<article><p>A b</p></article>", "old", 7)], "page_id long, html string, text string, _html long")
    assert [tuple(r) for r in html_text.extracted_pages(pages).collect()] == [(1, 7, "A b", 3)]
    assert html_text.extracted_pages(pages.limit(0)).count() == 0
