"""Articles come out whole and everything around them stays out."""

from __future__ import annotations

import time

import pytest
from corpus_rows import prose

from slotwise.llm.main_text import extract_main_text, main_text

LONG = " ".join(prose(8, 60).split())
PAGES = {
    "full": (
        f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
        f"<header><a href='/'>Site</a></header><nav><ul><li><a href=/a>News</a></li></ul></nav><!-- ad > -->"
        f"<div class=\"ad\">Buy this &amp; that now.</div><article><h1>Title &eacute;</h1><p>{LONG}</p><p>Short.</p>"
        f"<div class='cookie-notice'>We use cookies.</div><ul><li>One<li>Two</ul><p>a&nbsp; b<br>c\n d</p>"
        f"<section id='comments'><p>{LONG} said a reader</p></section></article>"
        f"<aside>{LONG}</aside><form>Name <input name=n></form><footer>&copy; site</footer></body></html>",
        f"Title é\n{LONG}\nShort.\nOne\nTwo\na b c d",
    ),
    "broken": (f"<article><p><b>First.<br><p>Second.</p><div class=ad>Buy.</div><p>{LONG[:40]}", f"First.\nSecond.\n{LONG[:40]}"),
    "unmarked": (f"<div id=menu>Menu</div><div>{LONG}</div><div>{LONG} again</div><div class=footer>End</div>", f"{LONG}\n{LONG} again"),
    "cut in a tag": ("<article><p>Text.</p><p cla", "Text."),
    "page-wide wrappers": (
        f"<form id=aspnet><div class='layout with-sidebar'><nav>Menu</nav><article><p>{LONG}</p></article>"
        f"<div class='sidebar left'>Side</div><section id=comments><article><p>Nice!</p></article></section></div></form>",
        LONG,
    ),
    "page-wide form without article": (f"<form action=/><div class=menu>Menu</div><p>{LONG}</p></form>", LONG),
    "links in the article": (
        f"<article><h1><a href=/>Title</a></h1><p>By <a>R&amp;D</a></p><p>{LONG}</p><ul><li><a href=x>Source</a></ul>"
        f"<p><a>Last link</a></p></article><div>After</div>",
        f"Title\nBy R&D\n{LONG}\nSource\nLast link",
    ),
    "names that only hold a noise word": (
        f"<article><div class='entry-header'><h1>Title</h1></div><p class='share-price'>Up 3.</p><p>{LONG}</p>"
        f"<div class='cookie-notice'>We use cookies.</div><div class='share buttons'>Share</div></article>",
        f"Title\nUp 3.\n{LONG}",
    ),
    "two short lines": ("<div class=nav>Menu</div><p>Closed today.</p><p>Back soon.</p>", "Closed today.\nBack soon."),
    "teasers beside the article": (f"<aside><article>Teaser</article></aside><main><p>{LONG}</p></main>", LONG),
    "nothing": ("<nav>Only a menu</nav>", ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_page(name):
    source, text = PAGES[name]
    assert main_text(source) == text


@pytest.mark.parametrize("damage", ["<a b ", "<b>", "<div>", "</i>", '<a b="', "<p class='", "<!-- ", "<ul><li>", "<form>", "&", "< "])
def test_damaged_pages_take_little_time(damage):
    """Made-up damage: a megabyte of the same unfinished markup."""
    started = time.process_time()
    main_text(f"<article><p>{LONG}</p>" + damage * (1_000_000 // len(damage)))
    assert time.process_time() - started < 20


def test_table(spark):
    source, text = PAGES["full"]
    rows = [(1, "u", source, "x"), (1, "u", source, "x"), (None, None, None, None), (2, "v", "<p>" * 20_000 + LONG, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_main_text(pages)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, "u", text), (1, "u", text), (None, None, ""), (2, "v", LONG)], key=str
    )
    assert extract_main_text(pages.limit(0)).count() == 0
