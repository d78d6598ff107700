"""Hand-written pages in several layouts, and the whole pipeline on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os

import pytest
from loomtext.llm import html, quality

BODY = "The council met on Tuesday to talk about the old bridge. It will be closed for repairs until the end of spring."
MORE = "Residents asked for a ferry in the meantime, which the mayor promised to look into before the next meeting."


@pytest.fixture(scope="module")
def model():
    return html.fit_default()


PAGES = {
    "head and body left out": f"<title>News</title><article><h1>Bridge</h1><p>{BODY}<p>{MORE}</article>",
    "head left open": f"<html><head><title>News</title><article><h1>Bridge</h1><p>{BODY}</p><p>{MORE}</p></article>",
    "open button": f"<body><nav><button>Menu</nav><article><h1>Bridge</h1><p>{BODY}</p><p>{MORE}</p></article></body>",
    "open select": f"<body><select><option>en<article><h1>Bridge</h1><p>{BODY}</p><p>{MORE}</p></article></body>",
    "open svg": f"<body><div class=logo><svg><path d=x></div><article><h1>Bridge</h1><p>{BODY}</p><p>{MORE}</p></article>",
    "open noscript": f"<body><header><noscript><p>No</header><main><h1>Bridge</h1><p>{BODY}</p><p>{MORE}</p></main>",
    "table layout": f"<body><table><tr><td class=menu><a href=a>Home</a> <a href=b>Sport</a></td><td class=content>"
                    f"<h1>Bridge</h1><p>{BODY}</p><p>{MORE}</p></td></tr></table></body>",
    "blog": f"<body><div id=header><a href=/>Town blog</a></div><div class='post entry'><h1>Bridge</h1><p>{BODY}</p>"
            f"<p>{MORE}</p></div><div class=comments><p>First!</p></div><div id=footer>All rights reserved</div></body>",
}


@pytest.mark.parametrize("layout", PAGES)
def test_text_of_hand_written_pages(model, layout):
    assert model.text(PAGES[layout]) == f"Bridge\n{BODY}\n{MORE}"


def test_links_around_blocks_count_as_links():
    page = html.Page("<a href=x><h2>Read this next</h2></a><p>Plain text</p><div><a href=y>open link</div><p>After</p>")
    links = {t: next(f for f in own if f.startswith("links=")) for t, own in zip(page.texts, page.features) if t}
    assert links == {"Read this next": "links=4", "Plain text": "links=0", "open link": "links=4", "After": "links=0"}


def test_no_pages(spark, model):
    assert html.extract(spark.createDataFrame([], "page_id int, url string, html string"), model).count() == 0


CHINESE = "昨天下午市议会开会讨论旧桥的维修问题，与会者认为应当尽快动工。" * 2 + "居民希望在此期间能够开通渡轮，市长答应在下次会议之前研究。"


def test_scripts_without_spaces_pass_the_quality_rules(spark):
    docs = spark.createDataFrame([(1, CHINESE), (2, "短文"), (3, BODY), (4, "x" * 400)], "doc_id int, text string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {1, 3}
