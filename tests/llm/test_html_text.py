from __future__ import annotations

import time

import pytest

from tidemark.llm.html_text import extract_text, main_text, second_pass

LONG = "This is a sentence that the author has written for the article, and it is long enough to be decided."
# Made-up pages.
OPEN_PAGE = f"""<html><head><title>T</title><style>p {{}}</style></head><body>
<div id="top-menu"><a href="/">Home</a> <a href="/a">All</a></div><header class="masthead">Site name</header>
<div class="content"><h1>A &amp; B &lt;c&gt;</h1><p>{LONG}<p>Short&nbsp;one.
<script>document.write("<p>no</p>")</script><p>{LONG.upper()} 1 < 2</div>
<div class="sidebar"><div>{LONG}</div></div><p><a href="/x">{LONG}</a></p>
<form><p>{LONG}</p></form><section id="comments"><p>{LONG}</p></section><footer>&copy; {LONG}</footer></body></html>"""


def test_page_without_article_element():
    assert main_text(OPEN_PAGE).split("\n\n") == ["A & B <c>", LONG, "Short one.", LONG.upper() + " 1 < 2"]


def test_article_element_decides_place():
    page = f"<p>{LONG}</p><article><header><h1>Title</h1></header>x<br>y<p>%%% ***</p><aside>{LONG}</aside><div class='ad'><div>a</div>b</div>end</article><p>{LONG}</p>"
    assert main_text(page) == "Title\n\nx y\n\n%%% ***\n\nend"
    assert main_text("<main><p>only</p></main><nav>" + LONG) == "only"


def test_open_page_in_a_language_without_stop_words():
    # Made-up sentences.
    polish = "Wczoraj wieczorem nad jeziorem zebrali się mieszkańcy wsi, żeby wspólnie obejrzeć pokaz sztucznych ogni."
    russian = "Вчера вечером жители деревни собрались у озера, чтобы вместе посмотреть большой праздничный салют."
    japanese = "昨日の夜、村の人々は湖のほとりに集まり、みんなで大きな花火を見ました。とても楽しい夜でした。"
    for text in (polish, russian, japanese):
        page = f"<div><a href='/'>{text}</a></div><div>{text}</div><div>{text}</div><div class='footer'>{text}</div>"
        assert main_text(page) == f"{text}\n\n{text}"
    assert main_text(f"<div>{LONG}</div><div>{polish}</div><div><a href='/'>{LONG}</a></div><div>{LONG}</div>").count(LONG) == 2


def test_links_in_an_article_reject_only_themselves():
    assert main_text("<article><p>One.</p><p><a href='/x'>More of this</a></p><p>Two.</p></article>") == "One.\n\nTwo."
    assert second_pass([False, None, True, None, False], [2] * 5) == [False, True, True, True, False]


def test_undecided_blocks_follow_the_nearest_decided_one():
    assert second_pass([None, False, None, None, True, None], [1] * 6) == [False, False, False, True, True, True]
    assert second_pass([False, None, True], [1, 1, 1]) == [False, True, True]
    assert second_pass([False, None, None], [0, 2, 1]) == [False, True, False]


@pytest.mark.parametrize("page", [
    "<article><div class='elementor-widget text'><p>{0}</p></div><div class='elementor-widget'><p>{0}</p></div></article>",
    "<div class='site-content has-sidebar'><p>{0}</p><p>{0}</p></div><div class='sidebar'><p>{0}</p></div>",
    "<form action='/'><div><p>{0}</p><p>{0}</p></div><form class='login'>Name</form></form>",
    "<p class='notice'>Ad<p>{0}<p>{0}",
    "<svg/><p>{0}</p><p>{0}</p>",
    "<article><p>{0}</p><p><a href='/x'>{0}</a></p><ul><li><a href='/a'>One</a> <a href='/b'>Two</a></ul></article>",
    "<ul><li class='ad'>x<li>y</ul><div>{0}</div><div class='comment-list'><p>{0}</p><p>{0}</p><p>{0}</p></div><div>{0}</div>",
])
def test_wrappers_and_open_ends_keep_the_article(page):
    assert main_text(page.format(LONG)).replace("y\n\n", "") == f"{LONG}\n\n{LONG}"


@pytest.mark.parametrize("broken", ["<script ", "<!", "<svg <", "<a href='", "<div>", "<div class='ad'>", "</p><li>", "<!-", "<li><div>", "<p title=\"", "<span class=ad>x"])
def test_broken_markup_takes_linear_time(broken):
    page = broken * (2_000_000 // len(broken))
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 20


def test_odd_pages(spark):
    pages = [None, "", "<", "plain text", "<p", "<!-- open", "<script>never closed <p>x</p>", "<a href='", "&#0;&bogus;", "<p>" * 50_000 + "deep", '<a "' * 20_000, LONG * 3000]
    rows = [(i, None, p, "x", 1) for i, p in enumerate(pages)]
    got = {r.id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")).collect()}
    assert [got[i].text for i in (0, 1, 5, 6)] == [""] * 4
    assert got[11].text == LONG * 3000 and all(r.n_chars == len(r.text) for r in got.values())
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
