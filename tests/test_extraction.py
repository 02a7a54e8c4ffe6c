"""Extraction jobs on small pages built here, including malformed and missing markup.

All page content below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagemill.operators import pages
from pagemill.operators.html.nodes import page_nodes
from pagemill.operators.html.select import compact_text, first, select, spaced_text, strings, trimmed_text
from pagemill.schemas import ITEM_FETCHES, LIST_PAGES

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def list_pages(spark, rows):
    """rows: (fetch_id, section, page, html); url and time are filled in."""
    data = [(f, s, p, f"https://x.test/{s}?page={p}", T0 + dt.timedelta(minutes=f), h) for f, s, p, h in rows]
    return spark.createDataFrame(data, LIST_PAGES)


def item_fetches(spark, rows):
    """rows: (fetch_id, url, html) for successful first attempts, or (fetch_id, url, html, error)."""
    data = []
    for r in rows:
        fid, url, html = r[:3]
        error = r[3] if len(r) > 3 else None
        data.append((fid, url, 1, T0 + dt.timedelta(minutes=fid), error, html))
    return spark.createDataFrame(data, ITEM_FETCHES)


def collect(df, *order):
    return [r.asDict() for r in df.orderBy(*order).collect()]


# ---- selection and text -------------------------------------------------------------------------


def on_page(spark, html, *columns):
    """Values of column expressions over the nodes of one page."""
    return tuple(page_nodes(spark.createDataFrame([(html,)], "html string")).select(*columns).first())


def test_tree_repairs_and_text_modes(spark):
    html = "<div><p> a <b>b</b> </p><p>x<b>y<div>z</div><ul><li>1<li>2</ul><script>s()</script>&amp;&lt;"
    got = on_page(
        spark, html, compact_text(first("p")), trimmed_text(first("p")), F.transform(select("ul > li"), trimmed_text),
        trimmed_text(F.get("nodes", F.lit(0))),
    )
    assert got == ("ab", "a b", ["1", "2"], "a b xyz12&<")
    assert on_page(spark, "<p> user7 <i>3시간전</i></p>", spaced_text(first("p"))) == ("user7 3시간전",)
    assert on_page(spark, "<p>\x1f\u3000a\xa0b\x85</p>", trimmed_text(first("p"))) == ("a\xa0b",)


def test_selectors(spark):
    html = (
        '<main><article><div class="a b" id="k"><a href="topic?id=1&amp;x=2" href="y">t</a><span>(d)</span></div>'
        '<div id="cid9"><a href="/u">u</a></div></article></main>'
    )
    got = on_page(
        spark, html, first("div.b.a#k > a")["attrs"]["href"], strings(first("main article span")),
        F.transform(select("div[id^=cid]"), lambda el: el["attrs"]["id"]),
        F.transform(select("a[href*='?id=']"), lambda el: el["tag"]), first("div.c"), first("article > a"),
        F.size(select("main *")), F.size(select("*")), F.size(select("[id=k] a")),
    )
    assert got == ("topic?id=1&x=2", ["(d)"], ["cid9"], ["a"], None, None, 6, 7, 1)
    for selector in ("a:first-child", "a + b", "a, b", "[id$=k]", ""):
        with pytest.raises(ValueError):
            select(selector)


def test_selectors_agree_with_a_walk_up_the_tree(spark):
    """``x y > z`` on every path of a small tree, against the definition of the combinators."""
    html = "<x><y><z>1</z><x><z>2</z><y><i><z>3</z></i><z>4</z></y></x></y></x><y><z>5</z></y><z>6</z>"
    got = on_page(spark, html, *[F.transform(select(s), trimmed_text) for s in ("x y > z", "x > z", "y z", "y y z", "x x z")])
    assert got == (["1", "4"], ["2"], ["1", "2", "3", "4", "5"], ["3", "4"], ["2", "3", "4"])


def test_very_deep_pages(spark):
    depth = 3000
    html = "<div>" * depth + "<a href='x'>end</a>"
    assert on_page(spark, html, F.size(select("div")), trimmed_text(first("div > a"))) == (depth, "end")


# ---- list pages ---------------------------------------------------------------------------------

NEWS = (
    '<div id="main_content"><div class="list_body newsflash_body"><ul class="type06_headline">'
    '<li><dl><dt><a href="https://n.test/a/1?x=1&amp;y=2"><img></a></dt><dt><a href="https://n.test/a/1">t</a></dt></dl></li>'
    "<li><span>no link</span></li>"
    '<li><a href="/rel/3">c</a></li>'
    "</ul></div></div>"
)


def test_news_list_links(spark):
    df = list_pages(spark, [(1, "news_it", 2, NEWS), (1, "news_it", 2, NEWS), (2, "news_it", 3, "<p>moved</p>"),
                            (3, "news_it", 4, None), (4, "topic_new", 1, NEWS)])
    got = collect(pages.news_list_links(df), "fetch_id", "pos")
    assert got == [
        {"fetch_id": 1, "section": "news_it", "page": 2, "pos": 0, "url": "https://n.test/a/1?x=1&y=2"},
        {"fetch_id": 1, "section": "news_it", "page": 2, "pos": 2, "url": "/rel/3"},
    ]


TOPIC_ROW = (
    '<div class="topic_row"><div class="topictitle"><a href="{ext}">T{n}</a><span>(d.test)</span></div>'
    '<div class="topicdesc"><a class="c99" href="topic?id={n}">desc</a></div>'
    '<div class="topicinfo">by <a href="/user?id=u">u</a> 3분전 | <a class="u" href="topic?id={n}&amp;go=comments">{label}</a></div></div>'
)


def topic_list(rows, next_link='<div class="next commentTD"><a href="/new?page=2">토픽 더 불러오기</a></div>'):
    body = "".join(TOPIC_ROW.format(n=n, ext=ext, label=label) for n, ext, label in rows)
    return f"<html><body><main><article><div>{body}</div>{next_link}</article></main></body></html>"


def test_topic_list_rows(spark):
    html = topic_list([(11, "https://e.test/1", "댓글 12개"), (12, "topic?id=12", "댓글과 토론"), (13, "x", "댓글 many개")])
    broken = html.replace('<div class="topicdesc"><a class="c99" href="topic?id=12">desc</a></div>', "")
    df = list_pages(spark, [(1, "topic_split", 1, html), (2, "topic_new", 1, broken)])
    got = collect(pages.topic_list_rows(df), "fetch_id", "pos")
    assert [(r["fetch_id"], r["pos"], r["url"], r["comment_cnt"]) for r in got] == [
        (1, 0, "https://topics.example.test/topic?id=11", 12),
        (1, 1, "https://topics.example.test/topic?id=12", 0),
        (1, 2, "https://topics.example.test/topic?id=13", 0),
        (2, 0, "https://topics.example.test/topic?id=11", 12),
        (2, 2, "https://topics.example.test/topic?id=13", 0),
    ]


def test_latest_topic_links_with_fallback(spark):
    titled = topic_list([(21, "https://e.test/1", "댓글 1개"), (22, "/topic?id=22#c", "댓글 2개")])
    bare = (
        "<div><p><a href='topic?id=31&amp;go=comments'>c</a></p><p><a href='topic?id=32'> T32 </a></p>"
        "<p><a href='https://topics.example.test/topic?id=33'>T33</a></p></div>"
    )
    df = list_pages(spark, [(1, "topic_latest", 1, titled), (2, "topic_new", 1, bare), (3, "topic_split", 1, titled)])
    got = collect(pages.latest_topic_links(df), "fetch_id", "pos")
    assert [(r["fetch_id"], r["pos"], r["url"], r["link_text"]) for r in got] == [
        (1, 0, "https://topics.example.test/topic?id=21", "desc"),
        (1, 1, "https://topics.example.test/topic?id=22#c", "T22"),
        (2, 1, "https://topics.example.test/topic?id=32", "T32"),
    ]


def test_load_more_skips_seen_items(spark):
    html = topic_list([(40 + n, "https://e.test/x", "댓글 1개") for n in range(5)])
    df = list_pages(spark, [(1, "topic_new", 2, html), (2, "topic_latest", 2, html)])
    got = collect(pages.load_more_topic_links(df, n_seen=3), "fetch_id", "pos")
    assert [(r["fetch_id"], r["pos"], r["url"]) for r in got] == [
        (1, 3, "https://topics.example.test/topic?id=43"),
        (1, 4, "https://topics.example.test/topic?id=44"),
    ]


def test_comment_feed_links(spark):
    long_text = "가" * 60
    html = (
        '<div id="cid1"><div class="commentinfo"><a href="/user?id=a">a</a> <a href="/c?id=1"> 5분전 </a>'
        f'<a href="/topic?id=7">t</a></div><div class="comment"> {long_text} </div></div>'
        '<div id="cid2"><div class="commentinfo"><a href="topic?id=8">t</a></div></div>'
        '<div id="cid3"><span>no info</span></div>'
        '<div id="cid4"><div class="commentinfo"><a href="https://o.test/topic?id=9">t</a></div>'
        '<div class="comment">short</div></div>'
    )
    df = list_pages(spark, [(1, "topic_comments", 1, html)])
    got = collect(pages.comment_feed_links(df), "pos")
    assert got == [
        {"fetch_id": 1, "cid": "cid1", "topic_url": "https://topics.example.test/topic?id=7", "comment_time": "5분전",
         "preview": "가" * 50 + "...", "pos": 0},
        {"fetch_id": 1, "cid": "cid4", "topic_url": "https://o.test/topic?id=9", "comment_time": None,
         "preview": "short...", "pos": 1},
    ]


@pytest.mark.parametrize(
    "html,expected",
    [
        (topic_list([], '<div class="next commentTD"><a href="/new?page=2">more</a></div>'), "/new?page=2"),
        ('<div class="next"><span><a href="p3">x</a></span></div>', "p3"),
        ('<a href="a">x</a><a href="b">토픽 더 보기</a>', "b"),
        ('<a href="/list?page=9">9</a>', "/list?page=9"),
        ('<div class="next"><a>no href</a></div><a href="/list?page=9">9</a>', None),
        ("<p>none</p>", None),
        (None, None),
    ],
)
def test_next_page_link(spark, html, expected):
    df = list_pages(spark, [(1, "topic_new", 1, html)])
    assert pages.next_page_link(df).first()["next_href"] == expected


def test_anchor_select(spark):
    html = '<a href=" X&amp;Y "> one <b>two</b> </a><a>none</a><a href="">empty</a><a href="o"><a href="i">in</a></a>'
    df = list_pages(spark, [(5, "news_it", 1, html), (5, "news_it", 1, html)])
    got = [(r["pos"], r["href"], r["text"]) for r in collect(pages.html_anchor_select(df), "pos")]
    assert got == [(0, " X&Y ", "one two"), (1, "", "empty"), (2, "o", "in"), (3, "i", "in")]


# ---- item pages ---------------------------------------------------------------------------------

ARTICLE = (
    '<h2 id="title_area"><span> 제목 </span></h2>'
    '<div class="media_end_head_info_datestamp"><div><span>2025.08.11. 오후 3:05</span></div></div>'
    '<article id="dic_area">본문<br>둘째 줄</article>'
)


def test_news_article_extract_and_gate(spark):
    df = item_fetches(
        spark,
        [
            (1, "https://news.example.test/article/1", ARTICLE),
            (2, "https://news.example.test/article/2", ARTICLE.replace("<span> 제목 </span>", "<span></span>")),
            (3, "https://news.example.test/article/3", ARTICLE.replace("dic_area", "other")),
            (4, "https://news.example.test/article/4", "<p>nothing</p>"),
            (5, "https://other.test/article/5", ARTICLE),
            (6, "https://news.example.test/article/6", None, "timeout"),
        ],
    )
    got = collect(pages.news_article_extract(df), "fetch_id")
    assert [(r["fetch_id"], r["title"], r["pub_date"], r["body"]) for r in got] == [
        (1, "제목", "2025-08-11오후 3:05", "본문둘째 줄"),
        (2, "", "2025-08-11오후 3:05", "본문둘째 줄"),
        (3, "제목", "2025-08-11오후 3:05", None),
        (4, None, None, None),
    ]
    gate = [(r["fetch_id"], r["status"], r["reason"]) for r in collect(pages.news_article_gate(df), "fetch_id")]
    assert gate == [(1, "9", None), (2, "9", None), (3, "5", "body"), (4, "5", "title")]


TOPIC_PAGE = (
    "<html><head><title>Great thing - TopicBoard</title></head><body>"
    '<div class="votenum">{votes}</div>'
    '<div class="topictitle link"><a id="tr1" href="https://ext.test/p?a=1&amp;b=2"><h1> Great thing </h1></a>'
    "<span>(ext.test)</span></div>"
    '<div class="topicinfo">12 points by <a href="/user?id=user7">user7</a>3시간전 | <a href="topic?id=5">댓글</a></div>'
    '<div class="topicdesc"><a class="c99" href="topic?id=5"> short <b>desc</b> </a></div>'
    '<div id="topic_contents"><p>body</div>'
    '<div id="comment_thread"><div class="comment_row"><div class="commentTD"><span> first </span></div></div>'
    '<div class="comment_row"><p>deleted</p></div>'
    '<div class="comment_row"><div class="commentTD"><span>third <i>x</i></span></div></div></div>'
    "</body></html>"
)


def topic_fetches(spark):
    url = "https://topics.example.test/topic?id=5"
    return item_fetches(
        spark,
        [
            (1, url, TOPIC_PAGE.format(votes="1,234")),
            (1, url, TOPIC_PAGE.format(votes="1,234")),
            (2, url + "#cid3", TOPIC_PAGE.format(votes=" 42 ").replace('<div id="comment_thread">', "<div>")),
            (3, "https://topics.example.test/topic?id=6", "<title>Only title - TopicBoard</title><h1></h1>"),
            (4, "https://topics.example.test/topic?x=1", "<p>bare</p>"),
            (5, "https://topics.example.test/topic?id=7", None, "reset"),
        ],
    )


def test_topic_detail_and_comments(spark):
    df = topic_fetches(spark)
    detail = collect(pages.topic_detail_extract(df), "fetch_id")
    assert [(r["fetch_id"], r["title"], r["body"], r["title_link"], r["status"], r["reason"]) for r in detail] == [
        (1, "Great thing", "body", "https://ext.test/p?a=1&b=2", "9", None),
        (2, "Great thing", "body", "https://ext.test/p?a=1&b=2", "9", None),
        (3, None, None, None, "5", "title"),
    ]
    comments = [(r["fetch_id"], r["pos"], r["text"]) for r in collect(pages.topic_comments_extract(df), "fetch_id", "pos")]
    assert comments == [(1, 0, "first"), (1, 2, "third x")]
    digest = {r["fetch_id"]: r["comments"] for r in pages.comment_digest(df).collect()}
    assert digest == {1: "- first\n- third x\n", 2: "", 3: ""}


def test_topic_title_link_description_byline(spark):
    df = topic_fetches(spark)
    titles = {r["fetch_id"]: (r["topic_id"], r["title"]) for r in pages.topic_title_fallback(df).collect()}
    assert titles == {1: ("5", "Great thing"), 2: ("5", "Great thing"), 3: ("6", "Only title")}
    links = {r["fetch_id"]: (r["external_url"], r["domain"]) for r in pages.topic_external_link(df).collect()}
    assert links == {1: ("https://ext.test/p?a=1&b=2", "(ext.test)"), 2: ("https://ext.test/p?a=1&b=2", "(ext.test)"), 3: ("", "")}
    descs = {r["fetch_id"]: r["description"] for r in pages.topic_description(df).collect()}
    assert descs == {1: "shortdesc", 2: "shortdesc", 3: ""}
    bylines = {r["fetch_id"]: (r["topic_info"], r["author"], r["age"], r["votes"]) for r in pages.topic_byline(df).collect()}
    assert bylines == {
        1: ("12 points byuser73시간전 |댓글", "user7", "3시간전", 0),
        2: ("12 points byuser73시간전 |댓글", "user7", "3시간전", 42),
        3: ("", "", "", 0),
    }


def test_fallback_title_for_bare_page(spark):
    df = item_fetches(spark, [(9, "https://topics.example.test/topic?id=77", "<p>nothing</p>"),
                              (8, "https://topics.example.test/topic?id=", "<p>nothing</p>")])
    titles = {r["fetch_id"]: r["title"] for r in pages.topic_title_fallback(df).collect()}
    assert titles == {9: "Topic 77", 8: "Topic "}


def test_info_text_modes(spark):
    df = item_fetches(
        spark,
        [
            (1, "https://topics.example.test/topic?id=1", '<div class="topicinfo"><p> a <b>b</b> </p></div>'),
            (2, "https://topics.example.test/topic?id=2", '<div class="topicinfo"></div>'),
            (3, "https://topics.example.test/topic?id=3", "<p>none</p>"),
            (4, "https://topics.example.test/topic?id=4", '<div class="topicinfo">x</div>', "partial"),
        ],
    )
    got = {r["fetch_id"]: (r["compact"], r["trimmed"]) for r in pages.topic_info_text_modes(df).collect()}
    assert got == {1: ("ab", "a b"), 2: ("", ""), 3: (None, None), 4: ("x", "x")}


def test_follow_load_more_stops_at_end_gap_and_cycle(spark):
    import tempfile

    from pagemill.operators.frontier import follow_load_more

    def page(target):
        more = f'<div class="next commentTD"><a href="{target}">more</a></div>' if target else ""
        return f"<html><body><main><article><div></div>{more}</article></main></body></html>"

    base = "https://topics.example.test"
    rows = [
        (1, "topic_new", 1, f"{base}/new?page=1", T0, page("/new?page=2")),
        (2, "topic_new", 2, f"{base}/new?page=2", T0, page("/new?page=3")),
        (3, "topic_new", 3, f"{base}/new?page=3", T0, page("/new?page=1")),  # back to the start: a cycle
        (4, "topic_latest", 1, f"{base}/?page=1", T0, page("/?page=2")),
        (5, "topic_latest", 2, f"{base}/?page=2", T0, page("page3")),  # relative target, never stored
        (6, "topic_split", 1, f"{base}/split?page=1", T0, page("/split?page=2")),
        (7, "topic_split", 2, f"{base}/split?page=2", T0, None),  # latest fetch without HTML
        (8, "topic_split", 2, f"{base}/split?page=2", T0 - dt.timedelta(days=1), page(None)),
    ]
    df = spark.createDataFrame(rows, LIST_PAGES)
    got = sorted(tuple(r) for r in follow_load_more(df, tempfile.mkdtemp(prefix="pagemill-frontier-test-")).collect())
    assert got == [
        ("topic_latest", 0, f"{base}/?page=1", 4),
        ("topic_latest", 1, f"{base}/?page=2", 5),
        ("topic_new", 0, f"{base}/new?page=1", 1),
        ("topic_new", 1, f"{base}/new?page=2", 2),
        ("topic_new", 2, f"{base}/new?page=3", 3),
        ("topic_split", 0, f"{base}/split?page=1", 6),
        ("topic_split", 1, f"{base}/split?page=2", 7),
    ]


def test_generic_select_and_text(spark):
    html = '<div class="x"><p> one <b>1</b> </p><a href="/a">A</a><p>two</p><a>B</a></div>'
    df = list_pages(spark, [(1, "news_it", 1, html), (2, "news_it", 1, None), (1, "news_it", 1, html)])
    texts = [(r["fetch_id"], r["pos"], r["value"]) for r in collect(pages.html_select(df, "div.x > p"), "fetch_id", "pos")]
    assert texts == [(1, 0, "one 1"), (1, 1, "two")]
    hrefs = [r["value"] for r in collect(pages.html_select(df, "a", attr="href"), "pos")]
    assert hrefs == ["/a", None]
    assert [r["value"] for r in collect(pages.html_select(df, "p", first=True), "pos")] == ["one 1"]
    compact = {r["fetch_id"]: r["text"] for r in pages.html_text(df, "p", "compact").collect()}
    trimmed = {r["fetch_id"]: r["text"] for r in pages.html_text(df, "p").collect()}
    assert compact == {1: "one1", 2: None} and trimmed == {1: "one 1", 2: None}


def test_page_outline_skips_script_text(spark):
    from pagemill.schemas import PAGES

    html = (
        '<html><head><title> T &amp; U </title><script>var t="</p><a href=x>";</script></head>'
        '<body><nav><a href="/a">a</a></nav><h1>Head</h1><p><b>bold<p>next</body></html>'
    )
    df = spark.createDataFrame([(1, "https://p.test/1", html), (2, "https://p.test/2", None)], PAGES)
    got = {r["page_id"]: (r["title"], r["h1"], r["links"], r["text_chars"]) for r in pages.page_outline(df).collect()}
    assert got == {1: ("T & U", "Head", 1, len("aHeadboldnext")), 2: (None, None, None, None)}


def test_comment_growth_across_list_fetches(spark):
    from pagemill.operators.trends import comment_growth

    def listing(labels):
        return topic_list([(n, "https://e.test/x", label) for n, label in labels])

    df = list_pages(spark, [
        (1, "topic_new", 1, listing([(5, "댓글 2개"), (6, "댓글과 토론")])),
        (3, "topic_latest", 1, listing([(5, "댓글 9개")])),
        (2, "topic_split", 1, listing([(5, "댓글 4개"), (6, "댓글 1개")])),
        (2, "topic_split", 1, listing([(5, "댓글 4개"), (6, "댓글 1개")])),
    ])
    rows = pages.topic_list_rows(df, keep=("fetched_at",))
    got = {r.url[-1]: (r.observations, r.first_count, r.last_count, r.growth, r.peak_count) for r in comment_growth(rows).collect()}
    assert got == {"5": (3, 2, 9, 7, 9), "6": (2, 0, 1, 1, 1)}


def test_daily_trends_score_comments(spark):
    from pagemill.operators.trends import daily_trends
    from pagemill.schemas import NEWS_MASTER, TOPIC_MASTER

    # made-up comments
    comments = ["- Good, good day\n- bad\n", None, "- nothing known\n"]
    topics = spark.createDataFrame([(k, dt.datetime(2026, 3, 1 + k // 2), c) for k, c in enumerate(comments)], "seq_no long, crawl_dt timestamp_ntz, news_comments string")
    topics = spark.createDataFrame([], TOPIC_MASTER).unionByName(topics, allowMissingColumns=True)
    scores = spark.createDataFrame([("good", 2), ("bad", -1)], "word string, score int")
    got = daily_trends(topics, spark.createDataFrame([], NEWS_MASTER), scores).orderBy("day").collect()
    assert [(r["items"], r.scored_words, r.sentiment) for r in got] == [(2, 3, 1.0), (1, 0, None)]
