"""Extraction jobs over stored pages.

Python only turns a page into arrays of elements and text nodes (``page_nodes``); selection, fallbacks and text are column
expressions over these arrays, so the pages themselves are never shuffled. Re-delivered copies of a page share its
``fetch_id`` and are identical; they are removed after extraction, when only small rows are left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions.scalars import (
    comment_count_parse,
    int_or_zero,
    pub_date_normalize,
    relative_age_extract,
    text_preview,
    topic_id_extract,
    url_absolutize,
)
from pagemill.operators.html.nodes import page_nodes
from pagemill.operators.html.select import (
    compact_text,
    elements,
    first,
    let,
    parent,
    select,
    spaced_text,
    strings,
    trimmed_text,
)
from pagemill.profiles import (
    COMMENT_FEED_SECTION,
    LATEST_SECTIONS,
    LOAD_MORE_SECTION,
    NEWS,
    NEWS_SECTION_PREFIX,
    TOPIC_LIST_SECTIONS,
    TOPICS,
    NewsSite,
    TopicSite,
)

NEWS_LIST = "#main_content > div.list_body.newsflash_body > ul.type06_headline"
TOPIC_LIST = "article > div"
LOAD_MORE_ITEMS = "body > main > article div > div"
FALLBACK_ANCHORS = 20  # topic anchors looked at on a latest-topic page without title blocks


def _rows(nodes: DataFrame, keep: list[str], found: Column, **fields: Callable[[Column], Column]) -> DataFrame:
    """One row per element of ``found``: its place among them and the given fields."""

    def row(element: Column, pos: Column) -> Column:
        return F.struct(pos.alias("pos"), *[value(element).alias(name) for name, value in fields.items()])

    return nodes.select(*keep, F.inline(F.transform(found, row)))


def _href(element: Column) -> Column:
    return element["attrs"]["href"]


def _once(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.dropDuplicates(keys)


# ---- generic selection --------------------------------------------------------------------------


def html_select(
    pages: DataFrame, selector: str, attr: str | None = None, first: bool = False, key: str = "fetch_id"
) -> DataFrame:
    """One row per element matching a CSS selector: ``key``, pos (document order), value.

    ``value`` is the element's trimmed text, or attribute ``attr`` (NULL when
    the element lacks it). With ``first`` only the first match is kept.
    """
    found = F.slice(select(selector), 1, 1) if first else select(selector)
    value = (lambda el: el["attrs"][attr]) if attr else trimmed_text
    out = _rows(page_nodes(pages, key), [key], found, value=value)
    return _once(out, [key, "pos"])


def html_text(pages: DataFrame, selector: str, mode: str = "trimmed", key: str = "fetch_id") -> DataFrame:
    """Text of the first match of ``selector`` per page: ``key``, text (NULL when nothing matches).

    ``compact`` strips every text node and joins them with nothing; ``trimmed``
    joins the nodes unchanged and strips only the ends.
    """
    if mode not in ("compact", "trimmed"):
        raise ValueError(f"unknown text mode {mode!r}")
    text = {"compact": compact_text, "trimmed": trimmed_text}[mode]
    out = page_nodes(pages, key).select(key, text(F.get(select(selector), F.lit(0))).alias("text"))
    return _once(out, [key])


def page_outline(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """Per stored page: title, first h1, links with an ``href``, and characters of body text.

    A quick health view of crawled pages: an empty title or headline, or a
    page with no links or no text, usually means a broken or blocked fetch.
    """
    out = page_nodes(pages, key, "url").select(
        key,
        "url",
        trimmed_text(first("title")).alias("title"),
        trimmed_text(first("h1")).alias("h1"),
        F.array_size(select("a[href]")).alias("links"),
        F.length(trimmed_text(F.coalesce(first("body"), F.get("nodes", F.lit(0))))).alias("text_chars"),
    )
    return _once(out, [key])


# ---- list pages ---------------------------------------------------------------------------------


def html_anchor_select(list_pages: DataFrame) -> DataFrame:
    """Every anchor with an ``href`` of every page, in document order: fetch_id, pos, href, text."""
    out = _rows(page_nodes(list_pages, "fetch_id"), ["fetch_id"], select("a[href]"), href=_href, text=trimmed_text)
    return _once(out, ["fetch_id", "pos"])


def news_list_links(list_pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Article links of news list pages: fetch_id, section, page, pos, url (plus ``keep`` columns)."""
    pages = list_pages.where(F.col("section").startswith(NEWS_SECTION_PREFIX))
    cols = ["fetch_id", "section", "page", *keep]
    items = let(first(NEWS_LIST), lambda box: F.filter(select("li", box), lambda li: li["parent"] == box["pos"]))
    out = _rows(page_nodes(pages, *cols), cols, items, url=lambda li: _href(first("a", li))).where("url IS NOT NULL")
    return _once(out, ["fetch_id", "pos"]).select("fetch_id", "section", "page", "pos", "url", *keep)


def topic_list_rows(list_pages: DataFrame, site: TopicSite = TOPICS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Topic URLs with their comment counts: fetch_id, section, page, pos, url, comment_cnt."""
    pages = list_pages.where(F.col("section").isin(*TOPIC_LIST_SECTIONS))
    cols = ["fetch_id", "section", "page", *keep]
    out = _rows(
        page_nodes(pages, *cols), cols, select("div.topic_row", first(TOPIC_LIST)),
        url=lambda row: F.concat(F.lit(f"{site.base}/"), _href(first("div.topicdesc > a", row))),
        count_label=lambda row: trimmed_text(first("div.topicinfo > a.u", row)),
    ).where("url IS NOT NULL AND count_label IS NOT NULL")
    return _once(out, ["fetch_id", "pos"]).select(
        "fetch_id", "section", "page", "pos", "url", comment_count_parse("count_label").alias("comment_cnt"), *keep
    )


def _topic_link(item: Column) -> Column:
    """The first link to a topic (not to its comments) that ``item`` is or contains."""
    href = lambda el: F.when(el["tag"] == "a", _href(el))
    links = F.filter(elements(item, itself=True), lambda el: href(el).contains("topic?id=") & ~href(el).contains("go=comments"))
    return F.get(links, F.lit(0))


def latest_topic_links(list_pages: DataFrame, site: TopicSite = TOPICS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Topic link per item of latest-topic pages: fetch_id, pos, url, link_text.

    Items are the parents of ``div.topictitle``; on a page without any, the parents of the first topic anchors.
    """
    pages = list_pages.where(F.col("section").isin(*LATEST_SECTIONS))
    anchors = F.slice(select("a[href^='topic?id=']"), 1, FALLBACK_ANCHORS)
    marks = let(select("div.topictitle"), lambda titles: F.when(F.size(titles) > 0, titles).otherwise(anchors))
    links = F.transform(marks, lambda mark: _topic_link(parent(mark)))
    cols = ["fetch_id", *keep]
    out = _rows(page_nodes(pages, *cols), cols, links, href=_href, link_text=trimmed_text)
    url = url_absolutize(F.col("href"), site.base, "list")
    return (
        _once(out, ["fetch_id", "pos"])
        .select("fetch_id", "pos", url.alias("url"), "link_text", *keep)
        .where(F.col("url").isNotNull())
    )


def load_more_topic_links(
    list_pages: DataFrame, n_seen: int = 10, site: TopicSite = TOPICS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Topic links of the items after the first ``n_seen`` on load-more pages: fetch_id, pos, url."""
    pages = list_pages.where(F.col("section") == LOAD_MORE_SECTION)
    items = F.filter(select(LOAD_MORE_ITEMS), lambda el: F.size(select("div.topictitle", el)) > 0)
    cols = ["fetch_id", *keep]
    out = _rows(page_nodes(pages, *cols), cols, items, href=lambda item: _href(_topic_link(item))).where(F.col("pos") >= n_seen)
    url = url_absolutize(F.col("href"), site.base, "list")
    return (
        _once(out, ["fetch_id", "pos"])
        .select("fetch_id", "pos", url.alias("url"), *keep)
        .where(F.col("url").isNotNull())
    )


def comment_feed_links(list_pages: DataFrame, site: TopicSite = TOPICS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Topic links, comment times and previews of the recent-comment feed.

    Columns: fetch_id, cid, topic_url, comment_time, preview, and ``pos``
    (the comment's order among the page's output comments).
    """
    pages = list_pages.where(F.col("section") == COMMENT_FEED_SECTION)

    def comment(el: Column) -> Column:
        return let(select("a", first("div.commentinfo", el)), lambda links: F.struct(
            el["attrs"]["id"].alias("cid"),
            _href(F.get(F.filter(links, lambda a: _href(a).contains("/topic?id=")), F.lit(0))).alias("href"),
            trimmed_text(F.get(links, F.lit(1))).alias("comment_time"),
            trimmed_text(first("div.comment", el)).alias("comment_text"),
        ))

    linked = F.filter(F.transform(select("[id^=cid]"), comment), lambda c: c["href"].isNotNull())
    fields = {name: lambda c, name=name: c[name] for name in ("cid", "href", "comment_time", "comment_text")}
    out = _rows(page_nodes(pages, "fetch_id", *keep), ["fetch_id", *keep], linked, **fields)
    return _once(out, ["fetch_id", "pos"]).select(
        "fetch_id",
        "cid",
        url_absolutize(F.col("href"), site.base, "comment").alias("topic_url"),
        "comment_time",
        text_preview(F.col("comment_text"), 50).alias("preview"),
        "pos",
        *keep,
    )


def next_page_link(list_pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The load-more target of each topic list page: fetch_id, section, page, next_href.

    The first rule that finds an anchor decides, even if that anchor has no ``href``.
    """
    pages = list_pages.where(F.col("section").isin(*TOPIC_LIST_SECTIONS))
    cols = ["fetch_id", "section", "page", *keep]
    labelled = F.filter(select("a"), lambda a: F.array_join(strings(a), "").contains("토픽 더"))  # "more topics"
    link = F.coalesce(first("div.next.commentTD > a"), first(".next a"), F.get(labelled, F.lit(0)), first("a[href*='page=']"))
    out = page_nodes(pages, *cols).select(*cols, _href(link).alias("next_href"))
    return _once(out, ["fetch_id"]).select("fetch_id", "section", "page", "next_href", *keep)


# ---- item pages ---------------------------------------------------------------------------------


def successful(fetches: DataFrame) -> Column:
    """A fetch attempt that stored a page: no error and HTML present (empty HTML counts)."""
    return F.col("error").isNull() & F.col("html").isNotNull()


def topic_pages(item_fetches: DataFrame) -> DataFrame:
    """Fetched topic pages: no error, HTML present, a ``topic?id=`` URL."""
    return item_fetches.where(successful(item_fetches) & F.col("url").contains("topic?id="))


def news_pages(item_fetches: DataFrame, site: NewsSite = NEWS) -> DataFrame:
    """Fetched news article pages: no error, HTML present, an article URL."""
    return item_fetches.where(successful(item_fetches) & F.col("url").startswith(site.article_prefix))


def news_article_fields(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """fetch_id, url, title, pub_date, body of already filtered article pages (copies removed; plus ``keep`` columns)."""
    out = page_nodes(pages, "fetch_id", "url", *keep).select(
        "fetch_id",
        "url",
        *keep,
        trimmed_text(first("#title_area > span")).alias("title"),
        trimmed_text(first("div.media_end_head_info_datestamp > div > span")).alias("date_text"),
        trimmed_text(first("#dic_area")).alias("body"),
    )
    return _once(out, ["fetch_id"]).select(
        "fetch_id", "url", "title", pub_date_normalize("date_text").alias("pub_date"), "body", *keep
    )


def news_article_extract(item_fetches: DataFrame, site: NewsSite = NEWS) -> DataFrame:
    """Title, normalised publication date and body of each stored news article page."""
    return news_article_fields(news_pages(item_fetches, site))


def required_field_gate(records: DataFrame, fields: list[str]) -> DataFrame:
    """``status`` '9' when every field is non-NULL (empty passes), else '5' naming the first missing one."""
    reason = F.lit(None).cast("string")
    for name in reversed(fields):
        reason = F.when(F.col(name).isNull(), F.lit(name)).otherwise(reason)
    return records.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("9")).otherwise(F.lit("5"))
    )


def news_article_gate(item_fetches: DataFrame, site: NewsSite = NEWS) -> DataFrame:
    """Per article page: status '9' if title, date and body exist, else '5' with the first missing field."""
    gated = required_field_gate(news_article_extract(item_fetches, site), ["title", "pub_date", "body"])
    return gated.select("fetch_id", "url", "status", "reason")


def _detail_columns() -> list[Column]:
    return [
        trimmed_text(first("div.topictitle.link > a > h1")).alias("title"),
        trimmed_text(first("#topic_contents")).alias("body"),
        _href(first("div.topictitle.link > a")).alias("title_link"),
    ]


def _comment_rows() -> Column:
    return select("div.comment_row", first("#comment_thread"))


def _comment_text(row: Column) -> Column:
    """The text of a comment; NULL for one without a text span, such as a deleted one."""
    return trimmed_text(first("div.commentTD > span", row))


def topic_detail_fields(pages: DataFrame) -> DataFrame:
    """Gated title, body and title link of already filtered topic pages (copies removed)."""
    out = page_nodes(pages, "fetch_id", "url").select("fetch_id", "url", *_detail_columns())
    gated = required_field_gate(_once(out, ["fetch_id"]), ["title", "body"])
    return gated.select("fetch_id", "url", "title", "body", "title_link", "status", "reason")


def topic_detail_extract(item_fetches: DataFrame) -> DataFrame:
    """Title, body and title link of each topic page, gated on title and body."""
    return topic_detail_fields(topic_pages(item_fetches))


def topic_comments_extract(item_fetches: DataFrame) -> DataFrame:
    """One row per comment of each topic page's thread, in order: fetch_id, pos, text."""
    nodes = page_nodes(topic_pages(item_fetches), "fetch_id")
    out = _rows(nodes, ["fetch_id"], _comment_rows(), text=_comment_text).where("text IS NOT NULL")
    return _once(out, ["fetch_id", "pos"])


def _digest() -> Column:
    """``'- ' || text || '\\n'`` per comment, concatenated in thread order; ``''`` for none."""
    lines = F.transform(_comment_rows(), lambda row: F.concat(F.lit("- "), _comment_text(row), F.lit("\n")))
    return F.coalesce(F.array_join(lines, ""), F.lit("")).alias("comments")


def comment_digest(item_fetches: DataFrame) -> DataFrame:
    """Each topic page's comment thread flattened into one text block: fetch_id, comments."""
    return _once(page_nodes(topic_pages(item_fetches), "fetch_id").select("fetch_id", _digest()), ["fetch_id"])


def _title(site: TopicSite) -> Column:
    """The first title that isn't empty: headline of the title link, the link itself, any headline, the page's title."""
    page_title = F.replace(compact_text(first("title")), F.lit(site.title_suffix), F.lit(""))
    found = [*(compact_text(first(s)) for s in ("#tr1 > h1", "#tr1", "h1")), page_title]
    topic = F.concat(F.lit("Topic "), F.coalesce(topic_id_extract("url"), F.lit("")))
    return F.coalesce(*[F.nullif(text, F.lit("")) for text in found], topic)


def _external_columns() -> list[Column]:
    """Link and domain label of the first title block: its first anchor that doesn't lead to a topic."""
    box = first("div.topictitle")
    inner = lambda a: F.coalesce(_href(a).startswith("topic?id=") | _href(a).startswith("/topic?id="), F.lit(False))
    outside = F.get(F.filter(select("a", box), lambda a: ~inner(a)), F.lit(0))
    return [
        F.coalesce(_href(outside), F.lit("")).alias("external_url"),
        F.coalesce(compact_text(first("span", box)), F.lit("")).alias("domain"),
    ]


def _description() -> Column:
    text = let(first("div.topicdesc"), lambda box: compact_text(F.coalesce(first("a.c99", box), box)))
    return F.coalesce(text, F.lit("")).alias("description")


def _byline_columns() -> list[Column]:
    info = first("div.topicinfo")
    return [
        F.coalesce(compact_text(info), F.lit("")).alias("topic_info"),
        F.coalesce(compact_text(first("a[href*='/user?id=']", info)), F.lit("")).alias("author"),
        relative_age_extract(F.coalesce(spaced_text(info), F.lit(""))).alias("age"),
        int_or_zero(compact_text(first("div.votenum"))).alias("votes"),
    ]


def topic_title_fallback(item_fetches: DataFrame, site: TopicSite = TOPICS) -> DataFrame:
    """Title through the fallback chain, else ``'Topic ' || topic_id``: fetch_id, topic_id, title."""
    nodes = page_nodes(topic_pages(item_fetches), "fetch_id", "url")
    return _once(nodes.select("fetch_id", topic_id_extract("url").alias("topic_id"), _title(site).alias("title")), ["fetch_id"])


def topic_external_link(item_fetches: DataFrame) -> DataFrame:
    """External article link and domain label of each topic page ('' when missing)."""
    return _once(page_nodes(topic_pages(item_fetches), "fetch_id").select("fetch_id", *_external_columns()), ["fetch_id"])


def topic_description(item_fetches: DataFrame) -> DataFrame:
    """Short description of each topic page ('' when missing)."""
    return _once(page_nodes(topic_pages(item_fetches), "fetch_id").select("fetch_id", _description()), ["fetch_id"])


def topic_byline(item_fetches: DataFrame) -> DataFrame:
    """Byline text, author, relative age and votes of each topic page."""
    return _once(page_nodes(topic_pages(item_fetches), "fetch_id").select("fetch_id", *_byline_columns()), ["fetch_id"])


def topic_info_text_modes(item_fetches: DataFrame) -> DataFrame:
    """The byline block of each topic page in compact and trimmed text modes (NULL when missing)."""
    pages = item_fetches.where(F.col("html").isNotNull() & F.col("url").contains("topic?id="))
    info = first("div.topicinfo")
    out = page_nodes(pages, "fetch_id", "url").select(
        "fetch_id", "url", compact_text(info).alias("compact"), trimmed_text(info).alias("trimmed")
    )
    return _once(out, ["fetch_id"])


def topic_content_fields(pages: DataFrame, site: TopicSite = TOPICS) -> DataFrame:
    """All fields the topic content table takes from a page, from one parse per page.

    Columns: fetch_id, news_title, news_desc, topic_info, author, vote_count,
    news_pub_date, external_url, domain.
    """
    out = page_nodes(pages, "fetch_id", "url").select(
        "fetch_id", _title(site).alias("title"), _description(), *_byline_columns(), *_external_columns()
    )
    return _once(out, ["fetch_id"]).select(
        "fetch_id",
        F.col("title").alias("news_title"),
        F.col("description").alias("news_desc"),
        "topic_info",
        "author",
        F.col("votes").alias("vote_count"),
        F.col("age").alias("news_pub_date"),
        "external_url",
        "domain",
    )


def topic_detail_comment_fields(pages: DataFrame) -> DataFrame:
    """Gated detail fields plus the comment digest of each page, from one parse per page."""
    out = page_nodes(pages, "fetch_id", "url").select("fetch_id", "url", *_detail_columns(), _digest())
    gated = required_field_gate(_once(out, ["fetch_id"]), ["title", "body"])
    return gated.select("fetch_id", "url", "title", "body", "title_link", "status", "reason", "comments")
