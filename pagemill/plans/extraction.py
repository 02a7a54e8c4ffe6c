"""Extraction jobs over the stored list pages and item fetches of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagemill.operators import pages
from pagemill.plans.common import tables

N_SEEN = 10  # items a list page shows before its load-more link is followed


def html_anchor_select(spark: SparkSession, base: str) -> DataFrame:
    """Every anchor with an href in every stored list page, in document order."""
    return pages.html_anchor_select(tables(spark, base).list_pages)


def news_list_links(spark: SparkSession, base: str) -> DataFrame:
    """Article links of the stored news list pages, one row per list item."""
    return pages.news_list_links(tables(spark, base).list_pages)


def topic_list_rows(spark: SparkSession, base: str) -> DataFrame:
    """Topic URLs with their comment counts from the stored topic list pages."""
    return pages.topic_list_rows(tables(spark, base).list_pages)


def latest_topic_links(spark: SparkSession, base: str) -> DataFrame:
    """The topic link of each item on the stored latest-topic pages."""
    return pages.latest_topic_links(tables(spark, base).list_pages)


def load_more_topic_links(spark: SparkSession, base: str) -> DataFrame:
    """Topic links of the items shown after a load-more on the stored new-topic pages."""
    return pages.load_more_topic_links(tables(spark, base).list_pages, N_SEEN)


def comment_feed_links(spark: SparkSession, base: str) -> DataFrame:
    """Topic links, comment times and previews from the stored recent-comment pages."""
    return pages.comment_feed_links(tables(spark, base).list_pages).drop("pos")


def next_page_link(spark: SparkSession, base: str) -> DataFrame:
    """The load-more target of every stored topic list page."""
    return pages.next_page_link(tables(spark, base).list_pages)


def news_article_extract(spark: SparkSession, base: str) -> DataFrame:
    """Title, normalised publication date and body of every stored news article page."""
    return pages.news_article_extract(tables(spark, base).item_fetches)


def news_article_gate(spark: SparkSession, base: str) -> DataFrame:
    """Whether each stored news article page is complete enough to save, and what is missing."""
    return pages.news_article_gate(tables(spark, base).item_fetches)


def topic_detail_extract(spark: SparkSession, base: str) -> DataFrame:
    """Title, body and title link of every stored topic page, gated on title and body."""
    return pages.topic_detail_extract(tables(spark, base).item_fetches)


def topic_comments_extract(spark: SparkSession, base: str) -> DataFrame:
    """The comments of every stored topic page, in thread order."""
    return pages.topic_comments_extract(tables(spark, base).item_fetches)


def comment_digest(spark: SparkSession, base: str) -> DataFrame:
    """Each stored topic page's comment thread flattened into one text block."""
    return pages.comment_digest(tables(spark, base).item_fetches)


def topic_title_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Each stored topic page's title through the chain of fallbacks."""
    return pages.topic_title_fallback(tables(spark, base).item_fetches)


def topic_external_link(spark: SparkSession, base: str) -> DataFrame:
    """External article link and domain label of every stored topic page."""
    return pages.topic_external_link(tables(spark, base).item_fetches)


def topic_description(spark: SparkSession, base: str) -> DataFrame:
    """Short description of every stored topic page."""
    return pages.topic_description(tables(spark, base).item_fetches)


def topic_byline(spark: SparkSession, base: str) -> DataFrame:
    """Byline text, author, relative age and votes of every stored topic page."""
    return pages.topic_byline(tables(spark, base).item_fetches)


def topic_info_text_modes(spark: SparkSession, base: str) -> DataFrame:
    """The byline block of every stored topic page in compact and trimmed text."""
    return pages.topic_info_text_modes(tables(spark, base).item_fetches)


def page_outline(spark: SparkSession, base: str) -> DataFrame:
    """Title, first headline, link count and text length of every stored page."""
    return pages.page_outline(tables(spark, base).pages)
