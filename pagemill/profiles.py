"""Site profiles: the addresses and labels that tie the extraction rules to one crawled site."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TopicSite:
    """The topic board: its base URL, the topic page path and the suffix its page titles carry."""

    base: str = "https://topics.example.test"
    title_suffix: str = " - TopicBoard"

    @property
    def topic_prefix(self) -> str:
        return f"{self.base}/topic?id="


@dataclass(frozen=True)
class NewsSite:
    """The news portal: where its article pages live."""

    article_prefix: str = "https://news.example.test/article/"


TOPICS = TopicSite()
NEWS = NewsSite()

# Section names of the stored list pages, by the feed they hold.
NEWS_SECTION_PREFIX = "news_"
TOPIC_LIST_SECTIONS = ("topic_new", "topic_latest", "topic_split")
LATEST_SECTIONS = ("topic_latest", "topic_new")
LOAD_MORE_SECTION = "topic_new"
COMMENT_FEED_SECTION = "topic_comments"
CHANGE_AWARE_SECTION = "topic_split"
