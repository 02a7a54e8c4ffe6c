"""Content-table jobs: conform, topic upsert and comment refresh over the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators import merge, pages
from pagemill.operators import queue as q
from pagemill.operators.trends import comment_growth, daily_trends
from pagemill.operators.crawl import topic_collection, topic_comment_collection
from pagemill.plans.common import AS_OF, tables
from pagemill.session import run_dir, table_dir
from pagemill.sources.snapshots import publish
from pagemill.sources.store import TableStore

UPSERT_COLUMNS = [
    "seq_no", "ready_seq_no", "topic_id", "news_url", "external_url", "news_title", "news_desc",
    "topic_info", "author", "vote_count", "news_pub_date", "crawl_dt",
]
REFRESH_COLUMNS = [
    "seq_no", "news_url", "external_url", "news_title", "news_desc", "news_comments", "full_contents", "news_update",
]
BACKFILL_COLUMNS = ["seq_no", "news_url", "news_title", "news_desc", "news_pub_date", "news_update", "outcome"]
CONFORM_COLUMNS = [
    "seq_no", "ready_seq_no", "topic_id", "news_url", "external_url", "news_title",
    "vote_count", "comment_count", "view_count", "crawl_dt",
]


def topic_master_conform(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Recreate the content table from a partial projection, with declared defaults.

    The result replaces the table ``topic_master`` of the store in ``folder``.
    """
    conformed = merge.conform(tables(spark, base).topic_master.select("seq_no", "topic_id", "news_url", "news_title"))
    store = TableStore(spark, folder or table_dir(spark, "content"))
    store.commit(replace={"topic_master": conformed})
    return store.read("topic_master", conformed.schema).select(*CONFORM_COLUMNS)


def topic_master_upsert(spark: SparkSession, base: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Upsert every pending topic row that has a successful fetch; write and return the whole table."""
    t = tables(spark, base)
    master, _ = topic_collection(q.pending(t.topic_queue), t.topic_master, t.item_fetches, now)
    return publish(master, f"{run_dir(spark, 'topic_master_upsert')}/topic_master").select(*UPSERT_COLUMNS)


def topic_comment_refresh(spark: SparkSession, base: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Store or refresh the comment threads of every pending topic row whose page passes the gate."""
    t = tables(spark, base)
    master, _ = topic_comment_collection(q.pending(t.topic_queue), t.topic_master, t.item_fetches, now)
    return publish(master, f"{run_dir(spark, 'topic_comment_refresh')}/topic_master").select(*REFRESH_COLUMNS)


def news_content_backfill(
    spark: SparkSession, base: str, folder: str | None = None, now: dt.datetime = AS_OF
) -> DataFrame:
    """Extract every stored article again from its stored pages, after the extraction rules have changed.

    The content table is replaced in the store in ``folder``; a later call with the same folder goes on from it. Each row
    returned says whether its article is ``changed`` or the ``same``, or has ``no page``.
    """
    t = tables(spark, base)
    out = folder or run_dir(spark, "news_content_backfill")
    store = TableStore(spark, out)
    master = store.read("news_master", t.news_master.schema) if "news_master" in store else t.news_master
    articles = publish(merge.latest_articles(t.item_fetches), f"{run_dir(spark, 'news_content_backfill')}/articles")
    renewed = merge.renew_articles(master, articles, now)
    store.commit(replace={"news_master": renewed.drop("outcome")})
    return renewed.select(*BACKFILL_COLUMNS)


def pending_of(queue: DataFrame, source_type: str | None) -> DataFrame:
    """Pending queue rows, optionally of one source type."""
    rows = q.pending(queue)
    return rows if source_type is None else rows.where(F.col("source_type") == source_type)


# DuckDB statement over the stored tables stating what the conform job returns.
TOPIC_MASTER_CONFORM_SQL = """
SELECT seq_no, CAST(NULL AS BIGINT) AS ready_seq_no, topic_id, news_url, CAST(NULL AS VARCHAR) AS external_url,
       news_title, 0 AS vote_count, 0 AS comment_count, 0 AS view_count, CAST(NULL AS TIMESTAMP) AS crawl_dt
FROM topic_master
"""


def topic_trend_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Daily volume, authors, votes, leading domain and comment sentiment of collected topics and articles."""
    t = tables(spark, base)
    return daily_trends(t.topic_master, t.news_master, t.sentiment_words)


# DuckDB statement over the stored tables stating what the daily trend table returns.
TOPIC_TREND_ANALYSIS_SQL = r"""
WITH topics AS (
  SELECT CAST(crawl_dt AS DATE) AS day, author, vote_count, news_comments,
         regexp_extract(coalesce(topic_info, ''), ' \| 도메인: (.+)$', 1) AS domain
  FROM topic_master WHERE crawl_dt IS NOT NULL
), per_day AS (
  SELECT day, count(*) AS items, count(DISTINCT NULLIF(author, '')) AS authors,
         CAST(sum(vote_count) AS BIGINT) AS votes, avg(vote_count) AS avg_votes
  FROM topics GROUP BY day
), domains AS (
  SELECT day, domain, count(*) AS n FROM topics WHERE domain <> '' GROUP BY day, domain
), top AS (
  SELECT day, domain AS top_domain, n AS top_domain_items FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, domain) AS r FROM domains) WHERE r = 1
), words AS (
  SELECT day, unnest(string_split_regex(lower(news_comments), '[^\p{L}\p{M}\p{N}]+')) AS word FROM topics
), moods AS (
  SELECT day, count(*) AS scored_words, avg(score) AS sentiment FROM words JOIN sentiment_words USING (word) GROUP BY day
)
SELECT 'topic' AS source, p.day, p.items, p.authors, p.votes, p.avg_votes, t.top_domain, t.top_domain_items,
       coalesce(m.scored_words, 0) AS scored_words, m.sentiment
FROM per_day p LEFT JOIN top t ON t.day = p.day LEFT JOIN moods m ON m.day = p.day
UNION ALL
SELECT 'news', CAST(news_update AS DATE), count(*), count(DISTINCT news_author), NULL, NULL, NULL, NULL, NULL, NULL
FROM news_master WHERE news_update IS NOT NULL GROUP BY CAST(news_update AS DATE)
"""


def topic_comment_growth(spark: SparkSession, base: str) -> DataFrame:
    """How each listed topic's comment count moved across the stored list fetches."""
    return comment_growth(pages.topic_list_rows(tables(spark, base).list_pages, keep=("fetched_at",)))
