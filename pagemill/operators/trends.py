"""Daily trends of collected topics and articles: volume, authors, votes, the leading domain and the mood of comments.

Topics are dated by crawl time and articles by their update time. A topic's
domain is the ``" | 도메인: <host>"`` ("domain") tail of its byline text. The
mood is the mean score of the comment words that a list of scored words knows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOMAIN_TAIL = r" \| 도메인: (.+)$"  # byline tail naming the linked article's domain
WORD_GAPS = r"[^\p{L}\p{M}\p{N}]+"


def _top_domain(topics: DataFrame) -> DataFrame:
    """Per day, the domain with the most topics (ties to the smallest name)."""
    counts = topics.where(F.col("domain") != "").groupBy("day", "domain").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("day").agg(F.min(F.struct((-F.col("n")).alias("neg"), "domain")).alias("_b"))
    return best.select("day", F.col("_b.domain").alias("top_domain"), (-F.col("_b.neg")).alias("top_domain_items"))


def _sentiment(topics: DataFrame, sentiment_words: DataFrame) -> DataFrame:
    """Per day, the number of scored words in all comments and their mean score."""
    words = topics.select("day", F.explode(F.split(F.lower("news_comments"), WORD_GAPS)).alias("word"))
    scored = words.join(F.broadcast(sentiment_words), "word")
    return scored.groupBy("day").agg(F.count(F.lit(1)).alias("scored_words"), F.avg("score").alias("sentiment"))


def daily_trends(topic_master: DataFrame, news_master: DataFrame, sentiment_words: DataFrame) -> DataFrame:
    """One row per source ('topic' or 'news') and day.

    Columns: source, day, items, authors (distinct), votes (total), avg_votes,
    top_domain, top_domain_items, scored_words, sentiment (NULL without a scored
    word). Article rows have no votes, domains or comments.
    """
    topics = topic_master.select(
        F.to_date("crawl_dt").alias("day"),
        "author",
        "vote_count",
        "news_comments",
        F.regexp_extract(F.coalesce("topic_info", F.lit("")), DOMAIN_TAIL, 1).alias("domain"),
    ).where(F.col("day").isNotNull())
    per_day = topics.groupBy("day").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct(F.nullif("author", F.lit(""))).alias("authors"),
        F.sum("vote_count").cast("bigint").alias("votes"),
        F.avg("vote_count").alias("avg_votes"),
    )
    joined = per_day.join(_top_domain(topics), "day", "left").join(_sentiment(topics, sentiment_words), "day", "left")
    topic_rows = joined.select(
        F.lit("topic").alias("source"), "day", "items", "authors", "votes", "avg_votes", "top_domain", "top_domain_items",
        F.coalesce("scored_words", F.lit(0)).alias("scored_words"), "sentiment",
    )
    news = news_master.select(F.to_date("news_update").alias("day"), "news_author").where(F.col("day").isNotNull())
    news_rows = news.groupBy("day").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("news_author").alias("authors")
    ).select(
        F.lit("news").alias("source"), "day", "items", "authors",
        F.lit(None).cast("bigint").alias("votes"), F.lit(None).cast("double").alias("avg_votes"),
        F.lit(None).cast("string").alias("top_domain"), F.lit(None).cast("bigint").alias("top_domain_items"),
        F.lit(None).cast("bigint").alias("scored_words"), F.lit(None).cast("double").alias("sentiment"),
    )
    return topic_rows.unionByName(news_rows)


def comment_growth(rows: DataFrame) -> DataFrame:
    """Per listed topic URL: how its comment count moved across the stored list fetches.

    ``rows`` are topic list rows with fetched_at, fetch_id and comment_cnt.
    Columns: url, observations (list rows showing it), first_seen,
    last_seen, first_count, last_count, growth (last - first) and peak_count.
    Only aggregates that combine map-side are used, so a topic shown on most
    stored pages is still reduced before the shuffle.
    """
    return (
        rows.groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.min(F.struct("fetched_at", "fetch_id", "pos", "comment_cnt")).alias("_first"),
            F.max(F.struct("fetched_at", "fetch_id", "pos", "comment_cnt")).alias("_last"),
            F.max("comment_cnt").alias("peak_count"),
        )
        .select(
            "url",
            "observations",
            F.col("_first.fetched_at").alias("first_seen"),
            F.col("_last.fetched_at").alias("last_seen"),
            F.col("_first.comment_cnt").alias("first_count"),
            F.col("_last.comment_cnt").alias("last_count"),
            (F.col("_last.comment_cnt") - F.col("_first.comment_cnt")).alias("growth"),
            "peak_count",
        )
    )
