"""Jobs that watch a crawl over time: drifting page layouts, the runs of its fetches, how soon items are collected, topic versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.scalars import topic_id_extract
from pagemill.operators import history, monitoring, pages
from pagemill.plans.common import tables
from pagemill.session import run_dir, table_dir
from pagemill.sources.snapshots import publish
from pagemill.sources.store import TableStore

PAUSE = dt.timedelta(minutes=10)
SITE_FIELDS = {"news": ["title", "pub_date", "body"], "topic": ["title", "body", "title_link"]}


def _fetch_times(spark: SparkSession, base: str) -> DataFrame:
    """When each fetch was made, once for copies of it."""
    fetches = tables(spark, base).item_fetches
    return fetches.where(pages.successful(fetches)).groupBy("fetch_id").agg(F.min("fetched_at").alias("fetched_at"))


def extraction_drift_monitor(spark: SparkSession, base: str) -> DataFrame:
    """How often each extracted field is missing, by site and week, and where that is more than twice the usual share."""
    fetches, times = tables(spark, base).item_fetches, _fetch_times(spark, base)
    weekly = None
    for site, extract in (("news", pages.news_article_extract), ("topic", pages.topic_detail_extract)):
        # only whether a value is there goes on, not the texts
        found = extract(fetches).select("fetch_id", *[F.when(F.col(c).isNotNull(), F.lit(1)).alias(c) for c in SITE_FIELDS[site]])
        counts = monitoring.missing_by_week(found.join(times, "fetch_id").withColumn("site", F.lit(site)), SITE_FIELDS[site])
        weekly = counts if weekly is None else weekly.unionByName(counts)
    return monitoring.drift_alerts(weekly).select("site", "week", "field", "pages", "missing", "share", "usual", "alert")


def crawl_run_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The runs of the crawl, cut at pauses of more than ten minutes, with what each fetched and what failed."""
    t = tables(spark, base)
    lists = t.list_pages.select("fetch_id", "fetched_at", F.lit(True).alias("listing"), F.col("html").isNull().alias("failed"))
    failed = F.col("html").isNull() | F.col("error").isNotNull()
    items = t.item_fetches.select("fetch_id", "fetched_at", F.lit(False).alias("listing"), failed.alias("failed"))
    once = lists.union(items).groupBy("listing", "fetch_id").agg(F.min(F.struct("fetched_at", "failed")).alias("f"))
    return monitoring.fetch_runs(once.select("listing", "f.*"), PAUSE)


def crawl_collection_lag(spark: SparkSession, base: str) -> DataFrame:
    """How many newly listed articles and topics were collected afterwards, how soon, and how many never were.

    An article is known by its URL and a topic by its id, so that all URL variants of a topic are one item.
    """
    t = tables(spark, base)
    item = lambda kind, key: F.struct(F.lit(kind).alias("kind"), key.alias("key"))
    listing = ["section", "fetched_at", "fetch_id"]
    topic = item("topic", topic_id_extract("url"))
    links = pages.news_list_links(t.list_pages, keep=("fetched_at",)).select(*listing, item("news", F.col("url")).alias("item"))
    for found in (
        pages.latest_topic_links(t.list_pages, keep=("section", "fetched_at")),
        pages.topic_list_rows(t.list_pages, keep=("fetched_at",)),
    ):
        links = links.unionByName(found.select(*listing, topic.alias("item")))
    fetched = t.item_fetches.where(pages.successful(t.item_fetches))
    fetched = fetched.select("fetched_at", F.explode(F.array(item("news", F.col("url")), topic)).alias("item"))
    with_key = lambda rows: rows.select("*", "item.*").where("key IS NOT NULL")
    return monitoring.collection_lag(with_key(links), with_key(fetched))


def topic_version_history(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Every version of each topic's title and text, with the time it held.

    The history replaces the table ``topic_versions`` of the store in ``folder``.
    """
    details = pages.topic_detail_extract(tables(spark, base).item_fetches).where("status = '9'")
    details = details.withColumn("topic_id", topic_id_extract("url")).where("topic_id IS NOT NULL")
    details = publish(details.select("fetch_id", "topic_id", "title", "body"), f"{run_dir(spark, 'topic_version_history')}/details")
    state = F.sha2(F.to_json(F.struct("title", "body")), 256)
    seen = details.select("fetch_id", F.col("topic_id").alias("key"), state.alias("state")).join(_fetch_times(spark, base), "fetch_id")
    versions = history.number_versions(seen.withColumnsRenamed({"fetched_at": "at", "fetch_id": "id"}))
    texts = details.select(F.col("fetch_id").alias("first_id"), "title", "body")
    result = versions.join(texts, "first_id").select(
        F.col("key").alias("topic_id"), "version", "title", "body", "valid_from", "valid_to", "fetches"
    )
    store = TableStore(spark, folder or table_dir(spark, "topic_history"))
    store.commit({"topic_versions": result})
    return store.read("topic_versions", result.schema)
