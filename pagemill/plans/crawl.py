"""End-to-end crawl runs over stored pages: enqueue, collect, store, publish final statuses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators import queue as q
from pagemill.operators.crawl import attempts_of, audit_counts, news_collection, topic_collection, topic_comment_collection
from pagemill.operators.sequence import max_or_zero, number_rows
from pagemill.plans.common import AS_OF, tables
from pagemill.plans.content import pending_of
from pagemill.plans.queue import TOPIC_QUEUE_COLUMNS, discoveries, typed_news_links, typed_topic_rows
from pagemill.schemas import NEWS_MASTER, NEWS_QUEUE
from pagemill.session import run_dir
from pagemill.sources.snapshots import publish
from pagemill.sources.store import TableStore

MASTER_COLUMNS = [
    "seq_no", "ready_seq_no", "topic_id", "news_url", "external_url", "news_title", "news_desc", "topic_info",
    "author", "vote_count", "news_comments", "news_pub_date", "news_update", "crawl_dt",
]
CHANGE_AWARE_SOURCE = "0"


def news_crawl_batch(spark: SparkSession, base: str, now: dt.datetime = AS_OF) -> DataFrame:
    """List pages to queued links, then every pending link to a saved article or a final status.

    Writes the appended queue, the appended article table, the queue with
    final statuses and the run's saved / skipped / failed counts; returns the
    inserted articles.
    """
    t = tables(spark, base)
    out = run_dir(spark, "news_crawl_batch")
    links = typed_news_links(spark, base)
    queue, outcomes, articles = _news_run(t.news_queue, t.news_master, links, t.item_fetches, now, out)
    publish(t.news_master.unionByName(articles), f"{out}/news_master")
    publish(queue, f"{out}/news_queue")
    publish(audit_counts(outcomes), f"{out}/audit")
    return articles


def _news_run(
    queue: DataFrame, master: DataFrame, links: DataFrame, fetches: DataFrame, now: dt.datetime, out: str,
    attempts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The queue with final statuses, the outcomes and the new articles of one run; ``out`` takes its work tables.

    With ``attempts`` (the fetches without their pages), a row whose URL was not tried yet has no outcome, so it stays
    pending for a later run.
    """
    queue = publish(q.append_rows(queue, q.enqueue_new_by_source(links, queue, now)), f"{out}/news_queue_appended")
    outcomes = news_collection(q.pending(queue), master, fetches, attempts=attempts)
    if attempts is not None:
        tried = attempts.where(F.col("attempt") <= 2).select(F.col("url").alias("_url")).distinct()
        outcomes = outcomes.join(tried, F.col("source_url") == F.col("_url"), "left")
        outcomes = outcomes.where((F.col("new_status") != q.FAILED) | F.col("_url").isNotNull()).drop("_url")
    outcomes = publish(outcomes, f"{out}/outcomes")
    saved = outcomes.where(F.col("new_status") == q.DONE)
    articles = number_rows(saved, ["seq_no"], name="_article", start=max_or_zero(master, "seq_no")).select(
        F.col("_article").alias("seq_no"),
        F.col("title").alias("news_title"),
        F.col("body").alias("news_desc"),
        F.lit(None).cast("string").alias("news_category"),
        F.lit(None).cast("string").alias("news_author"),
        F.lit("").alias("publisher"),
        F.col("pub_date").alias("news_pub_date"),
        F.col("source_url").alias("news_url"),
        F.lit(now).cast("timestamp_ntz").alias("news_update"),
    )
    return q.apply_status(queue, outcomes, now), outcomes, publish(articles, f"{out}/articles")


def news_crawl_monthly_runs(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Run the news crawl for every month of stored fetches, each run going on from the tables that the last one wrote.

    Queue, articles and the counts of every run are tables of the store in ``folder``, and become current together at
    the end of a run. A later call with the same folder repeats the last month, which inserts nothing unless
    pages have been added to it, and goes on with the months after it. Returns the articles of all runs.
    """
    t = tables(spark, base)
    store = TableStore(spark, folder or run_dir(spark, "news_crawl_monthly_runs"))
    if "news_queue" not in store:
        store.commit({"news_queue": t.news_queue, "news_master": t.news_master}, given=max_or_zero(t.news_master, "seq_no"))
    # Every run looks through all attempts so far; without the pages that is little to read.
    attempts = publish(attempts_of(t.item_fetches), f"{run_dir(spark, 'news_run')}/attempts")
    months = t.list_pages.select("fetched_at").union(attempts.select("fetched_at"))
    months = months.select(F.trunc("fetched_at", "month").alias("month")).distinct().collect()  # one row for each month
    for month in sorted(r["month"] for r in months):
        if f"{month}" < store.notes.get("month", ""):
            continue
        start = dt.datetime(month.year, month.month, 1)
        end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
        before_end = F.col("fetched_at") < F.lit(end).cast("timestamp_ntz")
        listed = t.list_pages.where(before_end & (F.col("fetched_at") >= F.lit(start).cast("timestamp_ntz")))
        queue, outcomes, articles = _news_run(
            store.read("news_queue", NEWS_QUEUE), store.read("news_master", NEWS_MASTER),
            typed_news_links(spark, base, listed), t.item_fetches.where(before_end), end, run_dir(spark, "news_run"),
            attempts.where(before_end),
        )
        runs = audit_counts(outcomes).withColumn("run_month", F.lit(month))
        store.commit({"news_queue": queue}, {"news_master": articles, "runs": runs}, month=f"{month}")
    inserted = store.read("news_master", NEWS_MASTER).where(F.col("seq_no") > store.notes["given"])
    run_month = F.add_months(F.to_date("news_update"), -1).alias("run_month")
    return inserted.select(run_month, *inserted.columns)


def topic_crawl_batch(spark: SparkSession, base: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Three link feeds to queued URLs, then every pending URL upserted into the content table."""
    t = tables(spark, base)
    out = run_dir(spark, "topic_crawl_batch")
    queue = t.topic_queue
    new = q.enqueue_new_urls(discoveries(spark, base), queue, now)
    queue = publish(q.append_rows(queue, new).select(*TOPIC_QUEUE_COLUMNS), f"{out}/topic_queue_appended")
    master, outcomes = topic_collection(q.pending(queue), t.topic_master, t.item_fetches, now)
    outcomes = publish(outcomes, f"{out}/outcomes")
    master = publish(master, f"{out}/topic_master")
    publish(q.apply_status(queue, outcomes, now), f"{out}/topic_queue")
    publish(
        outcomes.agg(
            F.count_if(F.col("new_status") == q.DONE).alias("saved"),
            F.count_if(F.col("new_status") == q.FAILED).alias("failed"),
        ),
        f"{out}/audit",
    )
    return master.select(*MASTER_COLUMNS)


def topic_comment_crawl_batch(
    spark: SparkSession, base: str, now: dt.datetime = AS_OF, source_type: str = CHANGE_AWARE_SOURCE
) -> DataFrame:
    """Re-queue topics whose comment count changed, then store bodies and refresh comment threads."""
    t = tables(spark, base)
    out = run_dir(spark, "topic_comment_crawl_batch")
    queue = t.topic_queue
    new = q.enqueue_changed(typed_topic_rows(spark, base), queue, now)
    queue = publish(q.append_rows(queue, new).select(*TOPIC_QUEUE_COLUMNS), f"{out}/topic_queue_appended")
    master, outcomes = topic_comment_collection(pending_of(queue, source_type), t.topic_master, t.item_fetches, now)
    outcomes = publish(outcomes, f"{out}/outcomes")
    master = publish(master, f"{out}/topic_master")
    publish(q.apply_status(queue, outcomes, now), f"{out}/topic_queue")
    return master.select(*MASTER_COLUMNS)
