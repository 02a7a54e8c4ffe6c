"""Queue jobs over the stored topic and news queues, list pages and fetch attempts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators import frontier, pages
from pagemill.operators import queue as q
from pagemill.operators.crawl import audit_counts, news_collection
from pagemill.plans.common import AS_OF, tables
from pagemill.profiles import CHANGE_AWARE_SECTION, NEWS_SECTION_PREFIX, TOPICS
from pagemill.session import run_dir
from pagemill.sources.snapshots import publish

MAX_ATTEMPTS = 2
MAX_RETRIES = 3
MAX_PAGES = 30
STOP_LIMIT = 30
RECENT_N = 50
TOPIC_SOURCE = "1"
PURGED_STATUSES = ("6", "7", "8")

TOPIC_QUEUE_COLUMNS = [
    "seq_no", "source_type", "source_url", "status", "create_dt", "retry_count", "error_msg", "update_dt", "comment_cnt",
]
REPAIR_COLUMNS = ["seq_no", "source_type", "source_url", "status", "retry_count", "error_msg", "update_dt"]


def typed_news_links(spark: SparkSession, base: str, list_pages: DataFrame | None = None) -> DataFrame:
    """News list links with the source type of their section and their first-seen order columns."""
    t = tables(spark, base)
    links = pages.news_list_links(t.list_pages if list_pages is None else list_pages, keep=("fetched_at",))
    return q.with_source_type(links, t.crawl_sections)


def typed_topic_rows(spark: SparkSession, base: str, list_pages: DataFrame | None = None) -> DataFrame:
    """Topic list rows with the source type of their section and their first-seen order columns."""
    t = tables(spark, base)
    rows = pages.topic_list_rows(t.list_pages if list_pages is None else list_pages, keep=("fetched_at",))
    return q.with_source_type(rows, t.crawl_sections)


def discoveries(spark: SparkSession, base: str) -> DataFrame:
    """The three topic link feeds of the stored list pages merged in discovery order."""
    lp = tables(spark, base).list_pages
    keep = ("fetched_at",)
    return q.merge_discoveries(
        pages.latest_topic_links(lp, keep=keep),
        pages.load_more_topic_links(lp, 10, keep=keep),
        pages.comment_feed_links(lp, keep=keep).withColumnRenamed("topic_url", "url"),
    )


# ---- fetch attachment and statuses --------------------------------------------------------------


def attach_first_success(spark: SparkSession, base: str) -> DataFrame:
    """Pending rows of both queues with their first successful stored fetch, or why none."""
    t = tables(spark, base)
    return q.attach_first_success(t.news_queue, t.topic_queue, t.item_fetches, MAX_ATTEMPTS)


def apply_queue_status(spark: SparkSession, base: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Write every pending topic row's final outcome into the queue and return the written queue."""
    t = tables(spark, base)
    updated = q.apply_fetch_status(t.topic_queue, t.item_fetches, now, MAX_ATTEMPTS)
    return publish(updated.select(*TOPIC_QUEUE_COLUMNS), f"{run_dir(spark, 'apply_queue_status')}/topic_queue")


def cancel_collected_news(spark: SparkSession, base: str) -> DataFrame:
    """Pending news rows cancelled as duplicates: already saved, or collected earlier in the batch."""
    t = tables(spark, base)
    outcomes = news_collection(q.pending(t.news_queue), t.news_master, t.item_fetches)
    return outcomes.where(F.col("cancel_reason").isNotNull()).select(
        "seq_no", "source_url", F.lit(q.DUPLICATE).alias("status"), F.col("cancel_reason").alias("reason")
    )


def load_audit_counts(spark: SparkSession, base: str) -> DataFrame:
    """Saved, skipped and failed counts of one news collection run over the pending rows."""
    t = tables(spark, base)
    return audit_counts(news_collection(q.pending(t.news_queue), t.news_master, t.item_fetches))


def queue_crash_recovery(spark: SparkSession, base: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Return stranded rows to pending, write the repaired queue, and return the repaired rows."""
    t = tables(spark, base)
    queue = t.topic_queue
    stranded = queue.where(F.col("status").isin(q.CLAIMED, q.COLLECTING)).select("seq_no")
    repaired = publish(q.recover_stranded(queue, now), f"{run_dir(spark, 'queue_crash_recovery')}/topic_queue")
    return repaired.join(stranded, "seq_no", "left_semi").select(*REPAIR_COLUMNS)


def requeue_failed(spark: SparkSession, base: str, now: dt.datetime = AS_OF) -> DataFrame:
    """The topic queue with failures below the retry cap returned to pending."""
    return q.requeue_failed(tables(spark, base).topic_queue, MAX_RETRIES, now).select(*TOPIC_QUEUE_COLUMNS)


def next_pending_batch(spark: SparkSession, base: str) -> DataFrame:
    """The oldest pending topic rows of source 1, as a collector takes them."""
    return q.next_pending_batch(tables(spark, base).topic_queue, TOPIC_SOURCE, 0, 10).select(
        "seq_no", "source_url", "create_dt"
    )


def crawl_until_drained(
    spark: SparkSession,
    base: str,
    now: dt.datetime = AS_OF,
    batch_size: int | None = None,
    source_type: str = TOPIC_SOURCE,
) -> DataFrame:
    """Collect, retry failures and collect again until no pending row of ``source_type`` remains.

    Each round first returns failures below the retry cap to pending, then
    collects the next batch. With ``batch_size=None`` a round collects every
    pending row; since fetch outcomes are fixed per row, the final queue is the
    same for every batch size, and whole-queue rounds need at most
    ``MAX_RETRIES + 1`` of them. The queue is written after each round and the
    next round starts from the written copy.
    """
    t = tables(spark, base)
    out = run_dir(spark, "crawl_until_drained")
    queue = t.topic_queue
    of_source = F.col("source_type") == source_type
    urls = queue.where(of_source).select(F.col("source_url").alias("url")).distinct()
    # Fetches are summed up where they are read: a join before that would bring all pages of a URL to one task.
    summary = q.fetch_summary(t.item_fetches, MAX_ATTEMPTS).join(urls, "url", "left_semi")
    summary = publish(summary, f"{out}/fetch_summary")
    round_no = 0
    while True:
        retry = of_source & (F.col("status") == q.FAILED) & (F.col("retry_count") < MAX_RETRIES)
        queue = queue.withColumns(
            {
                "status": F.when(retry, F.lit(q.PENDING)).otherwise(F.col("status")),
                "retry_count": F.when(retry, F.col("retry_count") + 1).otherwise(F.col("retry_count")),
                "update_dt": F.when(retry, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("update_dt")),
            }
        )
        batch = q.next_pending_batch(queue, source_type, 0, batch_size).select("seq_no", "source_url")
        batch = publish(batch, f"{out}/batch/round={round_no}")
        if batch.isEmpty():
            break
        attached = batch.join(summary, batch["source_url"] == summary["url"], "left").select(
            "seq_no",
            "fetch_id",
            F.when(F.col("fetch_id").isNull(), F.coalesce(F.col("last_error"), F.lit("not fetched"))).alias("error"),
        )
        queue = q.apply_status(queue, q.outcomes_from_fetches(attached), now)
        queue = publish(queue.select(*TOPIC_QUEUE_COLUMNS), f"{out}/topic_queue/round={round_no}")
        round_no += 1
    return queue.select(*REPAIR_COLUMNS)


# ---- enqueueing ---------------------------------------------------------------------------------


def enqueue_new_by_source(spark: SparkSession, base: str, now: dt.datetime = AS_OF) -> DataFrame:
    """New news queue rows for (source, URL) pairs found on the list pages."""
    return q.enqueue_new_by_source(typed_news_links(spark, base), tables(spark, base).news_queue, now)


def queue_append_sequenced(spark: SparkSession, base: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Append the new links to the news queue, write the whole queue and return it."""
    queue = tables(spark, base).news_queue
    new = q.enqueue_new_by_source(typed_news_links(spark, base), queue, now)
    return publish(q.append_rows(queue, new), f"{run_dir(spark, 'queue_append_sequenced')}/news_queue")


def merge_discoveries(spark: SparkSession, base: str) -> DataFrame:
    """Discovered topic URLs, each once, in discovery order."""
    return discoveries(spark, base)


def enqueue_new_urls(spark: SparkSession, base: str, now: dt.datetime = AS_OF) -> DataFrame:
    """New topic queue rows for discovered topic URLs the queue has never held."""
    return q.enqueue_new_urls(discoveries(spark, base), tables(spark, base).topic_queue, now).select(*TOPIC_QUEUE_COLUMNS)


def enqueue_changed_topics(spark: SparkSession, base: str, now: dt.datetime = AS_OF) -> DataFrame:
    """New topic queue rows for listed topics whose comment count is not pending already."""
    rows = typed_topic_rows(spark, base)
    return q.enqueue_changed(rows, tables(spark, base).topic_queue, now)


def list_page_urls(spark: SparkSession, base: str) -> DataFrame:
    """The list page URLs to fetch for every crawl section."""
    return q.list_page_urls(tables(spark, base).crawl_sections, MAX_PAGES)


def list_frontier_expand(spark: SparkSession, base: str) -> DataFrame:
    """Load-more chains through the stored topic list pages, one row per section and depth."""
    return frontier.follow_load_more(tables(spark, base).list_pages, run_dir(spark, "list_frontier_expand"))


# ---- early stop ---------------------------------------------------------------------------------


def stop_at_known_links(spark: SparkSession, base: str) -> DataFrame:
    """News list passes cut where 30 already-seen links accumulate on one page."""
    t = tables(spark, base)
    latest = q.latest_fetch_per_page(t.list_pages, F.col("section").startswith(NEWS_SECTION_PREFIX))
    links = typed_news_links(spark, base, t.list_pages.join(latest, "fetch_id", "left_semi"))
    known = t.news_queue.select("source_type", F.col("source_url").alias("url")).distinct().withColumn("_q", F.lit(True))
    flagged = links.join(known, ["source_type", "url"], "left").withColumn("_q", F.coalesce("_q", F.lit(False)))
    cut = q.stop_at_known(flagged, F.col("_q"), ["section"], ["url"], STOP_LIMIT)
    return cut.select("section", "page", "pos", "url", "seen")


def stop_at_known_topics(spark: SparkSession, base: str) -> DataFrame:
    """Change-aware topic list passes; only an identical pending queue row counts as seen."""
    t = tables(spark, base)
    latest = q.latest_fetch_per_page(t.list_pages, F.col("section") == CHANGE_AWARE_SECTION)
    rows = typed_topic_rows(spark, base, t.list_pages.join(latest, "fetch_id", "left_semi"))
    known = (
        q.pending(t.topic_queue)
        .select("source_type", F.col("source_url").alias("url"), "comment_cnt")
        .distinct()
        .withColumn("_q", F.lit(True))
    )
    flagged = rows.join(known, ["source_type", "url", "comment_cnt"], "left").withColumn(
        "_q", F.coalesce("_q", F.lit(False))
    )
    cut = q.stop_at_known(flagged, F.col("_q"), ["section"], ["url", "comment_cnt"], STOP_LIMIT)
    return cut.select("page", "pos", "url", "comment_cnt", "seen")


# ---- integrity, monitoring and audits -----------------------------------------------------------


def queue_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Topic queue rows per status with the status label."""
    return q.queue_status_summary(tables(spark, base).topic_queue)


def queue_topic_ids(spark: SparkSession, base: str) -> DataFrame:
    """The topic id of every queued topic URL."""
    return q.queue_topic_ids(tables(spark, base).topic_queue)


def topic_url_filter(spark: SparkSession, base: str) -> DataFrame:
    """Queued URLs that point at topic pages of the topic site."""
    return q.url_prefix_filter(tables(spark, base).topic_queue, "source_url", TOPICS.topic_prefix).select(
        "seq_no", "source_url"
    )


def topic_url_variants(spark: SparkSession, base: str) -> DataFrame:
    """Topics queued under more than one URL spelling."""
    return q.topic_url_variants(tables(spark, base).topic_queue)


def news_url_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """News articles stored more than once under the same URL."""
    return q.url_duplicates(tables(spark, base).news_master, "news_url")


def queue_audit_render(spark: SparkSession, base: str) -> DataFrame:
    """The news queue with audit times as 19-character text."""
    return q.queue_audit_render(tables(spark, base).news_queue)


def master_integrity_violations(spark: SparkSession, base: str) -> DataFrame:
    """Repeated topic ids and dangling queue references in the content table."""
    t = tables(spark, base)
    return q.integrity_violations(t.topic_master, t.topic_queue)


def purge_queue_set_null(spark: SparkSession, base: str) -> DataFrame:
    """Delete cancelled queue rows, null the content rows' references to them, write both tables."""
    t = tables(spark, base)
    out = run_dir(spark, "purge_queue_set_null")
    queue, master = q.purge_set_null(t.topic_queue, t.topic_master, F.col("status").isin(*PURGED_STATUSES))
    publish(queue, f"{out}/topic_queue")
    return publish(master, f"{out}/topic_master").select("seq_no", "ready_seq_no", "topic_id")


def recent_topics(spark: SparkSession, base: str) -> DataFrame:
    """The 50 most recently crawled topics with the status of their queue row."""
    t = tables(spark, base)
    return q.recent_topics(t.topic_master, t.topic_queue, RECENT_N)


# DuckDB statements over the stored tables (views named after them) that state
# what the queue jobs return; the tests compare each job with its statement.
NOW_SQL = "TIMESTAMP '2027-01-01 00:00:00'"

QUEUE_STATUS_SUMMARY_SQL = """
SELECT status,
       CASE status WHEN '0' THEN '처리전' WHEN '1' THEN '수집처리대기' WHEN '2' THEN '수집중'
                   WHEN '5' THEN '실패' WHEN '9' THEN '수집완료' ELSE '기타' END AS label,
       count(*) AS count
FROM topic_queue GROUP BY status
"""

TOPIC_IDS_CTE = """
WITH ids AS (
  SELECT *, CASE WHEN strpos(source_url, 'topic?id=') = 0 THEN NULL
                 ELSE NULLIF(regexp_extract(substr(source_url, strpos(source_url, 'topic?id=') + 9), '^[0-9]+'), '')
            END AS topic_id
  FROM topic_queue
)
"""

QUEUE_TOPIC_IDS_SQL = TOPIC_IDS_CTE + "SELECT seq_no, source_url, topic_id FROM ids"

TOPIC_URL_FILTER_SQL = """
SELECT seq_no, source_url FROM topic_queue WHERE starts_with(source_url, 'https://topics.example.test/topic?id=')
"""

TOPIC_URL_VARIANTS_SQL = TOPIC_IDS_CTE + """
SELECT topic_id, count(DISTINCT source_url) AS variants, count(*) AS queued,
       count(*) FILTER (WHERE status = '0') AS pending
FROM ids WHERE topic_id IS NOT NULL GROUP BY topic_id HAVING count(DISTINCT source_url) > 1
"""

NEWS_URL_DUPLICATES_SQL = """
SELECT news_url, count(*) AS copies, min(seq_no) AS first_seq_no, max(seq_no) AS last_seq_no
FROM news_master WHERE news_url IS NOT NULL GROUP BY news_url HAVING count(*) > 1
"""

QUEUE_AUDIT_RENDER_SQL = """
SELECT seq_no, status, strftime(create_dt, '%Y-%m-%d %H:%M:%S') AS create_text,
       strftime(update_dt, '%Y-%m-%d %H:%M:%S') AS update_text
FROM news_queue
"""

MASTER_INTEGRITY_VIOLATIONS_SQL = """
SELECT 'duplicate_key' AS kind, topic_id AS value, count(*) AS n
FROM topic_master WHERE topic_id IS NOT NULL GROUP BY topic_id HAVING count(*) > 1
UNION ALL
SELECT 'orphan_reference', CAST(ready_seq_no AS VARCHAR), count(*)
FROM topic_master WHERE ready_seq_no IS NOT NULL AND ready_seq_no NOT IN (SELECT seq_no FROM topic_queue)
GROUP BY ready_seq_no
"""

RECENT_TOPICS_SQL = """
SELECT m.seq_no, m.topic_id, m.news_title, m.author, m.vote_count, m.comment_count, m.news_pub_date, m.crawl_dt,
       q.status AS ready_status
FROM (SELECT * FROM topic_master ORDER BY crawl_dt DESC NULLS LAST, seq_no DESC LIMIT 50) m
LEFT JOIN topic_queue q ON q.seq_no = m.ready_seq_no
"""

REQUEUE_FAILED_SQL = f"""
SELECT seq_no, source_type, source_url,
       CASE WHEN status = '5' AND retry_count < 3 THEN '0' ELSE status END AS status,
       create_dt,
       CASE WHEN status = '5' AND retry_count < 3 THEN retry_count + 1 ELSE retry_count END AS retry_count,
       error_msg,
       CASE WHEN status = '5' AND retry_count < 3 THEN {NOW_SQL} ELSE update_dt END AS update_dt,
       comment_cnt
FROM topic_queue
"""

NEXT_PENDING_BATCH_SQL = """
SELECT seq_no, source_url, create_dt FROM topic_queue
WHERE status = '0' AND source_type = '1' ORDER BY seq_no LIMIT 10
"""

QUEUE_CRASH_RECOVERY_SQL = f"""
SELECT seq_no, source_type, source_url, '0' AS status, retry_count + 1 AS retry_count, error_msg,
       {NOW_SQL} AS update_dt
FROM topic_queue WHERE status IN ('1', '2')
"""

PURGE_QUEUE_SET_NULL_SQL = """
SELECT seq_no,
       CASE WHEN ready_seq_no IN (SELECT seq_no FROM topic_queue WHERE status IN ('6', '7', '8')) THEN NULL
            ELSE ready_seq_no END AS ready_seq_no,
       topic_id
FROM topic_master
"""

LIST_PAGE_URLS_SQL = """
SELECT section, source_type, CAST(p AS INT) AS page, url_prefix || CAST(p AS VARCHAR) AS url
FROM (SELECT *, unnest(generate_series(1, CASE WHEN last_page = -1 THEN 30 ELSE last_page END)) AS p
      FROM crawl_sections)
"""

ATTACH_CTE = """
WITH batch AS (
  SELECT 'news' AS queue, seq_no, source_url FROM news_queue WHERE status = '0'
  UNION ALL
  SELECT 'topic', seq_no, source_url FROM topic_queue WHERE status = '0'
), fetches AS (
  SELECT DISTINCT fetch_id, url, attempt, fetched_at, error, html IS NOT NULL AS has_html
  FROM item_fetches WHERE attempt <= 2
), ok AS (
  SELECT url, fetch_id FROM (
    SELECT url, fetch_id, row_number() OVER (PARTITION BY url ORDER BY attempt, fetched_at, fetch_id) AS r
    FROM fetches WHERE error IS NULL AND has_html) WHERE r = 1
), bad AS (
  SELECT url, error FROM (
    SELECT url, error, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS r
    FROM fetches WHERE error IS NOT NULL) WHERE r = 1
), attached AS (
  SELECT b.queue, b.seq_no, b.source_url, ok.fetch_id,
         CASE WHEN ok.fetch_id IS NOT NULL THEN NULL ELSE coalesce(bad.error, 'not fetched') END AS error
  FROM batch b LEFT JOIN ok ON ok.url = b.source_url LEFT JOIN bad ON bad.url = b.source_url
)
"""

ATTACH_FIRST_SUCCESS_SQL = ATTACH_CTE + "SELECT queue, seq_no, source_url, fetch_id, error FROM attached"

APPLY_QUEUE_STATUS_SQL = ATTACH_CTE + f"""
SELECT t.seq_no, t.source_type, t.source_url,
       CASE WHEN t.status <> '0' THEN t.status WHEN a.fetch_id IS NOT NULL THEN '9' ELSE '5' END AS status,
       t.create_dt, t.retry_count,
       CASE WHEN t.status = '0' AND a.fetch_id IS NULL THEN substr(a.error, 1, 500) ELSE t.error_msg END AS error_msg,
       CASE WHEN t.status = '0' THEN {NOW_SQL} ELSE t.update_dt END AS update_dt,
       t.comment_cnt
FROM topic_queue t LEFT JOIN attached a ON a.queue = 'topic' AND a.seq_no = t.seq_no
"""

# Final queue of the retry rounds, stated directly: an eligible row (pending, or failed below the
# cap) of source '1' ends '9' when a fetch exists, with one more retry if it started failed;
# otherwise it ends '5' with at least three retries and its latest error.
CRAWL_UNTIL_DRAINED_SQL = ATTACH_CTE.replace(
    "SELECT 'news' AS queue, seq_no, source_url FROM news_queue WHERE status = '0'\n  UNION ALL\n  "
    "SELECT 'topic', seq_no, source_url FROM topic_queue WHERE status = '0'",
    "SELECT 'topic' AS queue, seq_no, source_url FROM topic_queue",
) + f"""
, marked AS (
  SELECT t.*, a.fetch_id, a.error,
         t.source_type = '1' AND (t.status = '0' OR (t.status = '5' AND t.retry_count < 3)) AS eligible
  FROM topic_queue t JOIN attached a ON a.seq_no = t.seq_no
)
SELECT seq_no, source_type, source_url,
       CASE WHEN NOT eligible THEN status WHEN fetch_id IS NOT NULL THEN '9' ELSE '5' END AS status,
       CASE WHEN NOT eligible THEN retry_count
            WHEN fetch_id IS NOT NULL THEN retry_count + CASE WHEN status = '5' THEN 1 ELSE 0 END
            ELSE greatest(retry_count, 3) END AS retry_count,
       CASE WHEN eligible AND fetch_id IS NULL THEN substr(error, 1, 500) ELSE error_msg END AS error_msg,
       CASE WHEN eligible THEN {NOW_SQL} ELSE update_dt END AS update_dt
FROM marked
"""


def fetch_error_summary(spark: SparkSession, base: str) -> DataFrame:
    """Failed fetch attempts per error kind and attempt number."""
    return q.fetch_error_summary(tables(spark, base).item_fetches)


FETCH_ERROR_SUMMARY_SQL = r"""
WITH meta AS (
  SELECT DISTINCT fetch_id, url, attempt, error, html IS NOT NULL AS has_html FROM item_fetches
), ok AS (
  SELECT DISTINCT url FROM meta WHERE error IS NULL AND has_html
)
SELECT trim(regexp_extract(error, '^([^\r\n]*)', 1)) AS error_kind, attempt, count(*) AS failures,
       count(DISTINCT m.url) AS urls, count(DISTINCT CASE WHEN ok.url IS NOT NULL THEN m.url END) AS recovered_urls
FROM meta m LEFT JOIN ok ON ok.url = m.url
WHERE error IS NOT NULL
GROUP BY 1, 2
"""


def section_page_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Stored fetches per crawl section and list page to fetch."""
    t = tables(spark, base)
    return q.section_page_coverage(t.crawl_sections, t.list_pages, MAX_PAGES)


SECTION_PAGE_COVERAGE_SQL = """
WITH wanted AS (
  SELECT section, CAST(p AS INT) AS page, url_prefix || CAST(p AS VARCHAR) AS url
  FROM (SELECT *, unnest(generate_series(1, CASE WHEN last_page = -1 THEN 30 ELSE last_page END)) AS p
        FROM crawl_sections)
), stored AS (
  SELECT section, url, count(*) AS fetches, count(*) FILTER (WHERE has_html) AS fetches_with_html,
         max(fetched_at) AS last_fetched_at
  FROM (SELECT DISTINCT fetch_id, section, url, fetched_at, html IS NOT NULL AS has_html FROM list_pages)
  GROUP BY section, url
)
SELECT w.section, w.page, w.url, coalesce(s.fetches, 0) AS fetches, coalesce(s.fetches_with_html, 0) AS fetches_with_html,
       s.last_fetched_at
FROM wanted w LEFT JOIN stored s ON s.section = w.section AND s.url = w.url
"""
