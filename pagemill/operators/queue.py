"""URL queue maintenance as set-based jobs.

The crawler's queue logic worked one row at a time against a database: look a
URL up, insert it, claim a row, fetch, update its status. Here each step is a
join or an aggregate over whole tables. Two patterns recur:

* "first row per key" is ``groupBy(key).agg(min(struct(order..., payload...)))``,
  which combines map-side, so a key holding a large share of the rows (one
  topic is re-queued and re-fetched over and over) never lands whole in one task;
* sequence numbers for appended rows come from ``operators.sequence``, never
  from a window without ``partitionBy``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.functions.scalars import audit_timestamp, first_chars, topic_id_extract
from pagemill.operators.joins import left_join_skipping_nulls
from pagemill.operators.sequence import max_or_zero, number_rows
from pagemill.profiles import TOPICS, TopicSite

PENDING, CLAIMED, COLLECTING, FAILED, DUPLICATE, DONE = "0", "1", "2", "5", "8", "9"

# Labels of the monitoring view, by status code ("before processing", "waiting for collection",
# "collecting", "failed", "collected"); every other code is shown as "other".
STATUS_LABELS = {"0": "처리전", "1": "수집처리대기", "2": "수집중", "5": "실패", "9": "수집완료"}
OTHER_LABEL = "기타"

ERROR_CHARS = 500


def _ts(now: dt.datetime) -> Column:
    return F.lit(now).cast("timestamp_ntz")


# ---- fetch attempts -----------------------------------------------------------------------------


def fetch_summary(fetches: DataFrame, max_attempts: int = 2) -> DataFrame:
    """Per fetched URL: the first allowed success and the latest allowed failure.

    ``fetch_id`` is the success with the lowest attempt, then earliest
    ``fetched_at``, then lowest ``fetch_id``; ``last_error`` is the error of the
    failure with the latest ``fetched_at``, then highest ``fetch_id``. Only the
    small metadata columns are read; the aggregate combines map-side, so a URL
    fetched very many times is reduced before the shuffle.
    """
    success = F.col("error").isNull() & F.col("html").isNotNull()
    failure = F.col("error").isNotNull()
    # The page is reduced to a flag before the aggregate, which sorts its input.
    allowed = fetches.where(F.col("attempt") <= max_attempts).select(
        "url",
        F.when(success, F.struct("attempt", "fetched_at", "fetch_id")).alias("_ok"),
        F.when(failure, F.struct("fetched_at", "fetch_id", "error")).alias("_bad"),
    )
    return allowed.groupBy("url").agg(F.min("_ok").alias("_ok"), F.max("_bad").alias("_bad")).select(
        "url",
        F.col("_ok.fetch_id").alias("fetch_id"),
        F.col("_bad.error").alias("last_error"),
    )


def attach_pages(batch: DataFrame, fetches: DataFrame, max_attempts: int = 2) -> DataFrame:
    """Give each queue row its first successful fetch, or the reason it has none.

    Adds ``fetch_id`` (NULL without a success) and ``error`` (NULL with a
    success, else the latest failure's error, else ``'not fetched'``). URLs
    match exactly: case and trailing spaces count.
    """
    # The aggregate comes first: a URL fetched very many times is one small row per task before any shuffle,
    # and the pages themselves never leave the scan.
    summary = fetch_summary(fetches, max_attempts)
    joined = batch.join(summary, batch["source_url"] == summary["url"], "left").drop("url")
    return joined.withColumn(
        "error",
        F.when(F.col("fetch_id").isNotNull(), F.lit(None).cast("string")).otherwise(
            F.coalesce(F.col("last_error"), F.lit("not fetched"))
        ),
    ).drop("last_error")


def pending(queue: DataFrame) -> DataFrame:
    """Rows waiting to be collected (status 0)."""
    return queue.where(F.col("status") == PENDING)


def attach_first_success(news_queue: DataFrame, topic_queue: DataFrame, fetches: DataFrame, max_attempts: int = 2) -> DataFrame:
    """Pending rows of both queues with their first successful fetch: queue, seq_no, source_url, fetch_id, error."""
    batch = pending(news_queue).select(F.lit("news").alias("queue"), "seq_no", "source_url").unionByName(
        pending(topic_queue).select(F.lit("topic").alias("queue"), "seq_no", "source_url")
    )
    return attach_pages(batch, fetches, max_attempts).select("queue", "seq_no", "source_url", "fetch_id", "error")


# ---- status transitions -------------------------------------------------------------------------


def apply_status(queue: DataFrame, outcomes: DataFrame, now: dt.datetime) -> DataFrame:
    """Apply final outcomes ``(seq_no, new_status, new_error)`` and set ``update_dt``.

    A matched row takes ``new_status``; ``error_msg`` becomes the first 500
    characters of ``new_error`` when one is given and is kept otherwise.
    Unmatched rows are unchanged. Only final states are ever published, so a
    stopped run never leaves rows claimed or collecting.
    """
    o = outcomes.select(
        F.col("seq_no").alias("_seq"), F.col("new_status").alias("_st"), F.col("new_error").alias("_err")
    )
    joined = queue.join(o, queue["seq_no"] == o["_seq"], "left")
    hit = F.col("_seq").isNotNull()
    cols = []
    for name in queue.columns:
        if name == "status":
            cols.append(F.when(hit, F.col("_st")).otherwise(F.col("status")).alias("status"))
        elif name == "error_msg":
            cols.append(
                F.when(hit & F.col("_err").isNotNull(), first_chars("_err", ERROR_CHARS))
                .otherwise(F.col("error_msg"))
                .alias("error_msg")
            )
        elif name == "update_dt":
            cols.append(F.when(hit, _ts(now)).otherwise(F.col("update_dt")).alias("update_dt"))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)


def outcomes_from_fetches(attached: DataFrame) -> DataFrame:
    """Collection outcomes when no field is required: '9' with a fetch, else '5' with the error."""
    return attached.select(
        "seq_no",
        F.when(F.col("fetch_id").isNotNull(), F.lit(DONE)).otherwise(F.lit(FAILED)).alias("new_status"),
        F.col("error").alias("new_error"),
    )


def apply_fetch_status(queue: DataFrame, fetches: DataFrame, now: dt.datetime, max_attempts: int = 2) -> DataFrame:
    """Every pending row becomes '9' with a successful fetch, else '5' with its error."""
    attached = attach_pages(pending(queue).select("seq_no", "source_url"), fetches, max_attempts)
    return apply_status(queue, outcomes_from_fetches(attached), now)


def requeue_failed(queue: DataFrame, max_retries: int, now: dt.datetime) -> DataFrame:
    """Failed rows below the retry cap go back to pending with one more retry; the rest are unchanged."""
    hit = (F.col("status") == FAILED) & (F.col("retry_count") < max_retries)
    return queue.withColumns(
        {
            "status": F.when(hit, F.lit(PENDING)).otherwise(F.col("status")),
            "retry_count": F.when(hit, F.col("retry_count") + 1).otherwise(F.col("retry_count")),
            "update_dt": F.when(hit, _ts(now)).otherwise(F.col("update_dt")),
        }
    )


def recover_stranded(queue: DataFrame, now: dt.datetime) -> DataFrame:
    """Rows left claimed or collecting by a stopped run return to pending with one more retry."""
    hit = F.col("status").isin(CLAIMED, COLLECTING)
    return queue.withColumns(
        {
            "status": F.when(hit, F.lit(PENDING)).otherwise(F.col("status")),
            "retry_count": F.when(hit, F.col("retry_count") + 1).otherwise(F.col("retry_count")),
            "update_dt": F.when(hit, _ts(now)).otherwise(F.col("update_dt")),
        }
    )


def next_pending_batch(queue: DataFrame, source_type: str | None = None, offset: int = 0, n: int | None = 10) -> DataFrame:
    """The oldest pending rows by ``seq_no`` (arrival order), optionally of one source, after ``offset``."""
    rows = pending(queue)
    if source_type is not None:
        rows = rows.where(F.col("source_type") == source_type)
    rows = rows.orderBy("seq_no")
    if offset:
        rows = rows.offset(offset)
    return rows.limit(n) if n is not None else rows


# ---- enqueueing ---------------------------------------------------------------------------------


def first_occurrence(df: DataFrame, keys: list[str], order: list[str], payload: list[str] = ()) -> DataFrame:
    """One row per ``keys``: the columns of its first row by ``order`` (unique), combined map-side."""
    first = F.min(F.struct(*order, *payload)).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [*order, *payload]])


def unknown_rows(new: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` whose ``keys`` do not occur in ``known``.

    The keys of both sides meet in a merge join. A broadcast would send them
    through the driver on every run and with every batch of a stream, and they
    grow with the links found and queued. Each known key is shuffled once per
    task at most, however often it was queued.
    """
    return new.join(known.select(*keys).distinct().hint("merge"), keys, "left_anti")


def with_source_type(links: DataFrame, sections: DataFrame) -> DataFrame:
    """Attach each link's ``source_type`` from its section; the section list is a small fixed table."""
    return links.join(F.broadcast(sections.select("section", "source_type")), "section")


def enqueue_new_by_source(links: DataFrame, queue: DataFrame, now: dt.datetime) -> DataFrame:
    """New queue rows for ``(source_type, url)`` pairs the queue does not hold, in first-seen order.

    ``links`` has source_type, url, fetched_at, fetch_id, pos. The same URL
    under another source type is still new. ``seq_no`` continues after the
    queue's largest one. Running it again on the appended queue adds nothing.
    """
    firsts = first_occurrence(links, ["source_type", "url"], ["fetched_at", "fetch_id", "pos"])
    known = queue.select("source_type", F.col("source_url").alias("url"))
    new = unknown_rows(firsts, known, ["source_type", "url"])
    numbered = number_rows(new, ["fetched_at", "fetch_id", "pos"], start=max_or_zero(queue, "seq_no"))
    return numbered.select(
        "seq_no",
        "source_type",
        F.col("url").alias("source_url"),
        F.lit(PENDING).alias("status"),
        _ts(now).alias("create_dt"),
        F.lit(None).cast("timestamp_ntz").alias("update_dt"),
    )


def merge_discoveries(latest: DataFrame, more: DataFrame, comments: DataFrame) -> DataFrame:
    """Combine the three topic link feeds; each URL once, from its earliest feed, fetch and position.

    Inputs have url, fetch_id, fetched_at, pos. Output: url, feed, fetch_id,
    pos, discovery_rank (1-based in discovery order).
    """
    feeds = [(latest, "latest", 1), (more, "more", 2), (comments, "comments", 3)]
    union = None
    for df, name, rank in feeds:
        part = df.select("url", "fetch_id", "fetched_at", "pos", F.lit(name).alias("feed"), F.lit(rank).alias("feed_rank"))
        union = part if union is None else union.unionByName(part)
    firsts = first_occurrence(union, ["url"], ["feed_rank", "fetched_at", "fetch_id", "pos"], ["feed"])
    ranked = number_rows(firsts, ["feed_rank", "fetched_at", "fetch_id", "pos"], name="discovery_rank")
    return ranked.select("url", "feed", "fetch_id", "pos", "discovery_rank")


def url_prefix_filter(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Keep rows whose URL starts with ``prefix``, case-sensitively and without trimming."""
    return df.where(F.col(column).startswith(prefix))


def enqueue_new_urls(discoveries: DataFrame, queue: DataFrame, now: dt.datetime, site: TopicSite = TOPICS, source_type: str = "1") -> DataFrame:
    """New topic queue rows for discovered topic URLs the queue has never held, under any source or status."""
    topics = url_prefix_filter(discoveries, "url", site.topic_prefix)
    new = unknown_rows(topics, queue.select(F.col("source_url").alias("url")), ["url"])
    numbered = number_rows(new, ["discovery_rank"], start=max_or_zero(queue, "seq_no"))
    return numbered.select(
        "seq_no",
        F.lit(source_type).alias("source_type"),
        F.col("url").alias("source_url"),
        F.lit(PENDING).alias("status"),
        _ts(now).alias("create_dt"),
        F.lit(0).alias("retry_count"),
        F.lit(None).cast("string").alias("error_msg"),
        F.lit(None).cast("timestamp_ntz").alias("update_dt"),
        F.lit(None).cast("int").alias("comment_cnt"),
    )


def enqueue_changed(rows: DataFrame, queue: DataFrame, now: dt.datetime) -> DataFrame:
    """Re-queue listed topics unless a pending row has the same source, URL and comment count.

    ``rows`` has source_type, url, comment_cnt, fetched_at, fetch_id, pos.
    Finished or failed rows do not block, so topics are collected again when
    their comment count changes.
    """
    firsts = first_occurrence(rows, ["source_type", "url", "comment_cnt"], ["fetched_at", "fetch_id", "pos"])
    blocking = pending(queue).select("source_type", F.col("source_url").alias("url"), "comment_cnt")
    new = unknown_rows(firsts, blocking, ["source_type", "url", "comment_cnt"])
    numbered = number_rows(new, ["fetched_at", "fetch_id", "pos"], start=max_or_zero(queue, "seq_no"))
    return numbered.select(
        "seq_no",
        "source_type",
        F.col("url").alias("source_url"),
        F.lit(PENDING).alias("status"),
        _ts(now).alias("create_dt"),
        "comment_cnt",
        F.lit(0).alias("retry_count"),
        F.lit(None).cast("string").alias("error_msg"),
        F.lit(None).cast("timestamp_ntz").alias("update_dt"),
    )


def append_rows(queue: DataFrame, new: DataFrame) -> DataFrame:
    """The queue with ``new`` appended; columns missing from ``new`` are NULL."""
    return queue.unionByName(new.select(*[c for c in queue.columns if c in new.columns]), allowMissingColumns=True).select(
        *queue.columns
    )


# ---- early stop of a list pass ------------------------------------------------------------------


def latest_fetch_per_page(list_pages: DataFrame, where: Column | None = None) -> DataFrame:
    """The fetch_id of the latest fetch (max fetched_at, then max fetch_id) of every (section, page)."""
    meta = list_pages.select("section", "page", "fetched_at", "fetch_id")
    if where is not None:
        meta = meta.where(where)
    return meta.groupBy("section", "page").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_m")).select(
        F.col("_m.fetch_id").alias("fetch_id")
    )


def stop_at_known(links: DataFrame, seen_before: Column, pass_key: list[str], identity: list[str], limit: int = 30) -> DataFrame:
    """Cut each pass at the link where ``limit`` already-seen links accumulate on one page.

    ``links`` has the ``pass_key`` columns, page, pos and the ``identity``
    columns. A link is seen when ``seen_before`` holds (it is already queued)
    or its identity appeared earlier in the same pass. The count restarts on
    every page; the link that reaches ``limit``, the rest of its page and all
    later pages are dropped. Adds ``seen``.
    """
    firsts = links.groupBy(*pass_key, *identity).agg(F.min(F.struct("page", "pos")).alias("_first"))
    flagged = links.join(firsts, [*pass_key, *identity]).withColumn(
        "seen", seen_before | (F.struct("page", "pos") > F.col("_first"))
    ).drop("_first")
    per_page = Window.partitionBy(*pass_key, "page").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    counted = flagged.withColumn("_count", F.sum(F.col("seen").cast("int")).over(per_page))
    stops = (
        counted.where(F.col("_count") == limit)
        .groupBy(*pass_key)
        .agg(F.min(F.struct("page", "pos")).alias("_stop"))
    )
    cut = counted.join(stops, pass_key, "left")
    return cut.where(F.col("_stop").isNull() | (F.struct("page", "pos") < F.col("_stop"))).drop("_count", "_stop")


# ---- monitoring and audits ----------------------------------------------------------------------


def status_label(status: Column) -> Column:
    """The monitoring label of a status code."""
    label = F.lit(OTHER_LABEL)
    for code, text in reversed(list(STATUS_LABELS.items())):
        label = F.when(status == code, F.lit(text)).otherwise(label)
    return label


def queue_status_summary(queue: DataFrame) -> DataFrame:
    """Rows per status with its label, ordered by status; codes sharing a label stay separate."""
    return (
        queue.groupBy("status")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("status", status_label(F.col("status")).alias("label"), "count")
        .orderBy("status")
    )


def queue_topic_ids(queue: DataFrame) -> DataFrame:
    """seq_no, source_url and the topic id derived from the URL."""
    return queue.select("seq_no", "source_url", topic_id_extract("source_url").alias("topic_id"))


def topic_url_variants(queue: DataFrame) -> DataFrame:
    """Topics queued under more than one exact URL spelling: topic_id, variants, queued, pending."""
    ids = queue.select("source_url", "status", topic_id_extract("source_url").alias("topic_id")).where(
        F.col("topic_id").isNotNull()
    )
    return (
        ids.groupBy("topic_id")
        .agg(
            F.countDistinct("source_url").alias("variants"),
            F.count(F.lit(1)).alias("queued"),
            F.count_if(F.col("status") == PENDING).alias("pending"),
        )
        .where(F.col("variants") > 1)
    )


def queue_audit_render(queue: DataFrame) -> DataFrame:
    """Audit times as the 19-character text a database column of type CHAR(19) held."""
    return queue.select(
        "seq_no", "status", audit_timestamp("create_dt").alias("create_text"), audit_timestamp("update_dt").alias("update_text")
    )


def url_duplicates(master: DataFrame, url_col: str = "news_url") -> DataFrame:
    """URLs stored on more than one row: url, copies, first_seq_no, last_seq_no."""
    return (
        master.where(F.col(url_col).isNotNull())
        .groupBy(url_col)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("seq_no").alias("first_seq_no"),
            F.max("seq_no").alias("last_seq_no"),
        )
        .where(F.col("copies") > 1)
    )


def integrity_violations(master: DataFrame, queue: DataFrame) -> DataFrame:
    """Repeated non-NULL topic ids and references to queue rows that do not exist: kind, value, n."""
    dup = (
        master.where(F.col("topic_id").isNotNull())
        .groupBy("topic_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("duplicate_key").alias("kind"), F.col("topic_id").alias("value"), "n")
    )
    refs = master.where(F.col("ready_seq_no").isNotNull()).groupBy("ready_seq_no").agg(F.count(F.lit(1)).alias("n"))
    orphans = refs.join(queue.select(F.col("seq_no").alias("ready_seq_no")), "ready_seq_no", "left_anti").select(
        F.lit("orphan_reference").alias("kind"), F.col("ready_seq_no").cast("string").alias("value"), "n"
    )
    return dup.unionByName(orphans)


def purge_set_null(queue: DataFrame, master: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Delete queue rows matching ``predicate`` and null the master references to them.

    Returns ``(queue without purged rows, master)``, as a foreign key declared
    ``ON DELETE SET NULL`` would leave them. Dangling references to rows that
    never existed are left alone.
    """
    purged = queue.where(predicate).select(F.col("seq_no").alias("_purged")).distinct()
    joined = left_join_skipping_nulls(master, purged, ("ready_seq_no", "_purged"))
    cols = [
        F.when(F.col("_purged").isNotNull(), F.lit(None).cast("long")).otherwise(F.col("ready_seq_no")).alias("ready_seq_no")
        if c == "ready_seq_no"
        else F.col(c)
        for c in master.columns
    ]
    return queue.where(~predicate | predicate.isNull()), joined.select(*cols)


def recent_topics(master: DataFrame, queue: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` latest topics by crawl time (NULL last, then seq_no descending) with their queue status.

    The top rows are taken first; the queue is then semi-joined against those
    at most ``n`` references, so only a bounded set is broadcast.
    """
    order = [F.col("crawl_dt").desc_nulls_last(), F.col("seq_no").desc()]
    cols = ["seq_no", "ready_seq_no", "topic_id", "news_title", "author", "vote_count", "comment_count", "news_pub_date", "crawl_dt"]
    top = master.select(*cols).orderBy(*order).limit(n)
    refs = top.select(F.col("ready_seq_no").alias("seq_no")).where(F.col("seq_no").isNotNull())
    statuses = queue.select("seq_no", F.col("status").alias("ready_status")).join(F.broadcast(refs), "seq_no", "left_semi")
    joined = top.join(statuses.withColumnRenamed("seq_no", "_ref"), F.col("ready_seq_no") == F.col("_ref"), "left")
    return joined.select(*[c for c in cols if c != "ready_seq_no"], "ready_status").orderBy(*order)


def list_page_urls(sections: DataFrame, max_pages: int = 30) -> DataFrame:
    """One row per section and page to fetch: pages 1..last_page, or 1..max_pages when unbounded (-1)."""
    n = F.when(F.col("last_page") == -1, F.lit(max_pages)).otherwise(F.col("last_page"))
    pages = F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return sections.select("section", "source_type", "url_prefix", F.explode(pages).alias("page")).select(
        "section", "source_type", "page", F.concat("url_prefix", F.col("page").cast("string")).alias("url")
    )


def fetch_error_summary(fetches: DataFrame) -> DataFrame:
    """Failed fetch attempts per error kind and attempt number, for crawl monitoring.

    The kind is the first line of the error text, trimmed. Columns: error_kind,
    attempt, failures (attempts), urls (distinct URLs) and recovered_urls
    (of those, URLs with a stored successful fetch). Re-delivered copies of an
    attempt count once. Only metadata columns are read, apart from testing
    the HTML column for NULL.
    """
    meta = fetches.select("fetch_id", "url", "attempt", "error", F.col("html").isNotNull().alias("has_html")).dropDuplicates(
        ["fetch_id"]
    )
    ok_urls = meta.where(F.col("error").isNull() & F.col("has_html")).select("url").distinct().withColumn("_ok", F.lit(True))
    failed = meta.where(F.col("error").isNotNull()).withColumn(
        "error_kind", F.trim(F.regexp_extract("error", r"^([^\r\n]*)", 1))
    )
    flagged = failed.join(ok_urls, "url", "left")
    return flagged.groupBy("error_kind", "attempt").agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("url").alias("urls"),
        F.countDistinct(F.when(F.col("_ok"), F.col("url"))).alias("recovered_urls"),
    )


def section_page_coverage(sections: DataFrame, list_pages: DataFrame, max_pages: int = 30) -> DataFrame:
    """Per section and list page to fetch: stored fetches, fetches with HTML and the latest fetch time.

    A page without any stored fetch shows 0 fetches and a NULL time, which is
    where the list crawl has gaps. Re-delivered copies count once.
    """
    wanted = list_page_urls(sections, max_pages)
    stored = (
        list_pages.select("fetch_id", "section", "url", "fetched_at", F.col("html").isNotNull().alias("has_html"))
        .dropDuplicates(["fetch_id"])
        .groupBy("section", "url")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count_if("has_html").alias("fetches_with_html"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    return wanted.join(stored, ["section", "url"], "left").select(
        "section", "page", "url",
        F.coalesce("fetches", F.lit(0)).alias("fetches"),
        F.coalesce("fetches_with_html", F.lit(0)).alias("fetches_with_html"),
        "last_fetched_at",
    )
