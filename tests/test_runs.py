"""Whole collection runs: retry rounds, re-runs and duplicate cancellation against sequential models."""

from __future__ import annotations

from pyspark.sql import functions as F
from pagemill.operators import queue as q
from pagemill.operators.pages import news_article_gate
from pagemill.plans import queue as queue_plans
from pagemill.plans.common import AS_OF
from pagemill.plans.queue import typed_news_links, typed_topic_rows
from pagemill.sources.tables import Tables


def test_retry_rounds_do_not_depend_on_batch_size(spark, sf0001):
    whole = sorted(tuple(r) for r in queue_plans.crawl_until_drained(spark, sf0001).collect())
    tens = sorted(tuple(r) for r in queue_plans.crawl_until_drained(spark, sf0001, batch_size=10).collect())
    assert whole == tens
    assert not [r for r in whole if r[1] == "1" and r[3] in (q.PENDING,)]


def test_audit_counts_match_sequential_claims(spark, sf001):
    t = Tables(spark, sf001)
    first = {}
    for f in t.item_fetches.where("html IS NOT NULL AND error IS NULL AND attempt <= 2").select(
        "url", "fetch_id", "fetched_at", "attempt"
    ).collect():
        first[f.url] = min(first.get(f.url, f), f, key=lambda x: (x.attempt, x.fetched_at, x.fetch_id))
    complete = {r.fetch_id for r in news_article_gate(t.item_fetches).where("status = '9'").collect()}
    known = {r.news_url for r in t.news_master.select("news_url").collect()}
    counts = {"saved": 0, "skipped": 0, "failed": 0}
    for row in q.pending(t.news_queue).orderBy("seq_no").collect():
        if row.source_url in known:
            counts["skipped"] += 1
        elif row.source_url in first and first[row.source_url].fetch_id in complete:
            known.add(row.source_url)
            counts["saved"] += 1
        else:
            counts["failed"] += 1
    assert [r.asDict() for r in queue_plans.load_audit_counts(spark, sf001).collect()] == [counts]
    assert all(counts.values())


def test_changed_topics_are_queued_once_unless_pending(spark, sf001):
    t = Tables(spark, sf001)
    queue = t.topic_queue.collect()
    seen = {(r.source_type, r.source_url, r.comment_cnt) for r in queue if r.status == "0" and None not in (r.source_type, r.comment_cnt)}
    seq, expected = max(r.seq_no for r in queue), []
    for r in sorted(typed_topic_rows(spark, sf001).collect(), key=lambda r: (r.fetched_at, r.fetch_id, r.pos)):
        key = (r.source_type, r.url, r.comment_cnt)
        if key not in seen:
            seen.add(key)
            seq += 1
            expected.append((seq, *key, "0", 0, AS_OF))
    got = queue_plans.enqueue_changed_topics(spark, sf001).select(
        "seq_no", "source_type", "source_url", "comment_cnt", "status", "retry_count", "create_dt"
    )
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert expected


def _topic_id(url):
    import re

    at = url.find("topic?id=")
    if at < 0:
        return None
    m = re.match(r"[0-9]+", url[at + len("topic?id="):])
    return m.group(0) if m else None


def test_topic_comment_crawl_batch_matches_refresh_model(spark, sf001):
    from pagemill.operators import pages
    from pagemill.plans import crawl
    from pagemill.plans.queue import typed_topic_rows
    from pagemill.schemas import TOPIC_MASTER

    t = Tables(spark, sf001)
    new = q.enqueue_changed(typed_topic_rows(spark, sf001), t.topic_queue, AS_OF)
    queue = [r.asDict() for r in t.topic_queue.collect()] + [r.asDict() for r in new.collect()]
    pending = [r for r in queue if r["status"] == q.PENDING and r["source_type"] == "0"]
    batch_df = spark.createDataFrame([(r["seq_no"], r["source_url"]) for r in pending], "seq_no long, source_url string")
    fetch_of = {r.seq_no: r.fetch_id for r in q.attach_pages(batch_df, t.item_fetches).collect()}
    detail = {r.fetch_id: r for r in pages.topic_detail_comment_fields(pages.topic_pages(t.item_fetches)).collect()}
    by_url: dict[str, list] = {}
    for r in sorted(pending, key=lambda r: r["seq_no"]):
        d = detail.get(fetch_of[r["seq_no"]])
        if d is not None and d.status == "9":
            by_url.setdefault(r["source_url"], []).append((r["seq_no"], d))
    rows = {r.seq_no: r.asDict() for r in t.topic_master.collect()}
    next_seq = max(rows)
    inserts = []
    for url, group in by_url.items():
        stored = sorted(s for s, row in rows.items() if row["news_url"] == url)
        if stored:
            rows[stored[0]].update(news_comments=group[-1][1].comments, news_update=AS_OF)
        else:
            inserts.append((group[0][0], url, group[0][1], group[-1][1].comments))
    for _, url, first, comments in sorted(inserts, key=lambda x: x[0]):
        next_seq += 1
        row = {f.name: None for f in TOPIC_MASTER.fields} | {"vote_count": 0, "comment_count": 0, "view_count": 0}
        row.update(seq_no=next_seq, news_title=first.title, news_desc=first.body, news_url=url,
                   external_url=first.title_link, news_comments=comments, news_update=AS_OF)
        rows[next_seq] = row
    got = {r.seq_no: r.asDict() for r in crawl.topic_comment_crawl_batch(spark, sf001).collect()}
    assert set(got) == set(rows)
    assert inserts and any(row["news_update"] == AS_OF for row in got.values())
    for seq, row in got.items():
        assert row == {k: rows[seq][k] for k in row}, seq


def test_news_crawl_batch_articles_match_sequential_run(spark, sf001):
    from pagemill.operators.pages import news_article_extract
    from pagemill.plans import crawl

    t = Tables(spark, sf001)
    new = q.enqueue_new_by_source(typed_news_links(spark, sf001), t.news_queue, AS_OF)
    queue = [r.asDict() for r in t.news_queue.collect()] + [r.asDict() for r in new.collect()]
    pending = sorted((r for r in queue if r["status"] == q.PENDING), key=lambda r: r["seq_no"])
    batch_df = spark.createDataFrame([(r["seq_no"], r["source_url"]) for r in pending], "seq_no long, source_url string")
    fetch_of = {r.seq_no: r.fetch_id for r in q.attach_pages(batch_df, t.item_fetches).collect()}
    article = {r.fetch_id: r for r in news_article_extract(t.item_fetches).collect()}
    saved = {r.news_url for r in t.news_master.collect() if r.news_url is not None}
    next_seq = max(r.seq_no for r in t.news_master.collect())
    expected, collected = [], set()
    for r in pending:
        a = article.get(fetch_of[r["seq_no"]])
        if r["source_url"] in saved or r["source_url"] in collected:
            continue
        if a is not None and None not in (a.title, a.pub_date, a.body):
            collected.add(r["source_url"])
            next_seq += 1
            expected.append((next_seq, a.title, a.body, None, None, "", a.pub_date, r["source_url"], AS_OF))
    got = sorted(tuple(r) for r in crawl.news_crawl_batch(spark, sf001).collect())
    assert got == expected and expected


def test_merged_discoveries_and_new_urls_match_model(spark, sf001):
    from pagemill.operators import pages
    from pagemill.plans.queue import discoveries

    t = Tables(spark, sf001)
    lp = t.list_pages
    times = {r.fetch_id: r.fetched_at for r in lp.select("fetch_id", "fetched_at").collect()}
    feeds = [
        ("latest", 1, pages.latest_topic_links(lp).select("url", "fetch_id", "pos")),
        ("more", 2, pages.load_more_topic_links(lp, 10).select("url", "fetch_id", "pos")),
        ("comments", 3, pages.comment_feed_links(lp).select(F.col("topic_url").alias("url"), "fetch_id", "pos")),
    ]
    seen = {}
    for feed, rank, df in feeds:
        for r in df.collect():
            key = (rank, times[r.fetch_id], r.fetch_id, r.pos)
            if r.url not in seen or key < seen[r.url][0]:
                seen[r.url] = (key, feed)
    ordered = sorted(seen.items(), key=lambda kv: kv[1][0])
    expected = [(url, feed, key[2], key[3], i + 1) for i, (url, (key, feed)) in enumerate(ordered)]
    got = sorted((tuple(r) for r in discoveries(spark, sf001).collect()), key=lambda r: r[4])
    assert got == expected

    queued = {r.source_url for r in t.topic_queue.collect()}
    start = max(r.seq_no for r in t.topic_queue.collect())
    fresh = [u for u, *_ in expected if u.startswith("https://topics.example.test/topic?id=") and u not in queued]
    new = q.enqueue_new_urls(discoveries(spark, sf001), t.topic_queue, AS_OF)
    assert sorted((r.seq_no, r.source_url) for r in new.collect()) == [(start + i + 1, u) for i, u in enumerate(fresh)]


def _pass_model(links, is_known, limit):
    """Sequential pass over one section's pages: links are (page, pos, identity)."""
    kept, earlier = [], set()
    for page in sorted({p for p, _, _ in links}):
        count = 0
        for _, pos, ident in sorted(x for x in links if x[0] == page):
            seen = is_known(ident) or ident in earlier
            count += seen
            if count == limit:
                return kept
            earlier.add(ident)
            kept.append((page, pos, ident, seen))
    return kept


def test_early_stops_match_sequential_passes(spark, sf001):
    from pagemill.plans import queue as qp

    t = Tables(spark, sf001)
    latest = q.latest_fetch_per_page(t.list_pages, F.col("section").startswith("news_"))
    links = qp.typed_news_links(spark, sf001, t.list_pages.join(latest, "fetch_id", "left_semi")).collect()
    known = {(r.source_type, r.source_url) for r in t.news_queue.collect()}
    expected = []
    for section in {r.section for r in links}:
        rows = [(r.page, r.pos, (r.source_type, r.url)) for r in links if r.section == section]
        expected += [(section, p, pos, ident[1], s) for p, pos, ident, s in _pass_model(rows, known.__contains__, 30)]
    assert sorted(tuple(r) for r in qp.stop_at_known_links(spark, sf001).collect()) == sorted(expected)

    latest = q.latest_fetch_per_page(t.list_pages, F.col("section") == "topic_split")
    rows = qp.typed_topic_rows(spark, sf001, t.list_pages.join(latest, "fetch_id", "left_semi")).collect()
    pending = {(r.source_type, r.source_url, r.comment_cnt) for r in t.topic_queue.collect() if r.status == "0"}
    source = {r.source_type for r in rows}
    model = _pass_model(
        [(r.page, r.pos, (r.url, r.comment_cnt)) for r in rows],
        lambda ident: any((st, *ident) in pending for st in source),
        30,
    )
    expected = sorted((p, pos, ident[0], ident[1], s) for p, pos, ident, s in model)
    assert sorted(tuple(r) for r in qp.stop_at_known_topics(spark, sf001).collect()) == expected


def _topic_fetches(spark, t):
    # made-up topic page
    page = '<div class="topictitle link"><a href="x"><h1>T</h1></a></div><div id="topic_contents">B</div>'
    row = {"fetch_id": 1, "url": "https://t/topic?id=7", "attempt": 1, "fetched_at": AS_OF, "html": page}
    schema = t.item_fetches.schema
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema)], schema)
