"""Queue and content operators against small sequential models written in plain Python.

Rows are built here, with repeated keys, NULLs and rows out of order.
"""

from __future__ import annotations

import datetime as dt
import random
from pagemill.operators import queue as q
from pagemill.operators.sequence import number_rows
from pagemill.schemas import NEWS_QUEUE

NOW = dt.datetime(2027, 1, 1)
T0 = dt.datetime(2026, 5, 1)


def test_number_rows_matches_sorted_order(spark):
    rng = random.Random(7)
    keys = rng.sample(range(-10_000, 10_000), 500)
    df = spark.createDataFrame([(k, k % 7, f"v{k}") for k in keys], "k long, g long, v string").repartition(13)
    expected = {k: 101 + i for i, k in enumerate(sorted(keys, key=lambda k: (k % 7, k)))}
    got = {r.k: r.seq_no for r in number_rows(df, ["g", "k"], start=100, partitions=5).collect()}
    assert got == expected
    empty = spark.createDataFrame([], "k long")
    assert number_rows(empty, ["k"]).count() == 0


def _links(spark, rows):
    # rows: (source_type, url, fetch_id, pos); fetched_at grows with fetch_id
    data = [(st, url, T0 + dt.timedelta(hours=f), f, p) for st, url, f, p in rows]
    return spark.createDataFrame(data, "source_type string, url string, fetched_at timestamp_ntz, fetch_id long, pos int")


def test_known_links_are_matched_without_a_broadcast(spark):
    new = spark.createDataFrame([("0", "https://a/1"), ("0", "https://a/2"), (None, "https://a/1")], "source_type string, url string")
    known = spark.createDataFrame([("0", "https://a/1"), ("0", "https://a/1"), ("1", "https://a/2")], "source_type string, url string")
    found = q.unknown_rows(new, known, ["source_type", "url"])
    assert {tuple(r) for r in found.collect()} == {("0", "https://a/2"), (None, "https://a/1")}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_enqueue_new_by_source_model_and_idempotence(spark):
    queue = spark.createDataFrame(
        [(5, "0", "https://a/1", "9", T0, None), (9, "1", "https://a/2", "0", None, None)], NEWS_QUEUE
    )
    links = _links(
        spark,
        [("0", "https://a/3", 2, 1), ("0", "https://a/3", 1, 4), ("0", "https://a/1", 1, 0), ("1", "https://a/1", 3, 0),
         ("0", "https://a/2", 3, 2), ("0", "https://a/3 ", 1, 5), ("0", "HTTPS://a/3", 0, 0)],
    )
    new = q.enqueue_new_by_source(links, queue, NOW)
    got = [(r.seq_no, r.source_type, r.source_url, r.status, r.create_dt, r.update_dt) for r in new.orderBy("seq_no").collect()]
    assert got == [
        (10, "0", "HTTPS://a/3", "0", NOW, None),
        (11, "0", "https://a/3", "0", NOW, None),
        (12, "0", "https://a/3 ", "0", NOW, None),
        (13, "1", "https://a/1", "0", NOW, None),
        (14, "0", "https://a/2", "0", NOW, None),
    ]
    appended = q.append_rows(queue, new)
    assert q.enqueue_new_by_source(links, appended, NOW).count() == 0


def _stop_model(links, known, limit):
    """The crawler's loop: per section, pages ascending, links by position; stop at the limit."""
    kept = []
    for section in sorted({r[0] for r in links}):
        seen_in_pass = set()
        stopped = False
        for page in sorted({r[1] for r in links if r[0] == section}):
            count = 0
            for _, _, pos, url in sorted(r for r in links if r[0] == section and r[1] == page):
                seen = url in known or url in seen_in_pass
                count += seen
                if count == limit:
                    stopped = True
                    break
                seen_in_pass.add(url)
                kept.append((section, page, pos, url, seen))
            if stopped:
                break
    return kept


def test_stop_at_known_matches_sequential_pass(spark):
    from pyspark.sql import functions as F

    rng = random.Random(3)
    for trial in range(3):
        urls = [f"u{i}" for i in range(40)]
        links = [(s, page, pos, rng.choice(urls)) for s in ("a", "b") for page in range(1, 6) for pos in range(12)]
        known = set(rng.sample(urls, 25))
        df = spark.createDataFrame(links, "section string, page int, pos int, url string")
        known_df = spark.createDataFrame([(u, True) for u in known], "url string, _q boolean")
        flagged = df.join(known_df, "url", "left").withColumn("_q", F.coalesce("_q", F.lit(False)))
        for limit in (3, 5, 30):
            got = q.stop_at_known(flagged, F.col("_q"), ["section"], ["url"], limit)
            rows = sorted((r.section, r.page, r.pos, r.url, r.seen) for r in got.collect())
            assert rows == sorted(_stop_model(links, known, limit)), (trial, limit)


def test_attach_pages_choice_rules(spark):
    fetches = spark.createDataFrame(
        [(1, "u", 2, T0, None, "<p>b</p>"), (2, "u", 1, T0 + dt.timedelta(hours=1), None, ""),
         (3, "v", 1, T0, "timeout", None), (4, "v", 2, T0 + dt.timedelta(hours=2), "reset", None),
         (5, "v", 3, T0 + dt.timedelta(hours=3), None, "<p>late</p>"), (6, "w", 1, T0, None, None),
         (7, "u ", 1, T0, None, "<p>space</p>")],
        "fetch_id long, url string, attempt int, fetched_at timestamp_ntz, error string, html string",
    )
    batch = spark.createDataFrame([(1, "u"), (2, "v"), (3, "w"), (4, "x")], "seq_no long, source_url string")
    got = {r.seq_no: (r.fetch_id, r.error) for r in q.attach_pages(batch, fetches, 2).collect()}
    assert got == {1: (2, None), 2: (None, "reset"), 3: (None, "not fetched"), 4: (None, "not fetched")}
