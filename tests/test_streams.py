"""Streams cut into several micro-batches, stopped and restarted, give the batch result."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from conftest import duck, duck_rows, normalise
from pyspark.sql import Window
from pyspark.sql import functions as F
from pagemill.plans import queue as queue_plans
from pagemill.plans import weather as weather_plans
from pagemill.plans.common import AS_OF
from pagemill.schemas import TABLES
from pagemill.sources.tables import read_table
from pagemill.streaming import news_links
from pagemill.streaming import weather as weather_stream


def _chunks(df, order, n, work):
    """Write ``df`` as ``n`` ordered chunk folders; returns their paths in order."""
    # A test-sized table: ordering it in one partition is fine here.
    ranked = df.withColumn("_chunk", F.ntile(n).over(Window.orderBy(*order)))
    folders = []
    for i in range(1, n + 1):
        folder = f"{work}/chunk{i}"
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _source(spark, name, folder):
    return spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", 1).parquet(folder)


def _deliver(chunk, source, tag):
    for f in sorted(os.listdir(chunk)):
        if f.endswith(".parquet"):
            os.link(f"{chunk}/{f}", f"{source}/{tag}-{f}")


def _run_in_two_parts(spark, name, table, order, start, redeliver=False):
    """Stream the first half of four ordered chunks, stop, add the second half, restart from the checkpoint.

    With ``redeliver`` the first chunk is delivered once more after the restart.
    """
    work = tempfile.mkdtemp(prefix="pagemill-stream-test-")
    chunks = _chunks(table, order, 4, work)
    source = f"{work}/src"
    os.makedirs(source)
    for i, chunk in enumerate(chunks[:2]):
        _deliver(chunk, source, f"c{i}")
    start(_source(spark, name, source), work).awaitTermination()
    for i, chunk in enumerate(chunks[2:], start=2):
        _deliver(chunk, source, f"c{i}")
    if redeliver:
        _deliver(chunks[0], source, "again")
    start(_source(spark, name, source), work).awaitTermination()
    return work


def test_news_link_stream_equals_batch_enqueue(spark, sf001):
    pages = read_table(spark, sf001, "list_pages")
    sections = read_table(spark, sf001, "crawl_sections")
    queue = read_table(spark, sf001, "news_queue")

    def start(source, work):
        return news_links.start(source, sections, queue, f"{work}/out", f"{work}/ck", AS_OF)

    want = sorted(tuple(r) for r in queue_plans.enqueue_new_by_source(spark, sf001).collect())
    for redeliver in (False, True):
        work = _run_in_two_parts(spark, "list_pages", pages, ["fetched_at", "fetch_id"], start, redeliver)
        got = sorted(tuple(r) for r in news_links.emitted(spark, f"{work}/out").collect())
        assert got == want


def test_weather_stream_after_restart_matches_sql(spark, sf001):
    payloads = read_table(spark, sf001, "weather_payloads")

    def start(source, work):
        return weather_stream.start(source, f"{work}/series", f"{work}/ck", dt.timedelta(hours=6))

    work = _run_in_two_parts(spark, "weather_payloads", payloads, ["requested_at", "payload_id"], start)
    got = sorted(
        tuple(normalise(v) for v in r)
        for r in weather_stream.emitted(spark, f"{work}/series").collect()
    )
    want = sorted(tuple(normalise(v) for v in r) for r in duck_rows(duck(sf001), weather_plans.WEATHER_SERIES_STREAM_SQL))
    assert got == want


def test_weather_files_out_of_order_lose_no_minute(spark):
    work = tempfile.mkdtemp(prefix="pagemill-stream-test-")
    source = f"{work}/src"
    day = dt.datetime(2026, 3, 1, 12)
    # made-up responses, newest first, and one repeat at the end
    for k, days in enumerate([20, 10, 0, 10]):
        at = day + dt.timedelta(days=days)
        item = f'{{"tm":"{at:%Y%m%d%H%M}","ta":"{k}","hm":"1","ws":"1","rn":"0"}}'
        body = f'{{"response":{{"header":{{"resultCode":"00"}},"body":{{"stn":"7","items":[{item}]}}}}}}'
        row = {"payload_id": k, "requested_at": at, "body": body}
        schema = TABLES["weather_payloads"]
        frame = spark.createDataFrame([tuple(row.get(f.name) for f in schema)], schema)
        frame.coalesce(1).write.parquet(f"{work}/part{k}")
        os.makedirs(source, exist_ok=True)
        _deliver(f"{work}/part{k}", source, f"p{k}")
        weather_stream.start(
            _source(spark, "weather_payloads", source), f"{work}/series", f"{work}/ck", dt.timedelta(hours=6)
        ).awaitTermination()
    got = sorted((r.ts, r.ta) for r in weather_stream.emitted(spark, f"{work}/series").collect())
    assert got == [(day, 2.0), (day + dt.timedelta(days=10), 1.0), (day + dt.timedelta(days=20), 0.0)]
