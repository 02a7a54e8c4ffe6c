"""Loads that count as they write, articles extracted anew, and how soon listed items are collected."""

from __future__ import annotations

import datetime as dt
from statistics import median

import pytest
from conftest import rows

from pagemill.functions.scalars import topic_id_extract
from pagemill.operators import pages
from pagemill.operators.monitoring import collection_lag
from pagemill.plans import content, monitoring, warehouse
from pagemill.sources.store import TableStore
from pagemill.sources.tables import read_table

NOW = dt.datetime(2027, 1, 1)
DAY = dt.datetime(2026, 5, 1)
SITE = "https://news.example.test/article/"


def _page(title: str, body: str | None) -> str:
    """An article page, made up for the test; without ``body`` it is incomplete."""
    text = "" if body is None else f'<article id="dic_area">{body}</article>'
    return (
        f'<h2 id="title_area"><span>{title}</span></h2>{text}'
        '<div class="media_end_head_info_datestamp"><div><span>2026.05.01.</span></div></div>'
    )


def test_loading_again_replaces_the_layers_and_reports_the_same(spark, sf0001, tmp_path):
    first = rows(warehouse.observed_load(spark, sf0001, str(tmp_path)))
    assert rows(warehouse.observed_load(spark, sf0001, str(tmp_path))) == first
    store = TableStore(spark, str(tmp_path))
    assert [len(store.tables[t]) for t in ("ods", "fact")] == [1, 1]
    layers = {r["layer"]: r["records"] for r in warehouse.layer_row_counts(spark, sf0001).collect()}
    assert (sum(r[1] for r in first), sum(r[4] for r in first)) == (layers["ODS"], layers["FACT"])
    assert all(r[1] == r[2] + r[3] + r[4] for r in first)


def test_load_of_headers_only_and_of_nothing(spark, tmp_path):
    schema = "line_id long, file_name string, line_no long, line string"
    for name, lines in (("headers", [(1, "a.csv", 1, "id,name"), (2, "b.csv", 1, "id,name")]), ("nothing", [])):
        spark.createDataFrame(lines, schema).write.parquet(f"{tmp_path}/{name}/store_csv.parquet")
        report = rows(warehouse.observed_load(spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}/layers"))
        assert report == [(line[1], 0, 0, 0, 0, 0, None) for line in lines]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_a_second_backfill_changes_nothing(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    first = rows(content.news_content_backfill(spark, base, str(tmp_path)))
    assert len(first) == read_table(spark, base, "news_master").count()
    second = rows(content.news_content_backfill(spark, base, str(tmp_path), NOW + dt.timedelta(1)))
    assert "changed" not in {r[-1] for r in second}
    assert [r[:-1] for r in second] == [r[:-1] for r in first]


def _lag_model(links: set, fetched: set) -> list[tuple]:
    """``links`` has (kind, key, time, id, section) and ``fetched`` (kind, key, time)."""
    listed, got = {}, {}
    for kind, key, *listing in sorted(links, key=lambda r: r[2:]):
        listed.setdefault((kind, key), listing)
    for kind, key, at in sorted(fetched, key=lambda r: r[2]):
        got.setdefault((kind, key), at)
    days = {}
    for item, (at, _, section) in listed.items():
        days.setdefault((section, at.date()), []).append((at, got.get(item)))
    result = []
    for key, items in days.items():
        waits = [(found - at).total_seconds() / 3600 for at, found in items if found and found >= at]
        known, missed = sum(1 for at, found in items if found and found < at), sum(1 for _, found in items if not found)
        result.append((*key, len(items), known, len(waits), missed, pytest.approx(median(waits)) if waits else None))
    return sorted(result, key=lambda r: r[:2])


def test_lag_of_items_listed_again_known_missed_and_at_once(spark):
    hour = lambda h: DAY + dt.timedelta(hours=h)
    links = {
        ("news", "a", hour(1), 1, "s"), ("news", "a", hour(1), 2, "t"), ("news", "a", hour(30), 3, "t"),
        ("news", "b", hour(2), 1, "s"), ("topic", "b", hour(3), 1, "s"), ("topic", "7", hour(40), 4, "t"),
    }
    fetched = {("news", "a", hour(1)), ("news", "a", hour(9)), ("news", "b", hour(1)), ("topic", "b", hour(8.5)), ("news", "z", hour(1))}
    found = collection_lag(
        spark.createDataFrame(list(links), "kind string, key string, fetched_at timestamp_ntz, fetch_id long, section string"),
        spark.createDataFrame(list(fetched), "kind string, key string, fetched_at timestamp_ntz"),
    )
    assert rows(found) == _lag_model(links, fetched) == [("s", DAY.date(), 3, 1, 2, 0, 2.75), ("t", hour(40).date(), 1, 0, 0, 1, None)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lag_of_stored_items_equals_a_sequential_pass(spark, request, folder):
    base = request.getfixturevalue(folder)
    lists, fetches = read_table(spark, base, "list_pages"), read_table(spark, base, "item_fetches")
    when = {r["fetch_id"]: (r["fetched_at"], r["fetch_id"], r["section"]) for r in lists.drop("html", "url").collect()}
    news = {("news", r["url"], *when[r["fetch_id"]]) for r in pages.news_list_links(lists).collect()}
    topics = set()
    for found in (pages.latest_topic_links(lists), pages.topic_list_rows(lists)):
        with_id = found.select("fetch_id", topic_id_extract("url").alias("id")).where("id IS NOT NULL")
        topics |= {("topic", r["id"], *when[r["fetch_id"]]) for r in with_id.collect()}
    good = fetches.where("error IS NULL AND html IS NOT NULL").select("url", "fetched_at", topic_id_extract("url").alias("id")).collect()
    fetched = {("news", r["url"], r["fetched_at"]) for r in good} | {("topic", r["id"], r["fetched_at"]) for r in good if r["id"]}
    assert rows(monitoring.crawl_collection_lag(spark, base)) == _lag_model(news | topics, fetched)
