"""Physical plans: filters reach the Parquet scan, and Python runs only where pages are parsed."""

from __future__ import annotations

import contextlib
import io

import pytest

from pagemill.plans import extraction, queue, ridership, warehouse, weather
from pagemill.sources import snapshots

PYTHON_OPERATORS = ("MapInPandas", "MapInArrow", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [ridership.peak_month, warehouse.store_category_counts, weather.weather_station_coverage,
     queue.attach_first_success, queue.recent_topics, queue.queue_status_summary],
)
def test_jobs_without_pages_stay_in_the_jvm(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(op in text for op in PYTHON_OPERATORS)


def test_page_jobs_parse_once_in_python(spark, sf001):
    plan = plan_text(extraction.topic_byline(spark, sf001)).split("\n\n")[0]
    assert sum(plan.count(op) for op in PYTHON_OPERATORS) == 1


def test_filters_reach_the_scan(spark, sf001):
    text = plan_text(ridership.peak_month(spark, sf001))
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,1)]" in text
    text = plan_text(queue.attach_first_success(spark, sf001))
    assert "LessThanOrEqual(attempt,2)" in text and "EqualTo(status,0)" in text


def test_top_rows_use_a_bounded_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(queue.recent_topics(spark, sf001))


def test_parsing_jobs_read_only_the_columns_they_use(spark, sf001):
    text = plan_text(extraction.topic_byline(spark, sf001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and all("attempt" not in s and "fetched_at" not in s for s in schemas)


def test_draining_moves_no_pages(spark, sf0001, monkeypatch):
    plans = {}

    def publish(df, path, *args):
        plans[path.rpartition("/")[2]] = plan_text(df)
        return snapshots.publish(df, path, *args)

    monkeypatch.setattr(queue, "publish", publish)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        queue.crawl_until_drained(spark, sf0001)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = [part for part in plans["fetch_summary"].split("\n\n") if ") Exchange" in part or ") Sort" in part]
    moved = [part for part in moved if "Input" in part]
    assert moved and not any("html#" in part for part in moved)
