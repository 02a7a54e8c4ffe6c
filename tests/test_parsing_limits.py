"""Inputs at the edge of the stated formats: very long fields, near-JSON, local times, comments in text."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from pagemill.functions.scalars import int_or_zero, month_parse
from pagemill.operators import weather
from pagemill.operators.html.nodes import read_page
from pagemill.operators.reports import rides_from_lines
from pagemill.sources.csv_lines import split_lines


def test_a_quoted_field_may_be_very_long(spark):
    text = 'a,""' * 50_000
    lines = spark.createDataFrame([("f", 2, f'1,"{text}",,x')], "file_name string, line_no long, line string")
    assert split_lines(lines).first().fields == ["1", text.replace('""', '"'), "", "x"]


def test_a_line_is_split_once(spark):
    lines = spark.createDataFrame([("f", 2, 2, "1,A,201801,5")], "file_name string, line_no long, line_id long, line string")
    rides = rides_from_lines(lines, with_sequence=False).where("t_count > 0 AND t_type = 'A' AND year(t_date) = 2018")
    plan = rides._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert rides.count() == 1


def test_numbers_do_not_end_in_a_line_break(spark):
    row = spark.range(1).select(int_or_zero(F.lit("12\n")), month_parse(F.lit("201801\n"))).first()
    assert tuple(row) == (0, None)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_weather_bodies_are_strict_json_in_local_time(spark, zone):
    item = {"tm": "202603290230", "ta": "1.5", "hm": "40", "ws": "1", "rn": "0"}
    good = json.dumps({"response": {"header": {"resultCode": "00"}, "body": {"stn": "108", "items": [item]}}})
    bodies = [good, good.replace('"', "'"), good + " tail", good + good, good[:-1], "", None]
    rows = [(k, None, body) for k, body in enumerate(bodies)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        payloads = spark.createDataFrame(rows, "payload_id long, requested_at timestamp_ntz, body string")
        got = weather.observations(payloads).select("payload_id", F.col("ts").cast("string"), "ta").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in got] == [(0, "2026-03-29 02:30:00", 1.5)]


def test_a_comment_separates_text_nodes():
    assert read_page("<p>a <!-- x --> b</p>")[1] == ["a ", " b"]
