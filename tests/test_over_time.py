"""Jobs that follow a crawl over time, and neighbours in space, against plain sequential models."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import groupby

import pytest

from pagemill.operators import pages
from pagemill.operators.history import number_versions
from pagemill.operators.monitoring import drift_alerts, fetch_runs
from pagemill.operators.nearby import EARTH_RADIUS, count_neighbours
from pagemill.plans import monitoring
from pagemill.plans.warehouse import store_area_competition
from pagemill.sources.tables import read_table


def _metres(a, b):
    lon1, lat1, lon2, lat2 = map(math.radians, (*a[:2], *b[:2]))
    part = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(math.sqrt(min(part, 1)))


def test_neighbours_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    points = []
    # dense places at the equator, in a city, across the date line and at both poles
    for lon, lat in ((10, 0), (127, 37.5), (180, 10), (-180, 65), (30, 89.995), (0, -90), (5, 80)):
        for _ in range(40):
            wide = min(0.02 / max(math.cos(math.radians(lat)), 1e-3), 180)
            x = (lon + rng.uniform(-wide, wide) + 180) % 360 - 180
            points.append((x, max(-90.0, min(90.0, lat + rng.uniform(-0.02, 0.02))), rng.choice(["a", "b", None])))
    points += points[:30] + [(127.0, 37.5, "a")] * 5
    found = {tuple(r[:3]): r[3:] for r in count_neighbours(spark.createDataFrame(points, "lon double, lat double, kind string"), 1000).collect()}
    assert len(found) == len(set(points))
    for k, p in enumerate(points):
        near = [(_metres(p, o), o[2]) for j, o in enumerate(points) if j != k and _metres(p, o) <= 1000]
        rivals = [d for d, kind in near if kind is not None and kind == p[2]]
        neighbours, competitors, nearest = found[p]
        assert (neighbours, competitors) == (len(near), len(rivals))
        assert nearest == (pytest.approx(min(rivals), abs=1e-3) if rivals else None)


def test_every_store_with_a_place_has_a_row(spark, sf001):
    rows = store_area_competition(spark, sf001).collect()
    assert rows and len({r["smb_id"] for r in rows}) == len(rows)
    assert all(r["competitors"] <= r["neighbours"] and (r["nearest_m"] is None) == (r["competitors"] == 0) for r in rows)


def test_versions_equal_a_sequential_pass(spark):
    rng, start = random.Random(9), dt.datetime(2026, 3, 1, 20)
    rows = [(k % 3 and "hot" or f"t{k % 5}", start + dt.timedelta(minutes=37 * rng.randint(0, 300)), k, rng.choice("xxy")) for k in range(400)]
    expected = []
    for key, own in groupby(sorted(rows), key=lambda r: r[0]):
        runs = [list(g) for _, g in groupby(own, key=lambda r: r[3])]
        for k, run in enumerate(runs, 1):
            expected.append((key, k, run[0][1], runs[k][0][1] if k < len(runs) else None, run[0][2], len(run)))
    frame = spark.createDataFrame(rows, "key string, at timestamp_ntz, id long, state string")
    for unit in ("day", "hour", "year"):
        assert sorted(map(tuple, number_versions(frame, unit).collect())) == sorted(expected)


def test_topic_history_keeps_every_fetch(spark, sf001, tmp_path):
    rows = monitoring.topic_version_history(spark, sf001, str(tmp_path)).collect()
    details = pages.topic_detail_extract(read_table(spark, sf001, "item_fetches")).where("status = '9' AND url RLIKE 'id=[0-9]'")
    assert sum(r["fetches"] for r in rows) == details.count()
    texts = {(r["topic_id"], r["version"]): (r["title"], r["body"]) for r in rows}
    assert all(texts[t, v] != texts.get((t, v - 1)) for t, v in texts)


def test_runs_equal_a_sequential_pass(spark):
    rng, at, rows = random.Random(2), dt.datetime(2026, 1, 1, 23), []
    for _ in range(500):
        at += dt.timedelta(seconds=rng.choice([0, 1, 59, 599, 600, 601, 3600] if rng.random() < 0.3 else [0, 5, 200]))
        rows.append((at, rng.random() < 0.4, rng.random() < 0.2))
    runs = [[rows[0]]]
    for before, row in zip(rows, rows[1:]):
        runs.append([row]) if row[0] - before[0] > dt.timedelta(minutes=10) else runs[-1].append(row)
    expected = [(r[0][0], r[-1][0], sum(x[1] for x in r), sum(not x[1] for x in r), sum(x[2] for x in r)) for r in runs]
    frame = spark.createDataFrame(rows, "fetched_at timestamp_ntz, listing boolean, failed boolean")
    assert sorted(map(tuple, fetch_runs(frame, dt.timedelta(minutes=10)).collect())) == expected


def test_stored_runs_add_up(spark, sf001):
    rows = monitoring.crawl_run_sessions(spark, sf001).collect()
    for name in ("list_pages", "item_fetches"):
        stored = read_table(spark, sf001, name).select("fetch_id").distinct().count()
        assert sum(r["list_fetches" if name == "list_pages" else name] for r in rows) == stored


def test_drift_compares_with_all_earlier_weeks(spark):
    week = lambda k: dt.date(2026, 1, 5) + dt.timedelta(weeks=k)
    weekly = [("news", week(k), "title", 10, missing) for k, missing in enumerate([1, 1, 3, 4, 0])]
    rows = sorted(drift_alerts(spark.createDataFrame(weekly, "site string, week date, field string, pages long, missing long")).collect())
    assert [(r["usual"], r["alert"]) for r in rows] == [(None, False), (0.1, False), (0.1, True), (pytest.approx(5 / 30), True), (9 / 40, False)]


def test_drift_monitor_counts_every_page(spark, sf001):
    rows, fetches = monitoring.extraction_drift_monitor(spark, sf001).collect(), read_table(spark, sf001, "item_fetches")
    for site, extract in (("news", pages.news_article_extract), ("topic", pages.topic_detail_extract)):
        found = extract(fetches).selectExpr("count(*) AS pages", "count_if(title IS NULL) AS missing").first()
        own = [r for r in rows if (r["site"], r["field"]) == (site, "title")]
        assert (sum(r["pages"] for r in own), sum(r["missing"] for r in own)) == tuple(found)


def _rounded(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())
