"""Stores of tables: commits, replays, cut-off runs, and the monthly crawl that goes on from them."""

from __future__ import annotations

import os

import pytest

from pagemill.plans.crawl import news_crawl_monthly_runs
from pagemill.sources import store as store_module
from pagemill.sources.store import TableStore

SCHEMA = "k long, v string"


def _rows(store, name="t"):
    return sorted(map(tuple, store.read(name, SCHEMA).collect()))


def test_commits_make_all_tables_current_at_once(spark, tmp_path):
    frame = lambda *rows: spark.createDataFrame(rows, SCHEMA)
    store = TableStore(spark, str(tmp_path))
    assert "t" not in store and _rows(store) == []
    store.commit({"t": frame((1, "a"))}, step=1)
    store.commit({"u": frame((5, None))}, {"t": frame((2, None))})
    again = TableStore(spark, str(tmp_path))
    assert _rows(again) == [(1, "a"), (2, None)] and _rows(again, "u") == [(5, None)] and again.notes == {"step": 1}
    (tmp_path / "commits" / "0000000003.json").write_text('{"tables": {"t"')  # a commit that was cut off
    again = TableStore(spark, str(tmp_path))
    assert _rows(again) == [(1, "a"), (2, None)]
    again.commit({"t": frame((3, "c"))})
    assert _rows(TableStore(spark, str(tmp_path))) == [(3, "c")]
    with pytest.raises(Exception, match="(?i)exist"):  # another writer was faster
        store.number = again.number - 1
        store.commit({"t": frame((4, "d"))})
    assert _rows(TableStore(spark, str(tmp_path))) == [(3, "c")]


def test_many_appended_folders_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MOST_FOLDERS", 3)
    total = lambda df: df.groupBy("v").agg({"k": "sum"}).selectExpr("`sum(k)` AS k", "v")
    store = TableStore(spark, str(tmp_path), {"t": ["v"]}, {"t": total})
    for k in range(6):
        store.commit(append={"t": spark.createDataFrame([(k, "x"), (1, f"y{k}")], SCHEMA)})
    assert len(store.tables["t"]) <= 3
    assert sum(k for k, v in _rows(store) if v == "x") == 15 and len(_rows(store)) < 12
    kept = {f for f in os.listdir(tmp_path / "tables" / "t")}
    assert len(kept) < 7  # folders that no current or previous version needs are gone


def test_monthly_runs_go_on_from_written_tables(spark, sf0001, tmp_path):
    first = sorted(map(tuple, news_crawl_monthly_runs(spark, sf0001, str(tmp_path)).collect()))
    assert first and len({r[1] for r in first}) == len(first) == max(r[1] for r in first) - min(r[1] for r in first) + 1
    store = TableStore(spark, str(tmp_path))
    runs = store.read("runs", "saved long, skipped long, failed long, run_month date").collect()
    assert sum(r["saved"] for r in runs) == len(first) and len(runs) > 1
    again = sorted(map(tuple, news_crawl_monthly_runs(spark, sf0001, str(tmp_path)).collect()))
    assert again == first
