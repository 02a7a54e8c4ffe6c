"""Watching a crawl: fields that go missing, the runs that its fetches fall into, and how soon listed items are collected."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Fetches are summed up in slots shorter than any pause that can end a run.
SLOTS_PER_PAUSE = 2


def missing_by_week(records: DataFrame, fields: list[str]) -> DataFrame:
    """``site``, ``week``, ``field``, ``pages`` and ``missing`` (NULL values) for rows with ``site``, ``fetched_at`` and ``fields``."""
    week = F.trunc(F.to_date("fetched_at"), "week").alias("week")
    counts = records.groupBy("site", week).agg(F.count(F.lit(1)).alias("pages"), *[F.count_if(F.col(c).isNull()).alias(c) for c in fields])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("missing")) for c in fields])).alias("f")
    return counts.select("site", "week", "pages", rows).select("site", "week", "f.field", "pages", "f.missing")


def drift_alerts(weekly: DataFrame) -> DataFrame:
    """Each week's share of missing values beside the ``usual`` one, taken over all earlier weeks together.

    ``alert`` is set where the share is more than twice the usual one; the first week of a site has nothing to compare.
    """
    earlier = Window.partitionBy("site", "field").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    share = F.col("missing") / F.col("pages")
    usual = F.sum("missing").over(earlier) / F.sum("pages").over(earlier)
    found = weekly.select("*", share.alias("share"), usual.alias("usual"))
    return found.withColumn("alert", F.coalesce(F.col("share") > 2 * F.col("usual"), F.lit(False)))


def fetch_runs(fetches: DataFrame, pause: dt.timedelta) -> DataFrame:
    """Runs of fetches without a pause longer than ``pause`` between neighbours.

    ``fetches`` has ``fetched_at``, ``listing`` (whether a list page was fetched) and ``failed``. They are first summed up in
    slots of time shorter than the pause, which no run can end in. What is put in order then grows with the time
    covered, not with the fetches.
    """
    seconds = F.unix_date(F.to_date("fetched_at")).cast("long") * 86400 + F.hour("fetched_at") * 3600 + F.minute("fetched_at") * 60 + F.second("fetched_at")
    slots = fetches.groupBy(F.floor(seconds * SLOTS_PER_PAUSE / pause.total_seconds()).alias("slot")).agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"), F.count_if("listing").alias("lists"),
        F.count_if(~F.col("listing")).alias("items"), F.count_if("failed").alias("failed"),
    )
    in_time = Window.orderBy("slot")
    gap = F.col("first") - F.lag("last").over(in_time)
    slots = slots.withColumn("starts", F.coalesce(gap > F.lit(pause), F.lit(True)).cast("int"))
    runs = slots.withColumn("run", F.sum("starts").over(in_time)).groupBy("run")
    return runs.agg(
        F.min("first").alias("run_start"), F.max("last").alias("run_end"), F.sum("lists").alias("list_fetches"),
        F.sum("items").alias("item_fetches"), F.sum("failed").alias("failed"),
    ).drop("run")


def collection_lag(links: DataFrame, collected: DataFrame) -> DataFrame:
    """Per section and day, what became of the items that were first listed then.

    An item is a ``kind`` and a ``key``. ``links`` has its listings (``section``, ``fetched_at``, ``fetch_id``) and ``collected`` the
    times at which it was fetched. Of the items ``listed``, some were ``known`` (collected before they were listed),
    others ``collected`` afterwards, after ``median_hours``, or ``missed``. Both sides shrink to one row per item before they meet,
    so an item listed on very many pages costs no more than any other.
    """
    listing = F.min(F.struct("fetched_at", "fetch_id", "section")).alias("first")
    listed = links.groupBy("kind", "key").agg(listing).select("kind", "key", "first.section", F.col("first.fetched_at").alias("listed_at"))
    got = collected.groupBy("kind", "key").agg(F.min("fetched_at").alias("got_at"))
    wait = F.col("got_at") - F.col("listed_at")
    part = lambda unit: F.extract(F.lit(unit), wait).cast("double")
    hours = part("DAY") * 24 + part("HOUR") + part("MINUTE") / 60 + part("SECOND") / 3600
    later = F.col("got_at") >= F.col("listed_at")
    return listed.join(got, ["kind", "key"], "left").groupBy("section", F.to_date("listed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(~later).alias("known"),
        F.count_if(later).alias("collected"),
        F.count_if(F.col("got_at").isNull()).alias("missed"),
        F.median(F.when(later, hours)).alias("median_hours"),
    ).select("section", "day", "listed", "known", "collected", "missed", "median_hours")
