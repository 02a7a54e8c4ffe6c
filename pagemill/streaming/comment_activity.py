"""Keep counting new comments per topic and day as pages of the comment feed arrive.

Feed pages overlap, so a comment is shown many times; it counts where it first arrives. The ids of all comments seen are kept for
good, split by their hash: a batch reads only the parts that its own comments fall into. Counts are appended as
additions to a day and summed up when they are read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.functions.scalars import topic_id_extract
from pagemill.operators import pages
from pagemill.sources.snapshots import publish
from pagemill.sources.store import TableStore, remove_written

SEEN, COUNTS = "seen", "counts"
PARTS = 64
SEEN_SCHEMA = "cid string, part int"
COUNT_SCHEMA = "day date, topic_id string, comments long"


def first_arrivals(list_pages: DataFrame) -> DataFrame:
    """Each comment of the feed pages once, with topic and day of its first arrival: ``cid``, ``part``, ``topic_id``, ``day``."""
    links = pages.comment_feed_links(list_pages, keep=("fetched_at",)).withColumn("topic_id", topic_id_extract("topic_url"))
    first = links.where("topic_id IS NOT NULL").groupBy("cid").agg(F.min(F.struct("fetched_at", "fetch_id", "pos", "topic_id")).alias("f"))
    part = F.pmod(F.xxhash64("cid"), F.lit(PARTS)).cast("int")
    return first.select("cid", part.alias("part"), "f.topic_id", F.to_date("f.fetched_at").alias("day"))


def _sum(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", "topic_id").agg(F.sum("comments").alias("comments"))


def start(page_stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True):
    """Start the stream; returns the ``StreamingQuery``. Seen comments and counts are tables of the store in ``folder``."""
    spark = page_stream.sparkSession
    store = _store(spark, folder)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("batch", -1):  # replayed after a stop
            return
        work = f"{folder}/arrived/{uuid.uuid4().hex}"
        arrived = publish(first_arrivals(batch), work)
        asked = [r["part"] for r in arrived.select("part").distinct().collect()]  # at most PARTS
        known = store.read(SEEN, SEEN_SCHEMA).where(F.col("part").isin(asked)).select(F.col("cid").alias("_cid"))
        known = known.hint("merge")  # a broadcast would send the ids of all comments seen through the driver with every batch
        new = arrived.join(known, F.col("cid").eqNullSafe(F.col("_cid")), "left_anti")
        new = publish(new, f"{work}-new")
        counts = new.groupBy("day", "topic_id").agg(F.count(F.lit(1)).alias("comments"))
        store.commit(append={SEEN: new.select("cid", "part").repartition("part"), COUNTS: counts}, batch=batch_id)
        remove_written(spark, work)
        remove_written(spark, f"{work}-new")

    writer = page_stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _store(spark: SparkSession, folder: str) -> TableStore:
    return TableStore(spark, folder, partitioned={SEEN: ["part"]}, merged={COUNTS: _sum})


def activity(spark: SparkSession, folder: str) -> DataFrame:
    """New comments by day and topic, and the topic's ``total`` up to that day, as of the last batch."""
    so_far = Window.partitionBy("topic_id").orderBy("day")
    counts = _sum(_store(spark, folder).read(COUNTS, COUNT_SCHEMA))
    return counts.withColumn("total", F.sum("comments").over(so_far))
