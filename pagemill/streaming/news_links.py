"""Keep discovering article links from arriving news list pages; queue each (source, URL) pair once, ever.

Every micro-batch extracts the links of its pages, keeps the pairs that
neither the starting queue nor any earlier batch holds, numbers them after
the largest sequence number so far in first-seen order, and appends them as
one commit of the store. Known pairs are never forgotten: the
check is a join against everything queued, not a watermark, so a URL seen
years ago is still known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators import pages
from pagemill.operators import queue as q
from pagemill.schemas import NEWS_QUEUE
from pagemill.sources.store import TableStore

LINKS = "links"


def start(
    page_stream: DataFrame,
    sections: DataFrame,
    queue: DataFrame,
    out_root: str,
    checkpoint: str,
    now: dt.datetime,
    available_now: bool = True,
):
    """Start the stream; returns the ``StreamingQuery``. New queue rows land under ``out_root``."""
    spark = page_stream.sparkSession
    store = TableStore(spark, out_root)
    news = page_stream.where(F.col("section").startswith("news_"))
    start_queue = queue.select("seq_no", "source_type", "source_url")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("batch", -1):  # replayed after a stop
            return
        links = q.with_source_type(pages.news_list_links(batch, keep=("fetched_at",)), sections)
        known = store.read(LINKS, NEWS_QUEUE).select("seq_no", "source_type", "source_url")
        store.commit(append={LINKS: q.enqueue_new_by_source(links, start_queue.unionByName(known), now)}, batch=batch_id)

    writer = news.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def emitted(spark: SparkSession, out_root: str) -> DataFrame:
    """Every queue row the stream has appended so far."""
    return TableStore(spark, out_root).read(LINKS, NEWS_QUEUE)
