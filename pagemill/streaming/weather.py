"""Append per-minute weather observations as responses arrive, each (station, minute) once.

An observation requested more than the lateness bound after its own minute is dropped. Of the rest, a minute is
taken from the first micro-batch that brings it, and within that by request time, then payload id. Files that arrive
out of order lose no minute: repeats are recognised by a join with the series written so far, not by a
watermark. Only the written rows of the batch's own time span are read for it. To get the earliest request
of every minute, files must arrive in the order of their requests.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators import weather as w
from pagemill.sources.snapshots import publish
from pagemill.sources.store import TableStore, remove_written

OUTPUT_SCHEMA = "station long, ts timestamp_ntz, ta double, hm int, ws double, rn double, payload_id long"
SERIES = "series"


def first_per_minute(obs: DataFrame) -> DataFrame:
    """One row per (station, ts), from the payload with the earliest request, then the lowest id."""
    first = obs.groupBy("station", "ts").agg(
        F.min(F.struct("requested_at", "payload_id", "ta", "hm", "ws", "rn")).alias("_f")
    )
    return first.select("station", "ts", *[F.col(f"_f.{c}").alias(c) for c in ("ta", "hm", "ws", "rn", "payload_id")])


def start(payload_stream: DataFrame, out_root: str, checkpoint: str, lateness: dt.timedelta, available_now: bool = True):
    """Start the stream; returns the ``StreamingQuery``. New rows land under ``out_root`` (see ``emitted``)."""
    spark = payload_stream.sparkSession
    store = TableStore(spark, out_root)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("batch", -1):  # replayed after a stop
            return
        work = f"{out_root}/arrived/{uuid.uuid4().hex}"
        arrived = publish(first_per_minute(w.on_time(w.observations(batch), lateness)), work)
        span = arrived.agg(F.min("ts").alias("low"), F.max("ts").alias("high")).first()
        known = store.read(SERIES, OUTPUT_SCHEMA).where(F.col("ts").between(F.lit(span.low), F.lit(span.high)))
        # a broadcast would send the written series through the driver with every batch
        known = known.select(F.col("station").alias("_station"), F.col("ts").alias("_ts")).hint("merge")
        same = (F.col("ts") == F.col("_ts")) & F.col("station").eqNullSafe(F.col("_station"))
        store.commit(append={SERIES: arrived.join(known, same, "left_anti")}, batch=batch_id)
        remove_written(spark, work)

    writer = payload_stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def emitted(spark: SparkSession, out_root: str) -> DataFrame:
    """Every row of the series written so far."""
    return TableStore(spark, out_root).read(SERIES, OUTPUT_SCHEMA)
