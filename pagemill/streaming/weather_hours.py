"""Keep an hourly summary per station right as responses arrive, however late, repeated or corrected.

All minutes are kept, each with the request that brought it. A batch computes only the hours that it touches again, from the
minutes kept, and appends them; of several summaries of an hour the newest holds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators import weather as w
from pagemill.sources.snapshots import publish
from pagemill.sources.store import TableStore, remove_written

MINUTES, HOURS = "minutes", "hours"
MINUTE_SCHEMA = "station long, ts timestamp_ntz, requested_at timestamp_ntz, payload_id long, ta double, hm int, ws double, rn double"
HOUR_FIELDS = "minutes long, ta_mean double, ta_min double, ta_max double, hm_mean double, ws_max double"
HOUR_SCHEMA = f"station long, hour timestamp_ntz, batch long, {HOUR_FIELDS}"


def hour_of(ts: Column) -> Column:
    """The start of the hour of a local time."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.second(ts).cast("decimal(18,6)"))


def _newest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row for each key, the one with the greatest ``order``."""
    rest = [c for c in rows.columns if c not in {*keys, *order}]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in rows.columns])


def newest_minutes(minutes: DataFrame) -> DataFrame:
    """Each minute of a station once, as the latest request reported it."""
    return _newest(minutes, ["station", "ts"], ["requested_at", "payload_id"])


def newest_hours(hours: DataFrame) -> DataFrame:
    """Each hour of a station once, as the latest batch summed it up."""
    return _newest(hours, ["station", "hour"], ["batch"])


def summarise_hours(minutes: DataFrame) -> DataFrame:
    """Count, means and extremes by station and hour; NULL measurements are ignored."""
    return minutes.groupBy("station", hour_of(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("minutes"), F.avg("ta").alias("ta_mean"), F.min("ta").alias("ta_min"), F.max("ta").alias("ta_max"),
        F.avg("hm").alias("hm_mean"), F.max("ws").alias("ws_max"),
    )


def start(payload_stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True):
    """Start the stream; returns the ``StreamingQuery``. Minutes and hours are tables of the store in ``folder``."""
    spark = payload_stream.sparkSession
    store = TableStore(spark, folder, merged={MINUTES: newest_minutes, HOURS: newest_hours})

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("batch", -1):  # replayed after a stop
            return
        work = f"{folder}/arrived/{uuid.uuid4().hex}"
        columns = [f.split()[0] for f in MINUTE_SCHEMA.split(", ")]
        arrived = publish(newest_minutes(w.observations(batch).select(*columns)), work)
        touched = arrived.select(F.col("station").alias("_station"), hour_of(F.col("ts")).alias("_hour")).distinct()
        span = touched.agg(F.min("_hour").alias("low"), F.max("_hour").alias("high")).first()
        in_span = F.col("ts").isNull() | F.col("ts").between(F.lit(span.low), F.lit(span.high) + F.expr("INTERVAL 1 HOUR"))
        same = F.col("station").eqNullSafe(F.col("_station")) & hour_of(F.col("ts")).eqNullSafe(F.col("_hour"))
        kept = store.read(MINUTES, MINUTE_SCHEMA).where(in_span).join(touched, same, "left_semi")
        hours = summarise_hours(newest_minutes(kept.unionByName(arrived))).withColumn("batch", F.lit(batch_id).cast("long"))
        hours = hours.select(*[f.split()[0] for f in HOUR_SCHEMA.split(", ")])
        store.commit(append={MINUTES: arrived, HOURS: hours}, batch=batch_id)
        remove_written(spark, work)

    writer = payload_stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The summary of every hour with an observation, as of the last batch."""
    return newest_hours(TableStore(spark, folder).read(HOURS, HOUR_SCHEMA)).drop("batch")
