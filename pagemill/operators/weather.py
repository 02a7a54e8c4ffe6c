"""Per-minute weather series parsed from stored JSON API responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shape of one stored API response; every value arrives as a string.
PAYLOAD_SCHEMA = (
    "response struct<header: struct<resultCode: string>, "
    "body: struct<stn: string, items: array<struct<tm: string, ta: string, hm: string, ws: string, rn: string>>>>, "
    "_corrupt string"
)
OK_CODE = "00"
MISSING = ("", "-99")  # values the API sends for a missing measurement
SERIES_COLUMNS = ["station", "ts", "ta", "hm", "ws", "rn", "payload_id"]
MINUTES_PER_DAY = 1440


def _measure(c: Column, dtype: str) -> Column:
    return F.when(~c.isin(*MISSING), c.try_cast(dtype))


def minute_parse(text: Column) -> Column:
    """``yyyyMMddHHmm`` as a local time, whatever the session's time zone; anything else gives NULL."""
    iso = F.regexp_replace(text, r"\A(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)\z", "$1-$2-$3 $4:$5:00")
    return F.when(text.rlike(r"\A\d{12}\z"), iso.try_cast("timestamp_ntz"))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Adds ``parsed``, ``valid`` (the body is one JSON value) and ``ok`` (valid with result code '00').

    ``explode`` keeps filters on the result from parsing the body again.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}
    parsed = F.from_json(F.col("body"), PAYLOAD_SCHEMA, options)
    alone = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1  # false for text after the value
    return (
        payloads.select("*", F.explode(F.array(F.struct(parsed.alias("parsed"), alone.alias("alone")))).alias("_p"))
        .select(*payloads.columns, "_p.*")
        .withColumn("valid", F.col("parsed").isNotNull() & F.col("parsed._corrupt").isNull() & F.coalesce("alone", F.lit(False)))
        .drop("alone")
        .withColumn("ok", F.col("valid") & F.coalesce(F.col("parsed.response.header.resultCode") == OK_CODE, F.lit(False)))
    )


def observations(payloads: DataFrame) -> DataFrame:
    """One row per item of every valid response: station, ts, ta, hm, ws, rn, payload_id, requested_at."""
    parsed = parse_payloads(payloads).where(F.col("ok"))
    items = parsed.select(
        "payload_id",
        "requested_at",
        F.col("parsed.response.body.stn").alias("stn"),
        F.explode(F.col("parsed.response.body.items")).alias("it"),
    )
    return items.select(
        F.col("stn").try_cast("bigint").alias("station"),
        minute_parse(F.col("it.tm")).alias("ts"),
        _measure(F.col("it.ta"), "double").alias("ta"),
        _measure(F.col("it.hm"), "int").alias("hm"),
        _measure(F.col("it.ws"), "double").alias("ws"),
        _measure(F.col("it.rn"), "double").alias("rn"),
        "payload_id",
        "requested_at",
    )


def latest_per_minute(obs: DataFrame) -> DataFrame:
    """One row per (station, ts), from the payload with the latest request, then the highest id.

    A ``max`` over a struct led by the request time, so a station that sends a
    large share of the responses is combined map-side.
    """
    best = obs.groupBy("station", "ts").agg(
        F.max(F.struct("requested_at", "payload_id", "ta", "hm", "ws", "rn")).alias("_b")
    )
    return best.select("station", "ts", *[F.col(f"_b.{c}").alias(c) for c in ("ta", "hm", "ws", "rn", "payload_id")])


def payload_counts(payloads: DataFrame) -> DataFrame:
    """One row: responses that are not valid JSON, and valid ones carrying no data (code other than '00')."""
    p = parse_payloads(payloads)
    return p.agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(~F.col("valid")).alias("unparsable"),
        F.count_if(F.col("valid") & ~F.col("ok")).alias("no_data"),
    )


def station_coverage(series: DataFrame) -> DataFrame:
    """Per station and day: observed and missing minutes, first and last time, NULL temperatures."""
    return (
        series.groupBy("station", F.to_date("ts").alias("day"))
        .agg(
            F.countDistinct("ts").alias("observed"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_if(F.col("ta").isNull()).alias("ta_null"),
        )
        .select(
            "station", "day", "observed", (F.lit(MINUTES_PER_DAY) - F.col("observed")).alias("missing"),
            "first_ts", "last_ts", "ta_null",
        )
    )


def on_time(obs: DataFrame, lateness: dt.timedelta) -> DataFrame:
    """Drop observations requested more than ``lateness`` after their own time."""
    bound = F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lateness.total_seconds()))
    return obs.where(F.col("requested_at") <= bound)

