"""Weather series jobs over the stored API responses of ``weather_payloads``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators import weather as w
from pagemill.plans.common import tables
from pagemill.session import run_dir
from pagemill.sources.snapshots import publish


def _series(spark: SparkSession, base: str) -> DataFrame:
    return w.latest_per_minute(w.observations(tables(spark, base).weather_payloads))


def weather_series_load(spark: SparkSession, base: str) -> DataFrame:
    """Parse the responses, write the series partitioned by date, count bad responses; return the series."""
    out = run_dir(spark, "weather_series_load")
    payloads = tables(spark, base).weather_payloads
    publish(w.payload_counts(payloads), f"{out}/payload_counts")
    # Rows of a date go together, so that each date is written as few files; a large date is split between tasks.
    series = _series(spark, base).withColumn("date", F.to_date("ts")).hint("rebalance", F.col("date"))
    return publish(series, f"{out}/series", partition_by=["date"]).select(*w.SERIES_COLUMNS)


def weather_station_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Observed and missing minutes per station and day of the weather series."""
    return w.station_coverage(_series(spark, base))


# DuckDB statements over the stored tables stating what the weather jobs return.
OBSERVATIONS_SQL = """
WITH valid AS (
  SELECT payload_id, requested_at, body FROM weather_payloads
  WHERE json_valid(body) AND json_extract_string(body, '$.response.header.resultCode') = '00'
), items AS (
  SELECT payload_id, requested_at, json_extract_string(body, '$.response.body.stn') AS stn,
         unnest(from_json(json_extract(body, '$.response.body.items'),
                          '[{"tm":"VARCHAR","ta":"VARCHAR","hm":"VARCHAR","ws":"VARCHAR","rn":"VARCHAR"}]'),
                recursive := true)
  FROM valid
), obs AS (
  SELECT TRY_CAST(stn AS BIGINT) AS station, try_strptime(tm, '%Y%m%d%H%M') AS ts,
         CASE WHEN ta IN ('', '-99') THEN NULL ELSE TRY_CAST(ta AS DOUBLE) END AS ta,
         CASE WHEN hm IN ('', '-99') THEN NULL ELSE TRY_CAST(hm AS INT) END AS hm,
         CASE WHEN ws IN ('', '-99') THEN NULL ELSE TRY_CAST(ws AS DOUBLE) END AS ws,
         CASE WHEN rn IN ('', '-99') THEN NULL ELSE TRY_CAST(rn AS DOUBLE) END AS rn,
         payload_id, requested_at
  FROM items
), series AS (
  SELECT station, ts, ta, hm, ws, rn, payload_id FROM (
    SELECT *, row_number() OVER (PARTITION BY station, ts ORDER BY requested_at DESC, payload_id DESC) AS r FROM obs)
  WHERE r = 1
)
"""

WEATHER_SERIES_LOAD_SQL = OBSERVATIONS_SQL + "SELECT * FROM series"

WEATHER_STATION_COVERAGE_SQL = OBSERVATIONS_SQL + """
SELECT station, CAST(ts AS DATE) AS day, count(DISTINCT ts) AS observed, 1440 - count(DISTINCT ts) AS missing,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (WHERE ta IS NULL) AS ta_null
FROM series GROUP BY station, CAST(ts AS DATE)
"""

WEATHER_SERIES_STREAM_SQL = OBSERVATIONS_SQL + """
SELECT station, ts, ta, hm, ws, rn, payload_id FROM (
  SELECT *, row_number() OVER (PARTITION BY station, ts ORDER BY requested_at, payload_id) AS r
  FROM obs WHERE requested_at <= ts + INTERVAL 6 HOUR)
WHERE r = 1
"""

WEATHER_HOURLY_STREAM_SQL = OBSERVATIONS_SQL + """
SELECT station, date_trunc('hour', ts) AS hour, count(*) AS minutes, avg(ta) AS ta_mean, min(ta) AS ta_min,
       max(ta) AS ta_max, avg(hm) AS hm_mean, max(ws) AS ws_max
FROM series WHERE station IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""
