"""What every job shares: the evaluation time of the stored tables and the table accessor."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from pagemill.sources.tables import Tables

# The jobs evaluate the stored tables as of this time: it is written into
# every audit column the runs set (create_dt, update_dt, crawl_dt, news_update).
AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)


def tables(spark: SparkSession, base: str) -> Tables:
    """Accessor for the stored tables of folder ``base``."""
    return Tables(spark, base)
