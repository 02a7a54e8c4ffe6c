"""Relational tables over JDBC: partitioned reads and append-only writes of new rows.

Reads split on the numeric key (``seq_no``) so that every executor reads one
range; bounds come from the table itself unless given. Appends first drop the
rows whose key the target already holds, so re-running an append adds
nothing. A suitable JDBC driver must be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.session import run_dir
from pagemill.sources.snapshots import publish


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    key: str = "seq_no",
    partitions: int = 8,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """The whole table, read in ``partitions`` key ranges."""
    props = dict(properties or {})
    if bounds is None:
        row = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props).first()
        if row is None or row["lo"] is None:
            return spark.read.jdbc(url, table, properties=props)
        bounds = (int(row["lo"]), int(row["hi"]))
    return spark.read.jdbc(
        url, table, column=key, lowerBound=bounds[0], upperBound=bounds[1] + 1, numPartitions=partitions, properties=props
    )


def append_new_rows(
    rows: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    key: str = "seq_no",
    partitions: int = 8,
) -> DataFrame:
    """Append the rows whose ``key`` the table does not hold yet; returns the rows appended."""
    existing = read_table(rows.sparkSession, url, table, properties, key, partitions).select(F.col(key))
    # written down first: after the append, the comparison would find no new rows
    fresh = publish(rows.join(existing, key, "left_anti"), f"{run_dir(rows.sparkSession, 'jdbc_append')}/rows")
    fresh.write.jdbc(url, table, mode="append", properties=dict(properties or {}))
    return fresh
