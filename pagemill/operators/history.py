"""Version histories: runs of equal neighbours in a key's observations.

Observations are compared within slices of a key's time, and the slices are joined at their borders, so a key that is observed
very often is worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_versions(observations: DataFrame, slice_by: str = "day") -> DataFrame:
    """The versions of every ``key``: ``version`` (1, 2, ...), ``valid_from``, ``valid_to``, ``first_id`` and ``fetches``.

    ``observations`` has ``key``, ``at`` (a time), ``id`` (orders equal times) and ``state`` (a digest that is equal for equal
    contents). Neighbours with equal states are one version; a state that returns later is a new one. ``slice_by`` is a unit of
    time for ``date_trunc``. ``valid_to`` is the next version's start, NULL for the last.
    """
    rows = observations.withColumn("slice", F.date_trunc(slice_by, "at"))
    slices = rows.groupBy("key", "slice").agg(F.max(F.struct("at", "id", "state"))["state"].alias("last"))
    by_slice = Window.partitionBy("key").orderBy("slice")
    slices = slices.select("key", "slice", F.lag("last").over(by_slice).alias("left_by"))
    within = Window.partitionBy("key", "slice").orderBy("at", "id")
    rows = rows.join(slices, ["key", "slice"]).withColumn("before", F.coalesce(F.lag("state").over(within), F.col("left_by")))
    rows = rows.withColumn("starts", (~F.col("state").eqNullSafe(F.col("before"))).cast("int"))
    rows = rows.withColumn("nth", F.sum("starts").over(within))

    pieces = rows.groupBy("key", "slice", "nth").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("at", "id")).alias("first"))
    counts = pieces.groupBy("key", "slice").agg(F.max("nth").alias("new"))
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("key", "slice", F.coalesce(F.sum("new").over(earlier), F.lit(0)).alias("offset"))
    versions = pieces.join(counts, ["key", "slice"]).groupBy("key", (F.col("offset") + F.col("nth")).alias("version")).agg(
        F.min("first").alias("first"), F.sum("n").alias("fetches")
    )
    following = versions.select("key", (F.col("version") - 1).alias("version"), F.col("first.at").alias("valid_to"))
    return versions.join(following, ["key", "version"], "left").select(
        "key", "version", F.col("first.at").alias("valid_from"), "valid_to", F.col("first.id").alias("first_id"), "fetches"
    )
