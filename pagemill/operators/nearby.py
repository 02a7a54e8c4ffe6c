"""Counting neighbours on a sphere: a join over grid cells, then an exact distance check.

Cells are rows of equal height in latitude. Their width in longitude follows the latitude, so that everything within the
distance of a point lies in the cells around it, also across the date line and near the poles. Points on the same spot
and of the same kind are counted first and joined as one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0


def sphere_distance(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres of two points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    part = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _columns_in(row: Column, height: float, metres: float) -> Column:
    """How many cells a grid row has: each is at least as wide as ``metres`` reach from a point in this row or beside it."""
    farthest = F.greatest(F.abs(row * height - 90 - height), F.abs((row + 2) * height - 90))
    reach = F.sin(F.lit(metres / EARTH_RADIUS)) / F.cos(F.radians(farthest))
    near_pole = (farthest >= 90 - height) | (reach >= 1)
    return F.when(near_pole, F.lit(1)).otherwise(F.greatest(F.floor(360 / (F.degrees(F.asin(reach)) * 1.000001)), F.lit(1))).cast("long")


def count_neighbours(points: DataFrame, metres: float) -> DataFrame:
    """``neighbours``, ``competitors`` and ``nearest_m`` for each distinct ``lon``, ``lat`` (degrees) and ``kind`` of ``points``.

    Neighbours of a point are all others at most ``metres`` away, competitors those of the same kind; a NULL kind
    has none. ``nearest_m`` is the distance to the nearest competitor, NULL without one.
    """
    height = math.degrees(metres / EARTH_RADIUS) * 1.000001
    spots = points.groupBy("lon", "lat", "kind").agg(F.count(F.lit(1)).alias("n"))
    spots = spots.withColumn("row", F.floor((F.col("lat") + 90) / height))
    column = lambda row: F.floor((F.col("lon") + 180) / 360 * _columns_in(row, height, metres))
    homes = spots.select(
        F.struct("lon", "lat", "kind", "n").alias("b"), "row", F.pmod(column(F.col("row")), _columns_in(F.col("row"), height, metres)).alias("column")
    )
    around = spots.select("lon", "lat", "kind", "n", F.explode(F.array(*[F.col("row") + k for k in (-1, 0, 1)])).alias("row"))
    places = F.array_distinct(F.array(*[F.pmod(column(F.col("row")) + k, _columns_in(F.col("row"), height, metres)) for k in (-1, 0, 1)]))
    around = around.select(F.struct("lon", "lat", "kind", "n").alias("a"), "row", F.explode(places).alias("column"))

    metres_apart = sphere_distance(*(F.col(c) for c in ("a.lon", "a.lat", "b.lon", "b.lat")))
    pairs = around.join(homes, ["row", "column"]).withColumn("apart", metres_apart).where(F.col("apart") <= metres)
    alike = F.coalesce(F.col("a.kind") == F.col("b.kind"), F.lit(False))
    itself = alike & (F.col("a.lon") == F.col("b.lon")) & (F.col("a.lat") == F.col("b.lat"))
    rival = alike & (~itself | (F.col("b.n") > 1))
    found = pairs.groupBy("a").agg(
        (F.sum("b.n") - 1).alias("neighbours"),
        F.sum(F.when(alike, F.col("b.n") - itself.cast("int")).otherwise(0)).alias("competitors"),
        F.min(F.when(rival, F.col("apart"))).alias("nearest_m"),
    )
    return found.select("a.lon", "a.lat", "a.kind", "neighbours", "competitors", "nearest_m")
