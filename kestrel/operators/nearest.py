"""The nearest of many points, for each point of another set.

The points searched are held in a tree of cubes, from one that holds the whole
Earth down to ones of about 60 m.  All queries go down the tree together: in
each cube still open, one of its points gives an upper bound on the distance
to the nearest, and every cube that lies farther than the bound is closed.
What stays open in the end holds the nearest point, however far it is, and few
others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.geo import geodesic_km
from kestrel.functions.space import REACH, ROUNDING, cube, position, straight_km, surface_km_at_most
from kestrel.sources.intermediate import Intermediates

LEVELS = 9
FINEST = 2 * REACH / 4**LEVELS

#: Levels of at most this many cubes (some 50 MB) are sent to all executors, others are joined by shuffle.
BROADCAST_CUBES = 500_000

#: Distances this close to the least one tie, in km.
TIE_KM = 1e-9


def _ancestor(cell: str, steps: int):
    """The cube ``steps`` levels above one of the finest."""
    return F.struct(*[F.shiftright(f"{cell}.{k}", 2 * steps).alias(k) for k in "xyz"])


def _to_cube(at: str, cell: str, side: float):
    """Straight distance from a position to the nearest place of a cube."""
    off = []
    for k in "xyz":
        low = F.col(f"{cell}.{k}") * side - REACH
        off.append(F.greatest(low - F.col(f"{at}.{k}"), F.col(f"{at}.{k}") - low - side, F.lit(0.0)))
    return F.sqrt(sum(d * d for d in off))


def nearest(queries: DataFrame, points: DataFrame, work: Intermediates) -> DataFrame:
    """The nearest of ``points`` for each distinct (latitude, longitude) of ``queries``.

    points: latitude, longitude and ``point``, any value that can be ordered.
    Returns latitude, longitude, ``point`` and ``distance_km`` on the WGS-84
    ellipsoid; of points that tie, the least ``point``.  Coordinates must be
    valid.  Without points there are no rows.
    """
    points = work.store(points.groupBy("latitude", "longitude").agg(F.min("point").alias("point"))
                        .withColumn("at", position("latitude", "longitude")).withColumn("cell", cube("at", FINEST)))
    tree = work.store(points.select("at", F.posexplode(F.array(*[_ancestor("cell", LEVELS - k) for k in range(1, LEVELS + 1)])).alias("level", "cell"))
                      .groupBy("level", "cell").agg(F.first("at").alias("one")))
    sizes = dict(tree.groupBy("level").count().collect())

    open_cubes = (queries.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).distinct()
                  .withColumn("q", position("lat", "lon")).withColumn("parent", F.struct(*[F.lit(0).alias(k) for k in "xyz"])))
    per_query = Window.partitionBy("lat", "lon")
    for level in range(LEVELS):
        side = 2 * REACH / 4 ** (level + 1)
        cubes = tree.where(F.col("level") == level).select("cell", "one", _ancestor("cell", 1).alias("parent"))
        if sizes.get(level, 0) <= BROADCAST_CUBES:
            cubes = F.broadcast(cubes)
        open_cubes = (open_cubes.join(cubes, "parent")
                      .withColumn("bound", F.min(surface_km_at_most(straight_km("q", "one"))).over(per_query))
                      .where(_to_cube("q", "cell", side) <= F.col("bound") + ROUNDING)
                      .select("lat", "lon", "q", F.col("cell").alias("parent")))
    found = (open_cubes.withColumnRenamed("parent", "cell").join(points, "cell").withColumn("straight", straight_km("q", "at"))
             .withColumn("bound", F.min(surface_km_at_most(F.col("straight"))).over(per_query))
             .where(F.col("straight") <= F.col("bound") + TIE_KM + ROUNDING)
             .withColumn("distance_km", geodesic_km("lat", "lon", "latitude", "longitude"))
             .withColumn("bound", F.min("distance_km").over(per_query)).where(F.col("distance_km") <= F.col("bound") + TIE_KM))
    return found.groupBy(F.col("lat").alias("latitude"), F.col("lon").alias("longitude")).agg(
        F.min("point").alias("point"), F.min("distance_km").alias("distance_km"))
