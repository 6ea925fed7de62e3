"""Places where points crowd together: density clusters by distance on the Earth.

A point is dense if enough points lie near it; dense points near each other
share a cluster, and so do chains of them.

Points at one place are one row with a count.  Places fall into cubes so small
that all points in one are near each other: a cube with enough points is dense
as a whole, so distances are only measured around cubes with few points, and
clusters are connected cubes.  Two cubes link if bounds of parts of them show
that two dense places are near, and are compared place by place only where the
bounds leave it open.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.space import cube, position, straight_km
from kestrel.operators.components import groups
from kestrel.sources.intermediate import Intermediates

#: Up to this distance, a straight line differs from the way on the surface by less than 1e-9 km.
LONGEST_RADIUS = 0.9

PARTS = 4  # of a cube, along each axis


def _neighbours(cells: DataFrame) -> DataFrame:
    """Pairs (a, b) of different occupied cubes that can hold points near each other, both ways round."""
    ahead = F.array(*[F.struct(*[F.lit(d).alias(k) for k, d in zip("xyz", step)])
                      for step in product(range(-2, 3), repeat=3) if step > (0, 0, 0)])
    moved = cells.select(F.col("cell").alias("a"), F.explode(ahead).alias("d")).select(
        "a", F.struct(*[(F.col(f"a.{k}") + F.col(f"d.{k}")).alias(k) for k in "xyz"]).alias("b"))
    pairs = moved.join(cells.select(F.col("cell").alias("b")), "b").select("a", "b")
    return pairs.union(pairs.select("b", "a"))


def _dense(places: DataFrame, cells: DataFrame, near: DataFrame, radius: float, least: int) -> DataFrame:
    """The places with at least ``least`` points within ``radius``."""
    full = places.join(cells.where(F.col("total") >= least).select("cell"), "cell", "left_semi")
    around = near.join(cells.select(F.col("cell").alias("b"), F.col("total").alias("beside")), "b").groupBy("a").agg(F.sum("beside").alias("beside"))
    open_cells = cells.join(around, F.col("cell") == F.col("a")).where(F.col("total") < least).where(F.col("total") + F.col("beside") >= least)
    lone = places.join(open_cells.select("cell", "total"), "cell")
    others = places.select(F.col("cell").alias("b"), F.col("at").alias("there"), F.col("n").alias("count"))
    counts = (lone.select("id", "at", "total", F.col("cell").alias("a")).join(near, "a").join(others, "b")
              .where(straight_km("at", "there") <= radius).groupBy("id", "total").agg(F.sum("count").alias("count")))
    return full.unionByName(places.join(counts.where(F.col("total") + F.col("count") >= least).select("id"), "id", "left_semi"))


def _gap(far: bool):
    """Square of the least (or greatest) distance between two boxes, given by their bounds."""
    gaps = []
    for k in "xyz":
        apart = F.col(f"b_low.{k}") - F.col(f"a_high.{k}"), F.col(f"a_low.{k}") - F.col(f"b_high.{k}")
        gaps.append(-F.least(*apart) if far else F.greatest(*apart, F.lit(0.0)))
    return sum(g * g for g in gaps)


def _linked(dense: DataFrame, near: DataFrame, radius: float, work: Intermediates) -> DataFrame:
    """Pairs (a, b) of neighbouring cubes that hold two dense places within ``radius``."""
    def bound(of):
        return F.struct(*[of(f"at.{k}").alias(k) for k in "xyz"])

    boxes = dense.groupBy("cell", "part").agg(bound(F.min).alias("low"), bound(F.max).alias("high"))

    def side(name: str) -> DataFrame:
        return boxes.select(F.col("cell").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("part", "low", "high")])

    pairs = work.store(near.where("a < b").join(side("a"), "a").join(side("b"), "b")
                       .select("a", "b", "a_part", "b_part", _gap(False).alias("least"), _gap(True).alias("most"))
                       .where(F.col("least") <= radius * radius))
    sure = pairs.where(F.col("most") <= radius * radius).select("a", "b").distinct()

    def members(name: str) -> DataFrame:
        return dense.select(F.col("cell").alias(name), F.col("part").alias(f"{name}_part"), F.col("at").alias(f"{name}_at"))

    unsure = (pairs.join(sure, ["a", "b"], "left_anti").join(members("a"), ["a", "a_part"]).join(members("b"), ["b", "b_part"])
              .where(straight_km("a_at", "b_at") <= radius).select("a", "b").distinct())
    return sure.union(unsure)


def hotspots(points: DataFrame, radius_km: float, least_points: int) -> DataFrame:
    """Clusters of points, one row each.

    points: rows (id, n, latitude, longitude) of n points at one place, the
    least of whose ids is ``id``; a place may have several rows.

    A point is dense if at least ``least_points`` points, itself included, lie
    within ``radius_km``; points that are not belong to no cluster.  Returns
    hotspot_id (the least id in it), incidents, places (different points), and
    the means latitude and longitude of its points.  Rows without an id or a
    coordinate take no part.
    """
    if not 0 < radius_km <= LONGEST_RADIUS:
        raise ValueError(f"radius must be over 0 and at most {LONGEST_RADIUS} km")
    work = Intermediates(points.sparkSession, "hotspots")
    cell_side = radius_km / 3**0.5
    counted = F.when(F.expr("id is not null and latitude is not null and longitude is not null"), F.col("n"))
    places = (points.groupBy("latitude", "longitude").agg(F.min("id").alias("id"), F.sum(counted).alias("n")).where("n > 0")
              .withColumn("at", position("latitude", "longitude")))
    places = work.store(places.withColumn("cell", cube("at", cell_side)).withColumn("part", cube("at", cell_side / PARTS)))
    cells = work.store(places.groupBy("cell").agg(F.sum("n").alias("total")))
    near = work.store(_neighbours(cells))
    dense = work.store(_dense(places, cells, near, radius_km, least_points))
    names = dense.groupBy("cell").agg(F.min("id").alias("name"))
    links = (_linked(dense, near, radius_km, work).join(names.select(F.col("cell").alias("a"), F.col("name").alias("a_name")), "a")
             .join(names.select(F.col("cell").alias("b"), F.col("name").alias("b_name")), "b"))
    joined = groups(links.select(F.col("a_name").alias("a"), F.col("b_name").alias("b")), work).withColumnRenamed("id", "name")
    hotspot = names.join(joined, "name", "left").select("cell", F.coalesce("least", "name").alias("hotspot_id"))

    def mean(of: str):
        return (F.sum(F.col(of) * F.col("n")) / F.sum("n")).alias(of)

    return work.finish(dense.join(hotspot, "cell").groupBy("hotspot_id").agg(
        F.sum("n").alias("incidents"), F.count("*").alias("places"), mean("latitude"), mean("longitude")))
