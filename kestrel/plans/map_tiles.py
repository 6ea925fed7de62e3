"""Incidents per map tile, as the heat layer of a web map."""

from __future__ import annotations

from functools import reduce
from math import pi

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.geo_jobs import PARSE_LOCATION_SQL
from kestrel.plans.incident_loads import with_point
from kestrel.session import scratch_folder
from kestrel.sources.tables import INCIDENTS, read_table

#: The closest zoom level that the map offers.
CLOSEST_ZOOM = 18


def tile_counts(incidents: DataFrame, closest: int = CLOSEST_ZOOM) -> DataFrame:
    """Incidents per square web map tile, at every zoom level from 0 to ``closest``.

    Rows equal in pdid are one incident.  Those without a valid point, at the
    placeholder (0, 0), or beyond the map's edges (about 85 degrees north and
    south) are on no tile.  Points are counted on the closest level; a tile
    farther out is the sum of those inside it.
    """
    rows = incidents.select("pdid", "location").dropDuplicates(["pdid"])
    places = with_point(rows.groupBy("location").agg(F.count("*").alias("n"))).where("location is not null")
    tiles, lat = 2**closest, F.radians("latitude")
    x = F.floor(tiles * (F.radians("longitude") + pi) / (2 * pi))
    y = F.floor(tiles * (1 - F.ln(F.tan(lat) + 1 / F.cos(lat)) / pi) / 2)
    finest = places.select(x.alias("x"), y.alias("y"), "n").where(F.col("x").between(0, tiles - 1) & F.col("y").between(0, tiles - 1))
    finest = finest.groupBy("x", "y").agg(F.sum("n").alias("n"))
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(closest))))
    out = F.lit(closest) - F.col("zoom")
    return (levels.groupBy("zoom", F.call_function("shiftright", "x", out).alias("x"), F.call_function("shiftright", "y", out).alias("y"))
            .agg(F.sum("n").alias("incidents")))


def _near_order(x: str, y: str, bits: int = CLOSEST_ZOOM) -> Column:
    """A number that is close for tiles that are close: the bits of x and y by turns."""
    return reduce(Column.__add__, [F.shiftleft(F.shiftright(c, b).bitwiseAND(F.lit(1).cast("long")), 2 * b + k)
                                   for b in range(bits) for k, c in enumerate((x, y))])


def write_tiles(tiles: DataFrame, path: str) -> DataFrame:
    """Write the tiles so that a map can load one zoom level and area without the rest.

    Each level is a partition.  In it, neighbours lie together, so a filter on
    ranges of x and y skips the files and row groups of other areas.
    """
    ordered = tiles.withColumn("near", _near_order("x", "y")).repartitionByRange("zoom", "near").sortWithinPartitions("zoom", "near")
    ordered.drop("near").write.partitionBy("zoom").option("parquet.block.size", 8 << 20).parquet(path)
    return tiles.sparkSession.read.schema(tiles.schema).parquet(path).select(tiles.columns)


def incident_map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """The incidents of the table per tile and zoom level, written as a table for the map."""
    return write_tiles(tile_counts(read_table(spark, folder, INCIDENTS)), f"{scratch_folder(spark, 'map')}/tiles")


TILE_COUNTS_SQL = f"""
WITH located AS (SELECT DISTINCT ON (pdid) * FROM ({PARSE_LOCATION_SQL})),
points AS (
  SELECT (longitude / 180 + 1) / 2 AS east, (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 AS south
  FROM located WHERE valid AND NOT (latitude = 0 AND longitude = 0) AND abs(latitude) < 89),
levels AS (SELECT unnest(range({CLOSEST_ZOOM + 1})) AS zoom)
SELECT zoom::INT AS zoom, floor(east * 2 ** zoom)::BIGINT AS x, floor(south * 2 ** zoom)::BIGINT AS y, count(*) AS incidents
FROM points, levels WHERE east >= 0 AND east < 1 AND south >= 0 AND south < 1 GROUP BY ALL
"""
