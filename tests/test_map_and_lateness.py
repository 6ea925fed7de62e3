"""Map tiles and lateness needs, against SQL and by their own laws."""

from pyspark.sql import functions as F

from kestrel.plans.lateness_needs import LATENESS_NEEDS_SQL, allowed_lateness_needed, lateness_needs
from kestrel.plans.map_tiles import TILE_COUNTS_SQL, incident_map_tiles, tile_counts
from tests.compare import assert_same


def test_tiles_equal_sql(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert_same(incident_map_tiles(spark, folder), folder, TILE_COUNTS_SQL)


def test_tiles_of_odd_points(spark):
    # made up for the test: copies, the placeholder, beyond the map, no point at all
    rows = [(1, "(37.5, -122.5)"), (1, "(37.5, -122.5)"), (2, "(37.5, -122.5)"), (3, "(0, 0)"), (4, "(90, 0)"), (5, "(-90, 0)"),
            (6, "(10, 180)"), (7, "(10, -180)"), (8, None), (9, "here"), (10, "(-85.05, 179.999)"), (11, "(86, 5)")]
    tiles = tile_counts(spark.createDataFrame(rows, "pdid long, location string"))
    assert [tuple(r) for r in tiles.groupBy("zoom").agg(F.sum("incidents")).orderBy("zoom").collect()] == [(z, 4) for z in range(19)]
    assert {(r.x, r.y, r.incidents) for r in tiles.where("zoom = 1").collect()} == {(0, 0, 3), (1, 1, 1)}
    assert tile_counts(spark.createDataFrame([], "pdid long, location string")).isEmpty()


def test_lateness_needs_equal_sql(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert_same(allowed_lateness_needed(spark, folder), folder, LATENESS_NEEDS_SQL)


def test_lateness_needs_by_hand(spark):
    # the second batch has the watermark 97 s; windows of 10 s that it needs end at 100 and 10 s, those of 1 s at 100, 6 and 96 s
    rows = [(0, 100.0), (5, 99.0), (5, 5.0), (5, 95.0)]
    records = spark.createDataFrame(rows, "r long, e double").select(
        F.timestamp_seconds("r").alias("received_at"), F.timestamp_seconds("e").alias("event_ts"))
    got = [tuple(r) for r in lateness_needs(records, (10, 1), (7500, 10000)).orderBy("window_s", "share_per_10000").collect()]
    assert got == [(1, 7500, 2, 3, 4), (1, 10000, 92, 4, 4), (10, 7500, 0, 3, 4), (10, 10000, 88, 4, 4)]
    assert lateness_needs(records.limit(0)).isEmpty()
