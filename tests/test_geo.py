import math

import numpy as np

from kestrel.functions.geo import geodesic_km, vincenty_km

A = (37.7564864109309, -122.406539115148)
B = (37.775420706711, -122.403404791479)


def test_golden_pair(spark):
    df = spark.createDataFrame([(A[0], A[1], B[0], B[1])], "a double, b double, c double, d double")
    km = df.select(geodesic_km("a", "b", "c", "d")).collect()[0][0]
    assert abs(km - 2.119624) < 5e-7
    # The spherical figure (2.123351 km) must not come out.
    assert abs(km - 2.123351) > 1e-3
    back = df.select(geodesic_km("c", "d", "a", "b")).collect()[0][0]
    assert abs(back - km) < 1e-9


def test_edge_points():
    km = vincenty_km(np.array([0.0, 10.0, 91.0, 0.0]), np.array([0.0, 20.0, 0.0, 10.0]),
                     np.array([0.0, 10.0, 0.0, 0.0]), np.array([0.0, 20.0, 0.0, 20.0]))
    assert km[0] == 0.0 and km[1] == 0.0 and math.isnan(km[2])
    # Along the equator the distance is a * dlon.
    assert abs(km[3] - 6378.137 * math.radians(10)) < 1e-6


def test_nearly_antipodal_points():
    # Lengths known from the literature, then half a meridian for exact antipodes.
    km = vincenty_km(np.zeros(5), np.zeros(5), np.array([0.5, 0.5, 0, 90, 0]), np.array([179.5, 179.7, 180, 0, -180]))
    assert np.allclose(km, [19936.288579, 19944.127421, 20003.931459, 10001.965729, 20003.931459], rtol=0, atol=1e-6)
    rng = np.random.default_rng(5)
    lat, lon = rng.uniform(-88, 88, 20_000), rng.uniform(-180, 180, 20_000)
    other = -lat + rng.uniform(-1, 1, 20_000), (lon + rng.uniform(-1, 1, 20_000) + 360) % 360 - 180
    there, back = vincenty_km(lat, lon, *other), vincenty_km(*other, lat, lon)
    assert np.abs(there - back).max() < 1e-9
    # a step of some metres changes the distance by no more than its own length
    moved = vincenty_km(lat, lon, other[0] + 1e-4, other[1])
    assert (np.abs(moved - there) <= vincenty_km(*other, other[0] + 1e-4, other[1]) + 1e-8).all()


def test_parse_location_cases(spark):
    from kestrel.functions.geo import with_location
    # Made-up locations covering each malformed form.
    rows = [("(37.5, -122.25)",), ("( 0.0 , 0.0 )",), ("n/a",), ("",), (None,), ("POINT (1 2)",), ("(91, 0)",),
            ("(1.5)",), ("(1, 2) x",), ("(-90, 180)",)]
    got = with_location(spark.createDataFrame(rows, "location string")).collect()
    assert [r.valid for r in got] == [True, True, False, False, False, False, False, False, False, True]
    assert got[0].latitude == 37.5 and got[0].longitude == -122.25
    assert got[6].latitude is None


def _brute(spark, pts_rows):
    df = spark.createDataFrame(pts_rows, "g string, w long, pdid long, latitude double, longitude double")
    return df
