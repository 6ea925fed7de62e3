"""Geographic column expressions.

- ``parse_location``: the text point ``"(lat, lon)"`` as two doubles and a
  validity flag.
- ``with_geodesic_km``: length of the shortest path between two points on the
  WGS-84 ellipsoid, by Vincenty's inverse method (Survey Review, 1975),
  vectorised over Arrow batches.
- ``with_pair_geometry``: midpoint, distance label and GeoJSON segment of a
  pair, as the distance map draws them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)

# Iterations of the longitude difference on the auxiliary sphere.  Pairs that
# have not settled to 1e-12 rad after this many (nearly antipodal points) are
# solved by halving, down to the precision of a double.
VINCENTY_ITERATIONS = 20
VINCENTY_TOLERANCE = 1e-12
HALVINGS = 55
AZIMUTH_STEPS = 5

_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?"
# "(" latitude "," longitude ")", blanks allowed around each number, nothing else.
LOCATION_PATTERN = rf"^\(\s*({_NUMBER})\s*,\s*({_NUMBER})\s*\)\z"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _raw(location, group: int) -> Column:
    # No match extracts "", which try_cast turns into null.
    return F.regexp_extract(_c(location), LOCATION_PATTERN, group).try_cast("double")


def location_valid(location) -> Column:
    """True when the text is a well-formed point with latitude in [-90, 90] and longitude in [-180, 180]."""
    return F.coalesce((F.abs(_raw(location, 1)) <= 90.0) & (F.abs(_raw(location, 2)) <= 180.0), F.lit(False))


def location_latitude(location) -> Column:
    return F.when(location_valid(location), _raw(location, 1))


def location_longitude(location) -> Column:
    return F.when(location_valid(location), _raw(location, 2))


def with_location(df: DataFrame, location: str = "location", lat: str = "latitude", lon: str = "longitude",
                  valid: str = "valid") -> DataFrame:
    """Add (or replace) latitude, longitude and valid parsed from the text location.

    Valid means ``(`` latitude ``,`` longitude ``)`` with plain decimal numbers,
    latitude in [-90, 90] and longitude in [-180, 180]; otherwise both are null.
    The expressions are kept small (two extractions, one range test each)
    because filters on them are pushed into the scan and inlined there.
    """
    return (df.withColumn(valid, location_valid(location))
              .withColumn(lat, F.when(F.col(valid), _raw(location, 1)))
              .withColumn(lon, F.when(F.col(valid), _raw(location, 2))))


def coordinates_valid(lat1, lon1, lat2, lon2) -> Column:
    """All four coordinates present and inside their ranges."""
    cols = [_c(lat1), _c(lon1), _c(lat2), _c(lon2)]
    return (cols[0].between(-90.0, 90.0) & cols[2].between(-90.0, 90.0)
            & cols[1].between(-180.0, 180.0) & cols[3].between(-180.0, 180.0))


class _Ends(NamedTuple):
    """Products of the sines and cosines of two reduced latitudes, which every step of the iteration needs."""

    cos2: np.ndarray
    cos1_sin2: np.ndarray
    sin1_cos2: np.ndarray
    sines: np.ndarray
    cosines: np.ndarray

    def where(self, rows: np.ndarray) -> _Ends:
        return _Ends(*[x[rows] for x in self])


def _ends(lat1: np.ndarray, lat2: np.ndarray) -> _Ends:
    t1, t2 = ((1 - WGS84_F) * np.tan(np.radians(x)) for x in (lat1, lat2))
    cos1, cos2 = (1 / np.sqrt(1 + t * t) for t in (t1, t2))
    return _Ends(cos2, cos1 * t2 * cos2, t1 * cos1 * cos2, t1 * cos1 * t2 * cos2, cos1 * cos2)


def _great_circle(lam: np.ndarray, ends: _Ends) -> tuple[np.ndarray, ...]:
    """Between reduced latitudes ``lam`` apart on the auxiliary sphere: sine, cosine and size of the angle, sine of the azimuth at the equator."""
    sin_lam, cos_lam = np.sin(lam), np.cos(lam)
    across, along = ends.cos2 * sin_lam, ends.cos1_sin2 - ends.sin1_cos2 * cos_lam
    sin_s, cos_s = np.sqrt(across * across + along * along), ends.sines + ends.cosines * cos_lam
    return sin_s, cos_s, np.arctan2(sin_s, cos_s), ends.cosines * sin_lam / np.where(sin_s == 0, np.inf, sin_s)


def _midpoint(cos_s: np.ndarray, sin_a: np.ndarray, ends: _Ends) -> tuple[np.ndarray, np.ndarray]:
    """Squared cosine of the azimuth, and the cosine of twice the angle from the equator to the middle of the path."""
    cos2_a = 1 - sin_a * sin_a
    return cos2_a, np.where(cos2_a <= 0, 0.0, cos_s - 2 * ends.sines / np.where(cos2_a <= 0, 1.0, cos2_a))


def _lag(circle: tuple[np.ndarray, ...], ends: _Ends) -> np.ndarray:
    """What to multiply the azimuth's sine by for the longitude that the sphere has over the ellipsoid."""
    sin_s, cos_s, sigma, sin_a = circle
    cos2_a, mid = _midpoint(cos_s, sin_a, ends)
    c = WGS84_F / 16 * cos2_a * (4 + WGS84_F * (4 - 3 * cos2_a))
    return (1 - c) * WGS84_F * (sigma + c * sin_s * (mid + c * cos_s * (-1 + 2 * mid * mid)))


def _bracketed(lon: np.ndarray, ends: _Ends) -> tuple[np.ndarray, ...]:
    """The great circle for longitude differences in [0, pi], by halving; it settles where the iteration swings, near the antipode.

    The azimuth comes from the longitudes, which fix it also where both points
    are opposite on the sphere and any great circle joins them.
    """
    low, high = lon, np.full(lon.shape, np.pi)
    for _ in range(HALVINGS):
        lam = (low + high) / 2
        circle = _great_circle(lam, ends)
        short = lam - _lag(circle, ends) * circle[3] < lon
        low, high = np.where(short, lam, low), np.where(short, high, lam)
    sin_s, cos_s, sigma, sin_a = _great_circle(low, ends)
    for _ in range(AZIMUTH_STEPS):
        sin_a = np.clip((low - lon) / _lag((sin_s, cos_s, sigma, sin_a), ends), 0.0, 1.0)
    return sin_s, cos_s, sigma, sin_a


def vincenty_km(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Vectorised Vincenty inverse on WGS-84; NaN where a coordinate is missing or out of range."""
    a, b = WGS84_A, WGS84_B
    lat1, lon1, lat2, lon2 = (np.asarray(x, dtype="float64") for x in (lat1, lon1, lat2, lon2))
    out = np.full(lat1.shape, np.nan)
    ok = (np.abs(lat1) <= 90) & (np.abs(lat2) <= 90) & (np.abs(lon1) <= 180) & (np.abs(lon2) <= 180)
    lat1, lon1, lat2, lon2 = lat1[ok], lon1[ok], lat2[ok], lon2[ok]
    ends = _ends(lat1, lat2)
    turn = np.abs(lon2 - lon1)
    lon = np.radians(np.minimum(turn, 360 - turn))
    lam, settled = lon, np.zeros(lon.shape, dtype=bool)
    for _ in range(VINCENTY_ITERATIONS):
        circle = _great_circle(lam, ends)
        new = lon + _lag(circle, ends) * circle[3]
        settled = (np.abs(new - lam) <= VINCENTY_TOLERANCE) & (new <= np.pi)
        lam = new
        if settled.all():
            break
    circle = np.array(_great_circle(lam, ends))
    if not settled.all():
        circle[:, ~settled] = _bracketed(lon[~settled], ends.where(~settled))
    sin_s, cos_s, sigma, sin_a = circle
    cos2_a, mid = _midpoint(cos_s, sin_a, ends)
    usq = cos2_a * (a * a - b * b) / (b * b)
    big_a = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
    big_b = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
    d_sigma = big_b * sin_s * (mid + big_b / 4 * (cos_s * (-1 + 2 * mid * mid)
                                                  - big_b / 6 * mid * (-3 + 4 * sin_s * sin_s) * (-3 + 4 * mid * mid)))
    out[ok] = np.where((lat1 == lat2) & (lon1 == lon2), 0.0, b * big_a * (sigma - d_sigma) / 1000.0)
    return out


@F.pandas_udf(T.DoubleType())
def _geodesic_km_udf(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    km = vincenty_km(lat1.to_numpy(dtype="float64", na_value=np.nan), lon1.to_numpy(dtype="float64", na_value=np.nan),
                     lat2.to_numpy(dtype="float64", na_value=np.nan), lon2.to_numpy(dtype="float64", na_value=np.nan))
    return pd.Series(km).where(~np.isnan(km), None)


def geodesic_km(lat1, lon1, lat2, lon2) -> Column:
    """WGS-84 ellipsoidal distance in km between two points.

    Null when a coordinate is null or out of range.  Coincident points give 0.

    Spark has no geodesic function, and Vincenty's loop written as column
    expressions outgrows code generation, so the loop runs in an
    Arrow-batched pandas UDF over whole column batches (numpy, no per-row
    Python).  Identical points are settled on the JVM side without the UDF.
    """
    la1, lo1, la2, lo2 = _c(lat1), _c(lon1), _c(lat2), _c(lon2)
    ok = coordinates_valid(la1, lo1, la2, lo2)
    same = (la1 == la2) & (lo1 == lo2)
    return F.when(ok & same, F.lit(0.0)).when(ok, _geodesic_km_udf(la1, lo1, la2, lo2))


def with_geodesic_km(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, out: str = "distance_km") -> DataFrame:
    """Add ``out``, the ellipsoidal distance in km (see ``geodesic_km``)."""
    return df.withColumn(out, geodesic_km(lat1, lon1, lat2, lon2))


def label_text(km) -> Column:
    """Distance label without grouping separators."""
    rounded = F.round(_c(km), 2)
    # format_string('%.2f') of an already rounded value cannot round again.
    return F.when(rounded.isNotNull(), F.concat(F.lit("distance:"), F.format_string("%.2f", rounded), F.lit("kilometer")))


def segment_json(lat1, lon1, lat2, lon2) -> Column:
    """GeoJSON LineString from point 1 to point 2, longitude first."""
    coords = F.array(F.array(_c(lon1), _c(lat1)), F.array(_c(lon2), _c(lat2)))
    return F.to_json(F.struct(F.lit("LineString").alias("type"), coords.alias("coordinates")))


def with_pair_geometry(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, km: str) -> DataFrame:
    """Add mid_latitude, mid_longitude, label and segment; all null when km is null."""
    have = F.col(km).isNotNull()
    return df.select(
        "*",
        F.when(have, (F.col(lat1) + F.col(lat2)) / 2).alias("mid_latitude"),
        F.when(have, (F.col(lon1) + F.col(lon2)) / 2).alias("mid_longitude"),
        F.when(have, label_text(km)).alias("label"),
        F.when(have, segment_json(lat1, lon1, lat2, lon2)).alias("segment"),
    )
