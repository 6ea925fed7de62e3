"""Points of the Earth's surface as positions in space.

A straight line through the Earth is never longer than the way along its
surface, so a grid of cubes finds neighbours without special cases at the
poles or the antimeridian.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions.geo import WGS84_A, WGS84_F

A_KM = WGS84_A / 1000
E2 = WGS84_F * (2 - WGS84_F)

#: Least radius of curvature of the ellipsoid (along the meridian at the equator), in km.
LEAST_RADIUS = A_KM * (1 - E2)

#: Longest shortest path on the ellipsoid (pole to pole), in km, rounded up.
LONGEST_PATH = 20004.0

#: What rounding may add to or take from a distance of two positions, in km.
ROUNDING = 1e-10

#: All positions lie within this distance of the centre on each axis, in km.
REACH = 8192.0


def position(lat, lon) -> Column:
    """Position of a point in degrees as a struct of x, y, z in km from the centre of the WGS-84 ellipsoid."""
    phi, lam = F.radians(lat), F.radians(lon)
    normal = A_KM / F.sqrt(1 - E2 * F.sin(phi) * F.sin(phi))
    return F.struct((normal * F.cos(phi) * F.cos(lam)).alias("x"), (normal * F.cos(phi) * F.sin(lam)).alias("y"),
                    (normal * (1 - E2) * F.sin(phi)).alias("z"))


def positions(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """``position`` for arrays: a row of x, y, z for each point."""
    phi, lam = np.radians(lat), np.radians(lon)
    normal = A_KM / np.sqrt(1 - E2 * np.sin(phi) ** 2)
    return np.column_stack([normal * np.cos(phi) * np.cos(lam), normal * np.cos(phi) * np.sin(lam), normal * (1 - E2) * np.sin(phi)])


def straight_km(a: str, b: str) -> Column:
    """Straight distance between two position columns."""
    return F.sqrt(sum((F.col(f"{a}.{k}") - F.col(f"{b}.{k}")) * (F.col(f"{a}.{k}") - F.col(f"{b}.{k}")) for k in "xyz"))


def surface_km_at_most(straight: Column) -> Column:
    """No two points at this straight distance are farther apart on the surface.

    A path bends at most as much as a circle of the least radius of curvature,
    so its ends are at least as far apart as those of such an arc.
    """
    arc = 2 * LEAST_RADIUS * F.asin(F.least(straight / (2 * LEAST_RADIUS), F.lit(1.0)))
    return F.when(straight < 2 * LEAST_RADIUS * math.sin(1.2), arc + ROUNDING).otherwise(LONGEST_PATH)


def cube(at: str, side: float) -> Column:
    """The cube of a grid that holds a position, as a struct of three whole numbers from 0."""
    return F.struct(*[F.floor((F.col(f"{at}.{k}") + REACH) / side).cast("int").alias(k) for k in "xyz"])
