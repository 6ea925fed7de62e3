"""The closest two of many points that one task holds, found by a sweep instead of all pairs."""

from __future__ import annotations

import numpy as np

from kestrel.functions.geo import vincenty_km
from kestrel.functions.space import ROUNDING, positions
from kestrel.operators.pairs import TIE_KM

#: Direction of the sweep through the Earth: slanted, so points of one street or parallel do not fall together.
DIRECTION = np.array([0.36, 0.48, 0.8])


def closest_two(ids: np.ndarray, lat: np.ndarray, lon: np.ndarray) -> tuple[int | None, int | None, float | None]:
    """(lesser id, greater id, km) of the closest two points; (None, None, None) for fewer than two valid ones.

    ids: distinct.  Distances within ``TIE_KM`` of the least tie, and the least
    pair of ids wins.  Points are sorted along one direction and compared with
    the next one, the one after that, and so on, as long as their places along
    it are no farther apart than the closest pair so far.  Memory is linear in
    the number of points.
    """
    valid = (np.abs(lat) <= 90) & (np.abs(lon) <= 180)
    ids, lat, lon = ids[valid], lat[valid], lon[valid]
    order = np.lexsort((ids, lon, lat))
    ids, lat, lon = ids[order], lat[order], lon[order]
    # of all points at one place, only the two least ids can win
    third = np.zeros(len(ids), dtype=bool)
    third[2:] = (lat[2:] == lat[:-2]) & (lon[2:] == lon[:-2])
    ids, lat, lon = ids[~third], lat[~third], lon[~third]
    at = positions(lat, lon)
    along = at @ DIRECTION
    order = np.argsort(along)
    ids, lat, lon, at, along = ids[order], lat[order], lon[order], at[order], along[order]

    least, found = np.inf, []
    first, step = np.arange(len(ids) - 1), 1
    while first.size:
        most = least + TIE_KM + ROUNDING
        first = first[along[first + step] - along[first] <= most]
        near = first[np.linalg.norm(at[first + step] - at[first], axis=1) <= most]
        km = vincenty_km(lat[near], lon[near], lat[near + step], lon[near + step])
        least = min(least, km.min(initial=np.inf))
        tied = km <= least + TIE_KM
        a, b = ids[near[tied]], ids[near[tied] + step]
        found.append((km[tied], np.minimum(a, b), np.maximum(a, b)))
        step += 1
        first = first[first + step < len(ids)]
    if least == np.inf:
        return None, None, None
    km, a, b = map(np.concatenate, zip(*found))
    a, b = a[km <= least + TIE_KM], b[km <= least + TIE_KM]
    best = np.lexsort((b, a))[0]
    return int(a[best]), int(b[best]), float(least)
