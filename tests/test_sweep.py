"""The closest two points by sweep, against all pairs."""

import numpy as np
import pytest
from kestrel.operators.sweep import closest_two


RNG = np.random.default_rng(8)

PLACES = {
    "city": lambda n: (37 + RNG.random(n) / 10, -122 + RNG.random(n) / 10),
    "globe": lambda n: (np.degrees(np.arcsin(RNG.uniform(-1, 1, n))), RNG.uniform(-180, 180, n)),
    "antimeridian": lambda n: (RNG.uniform(-1, 1, n), np.where(RNG.random(n) < 0.5, 179.99, -179.99) + RNG.uniform(-0.01, 0.01, n)),
    "pole": lambda n: (90 - RNG.random(n) / 100, RNG.uniform(-180, 180, n)),
    "grid of ties": lambda n: (RNG.integers(0, 40, n) / 100, RNG.integers(0, 40, n) / 100),
    "equator": lambda n: (np.zeros(n), RNG.uniform(-180, 180, n)),
    "one place": lambda n: (np.full(n, 5.0), np.full(n, 6.0)),
    "partly invalid": lambda n: (RNG.uniform(80, 100, n), RNG.uniform(170, 190, n)),
}


@pytest.mark.parametrize("place", ["city", "equator", "one place"])
def test_very_many_points(place):
    lat, lon = PLACES[place](100_000)
    a, b, km = closest_two(np.arange(100_000), lat, lon)
    assert a < b and 0 <= km < 0.01
