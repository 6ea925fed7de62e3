"""Nearest incidents, hotspots and the clean incident table against brute force."""

import tempfile

import numpy as np
import pandas as pd
import pytest

from kestrel.functions.geo import vincenty_km
from kestrel.operators.hotspots import hotspots
from kestrel.operators.nearest import nearest
from kestrel.plans.incident_loads import clean_incidents, incident_hotspots, load_clean_incidents
from kestrel.plans.table_counts import district_counts_batch
from kestrel.schemas import INCIDENT_SCHEMA
from kestrel.sources.intermediate import Intermediates


def all_km(a, b):
    """Distances of all pairs of two lists of points."""
    lat, lon = (np.repeat(x, len(b)) for x in a.T)
    return vincenty_km(lat, lon, *np.tile(b.T, len(a))).reshape(len(a), len(b))


def scattered(rng, n):
    """Made-up points: in towns beside the antimeridian and at a pole, far out, and many at one place."""
    towns = np.array([[0.0, 179.999], [89.999, 10.0], [-45.0, -120.0], [10.0, 20.0]])
    points = towns[rng.integers(0, 4, n)] + rng.normal(0, 0.002, (n, 2))
    points[: n // 20] = rng.uniform([-90, -180], [90, 180], (n // 20, 2))
    points[-n // 10:] = points[-1]
    points[:, 0] = np.clip(points[:, 0], -90, 90)
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    return points


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    points, queries = scattered(rng, 1500), np.vstack([scattered(rng, 150), [[90.0, 0.0], [-90.0, 5.0], [0.0, 180.0], [0.0, -180.0]]])
    frame = spark.createDataFrame(pd.DataFrame({"point": rng.permutation(len(points)), "latitude": points[:, 0], "longitude": points[:, 1]}))
    ids = np.array([r.point for r in frame.collect()])
    got = nearest(spark.createDataFrame(pd.DataFrame(queries, columns=["latitude", "longitude"])), frame, Intermediates(spark, "test")).toPandas()
    km = all_km(got[["latitude", "longitude"]].to_numpy(), points)
    assert len(got) == len(np.unique(queries, axis=0))
    assert np.allclose(got["distance_km"], km.min(axis=1), atol=1e-9)
    for row, near in zip(got.itertuples(), km):
        assert row.point == ids[near <= near.min() + 1e-9].min()


@pytest.mark.parametrize("radius,least", [(0.1, 5), (0.3, 20)])
def test_hotspots_equal_brute_force(spark, radius, least):
    points = scattered(np.random.default_rng(2), 1200)
    near = all_km(points, points) <= radius
    dense = near.sum(axis=1) >= least
    label = np.where(dense, np.arange(len(points)), -1)
    while True:
        new = np.where(dense, np.where(near & dense[None, :] & dense[:, None], label[None, :], len(points)).min(axis=1), -1)
        if (new == label).all():
            break
        label = new
    got = hotspots(spark.createDataFrame(pd.DataFrame({"id": range(len(points)), "n": 1, "latitude": points[:, 0], "longitude": points[:, 1]})), radius, least).toPandas()
    assert set(got["hotspot_id"]) == set(label[dense]) and len(got) > 2
    for row in got.itertuples():
        members = points[label == row.hotspot_id]
        assert (row.incidents, row.places) == (len(members), len(np.unique(members, axis=0)))
        assert np.allclose([row.latitude, row.longitude], members.mean(axis=0))


def test_crowded_place_and_odd_rows(spark):
    rows = [(k, 1, 10.0, 20.0) for k in range(4000)] + [(4000, 1000, 10.0, 20.0)]
    rows += [(5000 + k, 1, 10.0 + k * 1e-6, 20.001) for k in range(500)] + [(None, 1, 10.0, 20.0), (9999, 1, None, 1.0)]
    got = hotspots(spark.createDataFrame(rows, "id long, n long, latitude double, longitude double"), 0.1, 50).collect()
    assert [(r.hotspot_id, r.incidents, r.places) for r in sorted(got)] == [(0, 5000, 1), (5000, 500, 500)]
    assert hotspots(spark.createDataFrame([], "id long, n long, latitude double, longitude double"), 0.1, 50).count() == 0
    with pytest.raises(ValueError):
        hotspots(spark.createDataFrame(rows, "id long, n long, latitude double, longitude double"), 5.0, 50)


def test_hotspots_of_the_incident_table(spark, sf001, odd):
    for folder in (sf001, odd):
        got = incident_hotspots(spark, folder).toPandas()
        assert got["hotspot_id"].is_unique and len(got) > 0


def test_clean_load(spark, odd):
    source = spark.read.parquet(f"{odd}/incidents.parquet")
    folder = tempfile.mkdtemp(prefix="clean-")
    first = load_clean_incidents(source, folder)
    rows = first.toPandas()
    assert rows["pdid"].is_unique and len(rows) == source.select("pdid").distinct().count()
    located = rows["latitude"].notna()
    assert rows.loc[located, "pddistrict"].notna().all() and not (rows["latitude"] == 0).any()
    known = rows[located & rows["district_from"].isna()]
    taken = rows[rows["district_from"].notna()]
    km = all_km(taken[["latitude", "longitude"]].to_numpy(), known[["latitude", "longitude"]].to_numpy())
    pdid, district = known["pdid"].to_numpy(), known["pddistrict"].to_numpy()
    for row, near in zip(taken.itertuples(), km):
        best = np.flatnonzero(near <= near.min() + 1e-9)
        best = best[pdid[best].argmin()]
        assert (row.district_from, row.pddistrict) == (pdid[best], district[best])
    again = clean_incidents(first)
    assert again.select(*INCIDENT_SCHEMA.names).exceptAll(first.select(*INCIDENT_SCHEMA.names)).count() == 0
    assert again.where("district_from is not null").count() == 0
    counts = {r["pddistrict"]: r[1] for r in district_counts_batch(spark, folder).collect()}
    assert counts == rows.groupby("pddistrict", dropna=False).size().rename(lambda d: None if d is None or d != d else d).to_dict()


def test_tidy_text(spark):
    # made up for the test
    rows = [(1, None, "  Vehicle \t Theft\n", " mon ", "north  end", None, "a  St", 1.0, 1.0, "(10.5, 20.25)"),
            (2, None, "", "Tues", " \t", None, "", None, None, "(0.0, 0)"), (3, None, "é", "SUNDAY", None, None, "x", None, None, "(10.5, 20.2500001)")]
    frame = spark.createDataFrame(rows, "pdid long, timestamp timestamp, category string, dayofweek string, pddistrict string, "
                                  "descript string, address string, longitude double, latitude double, location string")
    got = {r.pdid: r for r in clean_incidents(frame.selectExpr("*", "'x' as resolution", "1 as district_from")).collect()}
    assert (got[1].category, got[1].dayofweek, got[1].pddistrict, got[1].address) == ("VEHICLE THEFT", "Monday", "NORTH END", "A ST")
    assert (got[1].latitude, got[1].longitude) == (10.5, 20.25)
    assert got[2][2:] == (None, None, None, None, "x", None, None, None, None, None)
    assert (got[3].category, got[3].dayofweek, got[3].pddistrict, got[3].district_from) == ("é", "Sunday", "NORTH END", 1)
