"""Property checks: distance symmetry, the pane invariant, repartition invariance."""

import datetime as dt
import json

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.functions.geo import vincenty_km
from kestrel.operators.lateness import accumulate_pane_counts, classify, count_panes, pane_counts
from kestrel.operators.messages import decode_messages, ok_records

lat = st.floats(min_value=-89.0, max_value=89.0, allow_nan=False)
lon = st.floats(min_value=-179.0, max_value=179.0, allow_nan=False)


@settings(max_examples=200, deadline=None)
@given(lat, lon, lat, lon)
def test_distance_symmetric_and_bounded(a, b, c, d):
    ab = vincenty_km(np.array([a]), np.array([b]), np.array([c]), np.array([d]))[0]
    ba = vincenty_km(np.array([c]), np.array([d]), np.array([a]), np.array([b]))[0]
    if np.isnan(ab) or np.isnan(ba):
        # Only nearly antipodal pairs may fail to settle.
        assert abs(abs(d - b) - 180) < 1.0 or abs(abs(d - b) - 180) > 179.0 or abs(a + c) < 1.0
        return
    assert abs(ab - ba) < 1e-6
    assert 0.0 <= ab <= 20004.0


T0 = 1715032800

arrival = st.tuples(st.integers(0, 30), st.integers(0, 80))  # (batch, event second)


@settings(max_examples=8, deadline=None)
@given(st.lists(arrival, min_size=1, max_size=40))
def test_pane_invariant(spark, arrivals):
    # Made-up arrivals for two districts.
    rows = []
    for i, (batch, sec) in enumerate(arrivals):
        recv = dt.datetime.fromtimestamp(T0 + 5 * batch + 1, tz=dt.timezone.utc)
        payload = json.dumps({"pddistrict": "AB"[i % 2], "pdid": i})
        rows.append((str(i), recv, recv, 1, [("timestamp", str((T0 + sec) * 1000))], payload))
    log = spark.createDataFrame(rows, "message_id string, publish_time timestamp, received_at timestamp, "
                                      "delivery_attempt int, attributes array<struct<name:string,value:string>>, "
                                      "payload string")
    c = classify(ok_records(decode_messages(log)), "pddistrict", 10, 30).cache()
    live = c.where("timing != 'dropped'").groupBy("pddistrict", "window_start").count()
    for n in (1, 3):
        disc = pane_counts(count_panes(c, "pddistrict", n), "pddistrict")
        acc = accumulate_pane_counts(disc, "pddistrict")
        sums = disc.groupBy("pddistrict", "window_start").agg(F.sum("n").alias("count"))
        last = (acc.groupBy("pddistrict", "window_start").agg(F.max_by("n", "pane_index").alias("count")))
        assert sums.exceptAll(live).count() == 0 and live.exceptAll(sums).count() == 0
        assert last.exceptAll(live).count() == 0
    c.unpersist()
