"""Times and payloads at the edge of what is accepted; all values are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from kestrel.functions.payload import decode_payload
from kestrel.functions.timefn import parse_event_time
from kestrel.streaming.panes import pane_input


def test_event_times(spark):
    first = dt.datetime(2024, 5, 6, 22)
    cases = {
        "1715032800000": first, "00000000001715032800000": first, "2024-05-06T22:00:00z": first, "2024-05-06t22:00:00Z": first,
        "2024-05-06 22:00:00+00:00": first, "9300000000000000": None, "99999999999999999": None, "2024-05-06T22:00:00Z\n": None,
        "1715032800000\n": None, "2024-05-06T22:00:00": None, "": None, None: None}
    rows = spark.createDataFrame([(v,) for v in cases], "v string").select(parse_event_time("v").alias("t"))
    zone = [r.t.astimezone(dt.timezone.utc).replace(tzinfo=None) if r.t else None for r in rows.collect()]
    assert zone == list(cases.values())


def test_json_objects(spark):
    cases = {'{"a":1}': True, "{}": True, ' {"a": [1, 2]} ': True, '{"a":1} xyz': False, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False,
             '{"a":1},"end"': False, "{'pddistrict':'X'}": False, "[1]": False, "1": False, "null": False, "": False, None: False,
             '{"pdid":1,"pdid":2}': True, '{"a":1},"end",null': False, '{"a":1}] 5': False, '{"a":1},{"end of payload":"1"}] x': False, '{"a":{"b":[1,': False}
    rows = spark.createDataFrame([(v,) for v in cases], "v string").select(decode_payload("v").isNotNull().alias("ok"))
    assert [r.ok for r in rows.collect()] == list(cases.values())


def test_numbers_in_payloads(spark):
    cases = [('{"pdid":"12","latitude":"1.5"}', 12, 1.5), ('{"pdid":1.0,"latitude":1e1}', 1, 10.0), ('{"pdid":1e3,"latitude":"NaN"}', 1000, None),
             ('{"pdid":1.5,"latitude":"Infinity"}', None, None), ('{"pdid":9007199254740993,"latitude":"1.5d"}', 9007199254740993, None)]
    rows = spark.createDataFrame([(c[0],) for c in cases], "v string").select(decode_payload("v").alias("p")).select("p.pdid", "p.latitude")
    assert [tuple(r) for r in rows.collect()] == [c[1:] for c in cases]


def test_sampled_times_keep_microseconds(spark):
    columns = ("message_id string, received_at timestamp, event_ts timestamp, batch long, wm_us long, pddistrict string")
    at = dt.datetime(2024, 5, 6, 22, 0, 0, 123456)
    row = pane_input(spark.createDataFrame([("1", at, at, 1, None, "X")], columns), "pddistrict", 60, "sample", item_fields=["event_ts"])
    assert row.select(F.get_json_object("item", "$.event_ts")).first()[0].endswith("123456")
