import json
import tempfile

from pyspark.sql import functions as F

from kestrel.operators.messages import decode_envelopes
from kestrel.plans import replay_jobs as rj

from .compare import assert_same


def test_encode_round_trip(spark, odd):
    msgs = rj.encode_incident_messages(spark, odd)
    inc = spark.read.parquet(f"{odd}/incidents.parquet")
    assert msgs.count() == inc.count()
    env = msgs.select(F.col("pdid").cast("string").alias("message_id"),
                      F.current_timestamp().alias("received_at"), "attributes", "payload")
    dec = decode_envelopes(env)
    cols = ["pdid", "pddistrict", "category", "dayofweek", "descript", "resolution", "address", "latitude",
            "longitude", "location"]
    back = dec.select(*cols, F.col("event_ts").alias("timestamp"))
    assert back.exceptAll(inc.select(*cols, "timestamp")).count() == 0
    assert inc.select(*cols, "timestamp").exceptAll(back).count() == 0
    one = msgs.first()
    assert set(json.loads(one.payload)) <= set(cols)
    assert one.attributes[0].name == "timestamp" and one.attributes[0].value.isdigit()


def test_extract_slice(spark, sf001):
    assert_same(rj.extract_incident_slice(spark, sf001), sf001, rj.EXTRACT_SLICE_SQL)
    some = rj.extract_incident_slice(spark, sf001, predicate="pddistrict = 'HARBOR'", hi=1715040000, lo=1715032800)
    assert some.where(F.col("pddistrict") != "HARBOR").count() == 0


def test_replay_resumes(spark, sf001):
    inc = spark.read.parquet(f"{sf001}/incidents.parquet")
    root = tempfile.mkdtemp(prefix="replay-")
    cursor, out = f"{root}/cursor", f"{root}/out"
    first = rj.run_replay(spark, inc.where("timestamp < timestamp'2024-05-07 00:00:00'"), cursor, out, 1)
    second = rj.run_replay(spark, inc, cursor, out, 2)
    assert second["lower_watermark"] == first["upper_watermark"]
    got = spark.read.parquet(out)
    assert got.count() == inc.where(F.unix_timestamp("timestamp") >= first["lower_watermark"]).count()
    assert spark.read.parquet(cursor).count() == 2
