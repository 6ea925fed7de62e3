from pyspark.sql import functions as F

from kestrel.plans import custom_jobs as cj
from kestrel.plans.message_jobs import count_pane_rows

from .compare import assert_same


def test_map_rows(spark, sf0001):
    out = cj.user_map_rows(spark, sf0001)
    inc = spark.read.parquet(f"{sf0001}/incidents.parquet")
    assert out.count() == inc.count()
    assert out.where(F.col("value") != 1).count() == 0


def test_windowed_map(spark, sf0001):
    out = cj.user_windowed_map(spark, sf0001)
    panes = count_pane_rows(spark, sf0001, "pddistrict", 1).where("pddistrict is not null")
    assert out.count() == 10 * panes.count()
    back = out.groupBy("pddistrict", (F.expr("final_at + interval 1 microsecond")).alias("window_end")).agg(F.round(F.sum("share"), 6).alias("value"))
    assert back.exceptAll(panes.groupBy("pddistrict", "window_end").agg(F.sum("value").alias("value"))).count() == 0


def test_combine_per_key(spark, odd):
    assert_same(cj.user_combine_per_key(spark, odd), odd, cj.MEAN_LATITUDE_SQL)


def test_combine_per_key_stream(spark, sf001):
    got = cj.user_combine_per_key_stream(spark, sf001)
    # Over the ok records of the log: the stream keeps every record within 24 h lateness.
    from kestrel.plans import message_jobs as mj
    recs = mj.classified_records(spark, sf001, "pddistrict", "timestamp", 60, 86400).where("timing != 'dropped'")
    from kestrel.functions.timefn import window_start
    want = recs.groupBy("pddistrict", window_start("event_ts", 60).alias("window_start")).agg(
        F.avg("latitude").alias("mean_latitude"))
    g = {(r.pddistrict, r.window_start): r.mean_latitude for r in got.collect()}
    w = {(r.pddistrict, r.window_start): r.mean_latitude for r in want.collect()}
    assert set(g) == set(w)
    for k, v in w.items():
        assert (v is None and g[k] is None) or abs(v - g[k]) < 1e-9
