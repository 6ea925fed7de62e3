from pyspark.sql import functions as F

from kestrel.plans import message_jobs as mj
from kestrel.streaming import jobs


def same(a, b):
    assert a.count() == b.count(), (a.count(), b.count())
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_district_stream_equals_backfill(spark, sf001):
    s = jobs.district_counts_10s_stream(spark, sf001)
    cols = ["pddistrict", "value", "window_start", "window_end", "watermark", "late", "pane_index", "timing"]
    same(s.select(*cols), mj.district_counts_10s_backfill(spark, sf001).select(*cols))


def test_category_stream(spark, sf001):
    s = jobs.category_counts_10s_stream(spark, sf001)
    same(s, mj.category_counts_10s_panes(spark, sf001).select(*s.columns))


def test_accumulating_stream(spark, sf001):
    s = jobs.district_counts_10s_accumulating(spark, sf001)
    same(s, mj.district_counts_10s_accumulating_panes(spark, sf001).select(*s.columns))


def test_delay_stream(spark, sf001):
    s = jobs.district_counts_60s_stream(spark, sf001)
    same(s, mj.district_counts_60s_delay_panes(spark, sf001).select(*s.columns))


def test_totals_and_running(spark, sf001):
    from .compare import assert_same
    assert_same(jobs.district_window_totals_merge(spark, sf001), sf001, mj.WINDOW_TOTALS_SQL)
    assert_same(jobs.district_running_counts_stream(spark, sf001), sf001, mj.RUNNING_COUNTS_SQL)


def test_sample_and_pair_streams(spark, sf0001):
    s = jobs.district_sample_60s_stream(spark, sf0001).orderBy("pddistrict", "window_start", "pane_index").collect()
    assert s
    by_window = {}
    for r in s:
        assert len(r.items) == min(3, r.seen)
        prev = by_window.get((r.pddistrict, r.window_start))
        if prev is not None:
            assert r.pane_index > prev[0] and r.seen > prev[1]
        by_window[(r.pddistrict, r.window_start)] = (r.pane_index, r.seen)
    p = jobs.district_closest_pair_10s_stream(spark, sf0001)
    assert p.where(F.col("pdid_a") >= F.col("pdid_b")).count() == 0
    assert p.count() > 0


def test_fanout_stream_totals(spark, sf0001):
    f = jobs.incident_counts_10s_fanout_stream(spark, sf0001)
    t = f.groupBy("key_kind", "window_start").agg(F.sum("value").alias("v"))
    d = t.where("key_kind = 'pddistrict'").select("window_start", "v")
    c = t.where("key_kind = 'category'").select("window_start", "v")
    same(d, c)


def test_fanout_stream_equals_backfill(spark, sf001):
    s = jobs.incident_counts_10s_fanout_stream(spark, sf001)
    same(s, mj.incident_counts_10s_fanout_backfill(spark, sf001).select(*s.columns))
