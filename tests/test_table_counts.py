from kestrel.plans import table_counts as tc

from .compare import assert_same


def test_district_counts(spark, sf001):
    assert_same(tc.district_counts_batch(spark, sf001), sf001, tc.DISTRICT_COUNTS_SQL)


def test_dayofweek_and_category(spark, sf001):
    assert_same(tc.dayofweek_counts_batch(spark, sf001), sf001, tc.DAYOFWEEK_COUNTS_SQL)
    assert_same(tc.category_counts_batch(spark, sf001), sf001, tc.CATEGORY_COUNTS_SQL)


def test_fanout(spark, odd):
    assert_same(tc.incident_counts_fanout_batch(spark, odd), odd, tc.FANOUT_COUNTS_SQL)


def test_windowed(spark, odd):
    assert_same(tc.district_counts_10s_batch(spark, odd), odd, tc.DISTRICT_COUNTS_10S_SQL)
    assert_same(tc.category_counts_10s_batch(spark, odd), odd, tc.CATEGORY_COUNTS_10S_SQL)
    assert_same(tc.district_counts_60s_batch(spark, odd), odd, tc.DISTRICT_COUNTS_60S_SQL)
    assert_same(tc.district_counts_daily_batch(spark, odd), odd, tc.DISTRICT_DAILY_COUNTS_SQL)
    assert_same(tc.incident_window_assignment(spark, odd), odd, tc.WINDOW_ASSIGNMENT_SQL)


def test_by_time_sorted(spark, sf001):
    df = tc.incidents_by_time(spark, sf001)
    ts = [r[0] for r in df.select("timestamp").collect()]
    assert ts == sorted(ts)
    assert_same(df, sf001, tc.INCIDENTS_BY_TIME_SQL)


def test_window_end_belongs_to_next(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from kestrel.functions.timefn import window_bounds
    t = dt.datetime(2024, 5, 6, 22, 0, 10, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(t,)], "ts timestamp").select(*window_bounds("ts", 10))
    row = df.collect()[0]
    assert row.window_start == dt.datetime(2024, 5, 6, 22, 0, 10)
    assert row.window_end == dt.datetime(2024, 5, 6, 22, 0, 20)
    assert F is not None


def test_quality(spark, odd):
    from kestrel.plans import quality
    assert_same(quality.incident_table_quality(spark, odd), odd, quality.QUALITY_SQL)
