from kestrel.plans import message_jobs as mj

from .compare import assert_same


def test_event_time(spark, sf001):
    assert_same(mj.message_event_time(spark, sf001), sf001, mj.MESSAGE_EVENT_TIME_SQL)


def test_parse_and_quarantine(spark, odd):
    assert_same(mj.parse_incident_messages(spark, odd), odd, mj.PARSE_MESSAGES_SQL)
    assert_same(mj.bad_message_quarantine(spark, odd), odd, mj.QUARANTINE_SQL)


def test_lateness(spark, sf001):
    assert_same(mj.message_lateness(spark, sf001), sf001, mj.MESSAGE_LATENESS_SQL)


def test_count_panes(spark, sf001):
    assert_same(mj.late_count_panes(spark, sf001), sf001, mj.LATE_COUNT_PANES_SQL)
    assert_same(mj.district_counts_10s_backfill(spark, sf001), sf001, mj.DISTRICT_PANES_10S_SQL)
    assert_same(mj.category_counts_10s_panes(spark, sf001), sf001, mj.CATEGORY_PANES_10S_SQL)
    assert_same(mj.district_counts_10s_accumulating_panes(spark, sf001), sf001, mj.ACCUMULATING_PANES_SQL)


def test_hourly_and_metrics(spark, odd):
    assert_same(mj.lateness_report_hourly(spark, odd), odd, mj.LATENESS_HOURLY_SQL)
    assert_same(mj.stream_batch_metrics(spark, odd), odd, mj.STREAM_BATCH_METRICS_SQL)


def test_reconciliation(spark, sf001):
    assert_same(mj.replay_slice_reconciliation(spark, sf001), sf001, mj.RECONCILIATION_SQL)


def test_running_max_blocks(spark):
    import random

    from kestrel.operators.lateness import running_max_before
    rnd = random.Random(3)
    # Made-up batches with gaps and missing values.
    rows = [(b, rnd.choice([None, rnd.randint(0, 1000)])) for b in sorted(rnd.sample(range(200), 60))]
    df = spark.createDataFrame(rows, "batch long, v long")
    got = {r.batch: r.m for r in running_max_before(df, "v", "m", block=7).collect()}
    best = None
    for b, v in rows:
        assert got[b] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_fanout_backfill(spark, sf001):
    assert_same(mj.incident_counts_10s_fanout_backfill(spark, sf001), sf001, mj.FANOUT_PANES_10S_SQL)


def test_repair_replaces_only_affected_windows(spark, sf001):
    import os
    import tempfile

    from pyspark.sql import functions as F

    from kestrel.sources.sinks import replace_windows
    root = tempfile.mkdtemp(prefix="repair-")
    table = f"{root}/counts"
    good = mj.district_counts_10s_backfill(spark, sf001)
    # A made-up damaged table: every value doubled, some windows missing.
    damaged = good.withColumn("value", F.col("value") * 2).where(F.minute("window_start") != 7)
    replace_windows(spark, table, damaged, ["pddistrict", "window_start"])
    days = sorted(os.listdir(table))
    before = {d: sorted(os.listdir(f"{table}/{d}")) for d in days if d.startswith("window_day=")}
    # Repair only the windows of the first hour of data.
    first_hour = good.where(F.hour("window_start") == 22)
    replace_windows(spark, table, first_hour, ["pddistrict", "window_start"])
    got = spark.read.parquet(table).drop("window_day")
    fixed = got.where(F.hour("window_start") == 22)
    assert fixed.exceptAll(first_hour).count() == 0 and first_hour.exceptAll(fixed).count() == 0
    others = got.where(F.hour("window_start") != 22)
    assert others.exceptAll(damaged.where(F.hour("window_start") != 22)).count() == 0
    after = {d: sorted(os.listdir(f"{table}/{d}")) for d in before}
    untouched = [d for d in before if before[d] == after[d]]
    assert untouched, "days without repaired windows keep their files"
