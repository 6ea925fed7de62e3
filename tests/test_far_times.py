"""Messages with times at the ends of the range neither stop a job nor get lost; all messages are made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from kestrel.plans import message_jobs
from kestrel.schemas import ENVELOPE_SCHEMA
from kestrel.streaming import jobs

FIRST = dt.datetime(2024, 5, 6, 22)

TIMES = ["1715032800000", "1715032801000", "0001-01-01T00:00:00Z", "1715032811000", "7289654400000", "1715032812000", "9223372036850000",
         "9223372036854770", "9223372036854770", "9223372036854775", "9999-12-31T23:59:59.999999Z", "1715032813000"]


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("far-times"))
    rows = []
    for i, time in enumerate(TIMES):
        at = FIRST + dt.timedelta(seconds=4 * i)
        attributes = [(name, time) for name in ("timestamp", "ts", "Text.timestamp")]
        payload = {"pdid": i, "pddistrict": "NORTH", "category": "FRAUD", "location": f"(37.{i}, -122.4)"}
        rows.append((str(i), at, at, 1, attributes, json.dumps(payload)))
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{folder}/incident_messages.parquet")
    return folder


@pytest.mark.parametrize("stream,batch", [
    (jobs.district_counts_10s_stream, message_jobs.district_counts_10s_backfill),
    (jobs.category_counts_10s_stream, message_jobs.category_counts_10s_panes),
    (jobs.district_counts_60s_stream, message_jobs.district_counts_60s_delay_panes),
    (jobs.stream_batch_metrics_stream, message_jobs.stream_batch_metrics),
])
def test_stream_equals_backfill(spark, log, stream, batch):
    got = stream(spark, log)
    want = batch(spark, log).select(*got.columns)
    assert got.count() > 0
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_every_taken_message_is_counted(spark, log):
    taken = message_jobs.message_lateness(spark, log).where("timing <> 'dropped'").count()
    assert jobs.district_counts_10s_stream(spark, log).agg(F.sum("value")).first()[0] == taken
    assert jobs.district_counts_daily_stream(spark, log).agg(F.sum("count")).first()[0] >= taken - 1
