"""Panes of one key and window worked out by hand: 10 s windows, 3 s watermark
delay, 30 s allowed lateness, one batch of arrivals every 5 s."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from kestrel.operators.lateness import accumulate_pane_counts, classify, count_panes, pane_counts
from kestrel.operators.messages import decode_messages, ok_records
from kestrel.streaming.ingest import IngestPaths, mark_end_of_input, start_ingest
from kestrel.sources.messages import message_stream
from kestrel.streaming.panes import panes

T0 = 1715032800  # a multiple of 10 s
# (batch, id, event second after T0); made-up arrivals for one district.
ARRIVALS = [(0, 1, 1), (0, 2, 5), (1, 3, 14), (2, 4, 15), (3, 5, 2), (4, 6, 38), (5, 7, 39), (6, 8, 3),
            (7, 9, 50), (8, 10, 4), (9, 11, 6)]


def _log(spark):
    rows = []
    for batch, mid, sec in ARRIVALS:
        recv = dt.datetime.fromtimestamp(T0 + 5 * batch + 1, tz=dt.timezone.utc)
        payload = json.dumps({"pddistrict": "K", "pdid": mid, "location": "(45.0, -93.0)"})
        attrs = [("timestamp", str((T0 + sec) * 1000))]
        rows.append((str(mid), recv, recv, 1, attrs, payload))
    return spark.createDataFrame(rows, "message_id string, publish_time timestamp, received_at timestamp, "
                                       "delivery_attempt int, attributes array<struct<name:string,value:string>>, "
                                       "payload string")


def _first_window(counts):
    rows = counts.where(F.col("window_start") == F.lit(dt.datetime.fromtimestamp(T0, tz=dt.timezone.utc)
                                                       .replace(tzinfo=None)))
    return [r.n for r in rows.orderBy("pane_index").collect()]


def test_timing_classes(spark):
    c = classify(ok_records(decode_messages(_log(spark))), "pddistrict", 10, 30).collect()
    timing = {int(r.message_id): r.timing for r in c}
    assert timing[5] == "late" and timing[8] == "late"
    assert timing[10] == "dropped" and timing[11] == "dropped"
    assert all(timing[i] == "on_time" for i in (1, 2, 3, 4, 6, 7, 9))
    wm = {int(r.message_id): r.wm_us for r in c}
    assert wm[1] is None and wm[3] == 2_000_000 + T0 * 1_000_000 and wm[10] == 47_000_000 + T0 * 1_000_000


def test_batch_panes(spark):
    c = classify(ok_records(decode_messages(_log(spark))), "pddistrict", 10, 30)
    every_row = pane_counts(count_panes(c, "pddistrict", 1), "pddistrict")
    assert _first_window(every_row) == [2, 1, 1]
    assert _first_window(accumulate_pane_counts(every_row, "pddistrict")) == [2, 3, 4]
    every_five = pane_counts(count_panes(c, "pddistrict", 5), "pddistrict")
    assert _first_window(every_five) == [2, 2]
    assert _first_window(accumulate_pane_counts(every_five, "pddistrict")) == [2, 4]


def test_stream_panes(spark):
    root = tempfile.mkdtemp(prefix="panes-")
    _log(spark).coalesce(1).write.parquet(f"{root}/log")
    paths = IngestPaths(f"{root}/ingest")
    start_ingest(spark, message_stream(spark, f"{root}/log"), paths).awaitTermination(300)
    mark_end_of_input(spark, paths)
    from kestrel.streaming.jobs import RECORD_SCHEMA
    for every, want, acc in ((1, [2, 1, 1], [2, 3, 4]), (5, [2, 2], [2, 4])):
        got = []
        stream = panes(spark.readStream.schema(RECORD_SCHEMA).parquet(paths.records), key="pddistrict",
                       window_seconds=10, lateness_seconds=30, reducer="count", every=every)
        q = (stream.writeStream.foreachBatch(lambda df, e: got.extend(df.collect()))
             .option("checkpointLocation", f"{root}/ck{every}").trigger(availableNow=True).start())
        q.awaitTermination(300)
        first = sorted((r.pane_index, r.n, r.seen) for r in got if r.ws_us == T0 * 1_000_000)
        assert [n for _, n, _ in first] == want
        assert [s for _, _, s in first] == acc
