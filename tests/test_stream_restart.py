"""The pane stream over a log that arrives in two parts, stopped and restarted
from its checkpoints in between, gives exactly the backfill's panes."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from kestrel.plans import message_jobs as mj
from kestrel.sources.messages import message_stream
from kestrel.streaming.ingest import IngestPaths, mark_end_of_input, start_ingest
from kestrel.streaming.jobs import PaneSink, count_table_shape, run_panes
from kestrel.sources.sinks import read_epochs


def _write_parts(spark, folder, root, parts):
    us = spark.read.parquet(f"{folder}/incident_messages.parquet").withColumn("__us", F.unix_micros("received_at"))
    lo, hi = us.agg(F.min("__us"), F.max("__us")).first()
    step = (hi - lo) // parts + 1
    out = []
    for i in range(parts):
        d = f"{root}/staging/p{i}"
        us.where((F.col("__us") >= lo + i * step) & (F.col("__us") < lo + (i + 1) * step)).drop("__us") \
            .coalesce(1).write.parquet(d)
        out.append([f"{d}/{f}" for f in sorted(os.listdir(d)) if f.endswith(".parquet")][0])
    return out


def test_restart_equals_backfill(spark, sf001):
    root = tempfile.mkdtemp(prefix="restart-")
    files = _write_parts(spark, sf001, root, 6)
    src = f"{root}/log"
    os.makedirs(src)
    paths = IngestPaths(f"{root}/ingest")
    out = f"{root}/panes"
    sink = PaneSink(out, count_table_shape("pddistrict", 10), log=False)
    args = dict(key="pddistrict", window_seconds=10, lateness_seconds=86400, reducer="count", every=1)
    for n, part in enumerate((files[:3], files[3:])):
        for i, f in enumerate(part):
            os.link(f, f"{src}/{os.path.basename(os.path.dirname(f))}-{i}.parquet")
            time.sleep(0.05)
        start_ingest(spark, message_stream(spark, src, 1), paths).awaitTermination(600)
        if n == 1:
            mark_end_of_input(spark, paths)
        run_panes(spark, paths, out, sink, **args)
    got = read_epochs(spark, f"{out}/panes")
    want = mj.district_counts_10s_backfill(spark, sf001).select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
