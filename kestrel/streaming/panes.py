"""Panes of keyed event-time windows on the record stream.

A pane is one firing of one key and window.  Pane 0 holds the on-time
records and fires once the stream watermark reaches the window end; late
records (watermark past the end, but by less than the allowed lateness) fire
again, either after every ``n`` of them or ``delay`` seconds after the first
record of a late pane; a part-filled pane fires when the window expires.
Records whose batch watermark is past the end plus the lateness are dropped.

The per-(key, window) bookkeeping runs in ``applyInPandasWithState``.  The
stream's event-time column for Spark is each record's *batch watermark*
(``wm_us``), which never decreases, so Spark's own watermark trails the
latest batch watermark by a millisecond and no record is discarded by Spark; event-time timeouts on
it fire pane 0 at the window end and expire the state after the lateness.
The reducers are small: a count, a bottom-k sample, or the pane's points for
the nearest pair.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from kestrel.functions.geo import location_latitude, location_longitude
from kestrel.functions.timefn import LAST_MICROS, MICROS, window_start_micros
from kestrel.operators.sampling import id_priority
from kestrel.operators.sweep import closest_two

OUTPUT_SCHEMA = ("k string, ws_us long, pane_index int, timing string, n long, seen long, items string, "
                 "pdid_a long, pdid_b long, min_distance double")
# Open windows of one key and bucket, as JSON: window start -> pane bookkeeping.
STATE_SCHEMA = "windows string"
# Windows are grouped into buckets of this many seconds of window start, so
# one state-function call serves many small windows of a key.
BUCKET_SECONDS = 600

# Spark's watermark is the latest batch watermark minus this lag, so records of
# a batch that spans two micro-batches are never behind Spark's watermark.
WATERMARK_LAG_MS = 1
# Stands for the missing watermark of the first batch; lower than any time.
NO_WATERMARK = -2**62
# Spark's watermark goes no further (year 2255), since pandas has no times after 2262, until the end-of-input
# marker takes it one second on.  Windows beyond fire when a record of theirs shows that they ended, or at the end.
FAR_MICROS = 9_000_000_000_000_000


def _clean(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sorted_rows(pdfs, fields: list[str]) -> list[dict]:
    """The call's rows as dicts, in (batch, received_at, message_id) order.

    Groups are small (one key and window), so plain lists beat pandas here.
    """
    rows = []
    for pdf in pdfs:
        if not len(pdf):
            continue
        cols = [pdf[f].tolist() for f in fields]
        for vals in zip(*cols):
            rows.append({f: _clean(v) for f, v in zip(fields, vals)})
    if len(rows) > 1:
        rows.sort(key=lambda r: (r["batch"], r["r_us"], r["message_id"]))
    return rows


def _best_pair(points: list) -> tuple:
    """Nearest two incidents among (pdid, lat, lon); ties go to the least ids."""
    by_id = {}
    for pid, lat, lon in points:
        if pid is not None and lat is not None and lon is not None:
            by_id.setdefault(pid, (lat, lon))
    ids = np.array(list(by_id), dtype=np.int64)
    return closest_two(ids, *np.array(list(by_id.values()), dtype=float).reshape(-1, 2).T)


class PaneFunction:
    """The state function: ``reducer`` is 'count', 'sample' or 'pair'."""

    def __init__(self, window_seconds: int, lateness_seconds: int, reducer: str, every: int | None = None,
                 delay_seconds: int | None = None, k: int = 3):
        self.size = window_seconds * MICROS
        self.lateness = lateness_seconds * MICROS
        self.reducer = reducer
        self.every = every
        self.delay = None if delay_seconds is None else delay_seconds * MICROS
        self.k = k
        self.fields = ["message_id", "ws_us", "r_us", "batch", "wm_us"] + {
            "count": [], "pair": ["pdid", "lat", "lon"], "sample": ["prio", "item"]}[reducer]

    # -- reducer helpers ---------------------------------------------------
    def _empty(self):
        return [] if self.reducer != "count" else 0

    def _add(self, acc, row):
        if self.reducer == "count":
            return acc + 1
        if self.reducer == "pair":
            acc.append([row["pdid"], row["lat"], row["lon"]])
            return acc
        acc.append([row["prio"], row["item"]])
        acc.sort(key=lambda x: x[0])
        return acc[: self.k]

    def _ends(self, ws: int) -> tuple[int, int]:
        """Watermarks at which a window ends and at which it takes no more late records."""
        end = min(ws + self.size, LAST_MICROS)
        return end, min(end + self.lateness, LAST_MICROS)

    def _new_window(self):
        return [False, self._empty(), 0, 0, None, self._empty(), [], 0]

    def _window(self, k, ws, st, rows, watermark, out):
        """Advance one window's panes over its rows; returns (state or None when expired, watermark)."""
        pane0_done, pane0, late_rank, open_pane, open_since, open_acc, window_acc, seen = st
        end, closes = self._ends(ws)

        def emit(index, acc, rows_in_pane):
            rec = {"k": k, "ws_us": ws, "pane_index": index, "timing": "on_time" if index == 0 else "late",
                   "n": rows_in_pane, "seen": seen, "items": None, "pdid_a": None, "pdid_b": None,
                   "min_distance": None}
            if self.reducer == "sample":
                rec["items"] = "[" + ",".join(x[1] for x in window_acc) + "]"
            elif self.reducer == "pair":
                rec["pdid_a"], rec["pdid_b"], rec["min_distance"] = _best_pair(acc)
            out.append(rec)

        for row in rows:
            w = row["wm_us"]
            watermark = w if watermark is None else max(watermark, w)
            if w < end:
                pane0 = self._add(pane0, row)
                seen += 1
                if self.reducer == "sample":
                    window_acc = self._add(window_acc, row)
                continue
            if w >= closes:
                continue
            if not pane0_done:
                if seen > 0:
                    emit(0, pane0, seen)
                pane0_done, pane0 = True, self._empty()
            seen += 1
            if self.reducer == "sample":
                window_acc = self._add(window_acc, row)
            if self.every is not None:
                late_rank += 1
                open_acc = self._add(open_acc, row) if self.reducer != "sample" else open_acc
                open_pane = (late_rank + self.every - 1) // self.every
                if late_rank % self.every == 0:
                    emit(open_pane, open_acc, self.every)
                    open_acc = self._empty()
            else:
                r = int(row["r_us"])
                if open_pane == 0 or open_since is None or r - open_since >= self.delay:
                    if open_pane > 0 and late_rank > 0:
                        emit(open_pane, open_acc, late_rank)
                    open_pane += 1
                    open_since = r
                    open_acc, late_rank = self._empty(), 0
                open_acc = self._add(open_acc, row)
                late_rank += 1

        if watermark is not None and watermark >= end and not pane0_done:
            if seen > 0:
                emit(0, pane0, seen)
            pane0_done, pane0 = True, self._empty()
        if watermark is not None and watermark >= closes:
            pending = (late_rank % self.every) if self.every is not None else late_rank
            if pending > 0 and (self.every is not None or open_pane > 0):
                emit(open_pane, open_acc, pending)
            return None
        return [pane0_done, pane0, late_rank, open_pane, open_since, open_acc, window_acc, seen]

    def _deadline(self, ws, st) -> int:
        """Spark-watermark timestamp (ms) at which this window needs attention next."""
        end, closes = self._ends(ws)
        target = min(closes if st[0] else end, FAR_MICROS + MICROS)
        # Spark's watermark trails the batch watermark by the lag; a timeout
        # fires once Spark's watermark passes it, i.e. once W reaches the target.
        return target // 1000 - WATERMARK_LAG_MS - 1

    def __call__(self, key, pdfs, state):
        k, bucket = key[0], key[1]
        rows = [] if state.hasTimedOut else _sorted_rows(pdfs, self.fields)
        if bucket is None or bucket != bucket:  # the end-of-input marker belongs to no window
            return
        windows = {int(w): st for w, st in json.loads(state.get[0]).items()} if state.exists else {}
        by_window: dict[int, list] = {}
        for row in rows:
            by_window.setdefault(int(row["ws_us"]), []).append(row)
        spark_wm = state.getCurrentWatermarkMs()
        base_wm = (spark_wm + WATERMARK_LAG_MS) * 1000 if spark_wm > 0 else None
        if base_wm is not None and base_wm > FAR_MICROS:
            base_wm = LAST_MICROS
        # The batch watermark reached in this call: the latest of its rows'.
        call_wm = base_wm
        for row in rows:
            call_wm = row["wm_us"] if call_wm is None else max(call_wm, row["wm_us"])
        out: list = []
        for ws in sorted(set(windows) | set(by_window)):
            st = windows.get(ws) or self._new_window()
            new = self._window(k, ws, st, by_window.get(ws, []), base_wm, out)
            if new is not None and call_wm is not None:
                new = self._window(k, ws, new, [], call_wm, out)
            if new is None:
                windows.pop(ws, None)
            else:
                windows[ws] = new
        if windows:
            state.update((json.dumps(windows),))
            deadline = min(self._deadline(ws, st) for ws, st in windows.items())
            state.setTimeoutTimestamp(int(max(deadline, spark_wm, 1)))
        elif state.exists:
            state.remove()
        if out:
            yield pd.DataFrame(out)


def _exact(records: DataFrame, name: str) -> Column:
    """A column as JSON keeps it whole: times as microseconds, which JSON text would cut to milliseconds."""
    return (F.unix_micros(name) if records.schema[name].dataType.typeName() == "timestamp" else F.col(name)).alias(name)


def pane_input(records: DataFrame, key: str, window_seconds: int, reducer: str, seed: int = 0,
               item_fields: list[str] | None = None) -> DataFrame:
    """Project the record stream to what the state function needs, on the JVM side."""
    ws = window_start_micros("event_ts", window_seconds)
    bucket = F.floor(ws / F.lit(max(BUCKET_SECONDS, window_seconds) * MICROS))
    # no nulls in whole numbers: pandas would make them floats, which round far times
    cols = [F.col(key).alias("k"), F.coalesce(ws, F.lit(0)).alias("ws_us"), bucket.cast("long").alias("bucket"),
            "message_id", F.unix_micros("received_at").alias("r_us"), "batch", F.coalesce("wm_us", F.lit(NO_WATERMARK)).alias("wm_us"),
            F.timestamp_micros(F.when(F.col("wm_us") == LAST_MICROS, FAR_MICROS + MICROS).otherwise(F.greatest(
                F.least(F.coalesce("wm_us", F.lit(0)), F.lit(FAR_MICROS)), F.lit(WATERMARK_LAG_MS * 1000)))).alias("wm_ts")]
    if reducer == "pair":
        cols += ["pdid", location_latitude("location").alias("lat"), location_longitude("location").alias("lon")]
    if reducer == "sample":
        cols += [id_priority(seed, "message_id").alias("prio"),
                 F.to_json(F.struct(*[_exact(records, c) for c in item_fields])).alias("item")]
    return records.select(*cols)


def panes(records: DataFrame, key: str, window_seconds: int, lateness_seconds: int, reducer: str = "count",
          every: int | None = None, delay_seconds: int | None = None, k: int = 3, seed: int = 0,
          item_fields: list[str] | None = None) -> DataFrame:
    """The pane stream of a record stream (see module doc)."""
    fn = PaneFunction(window_seconds, lateness_seconds, reducer, every, delay_seconds, k)
    src = pane_input(records, key, window_seconds, reducer, seed, item_fields)
    return (src.withWatermark("wm_ts", f"{WATERMARK_LAG_MS} milliseconds")
            .groupBy("k", "bucket")
            .applyInPandasWithState(fn, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout))
