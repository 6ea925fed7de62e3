"""User extension points: one-to-one maps, windowed generators, mergeable aggregates.

These are the slow path by design -- the user's Python runs inside tasks --
so every one is Arrow-batched (``mapInPandas`` / ``applyInPandas``) and the
rows are partitioned and shuffled by Spark.

- ``map_rows``: a function of one record (a dict) returning one record.
- ``map_windowed_rows``: a generator that sees a row, its window bounds and
  the row's timestamp (the window's last instant) and yields any number of
  records.
- ``combine_per_key``: a mergeable aggregate given as ``create()``,
  ``add(acc, row)``, ``merge(accs)`` and ``extract(acc)``.  Partial
  accumulators are built per task before the shuffle (map-side combine), so
  a hot key ships one accumulator per task, then merged per key and window.
"""

from __future__ import annotations

import datetime as dt
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def _records(pdf: pd.DataFrame) -> list[dict]:
    return pdf.to_dict("records")


def map_rows(df: DataFrame, fn: Callable[[dict], dict], schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to every row; it returns one dict per row with the schema's fields."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame([fn(r) for r in _records(pdf)])
    return df.mapInPandas(run, schema)


@dataclass(frozen=True)
class WindowInfo:
    start: dt.datetime
    end: dt.datetime


def map_windowed_rows(df: DataFrame, fn: Callable[[dict, WindowInfo, dt.datetime], Iterable[dict]],
                      schema: T.StructType | str, start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Apply a generator to every windowed row; its timestamp is the window end minus 1 microsecond."""
    columns = [f.name for f in _schema(schema).fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for r in _records(pdf):
                w = WindowInfo(pd.Timestamp(r[start]).to_pydatetime(), pd.Timestamp(r[end]).to_pydatetime())
                out.extend(fn(r, w, w.end - dt.timedelta(microseconds=1)))
            yield pd.DataFrame(out, columns=columns)
    return df.mapInPandas(run, schema)


def _schema(schema) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T._parse_datatype_string(schema)


class CombineFn:
    """A mergeable aggregate; subclass and override the four methods."""

    def create(self):
        raise NotImplementedError

    def add(self, acc, row: dict):
        raise NotImplementedError

    def merge(self, accs: list):
        raise NotImplementedError

    def extract(self, acc):
        raise NotImplementedError


def combine_per_key(df: DataFrame, keys: list[str], combine: CombineFn, value_type: str) -> DataFrame:
    """Run ``combine`` per group of ``keys``: keys plus ``value`` of ``value_type``."""
    key_schema = T.StructType([df.schema[k] for k in keys])
    partial_schema = T.StructType(list(key_schema.fields) + [T.StructField("__acc", T.BinaryType())])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for pdf in batches:
            for r in _records(pdf):
                kv = tuple(None if (isinstance(r[k], float) and pd.isna(r[k])) else r[k] for k in keys)
                accs[kv] = combine.add(accs[kv] if kv in accs else combine.create(), r)
        if accs:
            rows = [list(kv) + [pickle.dumps(a)] for kv, a in accs.items()]
            yield pd.DataFrame(rows, columns=keys + ["__acc"])

    value_field = T._parse_datatype_string(value_type)
    out_schema = T.StructType(list(key_schema.fields) + [T.StructField("value", value_field)])

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = combine.merge([pickle.loads(b) for b in pdf["__acc"]])
        row = {k: pdf[k].iloc[0] for k in keys}
        row["value"] = combine.extract(acc)
        return pd.DataFrame([row], columns=keys + ["value"])

    return df.mapInPandas(partials, partial_schema).groupBy(*keys).applyInPandas(final, out_schema)


def combine_per_key_stream(records: DataFrame, keys: list[str], combine: CombineFn, value_type: str,
                           window_seconds: int, lateness_seconds: int, ts: str = "event_ts",
                           watermark_col: str = "wm_ts") -> DataFrame:
    """The streaming form of ``combine_per_key`` over event-time windows.

    Each (keys, window) keeps its accumulator in group state; every
    micro-batch that adds rows emits the window's current ``extract`` (update
    semantics), and the state is dropped once the stream watermark passes the
    window end plus the allowed lateness.  ``watermark_col`` is the column
    Spark's watermark is defined on.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.streaming.state import GroupStateTimeout

    size = window_seconds * 1_000_000
    ev = F.unix_micros(ts)
    expire_us = size + lateness_seconds * 1_000_000
    # Records whose batch watermark is already past the window's expiry are dropped.
    src = (records.withColumn("ws_us", ev - F.pmod(ev, F.lit(size))).where(F.col("ws_us").isNotNull())
           .where(F.unix_micros(watermark_col) - expire_us < F.col("ws_us")))
    fields = [f.name for f in src.schema.fields]
    key_fields = [src.schema[k] for k in keys]
    out_schema = T.StructType(key_fields + [T.StructField("ws_us", T.LongType()),
                                            T.StructField("value", T._parse_datatype_string(value_type))])

    def fn(key, pdfs, state):
        acc = pickle.loads(state.get[0]) if state.exists else combine.create()
        ws = key[-1]
        if state.hasTimedOut:
            state.remove()
            return
        added = False
        for pdf in pdfs:
            for r in pdf[fields].to_dict("records"):
                acc = combine.add(acc, r)
                added = True
        state.update((pickle.dumps(acc),))
        state.setTimeoutTimestamp(max((int(ws) + expire_us) // 1000, state.getCurrentWatermarkMs()))
        if added:
            row = dict(zip(keys + ["ws_us"], list(key)))
            row["value"] = combine.extract(acc)
            yield pd.DataFrame([row], columns=keys + ["ws_us", "value"])

    return (src.withWatermark(watermark_col, "1 millisecond").groupBy(*keys, "ws_us")
            .applyInPandasWithState(fn, out_schema, "acc binary", "update", GroupStateTimeout.EventTimeTimeout))
