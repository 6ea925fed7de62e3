"""Rows dealt over shards by a consistent-hash ring with bounded loads."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.store import stored

VIRTUAL_NODES = 256

#: Where a stretch of a ring arc goes: rows ``first`` to ``last`` of the arc lie in ``shard`` from ``slot`` on.
PLACES = "arc int, first long, last long, shard int, slot long"


def ring(shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the virtual nodes on the ring, ascending, and the shard of each."""
    nodes = sorted((xxhash.xxh64_intdigest(f"{shard}/{node}"), shard) for shard in range(shards) for node in range(virtual_nodes))
    return np.array([p for p, _ in nodes], np.uint64), np.array([s for _, s in nodes])


def deal(counts: dict[int, int], owners: np.ndarray, shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each arc go, as rows of ``PLACES``, given how many each holds.

    All shards take the same number of rows, or one more.  Each arc's rows go
    to the shard that ends it; what finds that shard full moves on clockwise to
    the next one, after all shards have taken the rows of their own arcs.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    slots, taken, out = [0] * shards, defaultdict(int), []
    left = {arc: n for arc, n in sorted(counts.items()) if n}
    at = dict.fromkeys(left, 0)
    while left:
        for arc in list(left):
            shard = int(owners[(arc + at[arc]) % len(owners)])
            n = min(left[arc], room[shard] - slots[shard])
            if n:
                out.append((arc, taken[arc], taken[arc] + n - 1, shard, slots[shard]))
                slots[shard] += n
                taken[arc] += n
                left[arc] -= n
            at[arc] += 1
            if not left[arc]:
                del left[arc]
    return out


def assign_shards(docs: DataFrame, shards: int = 16, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """All rows of ``docs`` with ``shard`` (from 0) and ``slot`` (their place in it, gapless from 0).

    The counts of any two shards differ by at most one.  With another number
    of shards, most rows stay where they are.  A row's place on the ring is the
    hash of its doc_id; rows without one share a place, as do rows that repeat
    one, and overflow like any others.  Columns named shard or slot are
    replaced.

    Of the rows of one arc, those that come later in the table overflow first.
    Only counts of each arc are gathered, never more than the ring has nodes.
    """
    nodes, owners = ring(shards, virtual_nodes)

    @F.pandas_udf("int")
    def arc_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(nodes, place.to_numpy(np.int64).view(np.uint64)) % len(nodes)).astype("int32")

    columns = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in columns]).alias("row"), arc_of(F.xxhash64(docs["doc_id"])).alias("arc"),
                       F.monotonically_increasing_id().alias("place"))
    # The number in ``place`` holds the task that wrote a row; stored, it no longer changes.
    rows = stored(rows.withColumn("task", F.shiftright("place", 33)), "ring")
    counts = rows.groupBy("arc", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("arc").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "ring-counts")
    places = deal(dict(counts.groupBy("arc").agg(F.sum("n")).collect()), owners, shards)
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("arc", "task").orderBy("place")) - 1)
    ranked = ranked.join(counts.select("arc", "task", "before"), ["arc", "task"]).withColumn("rank", F.col("rank") + F.col("before"))
    dealt = F.broadcast(docs.sparkSession.createDataFrame(places, PLACES).withColumnRenamed("arc", "of"))
    found = ranked.join(dealt, (F.col("arc") == F.col("of")) & F.col("rank").between(F.col("first"), F.col("last")))
    return found.select("row.*", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"))
