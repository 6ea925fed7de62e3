"""Shards of equal size that keep most rows when one is added."""

import pytest
from pyspark.sql import functions as F

from kestrel.llm.sharding import assign_shards, deal, ring


def test_rows_are_dealt_evenly(spark):
    docs = spark.range(20_003).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.lit(9).alias("Shard")).repartition(7)
    kept = {}
    for shards in (16, 17):
        rows = assign_shards(docs, shards).toPandas()
        assert sorted(rows["doc_id"]) == list(range(20_003)) and list(rows.columns) == ["doc_id", "text", "shard", "slot"]
        sizes = rows.groupby("shard").size()
        assert len(sizes) == shards and sizes.max() - sizes.min() <= 1
        for _, part in rows.groupby("shard"):
            assert sorted(part["slot"]) == list(range(len(part)))
        kept[shards] = dict(zip(rows["doc_id"], rows["shard"]))
    moved = sum(kept[16][k] != kept[17][k] for k in kept[16])
    assert moved < 0.2 * 20_003  # a new shard must take a seventeenth; taking ids modulo the count would move 94 %


def test_odd_tables(spark):
    columns = "doc_id long, text string"
    assert assign_shards(spark.createDataFrame([], columns)).count() == 0
    rows = assign_shards(spark.createDataFrame([(None, None)] * 50 + [(7, "a")] * 50 + [(8, "b")], columns)).toPandas()
    sizes = rows.groupby("shard").size()
    assert len(rows) == 101 and len(sizes) == 16 and sizes.max() - sizes.min() <= 1


@pytest.mark.parametrize("counts", [{}, {0: 5}, {3: 1, 9: 100, 40: 7}])
def test_overflow_moves_clockwise(counts):
    _, owners = ring(4, 16)
    places = deal(counts, owners, 4)
    for arc, n in counts.items():
        stretches = sorted(p[1:3] for p in places if p[0] == arc)
        assert [k for a, b in stretches for k in range(a, b + 1)] == list(range(n))
        own = [p for p in places if p[0] == arc and p[3] == owners[arc]]
        assert own and own[0][1] == 0  # the first rows stay at home while there is room
