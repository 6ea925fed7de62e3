"""The incident table kept from the message stream equals one made from the whole log at once."""

import tempfile

from pyspark.sql import functions as F

from kestrel.operators.messages import decode_messages
from kestrel.schemas import INCIDENT_SCHEMA
from kestrel.sources.keyed_table import KeyedTable
from kestrel.sources.messages import message_stream
from kestrel.streaming.incident_table import IncidentTable, incident_table_from_stream, start_incident_table


def expected(log):
    """Latest ok message of each incident, and how many it has."""
    ok = decode_messages(log).where("status = 'ok' and pdid is not null").withColumn("timestamp", F.col("event_ts"))
    best = ok.groupBy("pdid").agg(F.max_by(F.struct(*[c for c in INCIDENT_SCHEMA.names if c != "pdid"]), F.struct("received_at", "message_id")).alias("row"),
                                  F.count("*").alias("messages"))
    return best.select("pdid", "row.*", "messages")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_table_of_the_whole_stream(spark, odd):
    want = expected(spark.read.parquet(f"{odd}/incident_messages.parquet"))
    assert same(incident_table_from_stream(spark, odd), want)


def test_any_cut_order_and_repeat(spark, sf0001):
    root = tempfile.mkdtemp(prefix="incident-table-")
    log = spark.read.parquet(f"{sf0001}/incident_messages.parquet")
    part = F.pmod(F.xxhash64("received_at", "message_id"), F.lit(3))
    table = IncidentTable(spark, f"{root}/table", buckets=4)
    for k in (2, 0, 1):  # deliveries of one message fall in different parts
        log.where(part == k).write.mode("append").parquet(f"{root}/log")
        # a new object each time, as after a stop
        start_incident_table(message_stream(spark, f"{root}/log"), IncidentTable(spark, f"{root}/table", buckets=4), f"{root}/checkpoint")
    assert same(table.incidents(), expected(log))
    bad = decode_messages(log).where("status <> 'ok'")
    assert same(table.bad.read().select("message_id", "reason"), bad.select("message_id", F.col("status").alias("reason")))
    assert same(table.unnumbered.read().select("message_id"), decode_messages(log).where("status = 'ok' and pdid is null").select("message_id"))
    table.apply(log.where(part == 0))  # a micro-batch that is run again
    assert same(table.incidents(), expected(log))


def test_only_touched_buckets_are_rewritten(spark):
    def newest(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    table = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-") + "/t", spark.createDataFrame([], "k long, v long").schema, "k", 8)
    assert table.read().count() == 0
    table.merge(spark.range(100).selectExpr("id as k", "0L as v"), newest)
    before = table.files()
    assert table.merge(spark.createDataFrame([(5, 1)], "k long, v long"), newest) == 1
    after = table.files()
    assert sum(before[b] != after[b] for b in before) == 1
    assert {r.k: r.v for r in table.read().collect()} == {k: int(k == 5) for k in range(100)}
    # made up for the test: a writer that stopped before it published leaves the table as it was
    spark.range(5).selectExpr("id as k", "9L as v").write.parquet(f"{table.path}/buckets/unpublished/bucket=0")
    spark.createDataFrame([(0, "nowhere")], table.LIST).write.parquet(f"{table.path}/versions/7/_temporary/0")
    assert table.files() == after and table.read().count() == 100
