"""Streams into typed catalog tables, from sources chosen by format."""

import tempfile
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.plans import message_jobs
from kestrel.schemas import ENVELOPE_SCHEMA
from kestrel.sources.messages import kafka_envelopes
from kestrel.sources.typed_table import TypedTable
from kestrel.streaming.service import service_report, start_service


@pytest.fixture()
def database(spark):
    name = f"test_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tempfile.mkdtemp(prefix='tables-')}'")
    return name


def test_json_log_in_two_parts_equals_the_backfill(spark, sf0001, database):
    root = tempfile.mkdtemp(prefix="service-")
    messages = spark.read.parquet(f"{sf0001}/incident_messages.parquet").withColumn("us", F.unix_micros("received_at"))
    middle = messages.agg(F.percentile_approx("us", 0.5)).first()[0]
    tables = {"district_counts_10s_stream": f"{database}.districts", "category_counts_10s_stream": f"{database}.categories"}
    rows = []
    for part, until in ((F.col("us") < middle, "caught_up"), (F.col("us") >= middle, "ended"), (F.lit(False), "ended")):
        messages.where(part).drop("us").coalesce(1).write.mode("append").option(
            "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{root}/log")
        start_service(spark, "json", {"path": f"{root}/log"}, tables, f"{root}/state", until)
        rows.append({r["preset"]: r["rows"] for r in service_report(spark, tables).collect()})
    assert all(0 < rows[0][name] < rows[1][name] for name in tables)
    assert rows[2] == rows[1]
    for name, want in (("districts", message_jobs.district_counts_10s_backfill), ("categories", message_jobs.category_counts_10s_panes)):
        want = want(spark, sf0001)
        got = spark.table(f"{database}.{name}")
        assert [r[0] for r in got.select(F.length("stream")).distinct().collect()] == [36]
        got = got.select(want.columns)
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_a_folder_without_messages_gives_empty_tables(spark, database):
    root = tempfile.mkdtemp(prefix="service-")
    spark.createDataFrame([], ENVELOPE_SCHEMA).write.parquet(f"{root}/log")
    tables = {"district_closest_pair_10s_stream": f"{database}.pairs"}
    start_service(spark, "parquet", {"path": f"{root}/log"}, tables, f"{root}/state", "ended")
    assert [tuple(r) for r in service_report(spark, tables).collect()] == [("district_closest_pair_10s_stream", 0, 0)]


def test_typed_table(spark, database):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("count", T.LongType(), False)])
    table = TypedTable(spark, f"{database}.counts", schema)

    def rows(values, types="count long, name string"):
        return spark.createDataFrame(values, types)
    table.append(rows([(1, "a"), (2, None)]), "s", 0)
    table.append(rows([(1, "a"), (2, None)]), "s", 0)
    TypedTable(spark, f"{database}.counts", schema).append(rows([(3, "c")]), "another", 0)
    with pytest.raises(TypeError, match="count is int, declared bigint"):
        table.append(rows([(4, "d")], "count int, name string"), "s", 1)
    with pytest.raises(TypeError, match="extra is"):
        table.append(rows([(4, "d")]).withColumn("extra", F.lit(1)), "s", 1)
    with pytest.raises(PySparkException, match="required column count"):
        table.append(rows([(4, "d"), (None, "e")]), "s", 1)
    with pytest.raises(TypeError):
        TypedTable(spark, f"{database}.counts", T.StructType([T.StructField("name", T.LongType())]))
    assert sorted(r["count"] for r in table.read().collect()) == [1, 2, 3]


def test_kafka_columns_become_envelopes(spark):
    # made up for the test, in the columns of Spark's Kafka source
    rows = spark.createDataFrame(
        [(b"k", b'{"pdid": 1}', "incidents", 2, 7, 0, [("timestamp", b"1000")]), (None, None, "incidents", 2, 8, 0, None)],
        "key binary, value binary, topic string, partition int, offset long, timestampType int, headers array<struct<key: string, value: binary>>")
    got = kafka_envelopes(rows.withColumn("timestamp", F.timestamp_seconds(F.lit(5))))
    assert [(f.name, f.dataType.simpleString()) for f in got.schema] == [(f.name, f.dataType.simpleString()) for f in ENVELOPE_SCHEMA]
    first, second = got.orderBy("message_id").collect()
    assert (first.message_id, first.payload, [tuple(a) for a in first.attributes]) == ("incidents/2/7", '{"pdid": 1}', [("timestamp", "1000")])
    assert (second.message_id, second.payload, second.attributes) == ("incidents/2/8", None, None)
