"""Schemas of the incident record, the message envelope and job outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the incident table in the order the table-shaped jobs return them.
INCIDENT_COLUMNS = [
    "pdid", "timestamp", "pddistrict", "category", "dayofweek", "descript",
    "resolution", "address", "latitude", "longitude", "location",
]

# Payload members the replayer publishes, in the order it lists them.
PAYLOAD_COLUMNS = [
    "category", "descript", "dayofweek", "pddistrict", "resolution", "address",
    "longitude", "latitude", "location", "pdid",
]

# Text members of an incident payload.
PAYLOAD_TEXT_FIELDS = ["pddistrict", "category", "dayofweek", "descript", "resolution", "address", "location"]
# Numeric members of an incident payload (JSON numbers or strings holding one).
PAYLOAD_NUMERIC_FIELDS = {"pdid": T.LongType(), "latitude": T.DoubleType(), "longitude": T.DoubleType()}

INCIDENT_SCHEMA = T.StructType([
    T.StructField("pdid", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("descript", T.StringType()),
    T.StructField("dayofweek", T.StringType()),
    T.StructField("pddistrict", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("location", T.StringType()),
])

ATTRIBUTE = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])

# One delivery of a message on the incident subscription.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("delivery_attempt", T.IntegerType()),
    T.StructField("attributes", T.ArrayType(ATTRIBUTE)),
    T.StructField("payload", T.StringType()),
])

# A whole incident row kept in a batch sample.
SAMPLE_ITEM = T.StructType([
    T.StructField("pdid", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("descript", T.StringType()),
    T.StructField("dayofweek", T.StringType()),
    T.StructField("pddistrict", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("location", T.StringType()),
])

# A decoded stream record kept in a stream sample.
STREAM_SAMPLE_ITEM = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("pdid", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("descript", T.StringType()),
    T.StructField("dayofweek", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("location", T.StringType()),
])
