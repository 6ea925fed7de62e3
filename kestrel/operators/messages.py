"""From message deliveries to incident records.

``deliveries_event_time`` reads the event time of every delivery;
``decode_messages`` keeps one row per message id (its earliest delivery) and
decodes the payload, tagging each message ``ok``, ``bad_payload`` or
``bad_time``; ``quarantine_rows`` lists the messages that are not ``ok``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.payload import FIELDS, decode_payload
from kestrel.functions.timefn import attribute, parse_event_time

RECORD_FIELDS = FIELDS

DECODED_COLUMNS = ["message_id", "received_at", "event_ts", "status"] + RECORD_FIELDS


def deliveries_event_time(messages: DataFrame, attr: str = "timestamp") -> DataFrame:
    """One row per delivery: message_id, received_at, time_value, event_ts, has_time."""
    tv = attribute("attributes", attr)
    return (messages
            .select("message_id", "received_at", tv.alias("time_value"))
            .withColumn("event_ts", parse_event_time("time_value"))
            .withColumn("has_time", F.col("event_ts").isNotNull()))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per message id, its earliest delivery.

    Redeliveries carry the same payload and attributes, so the earliest
    delivery stands for the message.  The aggregation is partial on the map
    side, and a message id has at most a few deliveries, so no key is hot.
    """
    return (messages
            .groupBy("message_id")
            .agg(F.min_by(F.struct("received_at", "attributes", "payload"),
                          F.struct("received_at", "delivery_attempt")).alias("m"))
            .select("message_id", "m.received_at", "m.attributes", "m.payload"))


def decode_envelopes(envelopes: DataFrame, attr: str = "timestamp", keep_raw: bool = False) -> DataFrame:
    """Decode each envelope row (already one per message) into a record with a status."""
    # Optimizer rules move no expression through a generator, so each payload is decoded once.
    out = envelopes.select("message_id", "received_at", "payload", attribute("attributes", attr).alias("time_value"),
                           F.explode(F.array(decode_payload("payload"))).alias("__rec"))
    out = out.withColumn("event_ts", parse_event_time("time_value"))
    status = (F.when(F.col("__rec").isNull(), F.lit("bad_payload"))
               .when(F.col("event_ts").isNull(), F.lit("bad_time"))
               .otherwise(F.lit("ok")))
    cols = ["message_id", "received_at", "event_ts", status.alias("status")] + [F.col(f"__rec.{n}") for n in RECORD_FIELDS]
    return out.select(*cols, *(["payload", "time_value"] if keep_raw else []))


def decode_messages(messages: DataFrame, attr: str = "timestamp", keep_raw: bool = False) -> DataFrame:
    """One decoded row per distinct message id (see module doc)."""
    return decode_envelopes(first_deliveries(messages), attr, keep_raw)


def ok_records(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == "ok")


def quarantine_rows(decoded_raw: DataFrame) -> DataFrame:
    """Messages that cannot become records: reason, raw payload and time value."""
    return (decoded_raw.where(F.col("status") != "ok")
            .select("message_id", "received_at", F.col("status").alias("reason"), "payload", "time_value"))
