"""An incident table that a message stream keeps up to date.

The table holds one row for each message that carries an incident, and marks
the latest one of each incident as the current one.  So a message that comes
again, in the same micro-batch or years later, changes nothing, and the result
depends neither on the order of messages nor on how micro-batches cut them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.messages import decode_messages, ok_records, quarantine_rows
from kestrel.schemas import INCIDENT_SCHEMA
from kestrel.session import scratch_folder
from kestrel.sources.keyed_table import KeyedTable
from kestrel.sources.messages import message_stream
from kestrel.sources.tables import MESSAGES, table_path

MESSAGE_FIELDS = [T.StructField("message_id", T.StringType()), T.StructField("received_at", T.TimestampType())]

#: A message with its incident; ``messages`` counts those of the incident on its current row and is null on others.
ROWS = T.StructType(MESSAGE_FIELDS + INCIDENT_SCHEMA.fields + [T.StructField("messages", T.LongType())])

BAD_ROWS = T.StructType(MESSAGE_FIELDS + [T.StructField(n, T.StringType()) for n in ("reason", "payload", "time_value")])


def _first_deliveries(rows: DataFrame) -> DataFrame:
    """One row for each message, as it was first received."""
    values = [c for c in rows.columns if c != "message_id"]
    return (rows.groupBy("message_id").agg(F.min_by(F.struct(*values), "received_at").alias("row")).select("message_id", "row.*"))


def _with_current(rows: DataFrame) -> DataFrame:
    """Of each incident, mark the message received last (the greatest id on a tie) and count all."""
    rows = _first_deliveries(rows)
    latest = rows.groupBy("pdid").agg(F.max(F.struct("received_at", "message_id")).alias("last"), F.count("*").alias("count"))
    latest = latest.select("last.message_id", "count")
    return rows.drop("messages").join(latest, "message_id", "left").withColumnRenamed("count", "messages")


class IncidentTable:
    """The tables under ``path``: incidents, ok messages without an incident number, and bad messages."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.rows = KeyedTable(spark, f"{path}/incidents", ROWS, "pdid", buckets)
        self.unnumbered = KeyedTable(spark, f"{path}/without_number", ROWS, "message_id", 1)
        self.bad = KeyedTable(spark, f"{path}/quarantine", BAD_ROWS, "message_id", 1)

    def apply(self, deliveries: DataFrame, attribute: str = "timestamp") -> None:
        """Insert or replace the incidents of some message deliveries."""
        decoded = decode_messages(deliveries, attribute, keep_raw=True).persist()
        try:
            ok = ok_records(decoded).withColumn("timestamp", F.col("event_ts")).withColumn("messages", F.lit(None).cast("long")).select(*ROWS.names)
            self.rows.merge(ok.where("pdid is not null"), _with_current)
            self.unnumbered.merge(ok.where("pdid is null"), _first_deliveries)
            self.bad.merge(quarantine_rows(decoded), _first_deliveries)
        finally:
            decoded.unpersist()

    def incidents(self) -> DataFrame:
        """The current row of each incident, with the number of its messages."""
        return self.rows.read().where("messages is not null").select(*INCIDENT_SCHEMA.names, "messages")


def start_incident_table(messages: DataFrame, table: IncidentTable, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep ``table`` up to date from a streaming DataFrame of message envelopes.

    After a stop, a call with the same table and checkpoint folder goes on
    where the last one ended.  ``once`` takes what the source holds now and
    returns; otherwise the returned query runs until it is stopped.
    """
    query = (messages.writeStream.foreachBatch(lambda deliveries, _: table.apply(deliveries)).option("checkpointLocation", checkpoint)
             .trigger(**{"availableNow": True} if once else {"processingTime": "5 seconds"}).start())
    if once:
        query.awaitTermination()
    return query


def incident_table_from_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The incident table after the whole message stream: one current row for each incident."""
    base = scratch_folder(spark, "incident-table")
    table = IncidentTable(spark, f"{base}/table")
    start_incident_table(message_stream(spark, table_path(folder, MESSAGES)), table, f"{base}/checkpoint")
    return table.incidents()
