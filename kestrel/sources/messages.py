"""The incident message stream and the stored message log.

Messages arrive as envelopes (``ENVELOPE_SCHEMA``): id, publish and receipt
times, delivery attempt, attributes and the payload text.  The stream is read
with a declared schema, never inferred.  The file source reads a folder of
files in arrival order; a single stored log file is read through a one-file
glob.  ``message_source`` takes any source by its format and options.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.schemas import ENVELOPE_SCHEMA
from kestrel.session import prepare


def _as_glob(path: str) -> str:
    """A single file becomes a glob matching only it (the file source wants a folder or glob)."""
    p = path.rstrip("/")
    base = os.path.basename(p)
    if base.endswith(".parquet") and "*" not in base and "[" not in base:
        return os.path.join(os.path.dirname(p), base[:-1] + "[" + base[-1] + "]")
    return p


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """A streaming DataFrame of envelopes from a folder (or one file) of Parquet."""
    prepare(spark)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(path))


def kafka_envelopes(rows: DataFrame) -> DataFrame:
    """Envelopes from the columns of Spark's Kafka source, read with ``includeHeaders``.

    A record has no id of its own, so its place in the topic is its message id.
    Headers are the attributes; the broker's time stands for both times.
    """
    attributes = F.transform("headers", lambda h: F.struct(h["key"].alias("name"), h["value"].cast("string").alias("value")))
    return rows.select(F.concat_ws("/", "topic", "partition", "offset").alias("message_id"), F.col("timestamp").alias("publish_time"),
                       F.col("timestamp").alias("received_at"), F.lit(1).alias("delivery_attempt"),
                       attributes.alias("attributes"), F.col("value").cast("string").alias("payload"))


def message_source(spark: SparkSession, source_format: str, options: dict[str, str]) -> DataFrame:
    """A streaming DataFrame of envelopes from a source given by format and options.

    Files (``parquet``, ``json``, ``orc``; option ``path``) hold the envelope
    columns.  ``kafka`` takes the options of Spark's Kafka source.
    """
    prepare(spark)
    reader = spark.readStream.format(source_format)
    if source_format == "kafka":
        return kafka_envelopes(reader.options(**options | {"includeHeaders": "true"}).load())
    return reader.schema(ENVELOPE_SCHEMA).options(**options | {"path": _as_glob(options["path"])}).load()
