"""All pane streams side by side, from one source into typed tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.session import path_exists, scratch_folder
from kestrel.sources.messages import message_source
from kestrel.sources.tables import MESSAGES, table_path
from kestrel.sources.typed_table import TypedTable
from kestrel.streaming.ingest import END_EPOCH, IngestPaths, mark_end_of_input, start_ingest
from kestrel.streaming.jobs import RECORD_SCHEMA, record_stream
from kestrel.streaming.panes import panes
from kestrel.streaming.presets import PRESETS, Preset


class TableSink:
    """``foreachBatch`` sink: appends the panes of each micro-batch to a typed table."""

    def __init__(self, table: TypedTable, preset: Preset):
        self.table, self.preset = table, preset

    def __call__(self, fired: DataFrame, epoch: int) -> None:
        rows = self.preset.shape(fired).persist()
        if not rows.isEmpty():
            stream = fired.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
            self.table.append(rows, stream, epoch)
        rows.unpersist()


def start_service(spark: SparkSession, source_format: str, source_options: dict[str, str], tables: dict[str, str], folder: str,
                  until: str = "stopped", interval: str = "1 minute") -> list[StreamingQuery]:
    """Run pane streams from one message source, each into a catalog table of its own.

    source_format, source_options: see ``message_source``.
    tables: the table name for each preset to run; missing tables are created.
    folder: keeps checkpoints, decoded records and quarantined messages.  A
        call with the same folder goes on where the last one ended.
    until: ``stopped`` returns queries that run until they are stopped;
        ``caught_up`` takes what the source holds now, and leaves windows open
        for the next call; ``ended`` also closes all windows, so messages that
        come later are dropped.
    interval: time between micro-batches of ``stopped``.  Each one with panes
        adds a partition to the tables, so choose it no shorter than needed.
    """
    if until not in ("stopped", "caught_up", "ended"):
        raise ValueError(f"until: {until}")
    once = until != "stopped"
    trigger = {"availableNow": True} if once else {"processingTime": interval}
    paths = {a: IngestPaths(f"{folder}/ingest-{a}") for a in sorted({PRESETS[name].attribute for name in tables})}
    for place in paths.values():
        if not path_exists(spark, f"{place.records}/epoch=-1/_SUCCESS"):  # a stream can start on a folder without messages
            spark.createDataFrame([], RECORD_SCHEMA).write.mode("overwrite").parquet(f"{place.records}/epoch=-1")
    queries = [start_ingest(spark, message_source(spark, source_format, source_options), place, attribute, once)
               for attribute, place in paths.items()]
    if once:
        for query in queries:
            query.awaitTermination()
    if until == "ended":
        for place in paths.values():
            if not path_exists(spark, f"{place.records}/epoch={END_EPOCH}/_SUCCESS"):
                mark_end_of_input(spark, place)
    started = []
    for name, table in tables.items():
        preset = PRESETS[name]
        sink = TableSink(TypedTable(spark, table, preset.schema), preset)
        started.append(panes(record_stream(spark, paths[preset.attribute]), **preset.panes).writeStream.queryName(table)
                       .foreachBatch(sink).option("checkpointLocation", f"{folder}/panes-{name}").trigger(**trigger).start())
    if once:
        for query in started:
            query.awaitTermination()
    return queries + started


def service_report(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Rows, and distinct pairs of key and window, in the table of each preset."""
    return reduce(DataFrame.unionByName, [
        spark.table(table).agg(F.count("*").alias("rows"), F.count_distinct(F.struct(PRESETS[name].key, "window_start")).alias("windows"))
        .select(F.lit(name).alias("preset"), "rows", "windows") for name, table in tables.items()])


def incident_stream_service(spark: SparkSession, folder: str) -> DataFrame:
    """What the table of each pane stream holds after the whole message log."""
    base = scratch_folder(spark, "stream-service")
    database = f"streams_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{base}/tables'")
    tables = {name: f"{database}.{name}" for name in PRESETS}
    start_service(spark, "parquet", {"path": table_path(folder, MESSAGES)}, tables, base, until="ended")
    return service_report(spark, tables)
