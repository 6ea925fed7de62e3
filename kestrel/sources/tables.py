"""Bounded tables.

Tables are Parquet datasets named ``<folder>/<name>.parquet``.  Jobs receive
the folder as an argument and read only the columns they use, so Catalyst
prunes the scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import prepare

INCIDENTS = "incidents"
MESSAGES = "incident_messages"
CHECKPOINTS = "replay_checkpoints"
LOCATION_PAIRS = "location_pairs"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    prepare(spark)
    return spark.read.parquet(table_path(folder, name))


def register_views(spark: SparkSession, folder: str, names=(INCIDENTS, MESSAGES, CHECKPOINTS, LOCATION_PAIRS)) -> None:
    """Register each table as a temporary view under its own name."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)


DEFAULT_INCIDENT_QUERY = "SELECT * FROM incidents ORDER BY timestamp ASC"


def read_incidents_sql(spark: SparkSession, folder: str, query: str = DEFAULT_INCIDENT_QUERY) -> DataFrame:
    """Run a SQL query over the incident table, registered as ``incidents``.

    The jobs that read incidents "through a query" use this; an ``ORDER BY``
    that cannot change an aggregate is removed by the optimizer.
    """
    read_table(spark, folder, INCIDENTS).createOrReplaceTempView(INCIDENTS)
    return spark.sql(query)
