"""A catalog table with declared columns, to which streams append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kestrel.sources.sinks import require_not_null


class TypedTable:
    """The table ``name`` of the session's catalog; created with the columns of ``schema`` if it is missing.

    Columns that ``schema`` calls not nullable are required.  A write with
    other columns or types, or with a null in a required column, fails and adds
    nothing.  Each stream's micro-batches lie in partitions of their own, so a
    micro-batch that runs again replaces its own rows.  Two more columns name
    the partition: ``stream`` (the id that Spark keeps in the checkpoint) and
    ``epoch``.
    """

    PARTITION = T.StructType([T.StructField("stream", T.StringType()), T.StructField("epoch", T.LongType())])

    def __init__(self, spark: SparkSession, name: str, schema: T.StructType):
        self.spark, self.name, self.schema = spark, name, schema
        if not spark.catalog.tableExists(name):
            columns = T.StructType(schema.fields + self.PARTITION.fields)
            spark.sql(f"CREATE TABLE {name} ({columns.toDDL()}) USING parquet PARTITIONED BY (stream, epoch)")
        self._check(spark.table(name).drop(*self.PARTITION.names))

    def _check(self, rows: DataFrame) -> None:
        declared, given = ({f.name: f.dataType.simpleString() for f in s.fields} for s in (self.schema, rows.schema))
        wrong = sorted(n for n in declared.keys() | given.keys() if declared.get(n) != given.get(n))
        if wrong:
            raise TypeError(f"{self.name}: " + "; ".join(f"{n} is {given.get(n)}, declared {declared.get(n)}" for n in wrong))

    def append(self, rows: DataFrame, stream: str, epoch: int) -> None:
        """Add the rows of one micro-batch, in place of what an earlier try of it has written."""
        self._check(rows)
        rows = require_not_null(rows, [f.name for f in self.schema.fields if not f.nullable])
        names = ", ".join(self.schema.names)
        rows.sparkSession.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION (stream = '{stream}', epoch = {epoch}) "
                              f"SELECT {names} FROM {{rows}}", rows=rows)

    def read(self) -> DataFrame:
        """All rows, in the declared columns."""
        return self.spark.table(self.name).select(*self.schema.names)
