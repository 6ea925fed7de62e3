"""Generators that SQL users call on table rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf


def register_generator(spark: SparkSession, name: str, generator: Callable[..., Iterable[tuple]], returns: str) -> None:
    """Let SQL text call ``generator`` as a table function, as in ``FROM t, LATERAL name(t.column)``.

    generator takes the values of one row and gives any number of tuples with
    the columns of ``returns``.  Spark runs it where the rows are.
    """

    class Generator:
        def eval(self, *values):
            yield from generator(*values)

    spark.udtf.register(name, udtf(Generator, returnType=returns))
