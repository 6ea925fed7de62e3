"""Incidents per street, with a generator that SQL calls on each row."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.generators import register_generator
from kestrel.plans.incident_loads import tidied
from kestrel.sources.tables import INCIDENTS, read_table

BLOCK_NUMBER = re.compile(r"^[0-9]+ BLOCK OF ")


def streets_of(address: str | None) -> Iterator[tuple[str]]:
    """The streets of a tidy address: ``800 BLOCK OF MILL ST`` lies on one, the crossing ``MILL ST / OAK AV`` on two."""
    for part in BLOCK_NUMBER.sub("", address or "").split("/"):
        if part.strip(" "):
            yield (part.strip(" "),)


#: ``streets`` is the generator; each incident counts once on a street, however often it is named.
STREET_COUNTS = """
SELECT street, count(*) AS incidents, count_if(crossing) AS crossings
FROM (SELECT street, pdid, bool_or(contains(address, '/')) AS crossing
      FROM incidents, LATERAL streets(address) GROUP BY street, pdid)
GROUP BY street
"""


def user_generator_sql(spark: SparkSession, folder: str, generator: Callable[..., Iterable[tuple]] = streets_of,
                       name: str = "streets", returns: str = "street string", query: str = STREET_COUNTS) -> DataFrame:
    """Run SQL text that calls a user's generator by name on the incidents; the preset counts them per street.

    The query sees the table ``incidents``, with tidy addresses.
    """
    register_generator(spark, name, generator, returns)
    read_table(spark, folder, INCIDENTS).withColumn("address", tidied("address")).createOrReplaceTempView(INCIDENTS)
    return spark.sql(query)


STREET_COUNTS_SQL = r"""
WITH tidy AS (
  SELECT pdid, nullif(trim(regexp_replace(translate(address, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '[ \t\r\n]+', ' ', 'g')), '') AS address
  FROM incidents),
parts AS (
  SELECT pdid, address, trim(unnest(string_split(regexp_replace(address, '^[0-9]+ BLOCK OF ', ''), '/'))) AS street FROM tidy)
SELECT street, count(DISTINCT pdid) AS incidents, count(DISTINCT CASE WHEN contains(address, '/') THEN pdid END) AS crossings
FROM parts WHERE street <> '' GROUP BY street
"""
