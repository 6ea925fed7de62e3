"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.sources.intermediate import Intermediates


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for every id in ``links`` (id long, other long).

    ``component`` is the smallest id that can be reached.  Alternates large-star
    and small-star steps (Kiveris et al., 2014) until the links no longer
    change; each step is a minimum per id, combined before the shuffle, and a
    join, so an id with very many links is never gathered in one task.
    """
    edges = links.where("id <> other").select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other"))
    tables, before = Intermediates(links.sparkSession, "star"), None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("id"), F.col("id").alias("other")))
        least = both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("least"))
        large = both.where("other > id").join(least, "id").select(F.col("other").alias("id"), F.col("least").alias("other"))
        large = tables.store(large.unionByName(edges.join(least, "id").select("id", F.col("least").alias("other"))).distinct())
        least = large.groupBy("id").agg(F.min("other").alias("least"))
        small = large.join(least, "id").where("other <> least").select(F.col("other").alias("id"), F.col("least").alias("other"))
        edges = tables.store(small.unionByName(least.select("id", F.col("least").alias("other"))).distinct())
        tables.remove(keep=1)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "other").cast("decimal(38,0)"))).first()
        if now == before:
            least = edges.select(F.col("other").alias("id")).distinct()
            return edges.select("id", F.col("other").alias("component")).unionByName(least.select("id", F.col("id").alias("component")))
        before = now
