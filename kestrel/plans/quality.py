"""Checks of the incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.geo import with_location
from kestrel.schemas import INCIDENT_COLUMNS
from kestrel.sources.tables import INCIDENTS, read_table

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
CHECKS = ["repeated_row", "missing_district", "missing_category", "bad_location", "bad_dayofweek"]


def incident_table_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each check, always all five checks, with the table's row count.

    Identical rows share every check's outcome, so the table is grouped once
    on all its columns (one shuffle, map-side combined) and each check sums
    the group sizes; repeated rows are the sizes beyond one.
    """
    df = read_table(spark, folder, INCIDENTS).select(*INCIDENT_COLUMNS)
    groups = df.groupBy(*INCIDENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    flags = with_location(groups.select("n", "pddistrict", "category", "dayofweek", "location"),
                          lat="__lat", lon="__lon", valid="__valid")
    def blank(c):
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    n = F.col("n")
    sums = flags.agg(
        F.sum(n - 1).alias("repeated_row"),
        F.sum(F.when(blank("pddistrict"), n).otherwise(0)).alias("missing_district"),
        F.sum(F.when(blank("category"), n).otherwise(0)).alias("missing_category"),
        F.sum(F.when(~F.col("__valid"), n).otherwise(0)).alias("bad_location"),
        F.sum(F.when(F.col("dayofweek").isNull() | ~F.col("dayofweek").isin(WEEKDAYS), n).otherwise(0)).alias("bad_dayofweek"),
        F.sum(n).alias("total"),
    )
    stacked = F.inline(F.array(*[F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("failing"))
                                 for c in CHECKS]))
    return sums.select(stacked, F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"))


QUALITY_SQL = """
WITH t AS (SELECT count(*) AS total FROM incidents),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM incidents))
SELECT 'repeated_row' AS "check", (SELECT total FROM t) - (SELECT n FROM d) AS failing, (SELECT total FROM t) AS total
UNION ALL SELECT 'missing_district', count(*) FILTER (WHERE pddistrict IS NULL OR trim(pddistrict) = ''), count(*) FROM incidents
UNION ALL SELECT 'missing_category', count(*) FILTER (WHERE category IS NULL OR trim(category) = ''), count(*) FROM incidents
UNION ALL SELECT 'bad_location', count(*) FILTER (WHERE NOT coalesce(
    regexp_matches(location, '^\\(\\s*([+-]?[0-9]+(\\.[0-9]+)?)\\s*,\\s*([+-]?[0-9]+(\\.[0-9]+)?)\\s*\\)\\z')
    AND TRY_CAST(regexp_extract(location, '^\\(\\s*([+-]?[0-9]+(\\.[0-9]+)?)\\s*,\\s*([+-]?[0-9]+(\\.[0-9]+)?)\\s*\\)\\z', 1) AS DOUBLE) BETWEEN -90 AND 90
    AND TRY_CAST(regexp_extract(location, '^\\(\\s*([+-]?[0-9]+(\\.[0-9]+)?)\\s*,\\s*([+-]?[0-9]+(\\.[0-9]+)?)\\s*\\)\\z', 3) AS DOUBLE) BETWEEN -180 AND 180, false)),
    count(*) FROM incidents
UNION ALL SELECT 'bad_dayofweek', count(*) FILTER (WHERE dayofweek IS NULL OR dayofweek NOT IN
    ('Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday')), count(*) FROM incidents
"""
