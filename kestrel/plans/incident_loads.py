"""A clean incident table, and where its incidents crowd."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.geo import with_location
from kestrel.operators.hotspots import hotspots
from kestrel.operators.nearest import nearest
from kestrel.schemas import INCIDENT_SCHEMA
from kestrel.session import scratch_folder
from kestrel.sources.intermediate import Intermediates
from kestrel.sources.tables import INCIDENTS, read_table, table_path

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def tidied(text) -> Column:
    """Text without blanks at its ends, with one space for each inner run of blanks, in capitals; null if nothing is left."""
    spaced = F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " "))
    return F.nullif(F.translate(spaced, ascii_lowercase, ascii_uppercase), F.lit(""))


def weekday_name(text) -> Column:
    """The full English name of a weekday given by its name or its first three letters in any case, else null."""
    names = {short.upper(): name for name in WEEKDAYS for short in (name, name[:3])}
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), tidied(text))


def with_point(df: DataFrame) -> DataFrame:
    """Set latitude and longitude from the text location; all three are null if it is no valid point or the placeholder (0, 0)."""
    real = F.col("valid") & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    return with_location(df).withColumns({c: F.when(real, F.col(c)) for c in ("location", "latitude", "longitude")}).drop("valid")


def clean_incidents(incidents: DataFrame) -> DataFrame:
    """One tidy row for each pdid; an incident without a district takes that of the nearest one that has both district and point.

    ``district_from`` is the incident that the district was taken from.  Rows
    equal in pdid count as copies.  Columns beyond those of the incident table
    are left out.
    """
    work = Intermediates(incidents.sparkSession, "clean-incidents")
    rows = incidents.select(*INCIDENT_SCHEMA.names).where("pdid is not null").dropDuplicates(["pdid"])
    rows = work.store(with_point(rows).withColumns(
        {c: tidied(c) for c in ("pddistrict", "category", "address")} | {"dayofweek": weekday_name("dayofweek")}))
    lost = rows.where("location is not null and pddistrict is null")
    known = rows.where("location is not null and pddistrict is not null").select("latitude", "longitude", F.struct("pdid", "pddistrict").alias("point"))
    beside = work.store(nearest(lost, known, work).select("latitude", "longitude", "point"))
    found = lost.select("pdid", "latitude", "longitude").join(beside, ["latitude", "longitude"]).select(
        "pdid", F.col("point.pdid").alias("district_from"), F.col("point.pddistrict").alias("near_district"))
    filled = rows.join(found, "pdid", "left").withColumn("pddistrict", F.coalesce("pddistrict", "near_district"))
    return work.finish(filled.select(*INCIDENT_SCHEMA.names, "district_from"))


def load_clean_incidents(incidents: DataFrame, folder: str) -> DataFrame:
    """Write the clean incidents as the incident table of ``folder``, where all jobs on incidents can read them."""
    clean_incidents(incidents).write.mode("overwrite").parquet(table_path(folder, INCIDENTS))
    return read_table(incidents.sparkSession, folder, INCIDENTS)


def incidents_clean_load(spark: SparkSession, folder: str) -> DataFrame:
    """The incidents of ``folder`` loaded into a clean table of their own."""
    return load_clean_incidents(read_table(spark, folder, INCIDENTS), scratch_folder(spark, "clean-load"))


def incident_hotspots(spark: SparkSession, folder: str, radius_km: float = 0.1, least_incidents: int = 50) -> DataFrame:
    """Clusters of incidents with at least ``least_incidents`` within ``radius_km``, whatever their district."""
    rows = read_table(spark, folder, INCIDENTS).select("pdid", "location").dropDuplicates(["pdid"])
    places = with_point(rows.groupBy("location").agg(F.min("pdid").alias("id"), F.count("*").alias("n")))
    return hotspots(places, radius_km, least_incidents)
