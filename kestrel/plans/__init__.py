"""Named jobs.  Each takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.

Modules with SQL constants also state, in DuckDB SQL over the same tables
registered as views, what the job returns; the tests compare the two.
"""
