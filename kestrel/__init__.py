"""kestrel: incident analytics on Spark.

Counts, samples and closest pairs of timestamped, geolocated incident records,
per key and event-time window, in batch over a table or on a message stream
with explicit late-data handling.

Sub-packages:

- ``sources``   readers for the incident table, the message log and the replay
                cursor table; append sinks and the quarantine table.
- ``functions`` column expressions: location parsing, geodesic distance,
                event-time extraction, window bounds, payload decoding.
- ``operators`` DataFrame -> DataFrame building blocks: counts, samples,
                pairs, lateness classes and panes, user extension points.
- ``plans``     the named jobs, each a function of (spark, table folder).
- ``streaming`` Structured Streaming forms of the pane jobs.
"""

__version__ = "0.1.0"
