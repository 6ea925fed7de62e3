"""Structured Streaming jobs over the incident message stream.

``ingest`` decodes the stream once per event-time attribute into a record
table (one row per new message, with its arrival batch and the stream
watermark of that batch), a quarantine table and per-batch metrics.
``panes`` turns the record table into panes per key and window: on-time
results at the watermark, late firings by count or delay, expiry after the
allowed lateness.  ``jobs`` wires them into the named streaming jobs.
"""
