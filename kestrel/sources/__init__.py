"""Readers and writers: tables, the message log and stream, sinks."""
