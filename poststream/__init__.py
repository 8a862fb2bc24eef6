"""Spark-native processing of a social post stream.

The package takes landed feed responses and a log of published JSON messages and turns them
into the tables a data team runs on: strict parsing with dead letters, per-minute counts with
late corrections, a raw table whose schema grows with the data, and the analytics built on top.

Layout:

- ``sources``: readers for the landed tables (declared schemas) and the file sinks.
- ``functions``: column expressions (payload validation, JSON field access, text tokens).
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: one function per query, ``(spark, root) -> DataFrame``, over a folder of tables.
- ``streaming``: the Structured Streaming jobs (minute counts, dead letters, raw table, fan-out).
"""

from poststream.session import prepare_session

__all__ = ["prepare_session"]
